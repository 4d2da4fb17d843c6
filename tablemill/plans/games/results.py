"""Aggregation of game rounds into match results and player standings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tablemill.functions.bitmaps import step_bitmap_agg, step_bucket
from tablemill.functions.moves import is_valid_round, round_outcome
from tablemill.operators.ranking import Ranking

MATCH_COLUMNS = ("match_id", "left_player", "right_player")
OUTCOME_COLUMNS = ("wins", "losses", "draws")


def build_round_bitmaps(rounds_df: DataFrame) -> DataFrame:
    """Build ``seen``, ``void``, ``won`` and ``lost`` round bitmaps per match and step bucket (``stretch``).

    Wins and losses are the left player's. Duplicate rows are counted once. Also supports streaming DataFrames.
    """
    outcome = round_outcome("left_move", "right_move")
    return rounds_df.groupBy(*MATCH_COLUMNS, step_bucket("step").alias("stretch")).agg(
        step_bitmap_agg("step").alias("seen"),
        step_bitmap_agg("step", ~is_valid_round("left_move", "right_move")).alias(
            "void"
        ),
        step_bitmap_agg("step", outcome > 0).alias("won"),
        step_bitmap_agg("step", outcome < 0).alias("lost"),
    )


def score_matches(bitmaps_df: DataFrame) -> DataFrame:
    """Compute each match's ``rounds``, ``void_rounds``, ``left_score`` and ``right_score`` from its round bitmaps."""
    left_score = F.sum(bit_count("won") - bit_count("lost"))
    return bitmaps_df.groupBy(*MATCH_COLUMNS).agg(
        F.sum(bit_count("seen")).alias("rounds"),
        F.sum(bit_count("void")).alias("void_rounds"),
        left_score.alias("left_score"),
        (-left_score).alias("right_score"),
    )


def compute_standings(matches_df: DataFrame, both_sides: bool = False) -> DataFrame:
    """Count ``wins``, ``losses`` and ``draws`` for each ``player`` in the matches.

    Unless ``both_sides`` is set, only the left player is credited. This suits a double round-robin tournament, where
    each pairing is played in both orders.
    """

    def player_margin(player_col: str, margin: Column) -> Column:
        return struct(col(player_col).alias("player"), margin.alias("lead"))

    left_margin = col("left_score") - col("right_score")
    margins = array(
        player_margin("left_player", left_margin),
        player_margin("right_player", when(lit(both_sides), -left_margin)),
    )
    return (
        matches_df.select(inline(margins))
        .groupBy("player")
        .agg(*outcome_counts(col("lead")))
    )


def outcome_counts(margin: Column) -> list[Column]:
    """Return aggregate expressions that count ``wins``, ``losses`` and ``draws`` from a player's score margin."""
    return [
        count_if(condition).alias(name)
        for name, condition in zip(
            OUTCOME_COLUMNS, (margin > 0, margin < 0, margin == 0)
        )
    ]


def rank_players(standings_df: DataFrame) -> DataFrame:
    """Add each player's 1-based rank as ``place``, ordering by wins descending and breaking ties by name."""
    ranked_df = Ranking.sorted(standings_df, [-col("wins"), "player"]).numbered()
    return ranked_df.select(
        *standings_df.columns, (col("place") + 1).cast("int").alias("place")
    )
