"""Jobs over ``game_rounds``. Duplicate rows are counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablemill.functions.moves import MOVES
from tablemill.operators.sequences import lag_by_step, running_mode
from tablemill.plans.games.results import (
    outcome_counts,
    build_round_bitmaps,
    score_matches,
    compute_standings,
    rank_players,
)
from tablemill.sources.tables import read_table


def match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the round count and score of each match."""
    return score_matches(build_round_bitmaps(_read_rounds(spark, data_dir)))


def tournament_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaderboard: each player's rank and their wins, losses and draws as the left player."""
    return rank_players(compute_standings(match_scores(spark, data_dir)))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the left player's wins, losses, draws and total score for each pairing played."""
    by_pairing = match_scores(spark, data_dir).groupBy("left_player", "right_player")
    return by_pairing.agg(
        *outcome_counts(col("left_score")), F.sum("left_score").alias("left_score")
    )


def previous_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each round, return both players' previous moves and whether they repeated them."""
    rounds_df = _read_rounds(spark, data_dir)
    lag_columns = {"left_move": "previous_left", "right_move": "previous_right"}
    return lag_by_step(rounds_df, "match_id", "step", lag_columns).select(
        "match_id",
        "step",
        *lag_columns.values(),
        (col("left_move") == col("previous_left")).alias("left_repeats"),
        (col("right_move") == col("previous_right")).alias("right_repeats"),
    )


def running_move_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each round, return the right player's most frequent move in the match's earlier rounds, and its count."""
    modes_df = running_mode(
        _read_rounds(spark, data_dir), "match_id", "step", "right_move", MOVES
    )
    return modes_df.select(
        "match_id", "step", col("mode_value").alias("mode_move"), "mode_count"
    )


def _read_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_rounds")
