"""Streaming leaderboard that scores both players in each match and handles late and duplicate rounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tablemill.operators.duplicates import distinct_keys
from tablemill.operators.filters import covering_ranges
from tablemill.operators.joins import lookup_join
from tablemill.plans.games.results import (
    MATCH_COLUMNS,
    OUTCOME_COLUMNS,
    build_round_bitmaps,
    score_matches,
    compute_standings,
)
from tablemill.sources.schemas import GAME_ROUNDS
from tablemill.sources.scratch import materialize
from tablemill.streaming.runner import LandingZone
from tablemill.streaming.upserts import UpsertTable

ROUND_BUCKET_SCHEMA = {
    **{name: GAME_ROUNDS[name] for name in MATCH_COLUMNS},
    "stretch": "int",
}
BITMAPS_SCHEMA = {
    **ROUND_BUCKET_SCHEMA,
    **dict.fromkeys(("seen", "void", "won", "lost"), "bigint"),
}
STANDINGS_SCHEMA = {"player": "string", **dict.fromkeys(OUTCOME_COLUMNS, "bigint")}


def get_standings_table(spark: SparkSession, work_dir: str) -> UpsertTable:
    """Return the table of wins, losses and draws per player, based on the rounds ingested so far."""
    return UpsertTable(spark, f"{work_dir}/standings", STANDINGS_SCHEMA, ["player"])


def follow_game_rounds(
    spark: SparkSession, landing: LandingZone, work_dir: str
) -> StreamingQuery:
    """Start a query that updates the standings table from incoming game round files.

    A late round can change a match result, so each micro-batch retracts the previous results of its matches and adds
    the new ones. A range filter on the batch's match ids limits which pages of the bitmap table are read.
    """
    bitmaps_table = UpsertTable(
        spark, f"{work_dir}/bitmaps", BITMAPS_SCHEMA, list(ROUND_BUCKET_SCHEMA)
    )
    standings_table = get_standings_table(spark, work_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(batch_df)
        match_keys_df = distinct_keys(updates_df, MATCH_COLUMNS)
        candidates_df = bitmaps_table.read(batch_id - 1).filter(
            covering_ranges(updates_df, "match_id") if batch_id else lit(True)
        )
        old_bitmaps_df = materialize(
            lookup_join(
                candidates_df,
                match_keys_df,
                MATCH_COLUMNS,
                spread_by=["stretch"],
                how="inner",
            )
        )
        new_bitmaps_df = old_bitmaps_df.join(
            updates_df, list(ROUND_BUCKET_SCHEMA), "left_anti"
        ).unionByName(updates_df)
        old_results_df, new_results_df = (
            compute_standings(score_matches(df), both_sides=True)
            for df in (old_bitmaps_df, new_bitmaps_df)
        )
        retractions_df = old_results_df.select(
            "player", *[(-col(outcome)).alias(outcome) for outcome in OUTCOME_COLUMNS]
        )
        combined_df = (
            standings_table.read(batch_id - 1)
            .join(new_results_df, "player", "left_semi")
            .union(retractions_df)
            .union(new_results_df)
        )
        standings_table.upsert(
            combined_df.groupBy("player").agg(
                *[F.sum(outcome).alias(outcome) for outcome in OUTCOME_COLUMNS]
            ),
            batch_id,
        )
        bitmaps_table.upsert(updates_df, batch_id)

    writer = (
        build_round_bitmaps(landing.read(spark, GAME_ROUNDS))
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
    )
    return landing.start(spark, writer, work_dir)
