"""Tests that streaming jobs match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import os
import random
import re

import pyarrow.parquet as pq
import pytest

from tablemill.plans.resumes.features import parse_resumes
from tablemill.sources.csv_files import append_csv
from tablemill.sources.tables import read_table
from tablemill.streaming import intake, labels, leaderboard, progress, queries, sql
from tablemill.streaming.runner import LandingZone
from tablemill.streaming.upserts import UpsertTable
from tests.awkward import write_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    delete_last_commit,
    run_sql,
    table,
)


@pytest.fixture
def replay(spark, awkward_rows, tmp_path):
    """Stream a shuffled table as four files, crashing and restarting after the second. Return the work directory."""

    def run_stream(table_name, start_stream, *static_tables):
        rows = random.Random(0).sample(
            awkward_rows[table_name], len(awkward_rows[table_name])
        )
        landing = LandingZone(str(tmp_path / "landing"), files_per_batch=1)
        work_dir = str(tmp_path / "work")
        for file_indices in ([0, 1], [2, 3]):
            for i in file_indices:
                write_table(
                    tmp_path / "landing", table_name, rows[i::4], f"{i}.parquet"
                )
            start_stream(spark, landing, work_dir, *static_tables).awaitTermination()
            delete_last_commit(work_dir)
        return work_dir

    return run_stream


def test_conversion_labels(spark, awkward_dir, replay):
    label_table = labels.get_label_table(spark, replay("web_hits", labels.follow_hits))
    assert_matches_sql(label_table.read(), awkward_dir, sql.STREAM_CONVERSION_LABELS)


def test_learner_progress(spark, awkward_dir, replay):
    lookup_dfs = [
        read_table(spark, awkward_dir, name) for name in ("questions", "lectures")
    ]
    progress_table = progress.get_progress_table(
        spark, replay("learner_log", progress.follow_learner_log, *lookup_dfs)
    )
    assert_matches_sql(progress_table.read(), awkward_dir, sql.STREAM_LEARNER_PROGRESS)


def test_standings_update_when_match_outcomes_change(spark, awkward_dir, replay):
    standings_table = leaderboard.get_standings_table(
        spark, replay("game_rounds", leaderboard.follow_game_rounds)
    )
    assert_matches_sql(standings_table.read(), awkward_dir, sql.STREAM_STANDINGS)
    interim = standings_table.read(batch=1).collect()
    assert sum(row.wins - row.losses for row in interim) == 0 and set(interim) != set(
        standings_table.read().collect()
    )


def test_resumes_are_deduplicated_across_batches(spark, awkward_dir, replay):
    resumes_df, rates_df = (
        read_table(spark, awkward_dir, name) for name in ("resumes", "exchange_rates")
    )
    actual = intake.read_resume_intake(
        spark, replay("resumes", intake.follow_resumes, rates_df)
    ).collect()
    _, expected = run_sql(awkward_dir, sql.STREAM_RESUME_INTAKE)
    assert_same_rows([row[1:] for row in actual], [row[1:] for row in expected])
    assert set(actual) <= set(parse_resumes(resumes_df, rates_df).collect())


def test_rerun_reads_only_unprocessed_files_regardless_of_mtime(
    spark, awkward_dir, awkward_rows, tmp_path
):
    hits = awkward_rows["web_hits"]
    for i, rows in enumerate([hits[:300], hits[300:], []]):
        write_table(tmp_path / "web_hits.parquet", "web_hits", rows, f"{i}.parquet")
        os.utime(tmp_path / "web_hits.parquet" / f"{i}.parquet", (0, 1.7e9 - i * 1e8))
        labels_df = queries.stream_conversion_labels(
            spark, str(tmp_path), str(tmp_path / "work")
        )
    assert_matches_sql(labels_df, awkward_dir, sql.STREAM_CONVERSION_LABELS)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_stream_reads_csv_export_and_raises_on_missing_table(
    spark, small_dir, tmp_path
):
    append_csv(
        read_table(spark, small_dir, "web_hits").repartition(2),
        str(tmp_path / "web_hits.csv"),
    )
    assert_matches_sql(
        queries.stream_conversion_labels(spark, str(tmp_path)),
        small_dir,
        sql.STREAM_CONVERSION_LABELS,
    )
    with pytest.raises(FileNotFoundError, match="game_rounds"):
        queries.stream_standings(spark, str(tmp_path))


def test_batch_of_duplicate_resumes_writes_no_rows(
    spark, awkward_dir, awkward_rows, tmp_path
):
    landing = LandingZone(str(tmp_path / "landing"))
    rates_df = read_table(spark, awkward_dir, "exchange_rates")
    for batch_id in range(2):
        rows = [
            row | {"resume_id": row["resume_id"] - 10**6 * batch_id}
            for row in awkward_rows["resumes"]
        ]
        write_table(tmp_path / "landing", "resumes", rows, f"{batch_id}.parquet")
        intake.follow_resumes(
            spark, landing, str(tmp_path), rates_df
        ).awaitTermination()
    batch_dirs = sorted((tmp_path / "features" / "changes").iterdir())
    assert [
        spark.read.parquet(f"{batch_dir}/version-*").isEmpty()
        for batch_dir in batch_dirs
    ] == [False, True]


def test_late_round_pushes_down_range_filter_on_sorted_history(
    spark, tmp_path, whole_plan
):
    for step, match_ids in enumerate(
        [random.Random(0).sample(range(5_000), 5_000), [5, 10**7]]
    ):
        round_fields = {
            "step": step,
            "left_player": "a",
            "right_player": "b",
            "left_move": step,
            "right_move": 0,
        }
        rounds = [{"match_id": match_id, **round_fields} for match_id in match_ids]
        write_table(
            tmp_path / "game_rounds.parquet", "game_rounds", rounds, f"{step}.parquet"
        )
        standings_df = queries.stream_standings(spark, str(tmp_path), str(tmp_path))
    assert_same_rows(standings_df.collect(), [("a", 2, 0, 4_999), ("b", 0, 2, 4_999)])

    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*)\nReadSchema: .*seen", whole_plan(standings_df)
    )
    assert (
        "Or(And(GreaterThanOrEqual(match_id,5),LessThanOrEqual(match_id,5))"
        in pushed_filters
    )
    ids_per_file = [
        pq.read_table(file)["match_id"].to_pylist()
        for file in (tmp_path / "bitmaps").rglob("*.parquet")
    ]
    assert len(ids_per_file) >= 2 and all(ids == sorted(ids) for ids in ids_per_file)


def test_upserts_keep_latest_values_across_snapshots_and_replays(spark, tmp_path):
    upsert_table = UpsertTable(
        spark, str(tmp_path), {"key": "int", "value": "int"}, ["key"], max_changes=3
    )
    assert upsert_table.read().isEmpty()
    expected = {}
    for batch_id in [0, 1, 2, 2, 3, 4, 4, 5, 6]:
        changes = {batch_id: batch_id, 0: None if batch_id == 4 else batch_id}
        expected |= changes
        upsert_table.upsert(
            table(spark, changes.items(), "key int, value int"), batch_id
        )
        assert_same_rows(upsert_table.read().collect(), expected.items())
    assert len(list((tmp_path / "snapshots").iterdir())) == 2
