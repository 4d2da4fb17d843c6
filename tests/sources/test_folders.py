"""Tests for versioned outputs, the scratch directory and table lookup."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tablemill.operators.filters import MissingColumnsError
from tablemill.sources import files
from tablemill.sources.scratch import materialize, get_scratch_dir, store
from tablemill.sources.tables import read_table
from tablemill.sources.versions import (
    list_committed_versions,
    resolve_current_version,
    new_version,
)


def publish_version(spark, path, content):
    with new_version(spark, path) as version_dir:
        files.write_bytes(spark, f"{version_dir}/data", content)
        if not content:
            raise OSError("made-up failure")


def test_latest_committed_version_is_current_and_nothing_is_deleted(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    path = str(tmp_path)
    assert resolve_current_version(spark, path) == path
    publish_version(spark, path, b"first")
    publish_version(spark, path, b"second")
    with pytest.raises(OSError):
        publish_version(spark, path, b"")

    assert (
        files.read_bytes(spark, f"{resolve_current_version(spark, path)}/data")
        == b"second"
    )
    assert (
        tmp_path / (tmp_path / "_CURRENT").read_text() / "data"
    ).read_bytes() == b"second"
    assert list(list_committed_versions(spark, path)) == [1, 2]
    assert (tmp_path / "notes.txt").exists()


def test_intermediate_results_are_written_to_scratch_dir(spark):
    scratch_dir = Path(get_scratch_dir(spark).removeprefix("file:"))
    existing_paths = set(scratch_dir.iterdir())
    materialized_dfs = [materialize(spark.range(5)), store(spark.range(5))]
    assert len(set(scratch_dir.iterdir()) - existing_paths) == 2
    assert [df.count() for df in materialized_dfs] == [5, 5]


def mock_cluster_session(conf):
    context = Mock(master="yarn")
    context.getCheckpointDir.return_value = None
    return Mock(sparkContext=context, conf=conf)


def test_cluster_requires_configured_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    get_scratch_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(mock_cluster_session({}))


def test_read_table_casts_to_declared_schema_or_raises(spark, tmp_path):
    spark.sql("SELECT 2L AS test_part, 1 AS lecture_id").write.parquet(
        str(tmp_path / "lectures.parquet")
    )
    lectures_df = read_table(
        spark, str(tmp_path), "lectures", ["lecture_id", "test_part"]
    )
    assert lectures_df.dtypes == [("lecture_id", "bigint"), ("test_part", "int")]
    with pytest.raises(MissingColumnsError, match="topic_tag, lecture_kind"):
        read_table(spark, str(tmp_path), "lectures")
    with pytest.raises(FileNotFoundError, match="questions.csv"):
        read_table(spark, str(tmp_path), "questions")
