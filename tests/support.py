"""Test helpers for building small inputs and comparing results."""

import contextlib
import csv
import io
import json
import math
import uuid
from pathlib import Path

import duckdb
import numpy as np

from tablemill.session import create_local_dataframe
from tablemill.sources.schemas import TABLE_SCHEMAS
from tablemill.sources.versions import resolve_current_version


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if name in query and path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_same_rows(actual, expected):
    """Assert that two collections of rows are equal, ignoring order and floating-point rounding error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} differs from {expected_row}"


def assert_matches_sql(df, data_dir, query):
    columns, rows = run_sql(data_dir, query)
    assert df.columns == columns
    assert_same_rows(df.collect(), rows)


def evaluate_expression(spark, expression, values, dtype="string"):
    """Evaluate an expression over a column ``x`` containing ``values`` and return the results as a list."""
    df = create_local_dataframe(spark, [(value,) for value in values], f"x {dtype}")
    return [row[0] for row in df.select(expression).collect()]


def table(spark, rows, schema, partitions=3):
    """Create a DataFrame from ``rows`` with the given number of partitions."""
    return create_local_dataframe(spark, rows, schema).repartition(partitions)


def read_output_csv(spark, path):
    """Read the current version of a CSV output as dicts of strings, without using Spark's CSV parser."""
    rows = []
    for part_file in sorted(
        Path(resolve_current_version(spark, str(path)).removeprefix("file:")).glob(
            "*.csv"
        )
    ):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def get_current_version_dir(path):
    """Resolve an output's current version directory from its ``_CURRENT`` file, as an external tool would."""
    return Path(path) / (Path(path) / "_CURRENT").read_text()


def read_output_report(path):
    return json.loads((get_current_version_dir(path) / "_report.json").read_text())


def pairwise_auc(pairs):
    """Compute the exact ROC AUC of (score, label) pairs by comparing every positive with every negative."""
    pairs = list(pairs)
    positives, negatives = (
        np.array([score for score, label in pairs if label == target])
        for target in (1, 0)
    )
    return float(
        np.mean(
            [
                (score > negatives).mean() + (score == negatives).mean() / 2
                for score in positives
            ]
        )
    )


def delete_last_commit(work_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    commits_dir = Path(work_dir) / "checkpoint" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ]:
        file.unlink()


def get_physical_plan(df):
    """Return the formatted physical plan of a DataFrame."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _values_match(left, right):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def _sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]


@contextlib.contextmanager
def jobs_run(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs this thread ran inside the block."""
    context = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    context.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    job_ids += context.statusTracker().getJobIdsForGroup(group_id)
