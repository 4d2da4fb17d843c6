"""Tests for web session jobs that use random sampling or approximation, and for session job output files."""

import re
from collections import Counter

import pytest

from tablemill.operators.filters import MissingColumnsError
from tablemill.plans.sessions import queries, sql
from tablemill.plans.sessions.preparation import (
    TOP_VALUE_LIMITS,
    PREPARED_VISITS_SCHEMA,
    prepare_sessions,
)
from tablemill.plans.sessions.training_set import read_training_set
from tablemill.sources.csv_files import write_csv
from tablemill.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_current_version_dir,
    run_sql,
    read_output_csv,
)


def query_by_session_id(data_dir, query):
    columns, rows = run_sql(data_dir, query)
    return {row[0]: dict(zip(columns, row)) for row in rows}


def most_frequent_values(values, limit):
    counts = Counter(value for value in values if value is not None)
    return sorted(counts, key=lambda value: (-counts[value], value))[:limit]


def compute_expected_features(spark, data_dir):
    """Compute the expected visit features row by row, reusing the hot-deck donors sampled by the job."""
    visits = query_by_session_id(data_dir, "FROM web_sessions")
    ratios = query_by_session_id(data_dir, sql.SESSION_SCREEN_RATIO)
    geo_buckets = query_by_session_id(data_dir, sql.SESSION_GEO_BUCKETS)
    for imputed in queries.session_hot_deck_fill(spark, data_dir).collect():
        visits[imputed.session_id] |= (
            imputed.asDict()
            | ratios[imputed.session_id]
            | geo_buckets[imputed.session_id]
        )
    top_values = {
        name: most_frequent_values([visit[name] for visit in visits.values()], limit)
        for name, limit in TOP_VALUE_LIMITS.items()
    }

    for visit in visits.values():
        day = visit["visit_date"]
        time_match = re.fullmatch(r"(\d\d):[0-5]\d:[0-5]\d", visit["visit_time"] or "")
        visit |= {
            name: "Other" for name in top_values if visit[name] not in top_values[name]
        }
        visit |= {
            name: "NaN"
            for name, dtype in PREPARED_VISITS_SCHEMA.items()
            if dtype == "string" and visit[name] is None
        }
        visit["is_mobile"] = int(visit["device_category"] != "desktop")
        visit["visit_month"], visit["visit_weekday"] = (
            (day.month, day.isoweekday()) if day else (None, None)
        )
        visit["visit_hour"] = (
            int(time_match[1]) if time_match and time_match[1] < "24" else None
        )
    return [
        {name: visit[name] for name in PREPARED_VISITS_SCHEMA}
        for visit in visits.values()
    ]


def test_hot_deck_imputes_each_row_from_distinct_complete_donor(spark, any_dir):
    devices = {
        key: (device_os, brand)
        for key, brand, device_os, _ in run_sql(any_dir, sql.SESSION_OS_FILL)[1]
    }
    imputed_rows = queries.session_hot_deck_fill(spark, any_dir).collect()
    assert sorted(row.session_id for row in imputed_rows) == sorted(devices)
    for row in imputed_rows:
        assert (
            row.refilled
            == (None in devices[row.session_id])
            == (row.donor_id is not None)
        )
        assert (row.device_os, row.device_brand) == devices[
            row.donor_id or row.session_id
        ]
        assert None not in (row.device_os, row.device_brand)
    assert len({row.donor_id for row in imputed_rows if row.refilled}) == sum(
        row.refilled for row in imputed_rows
    )


def test_features_and_summary_match_reference_implementation(spark, any_dir):
    expected = compute_expected_features(spark, any_dir)
    features_df = queries.session_features(spark, any_dir)
    assert features_df.dtypes == list(PREPARED_VISITS_SCHEMA.items())
    assert_same_rows(features_df.collect(), [visit.values() for visit in expected])

    groups = {}
    for name in queries.PREPARED_CATEGORIES:
        values = [visit[name] for visit in expected]
        top_values = most_frequent_values(values, 10)
        for value in values:
            groups.setdefault(
                (name, value if value in top_values else "Other"), []
            ).append(value)
    summary = [
        (*group, len(values), len(set(values))) for group, values in groups.items()
    ]
    assert_same_rows(queries.prepared_top_values(spark, any_dir).collect(), summary)


def test_sessions_csv_export_is_scanned_once(spark, small_dir, tmp_path, whole_plan):
    write_csv(
        read_table(spark, small_dir, "web_sessions"), str(tmp_path / "web_sessions.csv")
    )
    plans = whole_plan(queries.session_features(spark, str(tmp_path)))
    assert plans.count(") Scan csv") == 1 and plans.count(") Scan parquet") == 4


def test_rerun_replaces_training_set(spark, small_dir, awkward_dir, tmp_path):
    queries.session_training_set(spark, small_dir, str(tmp_path))
    actual = queries.session_training_set(spark, awkward_dir, str(tmp_path)).collect()
    _, ids = run_sql(
        tmp_path,
        f"SELECT session_id FROM read_csv('{get_current_version_dir(tmp_path)}/*.csv', all_varchar = 1)",
    )
    assert_same_rows(ids, [row[:1] for row in actual])

    labels = query_by_session_id(awkward_dir, sql.SESSION_CONVERSION_LABELS)
    expected = [
        (visit | labels[visit["session_id"]]).values()
        for visit in compute_expected_features(spark, awkward_dir)
    ]
    assert_same_rows(actual, expected)
    string_rows = [
        ["" if value is None else str(value) for value in row] for row in actual
    ]
    assert_same_rows(
        [row.values() for row in read_output_csv(spark, tmp_path)], string_rows
    )
    stored_df, statistics = read_training_set(spark, str(tmp_path))
    assert_same_rows(stored_df.collect(), actual)
    assert len(statistics.kept_values["device_brand"]) == 6


def test_training_set_can_be_built_from_csv_exports(spark, small_dir, tmp_path):
    for name in ("web_sessions", "web_hits"):
        # These strings are read as null from CSV exports, so the Parquet baseline must not contain them.
        df = read_table(spark, small_dir, name).replace(
            ["", "NA", "NaN", "null"], "plain"
        )
        df.write.parquet(str(tmp_path / "tables" / f"{name}.parquet"))
        write_csv(df.drop("page_path"), str(tmp_path / "exports" / f"{name}.csv"))
    parquet_df = queries.session_training_set(spark, str(tmp_path / "tables"))
    csv_df = queries.session_training_set(spark, str(tmp_path / "exports"))
    assert_same_rows(csv_df.collect(), parquet_df.collect())


def test_prepare_sessions_reports_missing_columns(spark, small_dir):
    with pytest.raises(MissingColumnsError, match="columns: visit_time, geo_city$"):
        prepare_sessions(
            read_table(spark, small_dir, "web_sessions").drop(
                "geo_city", "client_id", "visit_time"
            )
        )


def test_event_catalog_csv_matches_returned_rows(spark, awkward_dir, tmp_path):
    catalog = queries.hit_event_catalog(spark, awkward_dir, str(tmp_path)).collect()
    assert_same_rows(
        [row.values() for row in read_output_csv(spark, tmp_path)],
        [map(str, row) for row in catalog],
    )


def test_approx_distinct_counts_are_within_five_percent(spark, any_dir):
    profile = queries.approx_distinct_profile(spark, any_dir).collect()
    assert len(profile) == 25
    for table, column, non_null_count, estimate in profile:
        _, [exact] = run_sql(
            any_dir, f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        )
        assert (non_null_count, estimate) == (
            exact[0],
            pytest.approx(exact[1], rel=0.05),
        )
