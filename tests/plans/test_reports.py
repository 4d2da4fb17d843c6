"""Tests for the reports, side outputs and approximate metrics of the resume, learner log and retail jobs."""

import math
import statistics
from collections import defaultdict

import pytest

from tablemill.plans.learners import queries as learners
from tablemill.plans.resumes import queries as resumes
from tablemill.plans.resumes import sql as resume_sql
from tablemill.plans.retail.queries import retail_schema_load
from tablemill.plans.retail.schema import load_retail_tables
from tablemill.plans.retail.sql import RETAIL_SCHEMA_LOAD
from tablemill.sources.tables import read_table
from tablemill.sources.versions import resolve_current_version
from tests.awkward import write_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    pairwise_auc,
    run_sql,
    read_output_csv,
    read_output_report,
)


def test_median_salary_is_reported_in_thousands(spark, medium_dir, tmp_path):
    resumes.resume_features(spark, medium_dir, str(tmp_path))
    salaries = [
        row[4]
        for row in run_sql(medium_dir, resume_sql.RESUME_SALARY_RUB)[1]
        if row[4] is not None
    ]
    assert read_output_report(tmp_path) == {
        "median_salary_thousands": round(statistics.median(salaries) / 1000)
    }


def test_cleaning_reports_nulls_and_age_outliers(spark, awkward_dir, tmp_path):
    retained_ages = {
        row.age
        for row in resumes.resume_clean_set(spark, awkward_dir, str(tmp_path)).collect()
    }
    report_dir = resolve_current_version(spark, str(tmp_path))
    null_counts = [
        row.values() for row in read_output_csv(spark, f"{report_dir}/nulls_per_column")
    ]
    assert_same_rows(
        null_counts,
        [
            map(str, row)
            for row in run_sql(awkward_dir, resume_sql.RESUME_FEATURE_GAPS)[1]
        ],
    )
    outlier_ages = {
        int(row["age"]) for row in read_output_csv(spark, f"{report_dir}/age_outliers")
    }
    assert outlier_ages and outlier_ages <= {9, 99, 100} - retained_ages


def test_wide_multi_hot_table_has_one_column_per_token(spark, awkward_dir, tmp_path):
    encoded_rows = resumes.resume_multi_hot(spark, awkward_dir, str(tmp_path)).collect()
    wide_df = spark.read.parquet(resolve_current_version(spark, str(tmp_path)))
    assert {"employment:a.b`c", "employment:стажировка", "schedule:стажировка"} < set(
        wide_df.columns
    )
    assert_same_rows(
        wide_df.collect(),
        [(key, *employment, *schedule) for key, employment, schedule in encoded_rows],
    )


def test_multi_hot_table_with_600_tokens_is_computed_once(spark, tmp_path, whole_plan):
    write_table(
        tmp_path,
        "resumes",
        [{"resume_id": key, "schedule": f"t{key:03d}"} for key in range(600)],
    )
    plans = whole_plan(
        resumes.resume_multi_hot(spark, str(tmp_path), str(tmp_path / "wide"))
    )
    wide_df = spark.read.parquet(resolve_current_version(spark, str(tmp_path / "wide")))
    assert len(wide_df.columns) == 601 and plans.count("schedule:string") == 2
    assert all(row[row.resume_id + 1] == sum(row[1:]) == 1 for row in wide_df.collect())


def test_approx_quartiles_are_within_one_rank_of_exact(spark, any_dir):
    subqueries = (
        resume_sql.RESUME_LOCATION_FIELDS,
        resume_sql.RESUME_PERSON_FIELDS,
        resume_sql.RESUME_SALARY_RUB,
    )
    groups = defaultdict(list)
    _, salaries = run_sql(
        any_dir,
        f"SELECT city, education, salary_rub FROM ({') NATURAL JOIN ('.join(subqueries)})",
    )
    for *group, salary in salaries:
        if None not in (*group, salary):
            groups[tuple(group)].append(salary)

    estimates = resumes.approx_salary_quartiles(spark, any_dir).collect()
    assert {row[:2]: row.resume_count for row in estimates} == {
        group: len(values) for group, values in groups.items()
    }
    for row in estimates:
        values = sorted(groups[row[:2]])
        for quantile, estimate in zip((0.25, 0.5, 0.75), row[3:]):
            rank = math.ceil(quantile * len(values))
            assert estimate in values[max(rank - 2, 0) : rank + 1]


def test_approx_auc_is_close_to_exact_on_full_log(spark, any_dir):
    estimates = learners.approx_roc_auc(spark, any_dir).collect()
    assert [row.feature for row in estimates] == [
        "timestamp_ms",
        "prior_question_elapsed_time",
    ]
    for feature, positives, negatives, auc in estimates:
        query = f"SELECT {feature}, answered_correctly FROM learner_log WHERE content_type_id = 0"
        pairs = [
            (score, label)
            for score, label in run_sql(any_dir, query)[1]
            if score is not None and score == score
        ]
        assert [positives, negatives] == [
            sum(label == target for _, label in pairs) for target in (1, 0)
        ]
        assert auc == (pytest.approx(pairwise_auc(pairs), abs=0.001) if pairs else None)


def test_enrichment_warns_about_unmatched_questions(spark, awkward_dir, caplog):
    parts = [
        row.parts
        for row in learners.learner_log_enrich(spark, awkward_dir).collect()
        if row.content_type_id == 0
    ]
    assert (
        f"{len(parts) - parts.count(None)} of {len(parts)} question rows got a test part"
        in caplog.text
    )


def test_retail_load_overwrites_tables_and_quarantines_rejected_rows(
    spark, small_dir, awkward_dir, tmp_path
):
    retail_schema_load(spark, small_dir, str(tmp_path), "shop").collect()
    report_df = retail_schema_load(spark, awkward_dir, str(tmp_path), "shop")
    assert_matches_sql(report_df, awkward_dir, RETAIL_SCHEMA_LOAD)

    version_dir = resolve_current_version(spark, str(tmp_path))
    row_counts = [
        (
            name,
            spark.table(f"shop.{name}").count(),
            spark.read.parquet(f"{version_dir}/rejected/{name}").count(),
        )
        for name in ("transactions", "products", "customers", "jobs", "addresses")
    ]
    assert_same_rows(row_counts, report_df.collect())
    assert len(spark.catalog.listTables("shop")) == 5
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        spark.sql("INSERT INTO shop.jobs VALUES ('Clerk', repeat('x', 21))")


def test_retail_rerun_with_same_output_reuses_database(spark, empty_dir, tmp_path):
    initial_count = len(spark.catalog.listDatabases())
    for _ in range(2):
        retail_schema_load(spark, empty_dir, str(tmp_path))
    assert len(spark.catalog.listDatabases()) == initial_count + 1


def test_failed_retail_load_leaves_tables_unchanged(spark, small_dir, tmp_path):
    initial_report = retail_schema_load(
        spark, small_dir, str(tmp_path), "kiosk"
    ).collect()
    extracts = {
        name: read_table(spark, small_dir, name)
        for name in ("retail_transactions", "retail_customers")
    }
    extracts["retail_customers"] = extracts["retail_customers"].drop("postcode")
    with pytest.raises(Exception, match="postcode"):
        load_retail_tables(spark, extracts, "kiosk", str(tmp_path))
    assert all(
        spark.table(f"kiosk.{row.table_name}").count() == row.loaded_rows
        for row in initial_report
    )
