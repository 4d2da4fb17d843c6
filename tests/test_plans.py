"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from tablemill.jobs import JOBS
from tests.support import get_physical_plan


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        (
            "conversion_by_channel",
            [{"session_id", "utm_medium"}, {"session_id", "event_action"}],
        ),
        ("resume_location_fields", [{"resume_id", "location_raw"}]),
        ("brands_above_cost", [{"brand", "standard_cost"}]),
        (
            "correctness_by_part",
            [
                {"content_id", "content_type_id", "answered_correctly"},
                {"question_id", "test_part"},
            ],
        ),
    ],
)
def test_unused_columns_are_pruned(spark, small_dir, name, scans):
    assert get_scanned_columns(get_physical_plan(JOBS[name](spark, small_dir))) == scans


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("session_conversion_labels", "In(event_action"),
        ("brands_above_cost", "GreaterThan(standard_cost,1500.0)"),
        (
            "approved_transactions_in_period",
            "GreaterThanOrEqual(transaction_date,2017-04-01)",
        ),
        ("senior_job_titles", "StringStartsWith(job_title,Senior)"),
        ("buyers_in_period", "LessThanOrEqual(transaction_date,2017-07-17)"),
    ],
)
def test_filters_are_pushed_down(spark, small_dir, whole_plan, name, condition):
    pushed_filters = re.findall(
        r"PushedFilters: .*", whole_plan(JOBS[name](spark, small_dir))
    )
    assert any(condition in line for line in pushed_filters)


@pytest.mark.parametrize(
    "name",
    [
        "session_geo_buckets",
        "resume_person_fields",
        "grey_image_pack",
        "learner_log_enrich",
    ],
)
def test_row_level_transforms_do_not_shuffle(spark, small_dir, name):
    assert not re.search(
        r"\bExchange\b", get_physical_plan(JOBS[name](spark, small_dir))
    )


@pytest.mark.parametrize(
    "name", ["previous_moves", "running_move_mode", "session_top_values"]
)
def test_reused_dataframe_scans_source_once(
    spark, at_scale, awkward_dir, whole_plan, name
):
    result_df = JOBS[name](spark, awkward_dir)
    result_df.collect()
    assert (
        whole_plan(result_df).split("== Initial Plan ==")[0].count("- Scan parquet")
        == 1
    )


def test_coverage_and_lectures_share_one_pruned_log_scan(spark, small_dir, whole_plan):
    scans = get_scanned_columns(
        whole_plan(JOBS["learner_log_enrich"](spark, small_dir))
    )
    pruned_columns, full_columns = [
        columns for columns in scans if "content_id" in columns
    ]
    assert pruned_columns == {"user_id", "content_id", "content_type_id"} < full_columns
