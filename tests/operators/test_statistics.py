"""Tests for frequencies, profiles, quantiles, histograms and outliers, checked against NumPy and hand-computed values."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tablemill.operators import distributions, frequencies, profiling
from tablemill.operators.outliers import log_zscore_outliers
from tablemill.operators.scaling import ratio_to_group_mean
from tests.support import assert_same_rows, table


def make_single_column_df(spark, values, data_type="string"):
    return table(spark, [(value,) for value in values], f"x {data_type}")


def test_top_n_summary_ranks_nulls_and_groups_remainder_as_other(spark):
    summary = frequencies.top_n_summary(
        make_single_column_df(spark, ["a", "a", "a", None, None, "b", "c"]), ["x"], n=2
    )
    assert_same_rows(
        summary.collect(), [("x", "a", 3, 1), ("x", "NaN", 2, 1), ("x", "Other", 2, 2)]
    )


def test_collapse_rare_excludes_null_from_top_values(spark):
    collapsed_df = frequencies.collapse_rare(
        make_single_column_df(spark, [None, None, None, "b", "b", "a", "a"]), {"x": 1}
    )
    assert sorted(row.x for row in collapsed_df.collect()) == ["Other"] * 5 + ["a"] * 2


def test_group_mode_breaks_ties_by_smallest_value(spark):
    values = [
        ("k", "b"),
        ("k", "a"),
        ("k", None),
        ("k", None),
        ("m", None),
        (None, "z"),
    ]
    df = table(spark, values, "g string, x string")
    assert_same_rows(frequencies.group_mode(df, "g", "x").collect(), [("k", "a")])


def test_profiles_handle_special_characters_in_column_names(spark):
    df = table(spark, [("", 1), (None, 1), ("NaN", None)], "a string, b int").toDF(
        "Пол, возраст", "a.b`c"
    )
    assert_same_rows(
        profiling.null_profile(df).collect(),
        [("Пол, возраст", 2, 1, 33.33), ("a.b`c", 2, 1, 33.33)],
    )
    assert_same_rows(
        profiling.distinct_profile(df).collect(),
        [("Пол, возраст", 2, 1, 2), ("a.b`c", 2, 1, 1)],
    )
    assert_same_rows(
        profiling.column_info(df).collect(),
        [("Пол, возраст", "string", 2, 1), ("a.b`c", "int", 2, 1)],
    )


def test_distinct_estimates_are_within_tolerance_and_count_empty_strings(spark):
    df = spark.range(300_000).withColumns(
        {"blank": lit(""), "absent": lit(None).cast("date")}
    )
    estimates = {
        row.column_name: row.distinct_estimate
        for row in profiling.estimated_distinct_profile(df).collect()
    }
    assert estimates == {
        "id": pytest.approx(300_000, rel=0.03),
        "blank": 1,
        "absent": 0,
    }


@pytest.mark.parametrize(
    ("values", "kind"),
    [
        (["-1", "007", None], "integer"),
        (["1", "2.5"], "float"),
        (["1", "1e3"], "text"),
        (["1."], "text"),
        ([None], "text"),
    ],
)
def test_infers_narrowest_type_that_fits_all_values(spark, values, kind):
    assert (
        profiling.infer_text_column_kinds(make_single_column_df(spark, values))
        .first()
        .kind
        == kind
    )


def test_correlations_skip_incomplete_pairs_and_are_null_for_constants(spark):
    pairs = [(1.0, 0), (2.0, 1), (4.0, 1), (3.0, 0)]
    df = table(
        spark, [*pairs, (None, 1), (math.inf, 0), (9.0, None)], "x double, y int"
    ).withColumn("c", lit(0.1))
    expected = [("x", 4, float(np.corrcoef(np.transpose(pairs))[0, 1])), ("c", 6, None)]
    assert_same_rows(
        profiling.target_correlation(df, ["x", "c"], "y").collect(), expected
    )


def test_count_weighted_correlation_matches_row_level_correlation(spark):
    df = spark.range(500).selectExpr(
        "nullif(id % 7, 3) AS x", "int(id % 7 > 2 OR id % 5 = 0) AS y", "4 AS c"
    )
    weighted_df = profiling.weighted_target_correlation(
        df.groupBy("x", "y", "c").count(), ["x", "c"], "y", "count"
    )
    assert_same_rows(
        weighted_df.collect(),
        profiling.target_correlation(df, ["x", "c"], "y").collect(),
    )


@pytest.fixture
def samples():
    rng = np.random.default_rng(0)
    return {
        "hot": rng.lognormal(3, 2, 1500).round(),
        "pair": np.array([1.0, 4.0]),
        None: np.array([0.1] * 3),
    }


@pytest.fixture
def sample_rows(spark, samples):
    rows = [
        (group, float(value)) for group, values in samples.items() for value in values
    ]
    return table(
        spark,
        [*rows, ("hot", None), ("hot", math.nan), ("void", None)],
        "g string, x double",
    )


def test_quartiles_are_exact(at_scale, samples, sample_rows):
    expected = [
        (g, len(xs), *np.quantile(xs, [0, 0.25, 0.5, 0.75, 1]).tolist())
        for g, xs in samples.items()
    ]
    assert_same_rows(
        distributions.box_stats(sample_rows, "x", ["g"]).collect(), expected
    )


def test_exact_median_treats_weights_as_frequencies(spark):
    df = table(spark, [(1.0, 2), (5.0, 1), (9.0, 3)], "x double, copies bigint")
    assert distributions.exact_median(df, "x", weight="copies") == 7
    assert distributions.exact_median(df.limit(0), "x") is None


def test_approximate_quartiles_are_within_rank_error_bound(spark):
    df = spark.range(200_000).select(
        lit("all").alias("g"), col("id").cast("double").alias("x")
    )
    estimate = distributions.approximate_quartiles(df, "x", ["g"]).first()
    assert estimate[1:] == pytest.approx((200_000, 50_000, 100_000, 150_000), abs=21)


def test_histograms_match_numpy(at_scale, samples, sample_rows):
    expected = []
    for group, values in samples.items():
        counts, edges = np.histogram(values, 7)
        expected += [
            (group, i, *edges[i : i + 2].tolist(), int(counts[i])) for i in range(7)
        ]
    assert_same_rows(
        distributions.histogram(sample_rows, "x", 7, ["g"]).collect(), expected
    )


def test_describe_handles_constant_single_value_and_all_null_columns(spark):
    values = [(0.1, 5, None), (0.1, None, None), (0.1, None, None)]
    df = table(spark, values, "constant double, single int, empty int")
    summary = distributions.describe_numeric_columns(df, df.columns)
    assert_same_rows(
        summary.select(
            "measure", "value_count", "mean_value", "std_value", "mode_value"
        ).collect(),
        [
            ("constant", 3, 0.1, 0.0, 0.1),
            ("single", 1, 5.0, None, 5.0),
            ("empty", 0, None, None, None),
        ],
    )


def test_log_zscore_outliers_use_wider_upper_threshold(spark):
    df = make_single_column_df(spark, [30] * 26 + [10, 90, 0, None], "int")
    (outlier,) = log_zscore_outliers(df, "x").collect()
    assert (outlier.x, outlier.side) == (10, "low") and -4 < outlier.z_score < -3
    assert log_zscore_outliers(
        make_single_column_df(spark, [37] * 50, "int"), "x"
    ).isEmpty()


def test_ratio_to_group_mean_defaults_to_one_when_undefined(spark):
    values = [
        (1, "a", 100),
        (2, "a", 300),
        (3, "a", None),
        (4, None, 5),
        (5, "zero", 0),
    ]
    ratios_df = ratio_to_group_mean(
        table(spark, values, "id int, g string, x bigint"), "x", "g", "id", "ratio"
    )
    assert [row.ratio for row in ratios_df.orderBy("id").collect()] == [
        0.5,
        1.5,
        1,
        1,
        1,
    ]


def test_describe_text_compares_full_strings_and_returns_untruncated_mode(spark):
    prefix = "я" * 128
    tied_values = [prefix + suffix for suffix in ("c", "c", "b", "b", "d", "d", "a")]
    prefix_values = [prefix, prefix, prefix + "a", prefix + "a", "яя" * 100, None, "a"]
    df = table(
        spark,
        zip(tied_values, prefix_values, ["x", "x", *tied_values[2:]]),
        "tied string, `bare.head` string, short string",
    )
    expected = [
        ("tied", 7, 0, 4, prefix + "b", 2),
        ("bare.head", 6, 1, 4, prefix, 2),
        ("short", 7, 0, 4, "x", 2),
    ]
    assert_same_rows(profiling.describe_text(df).collect(), expected)
