"""Tests for multi-hot and target encoding."""

import pytest
from pyspark.sql.functions import lit

from tablemill.operators import tokens
from tablemill.operators.encoding import TargetEncoding
from tests.support import assert_same_rows, table


@pytest.fixture
def wishes(spark):
    rows = [
        (1, "b, a, b", None),
        (2, None, None),
        (3, ", A,  a, a,", ""),
        (4, "ab", None),
    ]
    return table(spark, rows, "id int, kinds string, blank string")


@pytest.mark.parametrize("plan_tokens", [500, 2], ids=["by literals", "by join"])
def test_multi_hot_flags_follow_sorted_vocabulary_order(wishes, plan_tokens):
    vocabulary_df = tokens.build_token_vocabulary(wishes, ["kinds", "blank"])
    assert [row.token for row in vocabulary_df.orderBy("token_index").collect()] == [
        " a",
        "A",
        "a",
        "a,",
        "ab",
        "b",
    ]
    encoded_df = tokens.multi_hot_encode(
        wishes, ["kinds", "blank"], "id", vocabulary_df, plan_tokens=plan_tokens
    )
    expected = [[0, 0, 1, 0, 0, 1], [0] * 6, [1, 1, 0, 1, 0, 0], [0, 0, 0, 0, 1, 0]]
    assert_same_rows(
        encoded_df.collect(),
        [(row_id, flags, []) for row_id, flags in enumerate(expected, 1)],
    )


def test_wide_flags_creates_one_uniquely_named_column_per_token(wishes):
    vocabulary_df = tokens.build_token_vocabulary(wishes, ["kinds"])
    wide_df = tokens.wide_flags(
        tokens.multi_hot_encode(wishes, ["kinds"], "id", vocabulary_df),
        "id",
        vocabulary_df,
    )
    assert wide_df.columns == [
        "id",
        "kinds: a",
        "kinds:A",
        "kinds:a~",
        "kinds:a,",
        "kinds:ab",
        "kinds:b",
    ]
    assert_same_rows(
        [(row[0], *row[-2:]) for row in wide_df.collect()],
        [(1, 0, 1), (2, 0, 0), (3, 0, 0), (4, 1, 0)],
    )


def test_rejects_ambiguous_separator(spark):
    with pytest.raises(ValueError, match="overlap"):
        tokens.token_flags("kinds", {"a": "a"}, separator="||")


@pytest.fixture
def train(spark):
    """Return training data with target rates of 0.6 for category ``a`` and 0.2 for ``b``. ``own`` is unique per row."""
    rows = [("a", int(i < 60)) for i in range(100)] + [
        ("b", int(i < 20)) for i in range(100)
    ]
    rows_with_ids = [(row_id, *row, str(row_id)) for row_id, row in enumerate(rows)]
    return table(spark, rows_with_ids, "id int, kind string, y int, own string")


def test_target_encoding_smooths_rates_and_uses_global_mean_for_unseen_categories(
    spark, at_scale, train, tmp_path
):
    TargetEncoding.fit(train, ["kind"], "y", "id", smoothing=100).save(str(tmp_path))
    encoding = TargetEncoding.load(spark, str(tmp_path))
    test_df = table(
        spark, [(1, "a"), (2, "b"), (3, "new"), (4, None)], "id int, kind string"
    )
    encoded = dict(encoding.apply(test_df, "id").select("id", "kind").collect())
    assert encoded == pytest.approx({1: 0.5, 2: 0.3, 3: 0.4, 4: 0.4})


def test_target_encoding_does_not_leak_labels_into_training_rows(train):
    encoding = TargetEncoding.fit(train, ["own"], "y", "id")
    assert encoding.apply(train, "id").select("own").distinct().count() == 2
    assert encoding.apply(train, "id", in_training=lit(True)).select(
        "own"
    ).distinct().collect() == [(0.4,)]
