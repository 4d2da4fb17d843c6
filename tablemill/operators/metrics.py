"""Evaluation metrics for classifiers: ROC AUC, accuracy and loss."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    log1p,
    signum,
    try_divide,
    when,
    zeroifnull,
)

from tablemill.functions.missing import nan_to_null
from tablemill.functions.numbers import to_wide_decimal
from tablemill.functions.scores import argmax_class, cross_entropy
from tablemill.operators.distributions import unpivot_numeric_columns
from tablemill.operators.ranking import Ranking
from tablemill.operators.sampling import BATCH_SIZE
from tablemill.session import create_local_dataframe

# Bins per unit of ln(1 + |score|). This gives thousands of bins in practice, and at most 1.5 million.
_NUM_LOG_BINS = 1024


def roc_auc(
    df: DataFrame, score_col: str, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``positives``, ``negatives`` and the exact ``auc`` per group. The AUC is null if either class is empty.

    The AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties counting half.
    It is aggregated over distinct scores, so the pairs are never generated. Rows without a score are skipped.
    """
    counts_df = (
        df.dropna(subset=score_col)
        .groupBy(*by, score_col)
        .agg(*class_counts(label_col))
    )
    return roc_auc_from_counts(counts_df, score_col, by)


def roc_auc_from_counts(
    counts_df: DataFrame, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``roc_auc`` from pre-aggregated ``class_counts`` per distinct score."""
    ranking = Ranking.sorted(counts_df, [score_col], by, weights=["negatives"])
    return ranking.running_totals().groupBy(*by).agg(*_auc_aggregates())


def roc_auc_from_bins(bins_df: DataFrame, by: str, *extra_aggs: Column) -> DataFrame:
    """Compute ``roc_auc`` and ``extra_aggs`` per group from ``class_counts`` per ``bin``.

    The number of bins per group must be bounded.
    """
    preceding_window = (
        Window.partitionBy(by).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_df = bins_df.withColumn(
        "negatives_before", zeroifnull(F.sum("negatives").over(preceding_window))
    )
    return cumulative_df.groupBy(by).agg(*_auc_aggregates(), *extra_aggs)


def class_counts(label_col: str) -> list[Column]:
    """Return aggregate expressions that count ``positives`` (label 1) and ``negatives`` (label 0)."""
    return [
        count_if(col(label_col) == 1).alias("positives"),
        count_if(col(label_col) == 0).alias("negatives"),
    ]


def approximate_roc_auc(
    df: DataFrame, score_cols: Sequence[str], label_col: str, max_error: float = 0.001
) -> DataFrame:
    """Approximate ``roc_auc`` of several score columns to within ``max_error``, returning one row per ``feature``.

    A single pass counts the classes in logarithmic bins. Only pairs that share a bin with unequal scores can be
    miscounted, each by a half, which bounds the error. If a column's bound exceeds ``max_error``, it falls back to
    the exact computation.
    """
    score = col("score")
    unpivoted_df = unpivot_numeric_columns(df, score_cols, keep=[label_col]).toDF(
        label_col, "feature", "score"
    )
    bin_id = signum(score) * floor(log1p(F.abs(score)) * _NUM_LOG_BINS)
    # Beyond 2 ** 53, distinct integers can map to the same double.
    scores_may_differ = (F.min(score) < F.max(score)) | (F.abs(F.max(score)) >= 2**53)
    bins_df = unpivoted_df.groupBy("feature", bin_id.alias("bin")).agg(
        *class_counts(label_col), scores_may_differ.alias("unequal")
    )

    ambiguous_pairs_agg = F.sum(
        when(col("unequal"), to_wide_decimal("positives") * col("negatives")).otherwise(
            0
        )
    )
    auc_df = roc_auc_from_bins(
        bins_df.dropna(subset="bin"), "feature", ambiguous_pairs_agg
    )
    estimates = {row.feature: row[1:] for row in auc_df.collect()}

    def build_result_row(name: str) -> tuple:
        positives, negatives, auc, ambiguous_pairs = estimates.get(
            name, (0, 0, None, 0)
        )
        if ambiguous_pairs > 2 * max_error * positives * negatives:
            auc = roc_auc(df, name, label_col).first().auc
        return name, positives, negatives, auc

    schema = "feature string, positives bigint, negatives bigint, auc double"
    return create_local_dataframe(
        df.sparkSession, [build_result_row(name) for name in score_cols], schema
    )


def accuracy(
    df: DataFrame, prediction_col: str = "prediction", label_col: str = "label"
) -> float | None:
    """Return the accuracy over rows that have both a prediction and a label, or None if there are no such rows."""
    return df.agg(avg((col(prediction_col) == col(label_col)).cast("int"))).first()[0]


def with_loss_and_correctness(
    df: DataFrame, scores_col: str = "scores", label_col: str = "label"
) -> DataFrame:
    """Replace each row's class scores with its cross-entropy ``loss`` and whether its top class is ``correct``."""
    metric_exprs = {
        "loss": cross_entropy(scores_col, label_col),
        "correct": argmax_class(scores_col) == col(label_col),
    }
    return df.withColumns(metric_exprs).drop(scores_col)


def classification_metrics(
    scored_df: DataFrame, scores_col: str = "scores", label_col: str = "label"
) -> DataFrame:
    """Return a single row with ``images``, ``nan_images``, ``correct``, ``accuracy`` and mean ``loss``.

    Rows whose scores are missing or contain NaN are counted in ``nan_images`` and excluded from the other metrics.
    """
    loss = nan_to_null("loss")
    image_count = count(loss)
    correct_count = count_if(loss.isNotNull() & col("correct"))
    return with_loss_and_correctness(scored_df, scores_col, label_col).agg(
        image_count.alias("images"),
        (count("*") - image_count).alias("nan_images"),
        correct_count.alias("correct"),
        try_divide(correct_count, image_count).alias("accuracy"),
        avg(loss).alias("loss"),
    )


def epoch_metrics(
    evaluated_df: DataFrame, by: Sequence[str], batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return ``images`` per group, with ``loss`` and ``accuracy`` as unweighted means of the per-``batch`` means.

    Expects the output of ``with_loss_and_correctness``, with at most one partial batch per group. The accuracy is
    computed with a single division of integers, so equally accurate epochs compare as equal.
    """
    batches_df = evaluated_df.groupBy(*by, "batch").agg(
        count("*").alias("size"),
        count_if("correct").alias("right"),
        avg("loss").alias("loss"),
    )
    correct_in_full_batches = F.sum(
        when(col("size") == batch_size, col("right")).otherwise(0)
    )
    min_batch_size = F.min("size")
    numerator = (
        correct_in_full_batches * min_batch_size
        + (F.sum("right") - correct_in_full_batches) * batch_size
    )
    return batches_df.groupBy(*by).agg(
        F.sum("size").alias("images"),
        avg("loss").alias("loss"),
        (numerator / (count("*") * batch_size * min_batch_size)).alias("accuracy"),
    )


def _auc_aggregates() -> list[Column]:
    positives, negatives = (
        coalesce(F.sum(name), lit(0)) for name in ("positives", "negatives")
    )
    doubled_u_statistic = F.sum(
        to_wide_decimal("positives") * (2 * col("negatives_before") + col("negatives"))
    )
    auc = try_divide(
        doubled_u_statistic.cast("double"), 2 * positives.cast("double") * negatives
    )
    return [
        positives.alias("positives"),
        negatives.alias("negatives"),
        auc.alias("auc"),
    ]
