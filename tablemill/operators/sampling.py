"""Exact, deterministic splits, folds and batches. Results depend on keys and seeds, not on partitioning or row order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    pmod,
    struct,
    try_divide,
    when,
)

from tablemill.functions.draws import DEFAULT_SEED, random_long
from tablemill.operators.joins import lookup_join
from tablemill.operators.ranking import Ranking

TRAIN, VALIDATION = "train", "validation"
BATCH_SIZE = 16


def stratified_split(
    df: DataFrame,
    label_col: str,
    key: str,
    validation_fraction: float,
    seed: int = DEFAULT_SEED,
    population_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``split``: ``validation`` for a random ``validation_fraction`` of each class, otherwise ``train``.

    The validation size is rounded to the nearest row. Only the cutoff, the last validation row of each class, is
    looked up; the other rows are compared with it and never shuffled. If given, ``population_df`` is used to find the
    cutoffs: a cheaper table with the keys and labels of the rows to stratify over.
    """
    random_value = random_long("split", seed, key)
    sort_key = struct(random_value.alias("draw"), key)
    cutoff_rank = F.round(col("group_size") * validation_fraction) - 1
    ranking = Ranking.shuffled(
        df if population_df is None else population_df,
        random_value,
        key,
        by=[label_col],
    )
    cutoffs_df = ranking.numbered((cutoff_rank, cutoff_rank)).withColumn(
        "_cut", sort_key
    )
    split = when(sort_key <= col("_cut"), VALIDATION).otherwise(TRAIN)
    return _with_class_cutoff(df, cutoffs_df, label_col, key).select(
        *df.columns, split.alias("split")
    )


def stratified_folds(
    df: DataFrame, label_col: str, key: str, num_folds: int = 2
) -> DataFrame:
    """Add a one-based ``fold``, splitting each class in key order into ranges whose sizes differ by at most one.

    Only the keys are shuffled, to find the fold boundaries.
    """
    if num_folds < 2:
        raise ValueError("There must be at least two folds")
    start_ranks = [
        ceil(col("group_size") * fold / num_folds) for fold in range(1, num_folds)
    ]
    boundaries_df = Ranking.sorted(
        df.select(label_col, key), [key], by=[label_col]
    ).numbered(*zip(start_ranks, start_ranks))
    boundary_fold = (
        _integer_divide(col("place") * num_folds, col("group_size")) + 1
    ).cast("int")
    cutoffs_df = boundaries_df.groupBy(label_col).agg(
        collect_list(struct(key, boundary_fold.alias("fold"))).alias("_cut")
    )
    preceding_cutoffs = F.filter("_cut", lambda cutoff: cutoff[key] <= col(key))
    fold = coalesce(array_max(preceding_cutoffs["fold"]), lit(1))
    return _with_class_cutoff(df, cutoffs_df, label_col, key).select(
        *df.columns, fold.alias("fold")
    )


def with_class_weights(
    df: DataFrame, label_col: str, key: str, within: str
) -> DataFrame:
    """Add ``weight``: 1 for negatives, and the ``within`` group's negative-to-positive ratio for positives."""
    ratio = try_divide(count_if(col(label_col) == 0), count_if(col(label_col) == 1))
    ratios_df = df.groupBy(within).agg(ratio.alias("_ratio"))
    weight = when(col(label_col) == 1, col("_ratio")).otherwise(1.0)
    return lookup_join(df, ratios_df, [within], spread_by=[key]).select(
        *df.columns, weight.alias("weight")
    )


def assign_ordered_batches(
    df: DataFrame, key: str, size: int = BATCH_SIZE, by: tuple[str, ...] = ()
) -> DataFrame:
    """Add zero-based ``batch`` and ``slot``, batching each group in key order. Only the last batch may be partial."""
    return _assign_batches(Ranking.sorted(df, [key], by), size)


def assign_shuffled_batches(
    df: DataFrame,
    key: str,
    epochs: int,
    size: int = BATCH_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Repeat the rows for each one-based ``epoch`` and assign ``batch`` and ``slot`` in a new random order each time."""
    repeated_df = df.withColumn("epoch", explode(lit(list(range(1, epochs + 1)))))
    return _assign_batches(
        Ranking.shuffled(
            repeated_df, epoch_shuffle_key(key, "epoch", seed), key, by=["epoch"]
        ),
        size,
    )


def epoch_shuffle_key(key: str, epoch: Column | str, seed: int) -> Column:
    """Return the random sort key that orders the rows within one training epoch."""
    return random_long("epoch", seed, epoch, key)


def _with_class_cutoff(
    df: DataFrame, cutoffs_df: DataFrame, label_col: str, key: str
) -> DataFrame:
    """Join each row to the ``_cut`` of its class. The label is wrapped in a struct to make the join null-safe."""
    join_key = struct(label_col).alias("_class")
    return lookup_join(
        df.select("*", join_key),
        cutoffs_df.select(join_key, "_cut"),
        ["_class"],
        spread_by=[key],
    )


def _assign_batches(ranking: Ranking, size: int) -> DataFrame:
    batch = _integer_divide(col("place"), lit(size))
    slot = pmod("place", lit(size)).cast("int")
    return (
        ranking.numbered()
        .withColumns({"batch": batch, "slot": slot})
        .drop("place", "group_size")
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
