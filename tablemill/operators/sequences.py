"""Lag and running aggregates over ordered logs with arbitrarily skewed keys.

A log is first packed into bitmaps, each covering one chunk of steps, and each key's chunks are grouped into blocks.
Windows run within a block, and state is carried over from earlier blocks through one summary row per block. Keys and
steps must be non-null, and steps must be integers. Rows with the same key and step are duplicates and count once.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_count,
    bit_get,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tablemill.functions.bitmaps import (
    STEPS_PER_BITMAP,
    count_before,
    step_bitmap_agg,
    step_bucket,
)
from tablemill.session import shuffle_partitions
from tablemill.sources.scratch import materialize

# With 32-bit steps, this limits both the rows per block and the blocks per key to 2 ** 16.
CHUNKS_PER_BLOCK = 2**10


def lag_by_step(
    df: DataFrame,
    key: str,
    step_col: str,
    columns: Mapping[str, str],
    block_stretches: int = CHUNKS_PER_BLOCK,
) -> DataFrame:
    """Return one row per key and step, with the given columns and their values at the preceding step.

    ``columns`` maps each input column to the name of its lagged output column.
    """
    packed_df = _pack_step_bitmaps(
        df,
        key,
        step_col,
        block_stretches,
        list(columns),
        [F.max(step_col).alias("_last")],
    )
    last_values_df = packed_df.groupBy(key, "_block").agg(
        *[max_by(name, "_last").alias(name) for name in columns]
    )
    block_window = Window.partitionBy(key).orderBy("_block")
    carryover_df = last_values_df.select(
        key,
        "_block",
        *[
            lag(name).over(block_window).alias(output_col)
            for name, output_col in columns.items()
        ],
    )

    steps_df = _unpack_step_bitmaps(
        _repartition_by_block(packed_df, key).join(carryover_df, [key, "_block"]),
        step_col,
    )
    step_window = Window.partitionBy(key, "_block").orderBy(step_col)
    is_first_in_block = row_number().over(step_window) == 1
    lag_exprs = {
        output_col: when(is_first_in_block, col(output_col)).otherwise(
            lag(name).over(step_window)
        )
        for name, output_col in columns.items()
    }
    return steps_df.withColumns(lag_exprs).select(key, step_col, *columns, *lag_exprs)


def running_mode(
    df: DataFrame,
    key: str,
    step_col: str,
    column: str,
    values: Sequence[object],
    block_stretches: int = CHUNKS_PER_BLOCK,
) -> DataFrame:
    """Return, per key and step, the most frequent of ``values`` at earlier steps (``mode_value``) and its ``mode_count``.

    Ties are broken by first occurrence. Until one of the values has occurred, the mode is null and the count is 0.
    """
    value_indices, aggs = range(len(values)), []
    for index, value in enumerate(values):
        matches_value = col(column) == value
        aggs += [
            step_bitmap_agg(step_col, matches_value).alias(f"word{index}"),
            bit_count(step_bitmap_agg(step_col, matches_value)).alias(f"count{index}"),
            F.min(when(matches_value, col(step_col))).alias(f"first{index}"),
        ]
    agg_funcs = {f"count{index}": F.sum for index in value_indices} | {
        f"first{index}": F.min for index in value_indices
    }
    steps_df = _unpack_step_bitmaps(
        _with_prior_totals(
            _pack_step_bitmaps(df, key, step_col, block_stretches, [], aggs),
            key,
            agg_funcs,
        ),
        step_col,
    )

    def build_candidate(index: int) -> Column:
        count_col = f"count{index}"
        first_col = f"first{index}"
        prior_count = (
            zeroifnull(f"{count_col}_far")
            + zeroifnull(f"{count_col}_near")
            + count_before(f"word{index}", step_col)
        )
        first_step = least(f"{first_col}_far", f"{first_col}_near", first_col)
        return struct(
            (-prior_count).alias("rarity"),
            first_step.alias("since"),
            lit(values[index]).alias("value"),
        )

    modes_df = steps_df.select(
        key,
        step_col,
        array_min(array(*map(build_candidate, value_indices))).alias("leader"),
    )
    mode_count = -col("leader.rarity")
    mode_value = when(mode_count > 0, col("leader.value"))
    return modes_df.select(
        key, step_col, mode_value.alias("mode_value"), mode_count.alias("mode_count")
    )


def mark_best_steps(
    metrics_df: DataFrame, step_col: str, metric_col: str, run_cols: Sequence[str] = ()
) -> DataFrame:
    """Flag the steps whose metric exceeds 0 and all earlier values (``improved``), and the last of them (``selected``).

    Intended for summaries with one row per training step, so each run fits in a single small window partition.
    """
    is_improved = col(metric_col) > greatest(
        F.max(metric_col).over(_preceding_rows_window(run_cols, step_col)), lit(0)
    )
    flagged_df = metrics_df.withColumn("improved", coalesce(is_improved, lit(False)))
    last_improved_step = F.max(when(col("improved"), col(step_col))).over(
        Window.partitionBy(*run_cols)
    )
    return flagged_df.withColumn(
        "selected", col(step_col).eqNullSafe(last_improved_step)
    )


def _pack_step_bitmaps(
    df: DataFrame,
    key: str,
    step_col: str,
    block_stretches: int,
    by: Sequence[str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    """Aggregate by key, chunk (``_stretch``) and ``by`` into a step bitmap (``_word``) and ``extra_aggs``; add ``_block``."""
    bitmaps_df = df.groupBy(key, step_bucket(step_col).alias("_stretch"), *by).agg(
        step_bitmap_agg(step_col).alias("_word"), *extra_aggs
    )
    return materialize(
        bitmaps_df.withColumn("_block", floor(col("_stretch") / block_stretches))
    )


def _repartition_by_block(packed_df: DataFrame, key: str) -> DataFrame:
    """Repartition with an explicit partition count, since Spark would otherwise coalesce the small packed partitions."""
    return packed_df.repartition(
        shuffle_partitions(packed_df.sparkSession), key, "_block"
    )


def _with_prior_totals(
    packed_df: DataFrame, key: str, agg_funcs: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Add each column's aggregate over preceding blocks (``_far``) and over the block's preceding chunks (``_near``)."""
    prior_blocks_window = _preceding_rows_window([key], "_block")
    prior_chunks_window = _preceding_rows_window([key, "_block"], "_stretch")
    block_totals_df = packed_df.groupBy(key, "_block").agg(
        *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    )
    prior_block_aggs = [
        agg_func(name).over(prior_blocks_window).alias(f"{name}_far")
        for name, agg_func in agg_funcs.items()
    ]
    prior_chunk_aggs = [
        agg_func(name).over(prior_chunks_window).alias(f"{name}_near")
        for name, agg_func in agg_funcs.items()
    ]
    return (
        _repartition_by_block(packed_df, key)
        .select("*", *prior_chunk_aggs)
        .join(block_totals_df.select(key, "_block", *prior_block_aggs), [key, "_block"])
    )


def _unpack_step_bitmaps(packed_df: DataFrame, step_col: str) -> DataFrame:
    """Explode each ``_word`` bitmap into one row per step."""
    offsets_df = packed_df.withColumn(
        "_offset", explode(sequence(lit(0), lit(STEPS_PER_BITMAP - 1)))
    )
    set_bits_df = offsets_df.filter(bit_get("_word", "_offset") == 1)
    return set_bits_df.withColumn(
        step_col, col("_stretch") * STEPS_PER_BITMAP + col("_offset")
    )


def _preceding_rows_window(partition_cols: Sequence[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
