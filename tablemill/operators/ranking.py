"""Exact row numbers and running totals over groups of any size.

A window partitioned by group sorts each group in a single task. To avoid that, the sort order is split into blocks:
windows run within a block, and each block adds the totals of the preceding blocks from an offsets table with one row
per group and block.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tablemill.operators.joins import SizedTable, lookup_join
from tablemill.parallel import partition_count
from tablemill.session import shuffle_partitions
from tablemill.sources.scratch import materialize

# Use more blocks than tasks so that hash partitioning balances the load.
_BLOCKS_PER_TASK = 16

# An inclusive range of ranks. Either bound may be an expression over ``group_size``.
RankRange = tuple[Column | int, Column | int]


@dataclass(frozen=True)
class Ranking:
    """Rows with a unique ordering within each group of the ``by`` columns. Create with ``sorted`` or ``shuffled``.

    ``tasks`` is set when the blocks are task-sized and numbered from 0, so that each can get its own partition.
    """

    blocked: DataFrame
    offsets: SizedTable
    order: Sequence[Column | str]
    by: Sequence[str]
    weights: Sequence[str] = ()
    tasks: int = 0

    @classmethod
    def sorted(
        cls,
        df: DataFrame,
        order_by: Sequence[Column | str],
        by: Sequence[str] = (),
        weights: Sequence[str] = (),
    ) -> Self:
        """Rank by ascending columns or expressions. ``weights`` names the columns that ``running_totals`` sums."""
        partitioned_df = df.repartitionByRange(*by, *order_by)
        # Spark resamples the range bounds on every evaluation, so materialize to keep the block assignment stable.
        blocked_df = materialize(_with_blocks(partitioned_df, by, spark_partition_id()))
        return cls(
            blocked_df,
            _compute_block_offsets(blocked_df, weights),
            order_by,
            by,
            weights,
            partition_count(blocked_df),
        )

    @classmethod
    def shuffled(
        cls, df: DataFrame, random_value: Column, key: str, by: Sequence[str] = ()
    ) -> Self:
        """Rank by a uniform 64-bit random value, then by the unique key. The value's high bits give balanced blocks."""
        block_bits = (
            _BLOCKS_PER_TASK * shuffle_partitions(df.sparkSession) - 1
        ).bit_length()
        blocked_df = _with_blocks(df, by, shiftright(random_value, 64 - block_bits))
        return cls(
            blocked_df, _compute_block_offsets(blocked_df, []), [random_value, key], by
        )

    def group_sizes(self) -> DataFrame:
        """Return the ``by`` columns and ``group_size`` of each group, without rescanning the data."""
        first_blocks_df = self.offsets.rows.filter(col("place") == 0)
        return first_blocks_df.select(
            *[col("_group")[name].alias(name) for name in self.by], "group_size"
        )

    def numbered(self, *rank_ranges: RankRange) -> DataFrame:
        """Return the rows with their zero-based rank in the group (``place``) and the ``group_size``.

        If ranges are given, only rows within them are returned, and other blocks are pruned before shuffling or sorting.
        """
        rank = col("place")
        pruned_df = self._blocks_where(
            _overlaps_any_range(rank_ranges, rank, rank + col("_size") - 1)
        )
        ranked_df = pruned_df.withColumn(
            "place", rank + row_number().over(self._within_block()) - 1
        )
        return ranked_df.filter(_overlaps_any_range(rank_ranges, rank, rank)).drop(
            "_block"
        )

    def running_totals(self) -> DataFrame:
        """Return the rows with each weight ``w`` summed over the group's preceding (``w_before``) and all (``w_total``) rows."""
        preceding_window = self._within_block().rowsBetween(
            Window.unboundedPreceding, -1
        )
        prefix_sums = {
            f"{w}_before": col(f"{w}_before")
            + zeroifnull(F.sum(w).over(preceding_window))
            for w in self.weights
        }
        return (
            self._blocks_where(lit(True))
            .withColumns(prefix_sums)
            .drop("_block", "place", "group_size")
        )

    def _blocks_where(self, condition: Column) -> DataFrame:
        """Join the rows to their block's offsets and keep the blocks whose offsets satisfy the condition."""
        joined_df = lookup_join(
            self.blocked,
            self.offsets,
            ["_group", "_block"],
            spread_by=self.order,
            how="inner",
        )
        filtered_df = joined_df.filter(condition).drop("_group", "_size")
        return (
            filtered_df.repartitionById(self.tasks, "_block")
            if self.tasks > 1
            else filtered_df
        )

    def _within_block(self) -> WindowSpec:
        return Window.partitionBy("_block", *self.by).orderBy(*self.order)


def _with_blocks(df: DataFrame, by: Sequence[str], block_id: Column) -> DataFrame:
    # Wrap the group keys in a struct to make the join null-safe.
    return df.withColumns(
        {"_group": struct(*by, lit(True).alias("_any")), "_block": block_id}
    )


def _compute_block_offsets(blocked_df: DataFrame, weights: Sequence[str]) -> SizedTable:
    """Compute, per group and block, its ``_size``, its first row's rank (``place``), prefix sums and group totals."""
    block_window = Window.partitionBy("_group").orderBy("_block")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight_sums = [F.sum(weight).alias(weight) for weight in weights]
    block_totals_df = blocked_df.groupBy("_group", "_block").agg(
        count("*").alias("_size"), *weight_sums
    )
    offsets_df = block_totals_df.select(
        "_group",
        "_block",
        "_size",
        zeroifnull(F.sum("_size").over(preceding_window)).alias("place"),
        F.sum("_size").over(group_window).alias("group_size"),
        *[
            zeroifnull(F.sum(weight).over(preceding_window)).alias(f"{weight}_before")
            for weight in weights
        ],
        *[
            F.sum(weight).over(group_window).alias(f"{weight}_total")
            for weight in weights
        ],
    )
    return SizedTable.of(offsets_df)


def _overlaps_any_range(
    rank_ranges: Sequence[RankRange], first_rank: Column, last_rank: Column
) -> Column:
    return reduce(
        or_,
        [(first_rank <= high) & (last_rank >= low) for low, high in rank_ranges]
        or [lit(True)],
    )
