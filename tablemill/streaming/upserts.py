"""Upsert micro-batches into plain Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by

from tablemill.session import create_local_dataframe
from tablemill.sources.files import escape_glob, glob_paths
from tablemill.sources.schemas import Schema, schema_to_ddl
from tablemill.sources.versions import (
    list_committed_versions,
    resolve_current_version,
    new_version,
)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per non-null key, written by micro-batches with IDs starting at 0.

    Each batch writes only its changed rows. Compaction is tiered: every ``max_changes`` batches are merged into a
    snapshot, every ``max_changes`` snapshots into a larger one, and so on. Write amplification and the number of
    directories per read therefore grow logarithmically with the batch count. Files are sorted by key, so a filter on
    the first key column reads only the matching pages. Upserts are idempotent: a batch replayed after a failure
    writes the same rows under the same batch ID.
    """

    spark: SparkSession
    path: str
    schema: Schema
    keys: Sequence[str]
    max_changes: int = 8

    def upsert(self, df: DataFrame, batch: int) -> None:
        """Write a batch's changed rows and run any compactions that are due. Can be passed to ``foreachBatch``."""
        end, span = batch + 1, self.max_changes
        self._write(df, range(batch, end))
        while end % span == 0:
            step = span // self.max_changes
            merged_df = self._merge(
                [range(start, start + step) for start in range(end - span, end, step)]
            )
            self._write(
                merged_df.repartitionByRange(*self.keys), range(end - span, end)
            )
            span *= self.max_changes

    def read(self, batch: int | None = None) -> DataFrame:
        """Read the table as of the given batch ID, defaulting to the latest committed batch."""
        batch_ranges = []
        end = (self._last_batch() if batch is None else batch) + 1
        span = 1
        while end:
            if end % (span * self.max_changes):
                batch_ranges.append(range(end - span, end))
                end -= span
            else:
                span *= self.max_changes
        return self._merge(batch_ranges)

    def _last_batch(self) -> int:
        change_dirs = reversed(
            glob_paths(self.spark, f"{escape_glob(self.path)}/changes/*")
        )
        return next(
            (
                int(path.rpartition("-")[2])
                for path in change_dirs
                if list_committed_versions(self.spark, path)
            ),
            -1,
        )

    def _merge(self, batch_ranges: Sequence[range]) -> DataFrame:
        if len(batch_ranges) <= 1:
            return (
                self._scan(batch_ranges[0])
                if batch_ranges
                else create_local_dataframe(self.spark, [], schema_to_ddl(self.schema))
            )
        versioned_df = reduce(
            DataFrame.union,
            [
                self._scan(ids).withColumn("_order", lit(ids.start))
                for ids in batch_ranges
            ],
        )
        latest_values = [
            max_by(name, "_order").alias(name)
            for name in self.schema
            if name not in self.keys
        ]
        return versioned_df.groupBy(*self.keys).agg(*latest_values).select(*self.schema)

    def _folder(self, batch_ids: range) -> str:
        return f"{self.path}/{'snapshots' if len(batch_ids) > 1 else 'changes'}/{batch_ids[0]:010d}-{batch_ids[-1]:010d}"

    def _scan(self, batch_ids: range) -> DataFrame:
        version_dir = resolve_current_version(self.spark, self._folder(batch_ids))
        return self.spark.read.schema(schema_to_ddl(self.schema)).parquet(
            escape_glob(version_dir)
        )

    def _write(self, df: DataFrame, batch_ids: range) -> None:
        with new_version(self.spark, self._folder(batch_ids)) as version_dir:
            df.select(*self.schema).sortWithinPartitions(*self.keys).write.parquet(
                version_dir
            )
