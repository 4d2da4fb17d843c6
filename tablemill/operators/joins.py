"""Skew-resistant joins for data where a hot key accounts for a large fraction of the rows."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, NumericType, StructField

from tablemill.functions.columns import as_column
from tablemill.operators.duplicates import distinct_keys
from tablemill.operators.filters import filter_in
from tablemill.session import shuffle_partitions
from tablemill.sources import files
from tablemill.sources.scratch import materialize

# Session config key and default value for the broadcast threshold of a SizedTable, in bytes.
BROADCAST_SETTING = "spark.tablemill.maxBroadcastBytes"
_BROADCAST_BYTES = 32 * 2**20

_REPEAT_CHUNK_SIZE = 100_000
_METADATA_FILE = "_table.json"


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame that is cheap to re-read, with an upper bound on its size in bytes."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Materialize ``df`` and estimate its size in the same pass."""
        observation = Observation()
        materialized_df = materialize(
            df.observe(observation, F.sum(estimate_row_bytes(df)).alias("size"))
        )
        return cls(materialized_df, observation.get["size"] or 0)

    def part(self, subset_df: DataFrame) -> Self:
        """Wrap a subset of this table, re-estimating its size only if the full table is too large to broadcast."""
        return (
            SizedTable(subset_df, self.size)
            if self.broadcastable
            else SizedTable.of(subset_df)
        )

    def save(self, path: str) -> None:
        """Write the table to a new directory as Parquet, with its schema and size as metadata."""
        self.rows.write.parquet(path)
        metadata = {"size": self.size, "schema": self.rows.schema.toDDL()}
        files.write_json(self.rows.sparkSession, f"{path}/{_METADATA_FILE}", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a table written by ``save``, reusing its stored size estimate."""
        metadata = files.read_json(spark, f"{path}/{_METADATA_FILE}")
        return cls(
            spark.read.schema(metadata["schema"]).parquet(files.escape_glob(path)),
            metadata["size"],
        )

    @property
    def broadcastable(self) -> bool:
        """Whether the table fits within the session's broadcast threshold."""
        return self.size <= int(
            self.rows.sparkSession.conf.get(BROADCAST_SETTING, str(_BROADCAST_BYTES))
        )


def lookup_join(
    fact_df: DataFrame,
    lookup_table: DataFrame | SizedTable,
    keys: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "left",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``fact_df`` to a computed lookup table with one row per key, using a ``left`` or ``inner`` join.

    Spark can't know an aggregate's size in advance, and it doesn't apply skew handling to a join that reads one
    directly. The lookup table is therefore measured, then broadcast if it fits or joined with ``salted_join`` if not.
    """
    sized_table = (
        lookup_table
        if isinstance(lookup_table, SizedTable)
        else SizedTable.of(lookup_table)
    )
    if sized_table.broadcastable:
        return fact_df.join(broadcast(sized_table.rows), list(keys), how)
    return salted_join(fact_df, sized_table.rows, keys, spread_by, how, key_source)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "left",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Run a ``left`` or ``inner`` shuffle join, salting each hot key of ``fact_df`` into task-sized buckets.

    ``spread_by`` names columns that vary within a key. The salt comes from their hash, so it is stable across retries.
    Only lookup rows with hot keys are replicated, once per salt value. Null keys never match, but are also salted.
    If given, ``key_source`` is used to detect hot keys: pass the fact rows before any expensive key-preserving joins.
    """
    hot_keys_df = broadcast(
        _find_hot_keys(fact_df if key_source is None else key_source, keys)
    )

    def add_salt_counts(df: DataFrame) -> DataFrame:
        # Equal numbers of different widths hash differently, so cast both sides to the fact table's key types.
        key_hash = xxhash64(
            *[as_column(key).try_cast(fact_df.schema[key].dataType) for key in keys]
        )
        return (
            df.withColumn("_key_hash", key_hash)
            .join(hot_keys_df, "_key_hash", "left")
            .drop("_key_hash")
        )

    num_salts = coalesce("_pieces", lit(1))
    salted_df = (
        add_salt_counts(fact_df)
        .withColumn("_piece", pmod(xxhash64(*spread_by), num_salts))
        .drop("_pieces")
    )
    replicated_df = (
        add_salt_counts(lookup_df)
        .withColumn("_piece", explode(sequence(lit(0), num_salts - 1)))
        .drop("_pieces")
    )
    return salted_df.join(replicated_df, [*keys, "_piece"], how).drop("_piece")


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = _REPEAT_CHUNK_SIZE
) -> DataFrame:
    """Repeat each row by the count in ``count_col``, distributing large counts across tasks in chunks.

    This lets a many-to-many join multiply counts and defer expanding them into rows until the final step.
    """
    chunk_starts = sequence(lit(0), col(count_col) - 1, lit(chunk))
    chunks_df = df.filter(col(count_col) > 0).withColumn(
        "_start", explode(chunk_starts)
    )
    repartitioned_df = chunks_df.repartition(
        shuffle_partitions(df.sparkSession), *chunks_df.columns
    )
    chunk_length = least(col(count_col) - col("_start"), lit(chunk))
    return repartitioned_df.withColumn(
        "_copy", explode(sequence(lit(1), chunk_length))
    ).drop(count_col, "_start", "_copy")


def label_by_events(
    entities: DataFrame,
    events: DataFrame,
    key: str,
    action_col: str,
    actions: Collection[str],
    output_col: str = "target",
) -> DataFrame:
    """Add a binary label ``output_col``: 1 for entities with at least one event in ``actions``, otherwise 0.

    Events are deduplicated by key before the shuffle, so high-volume entities cause neither join fan-out nor skew.
    """
    positive_keys_df = distinct_keys(
        filter_in(events, action_col, actions), [key]
    ).withColumn(output_col, lit(1))
    return entities.join(positive_keys_df, key, "left").fillna({output_col: 0})


def attach_predictions(
    template: DataFrame,
    predictions: DataFrame,
    key: str,
    output_col: str,
    prediction_col: str = "prediction",
) -> DataFrame:
    """Populate the template's ``output_col`` by joining on the unique ``key``. Rows without a prediction get null."""
    return template.drop(output_col).join(
        predictions.select(key, col(prediction_col).alias(output_col)), key, "left"
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes, erring on the high side."""
    return sum(map(_estimate_field_bytes, df.schema.fields), lit(8))


def _find_hot_keys(fact_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash and salt count of each key with more than half the rows of an average shuffle partition.

    The threshold limits the result to fewer than two keys per shuffle partition.
    """
    counts = fact_df.groupBy(xxhash64(*keys).alias("_key_hash")).count()
    row_fraction = col("count") / counts.agg(F.sum("count")).scalar()
    num_salts = ceil(row_fraction * 2 * shuffle_partitions(fact_df.sparkSession))
    return materialize(
        counts.select("_key_hash", num_salts.alias("_pieces")).filter(
            col("_pieces") > 1
        )
    )


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, NumericType):
        return lit(8)
    value = as_column(field.name)
    if isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, NumericType
    ):
        return 9 * coalesce(array_size(value).cast("long"), lit(0)) + 24
    content = value if isinstance(field.dataType, BinaryType) else value.cast("string")
    return coalesce(octet_length(content).cast("long"), lit(0)) + 16
