"""Globally shuffle a table into shards using a two-pass bucket shuffle.

The first pass partitions rows into buckets by a seeded hash. The second applies a Fisher-Yates shuffle to each bucket
and writes it. Uniform bucket assignment and a uniform permutation of each bucket give a uniform permutation of the
table, which is then split into shards. No global sort is needed, and each task holds at most one bucket.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from tablemill.functions.columns import as_column
from tablemill.functions.draws import DEFAULT_SEED, random_long
from tablemill.llm.tasks import cache_per_worker, unique_column_name
from tablemill.llm.texts import mix_hash64, lengths_to_offsets
from tablemill.operators.joins import SizedTable, lookup_join, estimate_row_bytes
from tablemill.operators.ranking import Ranking
from tablemill.sources import files
from tablemill.sources.scratch import store
from tablemill.sources.versions import resolve_current_version, new_version

BUCKET_BYTES = 64 * 2**20
_METADATA_FILE = "_shards.json"


def fisher_yates(size: int, seed: int, stream: int) -> np.ndarray:
    """Return a uniform random permutation of ``range(size)`` that is deterministic for the given arguments."""
    stream_seed = mix_hash64(
        mix_hash64(np.array([seed % 2**64], np.uint64)) + np.uint64(stream + 1)
    )
    upper_bounds = np.arange(1, size + 1, dtype=np.uint64)
    swap_indices = (
        mix_hash64(stream_seed + mix_hash64(upper_bounds)) % upper_bounds
    ).tolist()
    permutation = list(range(size))
    for i in range(size - 1, 0, -1):
        permutation[i], permutation[swap_indices[i]] = (
            permutation[swap_indices[i]],
            permutation[i],
        )
    return np.array(permutation, np.int64)


def shuffle_into_shards(
    rows: DataFrame,
    shards: int,
    key: Sequence[str] = ("doc_id",),
    seed: int = DEFAULT_SEED,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Shuffle rows into shards, adding ``shard`` and ``slot`` (a contiguous zero-based index within the shard).

    Shard sizes differ by at most one row. The order depends on the data, ``seed``, ``shards`` and ``bucket_bytes``, not
    on partitioning or task retries. Null is a valid ``key`` value. Rows with duplicate keys, including exact duplicates,
    are preserved and distributed like any other row; only these rows need an extra shuffle. Existing ``shard`` and
    ``slot`` columns are overwritten, and empty input produces empty output. ``rows`` is evaluated more than once,
    starting with a size estimate, so it must be deterministic.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    total_bytes = rows.agg(F.sum(estimate_row_bytes(rows))).first()[0] or 0
    num_buckets = max(shards, math.ceil(total_bytes / bucket_bytes))
    random_col, bucket_col, row_index_col, position_col = (
        unique_column_name(rows, name)
        for name in ("draw", "bucket", "arrival", "_position")
    )
    bucketed_df = _add_random_key(rows, key, seed, random_col).withColumn(
        bucket_col, pmod(random_col, num_buckets).cast("int")
    )

    counts_table = bucketed_df.groupBy(bucket_col).count().toArrow()
    bucket_counts = np.zeros(num_buckets, np.int64)
    bucket_counts[counts_table[bucket_col].to_numpy()] = counts_table[
        "count"
    ].to_numpy()

    bucket_window = Window.partitionBy(bucket_col).orderBy(
        random_col, _content_hash(rows)
    )
    indexed_df = bucketed_df.repartitionById(num_buckets, bucket_col).withColumn(
        row_index_col, row_number().over(bucket_window) - 1
    )
    permuted_df = indexed_df.withColumn(
        position_col,
        _make_position_mapper(
            rows.sparkSession, lengths_to_offsets(bucket_counts), seed
        )(bucket_col, row_index_col),
    )

    # The first `remainder` shards each get one extra row.
    base_size, remainder = divmod(int(bucket_counts.sum()), shards)
    large_shard_expr = f"{position_col} div {base_size + 1}"
    small_shard_expr = f"({position_col} - {remainder}) div {max(base_size, 1)}"
    shard = greatest(expr(large_shard_expr), expr(small_shard_expr))
    slot = col(position_col) - shard * base_size - least(shard, lit(remainder))
    sharded_df = permuted_df.withColumns(
        {"shard": shard.cast("int"), "slot": slot}
    ).sortWithinPartitions("shard", "slot")
    return sharded_df.drop(random_col, bucket_col, row_index_col, position_col)


def write_shards(rows: DataFrame, path: str, shards: int, **options) -> None:
    """Write the output of ``shuffle_into_shards`` to a new version of ``path`` as Parquet, partitioned by ``shard``.

    Each file contains consecutive slots in order, and part files are numbered in slot order.
    """
    shuffled_df = shuffle_into_shards(rows, shards, **options)
    with new_version(rows.sparkSession, path) as version_dir:
        shuffled_df.write.partitionBy("shard").parquet(version_dir)
        metadata = {"shards": shards, "schema": shuffled_df.schema.toDDL()}
        files.write_json(rows.sparkSession, f"{version_dir}/{_METADATA_FILE}", metadata)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version written by ``write_shards``. Filters on ``shard`` benefit from partition pruning."""
    version_dir = resolve_current_version(spark, path)
    schema = files.read_json(spark, f"{version_dir}/{_METADATA_FILE}")["schema"]
    return spark.read.schema(schema).parquet(files.escape_glob(version_dir))


def _add_random_key(
    rows: DataFrame, key: Sequence[str], seed: int, out: str
) -> DataFrame:
    """Add column ``out`` with a deterministic random value for each row, derived from ``key``.

    For duplicate keys, the value is derived from the row's content and its index among identical rows instead.
    """
    keyed_df = rows.withColumn(out, random_long("shuffle", seed, *map(as_column, key)))
    duplicate_keys = SizedTable.of(
        keyed_df.groupBy(col(out).alias("draw")).count().filter("count > 1")
    )
    if not duplicate_keys.size:
        return keyed_df
    row_struct = struct(*map(as_column, rows.columns)).alias("row")
    packed_df = keyed_df.select(
        row_struct, col(out).alias("draw"), _content_hash(rows).alias("content")
    )
    joined_df = lookup_join(
        packed_df.withColumn("origin", spark_partition_id()),
        duplicate_keys,
        ["draw"],
        ["content", "origin"],
    )
    # Tags depend on partitioning but only break ties between identical rows. Materialize them to keep retries stable.
    duplicates_df = store(
        joined_df.filter("count > 1").select(
            "row", "content", monotonically_increasing_id().alias("tag")
        )
    )
    ranked_df = Ranking.shuffled(
        duplicates_df, xxhash64("tag"), "tag", by=["content"]
    ).numbered()
    rekeyed_df = ranked_df.select(
        "row.*", random_long("shuffle", seed, "content", "place").alias(out)
    )
    return (
        joined_df.filter("count is null")
        .select("row.*", col("draw").alias(out))
        .union(rekeyed_df)
    )


def _content_hash(rows: DataFrame) -> Column:
    """Hash all columns. Spark's hash skips nulls, so a null indicator for each column is included."""
    values = [
        (
            as_column(name).cast("string")
            if "map<" in dtype or "variant" in dtype
            else as_column(name)
        )
        for name, dtype in rows.dtypes
    ]
    return xxhash64(*values, *[value.isNull() for value in values])


def _make_position_mapper(spark: SparkSession, bucket_offsets: np.ndarray, seed: int):
    """Return a UDF that maps a bucket ID and a row index within that bucket to a position in the shuffled table."""
    get_offsets = cache_per_worker(spark, lambda: bucket_offsets)

    def compute_positions(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cached_bucket, cached_positions = None, None
        for batch in batches:
            bucket_ids, row_indices = (column.to_numpy() for column in batch)
            result = np.empty(len(bucket_ids), np.int64)
            for bucket in np.unique(bucket_ids).tolist():
                if bucket != cached_bucket:
                    start, stop = get_offsets()[bucket : bucket + 2].tolist()
                    cached_bucket = bucket
                    cached_positions = start + fisher_yates(stop - start, seed, bucket)
                result[bucket_ids == bucket] = cached_positions[
                    row_indices[bucket_ids == bucket]
                ]
            yield pa.array(result)

    return arrow_udf(compute_positions, "bigint")
