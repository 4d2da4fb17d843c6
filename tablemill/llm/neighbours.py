"""Approximate nearest neighbour search by inner product, using an inverted file (IVF) index and adaptive dimension scan.

Each vector is assigned to the inverted list of its nearest centroid. The lists are concatenated and split into
equal-sized shards (the ``shelf`` column), so small lists share a task and a skewed list is spread over many. Queries are
shuffled in blocks to the shards of the lists they probe; neither side is broadcast. The number of probes is calibrated
against a brute-force search.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    get,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from tablemill.functions.columns import as_column
from tablemill.functions.draws import DEFAULT_SEED, random_long
from tablemill.llm.dimension_scan import (
    DimensionScan,
    TopKNeighbours,
    normalize_vectors,
    compute_exact_scores,
)
from tablemill.llm.tasks import cache_per_worker
from tablemill.llm.texts import (
    is_run_start,
    group_values_by_row,
    lengths_to_offsets,
    concat_ranges,
)
from tablemill.operators.joins import SizedTable, lookup_join
from tablemill.session import limit_arrow_batch_size
from tablemill.sources.scratch import store

logger = logging.getLogger(__name__)

_TILE_ROWS, _LEAST_SHELVES = 256, 16
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class SearchSettings:
    """Indexing and search parameters.

    The number of centroids is about the square root of the row count, capped at ``max_lists``. They are fitted on a
    sample of at most ``sample_values`` vector components, but all rows are indexed. Enough lists are probed for
    ``calibration_queries`` sampled queries to reach ``target_recall``. A pruning test at level ``significance`` runs
    after every ``block_dimensions`` dimensions. Each task holds about ``task_values`` candidate vector components and a
    quarter as many query vector components.
    """

    target_recall: float = 0.98
    calibration_queries: int = 256
    block_dimensions: int = 16
    significance: float = 1e-3
    max_lists: int = 4_096
    sample_values: int = 2**22
    task_values: int = 2**19
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index: stored ``id``, ``vector`` and ``list`` rows, plus the centroid and size of each inverted list."""

    rows: DataFrame
    centroids: np.ndarray
    sizes: np.ndarray
    settings: SearchSettings


def select_valid_vectors(
    df: DataFrame, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Return ``id`` and ``vector`` for rows with a non-null id and a non-null, non-zero vector of finite components."""
    vectors_df = df.select(
        as_column(vec_id).cast("bigint").alias("id"), as_column(vector).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return vectors_df.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )


def build_index(
    vectors: DataFrame, settings: SearchSettings = SearchSettings()
) -> VectorIndex:
    """Fit centroids with spherical k-means and store each row from ``select_valid_vectors`` with its inverted list."""
    spark = vectors.sparkSession
    limit_arrow_batch_size(spark)
    row_count, dimensions = vectors.agg(
        count("*"), coalesce(F.max(F.size("vector")), lit(1))
    ).first()
    sample = _sample_vectors(
        vectors, max(1, settings.sample_values // dimensions), row_count, settings
    )
    unit_vectors, _ = normalize_vectors(_to_matrix(sample["vector"], dimensions))
    centroids = _fit_centroids(
        unit_vectors, min(math.isqrt(row_count), settings.max_lists)
    )
    get_centroids = cache_per_worker(spark, lambda: centroids)

    def assign_lists(column: pa.Array) -> pa.Array:
        list_ids = [
            np.argmax(similarities, 1)
            for similarities in _iter_centroid_similarities(column, get_centroids())
        ]
        return pa.array(np.concatenate(list_ids), pa.int32())

    indexed_df = store(
        vectors.distinct().withColumn("list", arrow_udf(assign_lists, "int")("vector"))
    )
    list_counts = indexed_df.groupBy("list").count().toArrow()
    sizes = np.zeros(len(centroids), np.int64)
    sizes[list_counts["list"].to_numpy()] = list_counts["count"].to_numpy()
    return VectorIndex(indexed_df, centroids, sizes, settings)


def search(
    index: VectorIndex, queries: DataFrame, k: int, probes: int | None = None
) -> DataFrame:
    """Return the approximate top ``k`` neighbours of each query by inner product, excluding the query's own id.

    ``queries`` must come from ``select_valid_vectors``. The output columns are ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``, which is exact in double precision. Ties are broken by the smaller id. Each query probes
    ``probes`` lists (by default the result of ``calibrate_probes``), and more if those hold too few rows, so it gets
    ``k`` results unless there are fewer candidates. Duplicate rows count once, and vectors of unequal length are treated
    as zero-padded. The result is empty if there are no queries or no candidates.
    """
    settings = index.settings
    dimensions = index.centroids.shape[1]
    if not index.sizes.any():
        return _select_top_k(
            queries.sparkSession.createDataFrame([], _RESULT_SCHEMA), k
        )
    rows_per_task = max(1, settings.task_values // dimensions)
    rows_per_shard = min(rows_per_task, math.ceil(index.sizes.sum() / _LEAST_SHELVES))
    routed_df = store(
        _route_queries(
            index,
            queries.distinct(),
            k,
            probes or calibrate_probes(index, queries, k),
            rows_per_shard,
        )
    )
    block_counts = SizedTable.of(
        routed_df.groupBy("shelf").agg(
            ceil(4 * count("*") / rows_per_task).alias("blocks")
        )
    )
    query_blocks_df = lookup_join(
        routed_df, block_counts, ["shelf"], ["id"], "inner"
    ).withColumn("block", pmod(xxhash64("id"), "blocks"))

    list_offset, list_size = (
        get(lit(values), "list")
        for values in (lengths_to_offsets(index.sizes), index.sizes)
    )
    sharded_df = index.rows.withColumn(
        "shelf", floor((list_offset + pmod(xxhash64("id"), list_size)) / rows_per_shard)
    )
    candidates_df = lookup_join(sharded_df, block_counts, ["shelf"], ["id"], "inner")
    candidates_df = candidates_df.withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    scanner = DimensionScan.of(
        dimensions, settings.block_dimensions, settings.significance, settings.seed
    )
    get_scanner = cache_per_worker(queries.sparkSession, lambda: scanner)

    def scan_shard(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        query_vectors = get_scanner().prepare(
            query_table["id"].to_numpy(), _to_matrix(query_table["vector"], dimensions)
        )
        candidates = get_scanner().prepare(
            candidate_table["id"].to_numpy(),
            _to_matrix(candidate_table["vector"], dimensions),
        )
        probed_lists = query_table["lists"].combine_chunks()
        candidate_list_ids = candidate_table["list"].to_numpy()
        probe_query_idx = probed_lists.value_parent_indices().to_numpy()
        probe_list_ids = probed_lists.flatten().to_numpy()
        top_k = TopKNeighbours(len(query_table), k)
        for list_id in np.intersect1d(candidate_list_ids, probe_list_ids):
            query_idx = probe_query_idx[probe_list_ids == list_id]
            candidate_idx = np.flatnonzero(candidate_list_ids == list_id)
            list_queries = query_vectors[query_idx]
            candidate_idx = candidate_idx[np.argsort(candidates.ids[candidate_idx])]
            for tile in np.split(
                candidate_idx, range(_TILE_ROWS, len(candidate_idx), _TILE_ROWS)
            ):
                rows, columns = get_scanner().survivors(
                    list_queries, candidates[tile], top_k.scores[query_idx, -1]
                )
                scores = compute_exact_scores(
                    list_queries.originals, candidates.originals, rows, tile[columns]
                )
                top_k.offer(query_idx[rows], candidates.ids[tile[columns]], scores)
        return pa.table(_found(query_vectors.ids, top_k))

    cogrouped = (
        query_blocks_df.drop("blocks")
        .groupBy("shelf", "block")
        .cogroup(candidates_df.drop("blocks").groupBy("shelf", "block"))
    )
    return _select_top_k(cogrouped.applyInArrow(scan_shard, _RESULT_SCHEMA), k)


def calibrate_probes(index: VectorIndex, queries: DataFrame, k: int) -> int:
    """Return the minimum number of probes needed for a sample of queries to reach the target recall@k."""
    sample = _sample_vectors(
        queries.distinct(), index.settings.calibration_queries, None, index.settings
    )
    ground_truth_df = _brute_force_search(index, sample, k).select(
        "query_id", col("vec_id").alias("id")
    )
    neighbour_lists = (
        index.rows.join(broadcast(ground_truth_df), "id")
        .select("query_id", "list")
        .collect()
    )
    if not neighbour_lists:
        return 1
    list_ranks = np.argsort(
        np.vstack(
            list(_rank_centroids(sample["vector"].combine_chunks(), index.centroids))
        ),
        axis=1,
    )
    ranks_by_query = dict(zip(sample["id"].to_pylist(), list_ranks))
    required_probes = np.sort(
        [ranks_by_query[query_id][list_id] + 1 for query_id, list_id in neighbour_lists]
    )
    probes = int(
        required_probes[
            math.ceil(index.settings.target_recall * len(required_probes)) - 1
        ]
    )
    logger.info(
        "%d of %d lists hold %.3f of the true neighbours",
        probes,
        len(index.sizes),
        np.mean(required_probes <= probes),
    )
    return probes


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    results_df: DataFrame,
    k: int,
    sample_size: int = 1_000,
) -> float:
    """Return the recall@k of ``results_df`` on a query sample drawn independently of the ``calibrate_probes`` sample."""
    sample_df = (
        queries.distinct()
        .orderBy(random_long("recall", index.settings.seed, "id"))
        .limit(sample_size)
    )
    ground_truth_df = _brute_force_search(index, sample_df.toArrow(), k).select(
        "query_id", "vec_id"
    )
    counts = (
        ground_truth_df.join(results_df, ["query_id", "vec_id"], "left")
        .agg(count("rank"), count("*"))
        .first()
    )
    return counts[0] / counts[1] if counts[1] else 1.0


def _brute_force_search(index: VectorIndex, sample: pa.Table, k: int) -> DataFrame:
    """Return the exact top ``k`` neighbours of a bounded sample of queries by scanning all indexed rows."""
    dimensions = index.centroids.shape[1]
    query_ids = sample["id"].to_numpy()
    query_matrix = _to_matrix(sample["vector"], dimensions)
    get_query_matrix = cache_per_worker(index.rows.sparkSession, lambda: query_matrix)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = TopKNeighbours(len(query_ids), k)
        for tile in (
            batch.slice(start, _TILE_ROWS)
            for batch in batches
            for start in range(0, len(batch), _TILE_ROWS)
        ):
            ids = tile["id"].to_numpy()
            scores = get_query_matrix() @ _to_matrix(tile["vector"], dimensions).T
            rows, columns = np.nonzero(
                (scores >= top_k.scores[:, -1:]) & (query_ids[:, None] != ids)
            )
            top_k.offer(rows, ids[columns], scores[rows, columns])
        yield pa.record_batch(_found(query_ids, top_k))

    return _select_top_k(index.rows.mapInArrow(scan_partition, _RESULT_SCHEMA), k)


def _route_queries(
    index: VectorIndex, queries: DataFrame, k: int, probes: int, rows_per_shard: int
) -> DataFrame:
    """Return one row per query and target shard (``shelf``), with the ``lists`` to probe in that shard."""
    centroids = index.centroids
    sizes = index.sizes
    offsets = lengths_to_offsets(index.sizes)
    get_centroids = cache_per_worker(queries.sparkSession, lambda: centroids)

    def assign_shards(ranked_lists: np.ndarray) -> pa.Array:
        needs_more_rows = (
            np.cumsum(sizes[ranked_lists], axis=1) - sizes[ranked_lists] <= k
        )
        rows, ranks = np.nonzero(
            ((np.arange(len(sizes)) < probes) | needs_more_rows)
            & (sizes[ranked_lists] > 0)
        )
        list_ids = ranked_lists[rows, ranks]
        list_ids = list_ids[np.lexsort([list_ids, rows])]
        first_shards = offsets[list_ids] // rows_per_shard
        shard_counts = (offsets[list_ids + 1] - 1) // rows_per_shard - first_shards + 1
        rows = np.repeat(rows, shard_counts)
        list_ids = np.repeat(list_ids, shard_counts)
        shards = concat_ranges(first_shards, shard_counts)
        is_group_start = is_run_start(rows, shards)
        lists_by_shard = group_values_by_row(
            np.cumsum(is_group_start) - 1,
            list_ids.astype(np.int32),
            is_group_start.sum(),
        )
        assignments = pa.StructArray.from_arrays(
            [shards[is_group_start], lists_by_shard], ["shelf", "lists"]
        )
        return group_values_by_row(rows[is_group_start], assignments, len(ranked_lists))

    def route_batch(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(assign_shards, _rank_centroids(column, get_centroids())))
        )

    route_udf = arrow_udf(
        route_batch, "array<struct<shelf: bigint, lists: array<int>>>"
    ).asNondeterministic()
    return queries.withColumn("visits", route_udf("vector")).select(
        "id", "vector", inline("visits")
    )


def _select_top_k(scored_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scored_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _found(query_ids: np.ndarray, top_k: TopKNeighbours) -> dict[str, np.ndarray]:
    has_result = top_k.scores > -np.inf
    return {
        "query_id": query_ids[np.nonzero(has_result)[0]],
        "vec_id": top_k.ids[has_result],
        "score": top_k.scores[has_result],
    }


def _sample_vectors(
    vectors: DataFrame, size: int, row_count: int | None, settings: SearchSettings
) -> pa.Table:
    """Return the ``size`` rows with the smallest seeded hash. A known ``row_count`` lets the scan prefilter most others."""
    sample_hash = shiftrightunsigned(random_long("vectors", settings.seed, "id"), 1)
    prefiltered_df = (
        vectors.filter(sample_hash / 2.0**63 <= (2 * size + 50) / row_count)
        if row_count
        else vectors
    )
    return prefiltered_df.orderBy(sample_hash).limit(size).toArrow()


def _fit_centroids(
    unit_vectors: np.ndarray, num_centroids: int, rounds: int = 8
) -> np.ndarray:
    unit_vectors = unit_vectors.astype(np.float32)
    centroids = unit_vectors[:num_centroids].copy()
    for _ in range(rounds if len(centroids) else 0):
        chunks = np.split(
            unit_vectors, range(4 * _TILE_ROWS, len(unit_vectors), 4 * _TILE_ROWS)
        )
        assignments = np.concatenate(
            [np.argmax(chunk @ centroids.T, 1) for chunk in chunks]
        )
        sums = np.array(
            [
                np.bincount(assignments, column, len(centroids))
                for column in unit_vectors.T
            ]
        ).T
        centroids[sums.any(1)] = normalize_vectors(sums[sums.any(1)])[0]
    return centroids


def _rank_centroids(column: pa.Array, centroids: np.ndarray) -> Iterator[np.ndarray]:
    return (
        np.argsort(-similarities, axis=1, kind="stable")
        for similarities in _iter_centroid_similarities(column, centroids)
    )


def _iter_centroid_similarities(
    column: pa.Array, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    for start in range(0, max(len(column), 1), _TILE_ROWS):
        yield _to_matrix(
            column.slice(start, _TILE_ROWS), centroids.shape[1]
        ) @ centroids.T


def _to_matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding them to ``dimensions``."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    lengths = np.diff(list_array.offsets)
    matrix = np.zeros((len(list_array), dimensions))
    value_idx = concat_ranges(
        list_array.offsets.to_numpy()[:-1], np.minimum(lengths, dimensions)
    )
    matrix[np.arange(dimensions) < lengths[:, None]] = list_array.values.to_numpy()[
        value_idx
    ]
    return matrix
