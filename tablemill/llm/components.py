"""Distributed connected components using graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from tablemill.operators.joins import SizedTable, lookup_join

# Contraction continues until the remaining edges fit in this many bytes, regardless of the size of the input graph.
TASK_BYTES = 16 * 2**20


def connected_components(edges: DataFrame, task_bytes: int = TASK_BYTES) -> SizedTable:
    """Label each vertex ``id`` in the edge list ``(a, b)`` with its ``component``, the smallest reachable id.

    Each round assigns every vertex to the lowest-hash vertex among itself and its neighbours, then drops intra-cluster
    edges. This removes a constant fraction of the vertices, even on a path graph. Partial aggregation before every
    shuffle keeps the edges of a high-degree vertex from landing in one task. Once small enough, the remaining graph is
    resolved in memory by pointer jumping.
    """
    return SizedTable.of(
        _compute_components(SizedTable.of(edges.select("a", "b")), task_bytes, 0)
    )


def _compute_components(edges: SizedTable, task_bytes: int, depth: int) -> DataFrame:
    if edges.size <= task_bytes:
        return edges.rows.coalesce(1).mapInArrow(
            _resolve_local_components, "id bigint, component bigint"
        )
    endpoints = explode(array("a", "b"))
    adjacency = edges.rows.withColumn("id", endpoints).select(
        "id", endpoints.alias("other")
    )
    min_hash_neighbour = min_by("other", xxhash64(lit(depth), "other"))
    clusters = SizedTable.of(
        adjacency.groupBy("id").agg(min_hash_neighbour.alias("cluster"))
    )

    relabelled = edges.rows
    for _ in range(2):
        joined = lookup_join(
            relabelled.withColumnRenamed("a", "id"), clusters, ["id"], ["b"], "inner"
        )
        relabelled = joined.select(col("b").alias("a"), col("cluster").alias("b"))
    contracted = (
        relabelled.filter("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
    cluster_roots = _compute_components(
        SizedTable.of(contracted), task_bytes, depth + 1
    ).toDF("cluster", "root")

    vertex_roots = lookup_join(clusters.rows, cluster_roots, ["cluster"], ["id"])
    vertex_roots = SizedTable.of(
        vertex_roots.select("id", coalesce("root", "cluster").alias("root"))
    ).rows
    component_ids = vertex_roots.groupBy("root").agg(F.min("id").alias("component"))
    return lookup_join(vertex_roots, component_ids, ["root"], ["id"], "inner").select(
        "id", "component"
    )


def _resolve_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.empty((2, 0), np.int64),
        *(np.array(batch.columns, np.int64) for batch in batches),
    ]
    ids, edges = np.unique(np.hstack(edge_arrays), return_inverse=True)
    edges = edges.reshape(2, -1)
    parents = np.arange(len(ids))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(0), edges.min(0))
        while not np.array_equal(parents, parents[parents]):
            parents = parents[parents]
        edges = parents[edges]
    yield pa.record_batch({"id": ids, "component": ids[parents]})
