"""Near-duplicate document detection using an LSH forest over MinHash signatures.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each tree sorts the representatives by its own band of the signature. Those with the same leading values share a
   bucket (``region``), in which neighbours with the longest common prefix become candidates. The required prefix length
   grows with the local density, so each document has only a few candidates.
3. Pairs that this misses in dense (``crowded``) buckets are found by the exact similarity join in ``crowds``.
4. Every candidate pair is verified on the full shingle sets, and the resulting edges form connected components.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from tablemill.functions.columns import as_column
from tablemill.llm import crowds
from tablemill.llm.components import connected_components
from tablemill.llm.shingle_sets import (
    BRANCH_DEPTH,
    SimilaritySettings,
    verify_candidate_pairs,
    compute_shingle_sets,
    compute_signatures,
)
from tablemill.llm.tasks import unique_column_name
from tablemill.operators.joins import SizedTable, lookup_join
from tablemill.sources.scratch import materialize, store

# A document descends a tree until at most this many documents share its prefix. Larger buckets are flagged as crowded.
LEAF_SIZE = 4

_SLICE_SIZE = 256


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept`` for each row.

    The input is scanned twice: to compute signatures for all texts, then full shingle sets for the candidates. Null,
    empty and blank texts match nothing. Ids must be integers, and rows with a null id are dropped. Rows with the same id
    are all returned and treated as one document with the union of their edges. Other columns are ignored.
    """
    texts_df = docs.select(
        as_column(doc_id).cast("bigint").alias("id"), as_column(text).alias("text")
    )
    texts_df = texts_df.filter(col("id").isNotNull())
    signatures_df = store(compute_signatures(texts_df, similarity))
    non_empty_df = signatures_df.filter("size > 0")
    digest_groups_df = non_empty_df.groupBy("digest").agg(
        F.min("id").alias("first"), count("*").alias("copies")
    )
    labelled_df = lookup_join(
        non_empty_df,
        digest_groups_df.filter("copies > 1").drop("copies"),
        ["digest"],
        ["id"],
    )
    exact_pairs_df = labelled_df.filter("id != first").select(
        col("id").alias("a"), col("first").alias("b")
    )

    candidates_df = materialize(
        _find_lsh_candidates(
            labelled_df.filter("first is null or id = first"), similarity
        )
    )
    endpoints_df = candidates_df.select(col("a").alias("id"), "crowded").union(
        candidates_df.select(explode("partners"), lit(False))
    )
    candidate_ids_df = endpoints_df.groupBy("id").agg(F.max("crowded").alias("crowded"))
    shingles_df = store(
        compute_shingle_sets(
            lookup_join(texts_df, candidate_ids_df, ["id"], ["id"], "inner"), similarity
        )
    )

    prefix_index = crowds.build_prefix_index(shingles_df.filter("crowded"), similarity)
    pairs_df = candidates_df.select("a", explode("partners").alias("b")).union(
        crowds.generate_leader_pairs(prefix_index)
    )
    pairs_df = materialize(
        pairs_df.select(
            greatest("a", "b").alias("a"), least("a", "b").alias("b")
        ).distinct()
    )
    components = connected_components(
        verify_candidate_pairs(pairs_df, shingles_df, similarity).union(exact_pairs_df)
    )

    remaining_pairs = SizedTable.of(
        crowds.generate_cross_component_pairs(
            prefix_index, shingles_df.filter("crowded"), components, similarity
        )
    )
    if remaining_pairs.size:
        components = connected_components(
            verify_candidate_pairs(remaining_pairs.rows, shingles_df, similarity).union(
                components.rows
            )
        )

    component_id = coalesce("component", "id")
    return lookup_join(
        signatures_df.select("id", "size"), components, ["id"], ["id"]
    ).select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        (component_id == col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each group, with all columns. Rows with a null id or no words are kept."""
    join_key = unique_column_name(docs, "_id")
    groups_df = find_near_duplicate_groups(docs, similarity, doc_id, text)
    duplicates = SizedTable.of(
        groups_df.filter("not kept").select(col("doc_id").alias(join_key))
    )
    duplicate_ids_df = (
        broadcast(duplicates.rows) if duplicates.broadcastable else duplicates.rows
    )
    return docs.join(
        duplicate_ids_df, as_column(doc_id).cast("bigint") == col(join_key), "left_anti"
    )


def _find_lsh_candidates(
    signatures_df: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return candidate ``partners`` for each document ``a`` that shares a bucket, and whether any bucket is ``crowded``.

    In a sparse bucket, every pair is a candidate. In a crowded bucket, only the documents in the same leaf and the next
    neighbour are considered, and only the one with the longest common prefix summed over all trees is returned.
    """
    tree_keys = inline(arrays_zip("regions", "branches")).alias("region", "branch")
    keys_df = signatures_df.select("id", "size", tree_keys)
    collisions_df = lookup_join(
        keys_df,
        keys_df.groupBy("region").count().filter("count > 1"),
        ["region"],
        ["id"],
        "inner",
    )
    salted_df = collisions_df.withColumn(
        "slice", pmod(xxhash64("region", "id"), ceil(col("count") / _SLICE_SIZE))
    )

    window = Window.partitionBy("region", "slice").orderBy(
        "branch", xxhash64("region", "id")
    )
    lead_cols = [
        lead(struct("id", "size", "branch"), offset).over(window)
        for offset in range(1, LEAF_SIZE + 1)
    ]
    lookahead_df = salted_df.withColumns(
        {"ahead": array(*lead_cols[:-1]), "beyond": lead_cols[-1]["branch"]}
    )
    # A prefix is too short for a document if more than LEAF_SIZE consecutive documents around it share that prefix.
    max_dense_prefix = F.max(_common_prefix_length(col("branch"), col("beyond"))).over(
        window.rowsBetween(-LEAF_SIZE, 0)
    )
    depth_df = lookahead_df.withColumn("depth", coalesce(max_dense_prefix + 1, lit(0)))

    neighbours_df = depth_df.select("*", posexplode("ahead").alias("step", "other"))
    prefix_length = _common_prefix_length(col("branch"), col("other.branch"))
    sizes = (col("size"), col("other.size"))
    is_candidate = (
        (prefix_length >= col("depth")) | (col("step") == 0)
    ) & similarity.reached(least(*sizes), *sizes)
    pair_stats_df = neighbours_df.groupBy(
        col("id").alias("a"), when(is_candidate, col("other.id")).alias("b")
    ).agg(
        F.min("count").alias("smallest"),
        F.max("count").alias("largest"),
        F.sum(prefix_length + 1).alias("agreement"),
    )
    sparse_partners = collect_list(when(col("smallest") <= LEAF_SIZE, col("b")))
    best_partner = F.max(when(col("b").isNotNull(), struct("agreement", "b")))["b"]
    partners = array_compact(array_union(sparse_partners, array(best_partner)))
    candidates_df = pair_stats_df.groupBy("a").agg(
        partners.alias("partners"), (F.max("largest") > LEAF_SIZE).alias("crowded")
    )
    return candidates_df.filter(col("crowded") | (size("partners") > 0))


def _common_prefix_length(branch: Column, other_branch: Column) -> Column:
    """Return the number of leading MinHash values that two branches share."""
    diff_bits = branch.bitwiseXOR(other_branch)
    return sum(
        (shiftrightunsigned(diff_bits, 8 * level) == 0).cast("int")
        for level in range(BRANCH_DEPTH)
    )
