"""Exact similarity join with prefix filtering, for documents in dense regions of the forest.

Each set is ordered by ascending shingle frequency. Two sets can reach the similarity threshold only if enough shingles
remain in both from their first shared shingle onwards. Documents that collide only on boilerplate start with unique
shingles, so they are pruned immediately. True near-duplicates are first linked to one leader each, after which only
pairs that are still in different components are compared.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tablemill.llm.shingle_sets import PARITY_WORDS, SimilaritySettings
from tablemill.operators.joins import SizedTable, lookup_join
from tablemill.sources.scratch import materialize

_TILE_ENTRIES = 512


def build_prefix_index(
    shingle_sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Index each shingle that could be the first one a set shares with a similar set, as ``(shingle, id, size, rest)``.

    ``rest`` is the suffix length, counting from that shingle to the end of the set. Each entry also has the shingle's
    ``leader``, the set with the fewest rarer shingles, and ``tiles``, the number of salt buckets for its posting list.
    """
    exploded = shingle_sets.select(
        "id",
        F.size("shingles").cast("bigint").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shared_counts = exploded.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("id").orderBy(desc("count"), "shingle")
    with_counts = lookup_join(exploded, shared_counts, ["shingle"], ["id"], "inner")
    ranked = with_counts.withColumn("rest", row_number().over(frequency_window))
    suffix_len = col("rest").cast("bigint")
    size = col("size")
    entries = materialize(
        ranked.filter(similarity.reached(suffix_len, size, suffix_len)).select(
            "shingle", "id", "size", suffix_len
        )
    )

    posting_stats = entries.groupBy("shingle").agg(
        F.min(struct(size - suffix_len, "id"))["id"].alias("leader"),
        F.min("size").alias("least_size"),
        count("*").alias("entries"),
    )
    with_stats = lookup_join(
        entries, posting_stats.filter("entries > 1"), ["shingle"], ["id"], "inner"
    )
    candidates = with_stats.filter(
        similarity.reached(suffix_len, size, col("least_size"))
    )
    return candidates.select(
        *entries.columns, "leader", ceil(col("entries") / _TILE_ENTRIES).alias("tiles")
    )


def generate_leader_pairs(index: DataFrame) -> DataFrame:
    """Return up to two pairs ``(a, b)`` per set, with the leaders of its least and most frequent indexed shingles."""
    leaders = array_distinct(array(max_by("leader", "rest"), min_by("leader", "rest")))
    leaders_by_id = (
        index.filter("id != leader").groupBy("id").agg(leaders.alias("leaders"))
    )
    return leaders_by_id.select(col("id").alias("a"), explode("leaders").alias("b"))


def generate_cross_component_pairs(
    index: DataFrame,
    shingle_sets: DataFrame,
    components: SizedTable,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Return all candidate pairs ``(a, b)`` in the index that span two components and pass the similarity bounds.

    At least one set in such a pair is outside the component of the shingle's leader. Only those sets probe the posting
    list, one salt bucket at a time, so sets that are already in the same component are never compared.
    """
    labelled = lookup_join(
        shingle_sets.select("id", "parity"), components, ["id"], ["id"]
    )
    labelled = SizedTable.of(
        labelled.withColumn("component", coalesce("component", "id"))
    )
    entries = lookup_join(index, labelled, ["id"], ["shingle"], "inner")
    leaders = labelled.part(
        labelled.rows.select(col("id").alias("leader"), col("component").alias("main"))
    )
    probe_entries = lookup_join(entries, leaders, ["leader"], ["id"], "inner").filter(
        "component != main"
    )

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        aliased = [
            col(column).alias(f"{prefix}_{column}")
            for column in ("size", "rest", "parity", "component")
        ]
        return df.select("shingle", "tile", col("id").alias(prefix), *aliased)

    probes = probe_entries.withColumn(
        "tile", explode(sequence(lit(0), col("tiles") - 1))
    )
    salted = entries.withColumn("tile", pmod(xxhash64("id"), "tiles"))
    sizes = col("a_size"), col("b_size")
    hamming_distance = expr(
        " + ".join(
            f"bit_count(a_parity[{word}] ^ b_parity[{word}])"
            for word in range(PARITY_WORDS)
        )
    )
    is_candidate = (
        (col("a_component") != col("b_component"))
        & similarity.reached(least("a_rest", "b_rest"), *sizes)
        & similarity.reached((sum(sizes) - hamming_distance) / 2, *sizes)
    )
    pairs = (
        prefix_columns(probes, "a")
        .join(prefix_columns(salted, "b"), ["shingle", "tile"])
        .filter(is_candidate)
    )
    return pairs.select(
        greatest("a", "b").alias("a"), least("a", "b").alias("b")
    ).distinct()
