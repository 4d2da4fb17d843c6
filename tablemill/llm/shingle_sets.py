"""Word shingle sets, MinHash signatures and Jaccard similarity checks for near-duplicate detection."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col

from tablemill.functions.arrow import to_list_array
from tablemill.llm.tasks import map_texts
from tablemill.llm.texts import NOT_SPACE, TextBlock, is_run_start, mix_hash64, shingles

# In each LSH tree, ROOT_DEPTH MinHash values identify the bucket (region), and one byte from each of BRANCH_DEPTH
# further values forms the sort key within it.
ROOT_DEPTH, BRANCH_DEPTH = 4, 4

PARITY_WORDS = 16


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for matching documents whose ``words``-word shingle sets have at least ``percent``% Jaccard similarity.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``words`` words yields one
    shingle, and a text with no words yields the empty set. ``miss`` is the acceptable false negative rate of the LSH
    forest for a pair exactly at the threshold; the rate drops sharply for more similar pairs.
    """

    words: int = 5
    percent: int = 80
    miss: float = 1e-6

    @property
    def trees(self) -> int:
        """The number of LSH trees needed to keep the false negative rate within ``miss``."""
        tree_miss_rate = 1 - (self.percent / 100) ** ROOT_DEPTH
        return (
            math.ceil(math.log(self.miss) / math.log(tree_miss_rate))
            if tree_miss_rate
            else 1
        )

    def reached(
        self, intersection_size: Column, size: Column, other_size: Column
    ) -> Column:
        """Return whether two sets with the given sizes and intersection size meet the Jaccard threshold."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )


def compute_signatures(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Compute the shingle set ``size``, 128-bit ``digest`` and per-tree LSH keys for each ``(id, text)`` row."""
    num_trees = similarity.trees
    multipliers = (
        mix_hash64(
            np.arange(1, num_trees * (ROOT_DEPTH + BRANCH_DEPTH) + 1, dtype=np.uint64)
        )
        | 1
    ).astype(np.uint32)

    def compute_batch_signatures(texts: pa.Array) -> pa.Array:
        hashes, offsets = _hash_distinct_shingles(texts, similarity.words)
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        digests = np.zeros((len(texts), 2), np.uint64)
        minhashes = np.zeros((len(multipliers), len(texts)), np.uint64)
        digests[nonempty_rows] = np.add.reduceat(
            np.stack([hashes, mix_hash64(hashes)], 1), offsets[nonempty_rows]
        )
        hashes32 = hashes.astype(np.uint32)
        for minima, multiplier in zip(minhashes, multipliers):
            minima[nonempty_rows] = np.minimum.reduceat(
                hashes32 * multiplier, offsets[nonempty_rows]
            )
        level_hashes = mix_hash64(minhashes).reshape(
            ROOT_DEPTH + BRANCH_DEPTH, num_trees, len(texts)
        )
        regions = np.arange(num_trees, dtype=np.uint64)[:, None]
        branches = np.uint64(0)
        for level in level_hashes[:ROOT_DEPTH]:
            regions = mix_hash64(regions + level)
        for level in level_hashes[ROOT_DEPTH:]:
            branches = branches << 8 | level & 255
        fields = {
            "size": np.diff(offsets),
            "digest": pa.array([digest.tobytes() for digest in digests], pa.binary()),
            "regions": to_list_array(regions.T.astype(np.int64)),
            "branches": to_list_array(branches.T.astype(np.int32)),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    schema = "struct<size: bigint, digest: binary, regions: array<bigint>, branches: array<int>>"
    return docs.select(
        "id", map_texts(docs, "text", compute_batch_signatures, schema).alias("x")
    ).select("id", "x.*")


def compute_shingle_sets(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Replace ``text`` with ``shingles`` (distinct 64-bit shingle hashes) and ``parity`` (a fixed-size bitmap).

    Each shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound on the size of the sets'
    symmetric difference.
    """

    def build_shingle_sets(texts: pa.Array) -> pa.Array:
        hashes, offsets = _hash_distinct_shingles(texts, similarity.words)
        num_bits = 64 * PARITY_WORDS
        bit_indices = (
            np.repeat(np.arange(len(texts)) * num_bits, np.diff(offsets))
            + hashes.view(np.int64) % num_bits
        )
        parity = np.packbits(
            np.bincount(bit_indices, minlength=len(texts) * num_bits) & 1
        ).view(np.int64)
        shingle_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), hashes.view(np.int64)
        )
        return pa.StructArray.from_arrays(
            [shingle_lists, to_list_array(parity.reshape(-1, PARITY_WORDS))],
            ["shingles", "parity"],
        )

    shingle_struct = map_texts(
        docs,
        "text",
        build_shingle_sets,
        "struct<shingles: array<bigint>, parity: array<bigint>>",
    )
    return docs.withColumn("x", shingle_struct).select(
        *docs.drop("text").columns, "x.*"
    )


def verify_candidate_pairs(
    pairs_df: DataFrame, shingle_sets_df: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the candidate pairs ``(a, b)`` whose full shingle sets meet the Jaccard threshold."""
    left_df, right_df = (
        shingle_sets_df.select(
            col("id").alias(side), col("shingles").alias(f"{side}_set")
        )
        for side in "ab"
    )
    intersection_size, *set_sizes = (
        F.size(column).cast("bigint")
        for column in (array_intersect("a_set", "b_set"), "a_set", "b_set")
    )
    return (
        pairs_df.join(left_df, "a")
        .join(right_df, "b")
        .filter(similarity.reached(intersection_size, *set_sizes))
        .select("a", "b")
    )


def _hash_distinct_shingles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated shingle hashes in a flat array, along with the per-text offsets."""
    words = TextBlock.of(texts).lower().words(NOT_SPACE)
    hashes, offsets = shingles(words.hashes(), words.offsets, size)
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    is_first = is_run_start(hashes)
    is_first[offsets[offsets < len(hashes)]] = True
    distinct_indices = np.flatnonzero(is_first)
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)
