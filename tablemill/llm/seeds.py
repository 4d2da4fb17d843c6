"""Word k-mer seeds, used as join keys to find documents that share a passage.

A seeded table has columns ``id``, ``words`` (packed word hashes) and ``seeds``. Each seed records its word position,
``at``, and the position of its first occurrence in the same document, ``first_at``.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    greatest,
    inline,
    lag,
    least,
    lit,
    min_by,
    struct,
    when,
)

from tablemill.llm.tasks import map_texts, release_shuffles
from tablemill.llm.texts import (
    NOT_SPACE,
    TextBlock,
    distinct_pairs,
    is_run_start,
    group_values_by_row,
    mix_hash64,
    lengths_to_offsets,
    concat_ranges,
    shingles,
    hash_shingles_at,
)
from tablemill.operators.joins import lookup_join
from tablemill.session import shuffle_partitions
from tablemill.sources.scratch import materialize, store

# Words are stored as 16-bit hashes, a third of the text's size. Collisions cause a false match in 1 of 65,536 comparisons.
WORD_DTYPE = np.dtype("<u2")

_SEEDS_SCHEMA = "array<struct<seed: bigint, at: int, first_at: int>>"

# There is one k-mer per word, so k-mers are shuffled as packed arrays, with only a subset of the hashes in each pass.
_PACKED_KMER_DTYPES = {
    "seed": np.dtype("<i8"),
    "id": np.dtype("<i8"),
    "at": np.dtype("<i4"),
    "state": np.dtype("i1"),
}
_PASSES = 4
_LEAST_BUCKET_KMERS = 2**15
_BUCKET_KMERS = 2**19
# K-mer states: covered by a known passage, not yet matched to a source, or already known to repeat.
_EXPLAINED, _OPEN, _REPEATED = range(3)


def compute_sparse_seeds(
    docs: DataFrame, size: int, window: int, min_words: int
) -> DataFrame:
    """Compute minimizer seeds for each ``text`` with at least ``min_words`` words.

    A minimizer is the smallest hash among ``window`` consecutive k-mers.
    """

    def compute_seeds(texts: pa.Array) -> pa.Array:
        words = TextBlock.of(texts).lower().words(NOT_SPACE)
        hashes = words.hashes()
        kmers, offsets = shingles(hashes, words.offsets, size)
        minimizer_indices = _find_window_minima(kmers, offsets, window)
        row_indices = np.searchsorted(offsets, minimizer_indices, "right") - 1
        minimizer_indices, row_indices = (
            indices[words.counts[row_indices] >= min_words]
            for indices in (minimizer_indices, row_indices)
        )
        seeds = _build_seed_lists(
            row_indices,
            kmers[minimizer_indices],
            minimizer_indices - offsets[row_indices],
            window,
            len(texts),
        )
        packed_words = [
            doc_hashes.tobytes()
            for doc_hashes in np.split(hashes.astype(WORD_DTYPE), words.offsets[1:])[
                :-1
            ]
        ]
        return pa.StructArray.from_arrays(
            [pa.array(packed_words, pa.binary()), seeds], ["words", "seeds"]
        )

    seed_struct = map_texts(
        docs, "text", compute_seeds, f"struct<words: binary, seeds: {_SEEDS_SCHEMA}>"
    )
    return store(docs.select("id", seed_struct.alias("x")).select("id", "x.*"))


def compute_dense_seeds(
    seeded_df: DataFrame, occurrences_df: DataFrame, size: int, window: int, length: int
) -> DataFrame:
    """Reseed with every ``length``-word n-gram that contains a ``wanted`` seed and could occur in another document.

    ``occurrences_df`` holds the occurrences of all shared sparse seeds. A repeated n-gram has a shared seed in every
    ``window`` of k-mers, so only the ranges around series of seeds at most ``window`` apart need to be considered.
    """
    doc_window = Window.partitionBy("id").orderBy("at")
    is_series_start = coalesce(
        col("at") - lag("at").over(doc_window) > window, lit(True)
    )
    series_df = occurrences_df.withColumn(
        "series", count_if(is_series_start).over(doc_window)
    )
    wanted_at = when(col("wanted"), col("at"))
    last_kmer_offset = length - size
    bounds_df = series_df.groupBy("id", "series").agg(
        greatest(
            F.min("at") - window + 1, F.min(wanted_at) - last_kmer_offset, lit(0)
        ).alias("first"),
        least(
            F.max("at") + window - 1 - last_kmer_offset,
            coalesce(F.max(wanted_at), lit(-1)),
        ).alias("last"),
    )
    start_ranges_df = (
        bounds_df.filter("first <= last")
        .groupBy("id")
        .agg(collect_list(struct("first", "last")).alias("starts"))
    )

    def compute_seeds(packed_words: pa.Array, start_ranges: pa.Array) -> pa.Array:
        word_buffers = packed_words.to_pylist()
        words = np.frombuffer(b"".join(word_buffers), WORD_DTYPE)
        offsets = lengths_to_offsets(
            [len(buffer) // WORD_DTYPE.itemsize for buffer in word_buffers]
        )
        row_indices, (
            first,
            last,
        ) = start_ranges.value_parent_indices().to_numpy(), map(
            np.asarray, start_ranges.flatten().flatten()
        )
        counts = np.maximum(
            np.minimum(last, np.diff(offsets)[row_indices] - length) - first + 1, 0
        )
        row_indices = np.repeat(row_indices, counts)
        positions = concat_ranges(first, counts)
        hashes = np.ones(len(positions), np.uint64)
        ngram_starts = offsets[row_indices] + positions
        for step in range(length):
            hashes = mix_hash64(hashes + words[ngram_starts + step])
        return _build_seed_lists(row_indices, hashes, positions, 1, len(packed_words))

    candidates_df = lookup_join(
        seeded_df.select("id", "words"), start_ranges_df, ["id"], ["id"], "inner"
    )
    return store(
        candidates_df.select(
            "id",
            "words",
            arrow_udf(compute_seeds, _SEEDS_SCHEMA)("words", "starts").alias("seeds"),
        )
    )


def find_short_anchors(
    seeded_df: DataFrame, known_spans_df: DataFrame, size: int, min_words: int
) -> DataFrame:
    """Find the ``size``-word k-mers outside a document's known ``spans`` that also occur in an earlier document.

    Each row has the k-mer's position, ``at``, and its first occurrence, ``source`` and ``source_at``.
    """
    kmers_df = _find_repeated_kmers(seeded_df, known_spans_df, size, min_words)
    release_shuffles(seeded_df.sparkSession)
    first_occurrences_df = (
        kmers_df.groupBy("seed")
        .agg(F.min(struct("id", "at")).alias("first"))
        .select("seed", "first.*")
    )
    sources_df = store(first_occurrences_df.toDF("seed", "source", "source_at"))
    release_shuffles(seeded_df.sparkSession)
    return kmers_df.join(sources_df, "seed").filter("id > source")


def find_shared_seeds(seeded_df: DataFrame) -> DataFrame:
    """Return every occurrence of a seed that appears in multiple documents.

    ``source`` and ``source_at`` give the document ID and position of the seed's first occurrence.
    """
    seeds_df = seeded_df.select("id", inline("seeds"))
    sources_df = seeds_df.groupBy("seed").agg(
        F.min("id").alias("source"),
        min_by("first_at", "id").alias("source_at"),
        F.max("id").alias("last"),
    )
    # Both sides of the join are materialized so that Spark can split partitions skewed by a very common seed.
    shared_seeds_df = store(sources_df.filter("last > source").drop("last"))
    release_shuffles(seeded_df.sparkSession)
    return seeds_df.drop("first_at").join(shared_seeds_df, "seed")


def _find_repeated_kmers(
    seeded_df: DataFrame, known_spans_df: DataFrame, size: int, min_words: int
) -> DataFrame:
    """Apply ``_filter_repeated_kmers`` to all k-mers in multiple passes and union the materialized results."""
    spark = seeded_df.sparkSession
    eligible_df = seeded_df.select("id", "words").filter(
        F.length("words") >= min_words * WORD_DTYPE.itemsize
    )
    docs = materialize(eligible_df.join(known_spans_df, "id", "left"))
    kmers_per_pass = (docs.agg(F.sum(F.length("words"))).first()[0] or 0) // (
        WORD_DTYPE.itemsize * _PASSES
    )
    # Every batch emits one row per bucket, so cap the bucket count to avoid underfilled buckets.
    min_buckets = min(
        4 * shuffle_partitions(spark), kmers_per_pass // _LEAST_BUCKET_KMERS
    )
    buckets = max(kmers_per_pass // _BUCKET_KMERS, min_buckets, 1)
    schema = ", ".join(
        ["bucket int", *(f"{name} binary" for name in _PACKED_KMER_DTYPES)]
    )
    pass_results = []
    for pass_index in range(_PASSES):
        release_shuffles(spark)
        packed_df = docs.mapInArrow(
            partial(_pack_kmers, size=size, share=pass_index, buckets=buckets), schema
        )
        pass_results.append(
            store(
                packed_df.groupBy("bucket").applyInArrow(
                    _filter_repeated_kmers, "seed bigint, id bigint, at int"
                )
            )
        )
    return reduce(DataFrame.union, pass_results)


def _pack_kmers(
    batches: Iterator[pa.RecordBatch], size: int, share: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Partition the k-mers of pass ``share`` into buckets of packed arrays.

    Emits each k-mer's first occurrence in a batch, plus all occurrences outside known passages. Only the first is
    partitioned by hash. The rest are distributed evenly so that a frequent k-mer does not cause skew.
    """
    for batch in batches:
        batch = batch.sort_by("id")
        word_buffers, spans = batch["words"].to_pylist(), batch["spans"]
        offsets = lengths_to_offsets(
            [len(buffer) // WORD_DTYPE.itemsize for buffer in word_buffers]
        )
        words = np.frombuffer(b"".join(word_buffers), WORD_DTYPE)
        states = np.full(len(words), _OPEN, np.int8)
        for (start, stop), doc_spans in zip(
            pairwise(offsets.tolist()), spans.to_pylist()
        ):
            for span in doc_spans or ():
                states[start:stop][span["start"] : span["end"] - size + 1] = _EXPLAINED

        kmer_starts = _select_kmers_for_pass(words, offsets, size, share)
        kmers = hash_shingles_at(words, kmer_starts, size)
        states = states[kmer_starts]
        first_indices = _min_by_key(kmers, np.arange(len(kmers)))
        is_duplicate = first_indices != np.arange(len(kmers))
        is_open_duplicate = is_duplicate & (states == _OPEN)
        states[is_open_duplicate] = states[first_indices[is_open_duplicate]] = _REPEATED
        bucket_ids = (
            np.where(is_duplicate, kmer_starts, (kmers >> 32).view(np.int64)) % buckets
        )
        emit_indices = np.flatnonzero(~is_duplicate | is_open_duplicate)
        bucket_ids, emit_indices = distinct_pairs(
            bucket_ids[emit_indices], emit_indices
        )

        row_indices = np.repeat(
            np.arange(len(batch), dtype=np.int32),
            np.diff(np.searchsorted(kmer_starts, offsets)),
        )[emit_indices]
        fields = (
            kmers[emit_indices],
            batch["id"].to_numpy()[row_indices],
            kmer_starts[emit_indices] - offsets[row_indices],
            states[emit_indices],
        )
        bucket_starts = np.flatnonzero(is_run_start(bucket_ids))
        columns = {"bucket": pa.array(bucket_ids[bucket_starts], pa.int32())}
        for (name, dtype), values in zip(_PACKED_KMER_DTYPES.items(), fields):
            byte_offsets = (
                np.append(bucket_starts, len(emit_indices)) * dtype.itemsize
            ).astype(np.int32)
            buffers = [
                None,
                pa.py_buffer(byte_offsets),
                pa.py_buffer(values.astype(dtype)),
            ]
            columns[name] = pa.Array.from_buffers(
                pa.binary(), len(bucket_starts), buffers
            )
        yield pa.record_batch(columns)


def _select_kmers_for_pass(
    words: np.ndarray, offsets: np.ndarray, size: int, share: int
) -> np.ndarray:
    """Return the start indices of the k-mers assigned to pass ``share``.

    Assignment uses the sum of the word hashes, so each k-mer is hashed in only one pass.
    """
    sums = words.copy()
    for step in range(1, size):
        sums[:-step] += words[step:]
    in_pass = sums // (np.iinfo(WORD_DTYPE).max // _PASSES + 1) == share
    tail_lengths = np.minimum(np.diff(offsets), size - 1)
    in_pass[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    return np.flatnonzero(in_pass)


def _filter_repeated_kmers(bucket: pa.Table) -> pa.Table:
    """Return a bucket's repeated k-mers outside known passages, plus their occurrences in the earliest document."""
    seeds, ids, positions, states = (
        np.frombuffer(b"".join(bucket[name].to_pylist()), dtype)
        for name, dtype in _PACKED_KMER_DTYPES.items()
    )
    in_earliest_doc = ids == _min_by_key(seeds, ids)
    keep_mask = (states == _REPEATED) | ((states == _OPEN) & ~in_earliest_doc)
    keep_mask |= in_earliest_doc & np.asarray(
        pc.is_in(seeds, pa.array(seeds[keep_mask]))
    )
    return pa.table(
        {"seed": seeds[keep_mask], "id": ids[keep_mask], "at": positions[keep_mask]}
    )


def _min_by_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each element, return the minimum value among all elements with the same key."""
    order = np.argsort(keys)
    minima = np.empty_like(values)
    is_group_start = is_run_start(keys[order])
    minima[order] = np.minimum.reduceat(values[order], np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]
    return minima


def _build_seed_lists(
    row_indices: np.ndarray,
    seeds: np.ndarray,
    positions: np.ndarray,
    window: int,
    row_count: int,
) -> pa.Array:
    order = np.lexsort([positions, seeds, row_indices])
    row_indices = row_indices[order]
    seeds = seeds[order].view(np.int64)
    positions = positions[order].astype(np.int32)
    is_first = is_run_start(row_indices, seeds)
    entries = pa.StructArray.from_arrays(
        [seeds, positions, positions[is_first][np.cumsum(is_first) - 1]],
        ["seed", "at", "first_at"],
    )
    # When a k-mer repeats within a document, only its first and last occurrences in each window are needed.
    is_first_in_window = is_run_start(row_indices, seeds, positions // window)
    keep_mask = is_first_in_window | np.roll(is_first_in_window, -1)
    return group_values_by_row(
        row_indices[keep_mask], entries.filter(keep_mask), row_count
    )


def _find_window_minima(
    values: np.ndarray, offsets: np.ndarray, window: int
) -> np.ndarray:
    """Return the indices of values that are the minimum of at least one sliding ``window`` within their document."""
    padded_indices = concat_ranges(
        offsets[:-1] + np.arange(len(offsets) - 1), np.diff(offsets)
    )
    # Documents are separated by zero padding, so a window that crosses a boundary selects none of their values.
    rolling = np.zeros(len(values) + len(offsets) + 2 * window, values.dtype)
    rolling[padded_indices + window - 1] = values
    for reducer in (np.minimum, np.maximum):
        width = 1
        while step := min(width, window - width):
            rolling = reducer(rolling[:-step], rolling[step:])
            width = width + step
    return np.flatnonzero(rolling[padded_indices] == values)
