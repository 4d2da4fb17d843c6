"""Detection of exact and fuzzy repeated passages across documents using seed-chain-align.

1. Each document is seeded with minimizers: the minimum hash in every window of word k-mers.
2. Each seed is joined only to its first occurrence in the corpus, so a passage in n documents yields n matches, not n^2.
3. The matches between a document and each source are chained colinearly, with a gap penalty.
4. The words around each chain are fetched from both documents and aligned.
5. A passage made up of common lines may have no seed that points to a document containing all of it. The steps are
   therefore repeated around the seeds not yet covered, using every k-mer of the minimum passage length as a seed.
6. Edits may leave no exact run as long as a seed. The steps are therefore repeated once more outside the detected
   passages, using every four-word k-mer as a seed, which is the minimum an alignment needs to extend past an edit.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    desc,
    element_at,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tablemill.functions.columns import as_column
from tablemill.llm.chaining import (
    MIN_GAIN_MATCHES,
    Alignment,
    Match,
    align_chain,
    align_short_matches,
    chain_matches,
    get_lookahead_words,
    count_extension_matches,
    which_may_gain,
)
from tablemill.llm.seeds import (
    WORD_DTYPE,
    compute_dense_seeds,
    find_shared_seeds,
    find_short_anchors,
    compute_sparse_seeds,
)
from tablemill.llm.spans import replace_spans
from tablemill.llm.tasks import release_shuffles, unique_column_name, to_valid_utf8
from tablemill.llm.texts import NOT_SPACE, TextBlock, is_run_start, lengths_to_offsets
from tablemill.operators.joins import lookup_join
from tablemill.session import limit_arrow_batch_size
from tablemill.sources.scratch import store

# Consecutive anchors on one diagonal: (first anchor position, source id, its position in the source, last anchor position).
AnchorRun = tuple[int, int, int, int]

_MAX_SHORT_ANCHOR_SOURCES = 4
# Short seeds also match by chance, so their many chains are aligned in several passes to bound the shuffle file size.
_KMER_PASSES = 3
# Maximum number of words for batched match extension. Matches that extend further are aligned individually.
_BATCHED_WORDS = 64
_CHAINS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "source": pa.int64(),
            "matches": pa.list_(pa.list_(pa.int32())),
            "back": pa.int32(),
            "on": pa.int32(),
        }
    )
)
_ALIGNMENTS_ARROW_TYPE = pa.list_(
    pa.struct(dict.fromkeys(Alignment._fields, pa.int32()))
)


@dataclass(frozen=True)
class PassageSettings:
    """Thresholds and search parameters for repeated passage detection.

    A passage has at least ``min_words`` matching words. Initial seeds are ``seed_words`` long, and one is kept from every
    ``window`` consecutive k-mers, so every exact repeat of ``seed_words + window - 1`` words contains a seed. Regions they
    leave uncovered are reseeded at every word. Chaining applies a penalty of ``gap_cost`` per skipped word. Alignment
    extends ``reach`` words beyond the last shared seed and stops once the score falls ``max_drop`` below its best (X-drop).
    """

    min_words: int = 50
    seed_words: int = 10
    window: int = 16
    gap_cost: float = 0.1
    reach: int = 100
    max_drop: int = 16


def find_repeated_passages(
    docs: DataFrame,
    settings: PassageSettings = PassageSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row for each passage that a document shares with a document of smaller id.

    The passage spans words [``first_word``, ``end_word``) of ``doc_id``. It aligns with words [``source_first_word``,
    ``source_end_word``) of ``source_doc_id`` with ``edits`` word edits; ``identity`` is the unedited fraction.
    Passages contained in another passage of the same document are dropped; for equal spans, the smallest source is kept.
    Every exact repeat of ``min_words`` is covered, except for less than one window of words next to a reported passage.
    A fuzzy repeat is aligned if its source is the first document to contain any of its runs of four unedited words.

    Text is split on ASCII whitespace, and A to Z are lowercased. Null, empty and short texts have no passages, and
    repeats within a document are not detected. Ids must be integers that identify a text: rows with a null id are
    dropped, and duplicate rows count once. Other columns are ignored. The texts are read once and never shuffled.
    """
    texts_df = docs.select(
        as_column(doc_id).cast("bigint").alias("id"), as_column(text).alias("text")
    )
    seed_params = settings.seed_words, settings.window, settings.min_words
    seeded_df = compute_sparse_seeds(
        texts_df.where(col("id").isNotNull()), *seed_params
    )
    shared_seeds_df = store(find_shared_seeds(seeded_df))
    chains_df = _build_chains(shared_seeds_df, settings)
    release_shuffles(docs.sparkSession)
    passages_df = store(_align_chains(chains_df, seeded_df, settings))
    release_shuffles(docs.sparkSession)

    is_covered = (shared_seeds_df["id"] == passages_df["id"]) & shared_seeds_df[
        "at"
    ].between(passages_df["start"], passages_df["end"] - settings.seed_words)
    uncovered_seeds_df = (
        shared_seeds_df.where("id > source")
        .join(passages_df, is_covered, "left_anti")
        .select("seed")
        .distinct()
    )
    seed_positions_df = lookup_join(
        shared_seeds_df,
        uncovered_seeds_df.withColumn("wanted", lit(True)),
        ["seed"],
        ["id"],
    )
    reseeded_df = compute_dense_seeds(seeded_df, seed_positions_df, *seed_params)
    release_shuffles(docs.sparkSession)
    # Each dense seed is already a full-length passage, so there is no need to chain across gaps.
    dense_settings = replace(
        settings, seed_words=settings.min_words, window=1, gap_cost=2**31
    )
    chains_df = _build_chains(find_shared_seeds(reseeded_df), dense_settings)
    release_shuffles(docs.sparkSession)
    passages_df = passages_df.union(
        store(_align_chains(chains_df, reseeded_df, dense_settings))
    )
    release_shuffles(docs.sparkSession)
    passages_df = passages_df.union(
        _find_fuzzy_passages(seeded_df, passages_df, settings)
    )

    sort_keys = "start", desc("end"), "source", "edits", "source_start", "source_end"
    preceding_window = (
        Window.partitionBy("id")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    outermost_df = passages_df.withColumn(
        "covered", F.max("end").over(preceding_window)
    ).where("covered is null or covered < end")
    length = greatest(
        col("end") - col("start"), col("source_end") - col("source_start")
    )
    return outermost_df.select(
        col("id").alias("doc_id"),
        col("start").alias("first_word"),
        col("end").alias("end_word"),
        col("source").alias("source_doc_id"),
        col("source_start").alias("source_first_word"),
        col("source_end").alias("source_end_word"),
        "edits",
        (1 - col("edits") / length).alias("identity"),
    )


def remove_passages(
    docs: DataFrame, passages: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove the passages returned by ``find_repeated_passages`` from the texts, keeping only first occurrences.

    All rows and columns are preserved. Texts without a passage, including nulls, are unchanged.
    """
    limit_arrow_batch_size(docs.sparkSession)
    join_key = unique_column_name(docs, "_id")
    ranges_col = unique_column_name(docs, "_cuts")
    word_ranges = collect_list(array("first_word", "end_word"))
    ranges_df = passages.groupBy(col("doc_id").alias(join_key)).agg(
        word_ranges.alias(ranges_col)
    )

    def remove_ranges(
        content: str | None, ranges: list[list[int]] | None
    ) -> str | None:
        if not (content and ranges):
            return content
        block = TextBlock.of(pa.array([content]))
        words = block.words(NOT_SPACE)
        valid_ranges = [
            (first, end - 1) for first, end in ranges if end <= len(words.starts)
        ]
        first, last = np.array(valid_ranges, int).reshape(-1, 2).T
        starts = block.code_points(words.starts[first])
        ends = block.code_points((words.starts + words.lengths)[last])
        return replace_spans(
            content, [("", start, end) for start, end in zip(starts, ends)]
        )

    def remove_ranges_batch(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        return pa.array(
            list(map(remove_ranges, texts.to_pylist(), ranges.to_pylist())), pa.string()
        )

    joined_df = docs.join(
        ranges_df, as_column(doc_id).cast("bigint") == col(join_key), "left"
    )
    return joined_df.withColumn(
        text, arrow_udf(remove_ranges_batch, "string")(to_valid_utf8(text), ranges_col)
    ).drop(join_key, ranges_col)


def _find_fuzzy_passages(
    seeded_df: DataFrame, passages_df: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return the alignments around all shared runs of ``MIN_GAIN_MATCHES`` words outside the ``complete`` passages."""
    short_settings = replace(
        settings, seed_words=min(MIN_GAIN_MATCHES, settings.min_words), window=1
    )
    known_spans_df = store(
        passages_df.where("complete")
        .groupBy("id")
        .agg(collect_set(struct("start", "end")).alias("spans"))
    )
    chains_df = _build_chains(
        find_short_anchors(
            seeded_df,
            known_spans_df,
            short_settings.seed_words,
            short_settings.min_words,
        ),
        short_settings,
    )
    release_shuffles(seeded_df.sparkSession)

    # Known passages contain no short seeds, so an adjacent chain's extension limits must span them.
    (start, end), max_distance = _chain_bounds(0), settings.min_words
    adjacent_spans = F.filter(
        "spans",
        lambda span: (span["end"] >= start - max_distance)
        & (span["start"] <= end + max_distance),
    )
    left_limit = greatest("back", start - array_min(adjacent_spans["start"]))
    right_limit = greatest("on", array_max(adjacent_spans["end"]) - end)
    extended_df = store(
        chains_df.join(known_spans_df, "id", "left")
        .withColumns({"back": left_limit, "on": right_limit})
        .drop("spans")
    )
    aligner = partial(align_short_matches, min_words=settings.min_words)
    aligned_dfs = []
    for bucket in range(_KMER_PASSES):
        release_shuffles(seeded_df.sparkSession)
        aligned_dfs.append(
            store(
                _align_chains(
                    extended_df.where(pmod(xxhash64("id"), _KMER_PASSES) == bucket),
                    seeded_df,
                    short_settings,
                    aligner,
                )
            )
        )
    return reduce(DataFrame.union, aligned_dfs)


def _build_chains(shared_seeds_df: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return chains of ``matches`` between ``id`` and ``source``, with left (``back``) and right (``on``) extension limits.

    A document has at most one anchor per word, so collecting its anchors takes no more memory than its text.
    """
    max_segment_gap = settings.min_words + settings.seed_words
    max_step = (
        min(settings.seed_words + settings.window, max_segment_gap)
        if settings.seed_words < settings.min_words
        else 0
    )

    def chain_document(runs: list[AnchorRun]) -> list[tuple]:
        if settings.seed_words >= settings.min_words:
            runs = _find_minimal_cover(runs, settings.seed_words)
        split_points = [
            i
            for i in range(1, len(runs))
            if runs[i][0] - runs[i - 1][3] > max_segment_gap
        ]
        segments = [
            runs[start:stop] for start, stop in pairwise([0, *split_points, len(runs)])
        ]
        return [
            chain
            for segment in segments
            for chain in _add_extension_limits(
                _chain_segment_anchors(segment, settings), settings
            )
        ]

    def chain_batch(anchor_lists: pa.Array) -> pa.Array:
        return pa.array(
            list(map(chain_document, _merge_anchor_runs(anchor_lists, max_step))),
            _CHAINS_ARROW_TYPE,
        )

    chain_udf = arrow_udf(
        chain_batch, from_arrow_type(_CHAINS_ARROW_TYPE)
    ).asNondeterministic()
    anchors_df = shared_seeds_df.where("id > source")
    doc_anchors_df = anchors_df.groupBy("id").agg(
        collect_set(struct("at", "source", "source_at")).alias("anchors")
    )
    return store(
        doc_anchors_df.select("id", chain_udf("anchors").alias("chains")).select(
            "id", inline("chains")
        )
    )


def _merge_anchor_runs(
    anchor_lists: pa.Array, max_step: int
) -> Iterator[list[AnchorRun]]:
    """Sort each list of anchors and merge consecutive anchors on the same diagonal that are at most ``max_step`` apart."""
    rows = anchor_lists.value_parent_indices().to_numpy()
    fields = [field.to_numpy() for field in anchor_lists.flatten().flatten()]
    order = np.lexsort([fields[2], fields[1], rows.astype(np.int64) << 32 | fields[0]])
    pos, source, source_pos = (field[order] for field in fields)
    is_start = is_run_start(rows, source, pos - source_pos) | (
        np.diff(pos, prepend=0) > max_step
    )
    runs = list(
        zip(
            *(
                column.tolist()
                for column in (
                    pos[is_start],
                    source[is_start],
                    source_pos[is_start],
                    pos[np.roll(is_start, -1)],
                )
            )
        )
    )
    offsets = np.searchsorted(rows[is_start], np.arange(len(anchor_lists) + 1)).tolist()
    return (runs[start:stop] for start, stop in pairwise(offsets))


def _find_minimal_cover(anchors: list[AnchorRun], length: int) -> list[AnchorRun]:
    """Return the smallest subset of sorted, passage-length anchors that covers the same words."""
    cover = anchors[:1]
    for anchor, next_anchor in zip(anchors[1:], [*anchors[2:], None]):
        if next_anchor is None or next_anchor[0] > cover[-1][0] + length:
            cover.append(anchor)
    return cover


def _chain_segment_anchors(
    anchors: list[AnchorRun], settings: PassageSettings
) -> list[tuple[int, list[Match]]]:
    """Merge consecutive anchors on the same diagonal into matches, then chain the matches of each source."""
    seed_length = settings.seed_words
    matches_by_source = defaultdict(list)
    for pos, source, source_pos, last_pos in anchors:
        matches = matches_by_source[source]
        gap = pos - matches[-1].end if matches else pos
        if (
            matches
            and gap <= settings.window
            and pos - source_pos == matches[-1].start - matches[-1].source_start
        ):
            matches[-1] = Match(
                *matches[-1][:2], last_pos + seed_length - matches[-1].start
            )
        else:
            overlap = max(-gap, 0)
            matches.append(
                Match(
                    pos + overlap,
                    source_pos + overlap,
                    last_pos + seed_length - pos - overlap,
                )
            )
    return [
        (source, chain)
        for source, source_matches in matches_by_source.items()
        for chain in chain_matches(source_matches, settings.gap_cost)
    ]


def _add_extension_limits(
    chains: list[tuple[int, list[Match]]], settings: PassageSettings
) -> Iterator[tuple]:
    """Yield each chain in a segment with the number of words to align before and after it.

    A passage may continue through common lines whose seeds point to other sources, so the longest chains extend to the
    next long chain or the segment boundary. The total extension still grows only linearly with the segment length.
    """
    chains = sorted(chains, key=lambda entry: entry[1][0].start - entry[1][-1].end)
    spans = [(chain[0].start, chain[-1].end) for _, chain in chains]
    long_spans = [span for span in spans if span[1] - span[0] >= settings.min_words]
    left_bounds = sorted(
        [min(start for start, _ in spans), *(end for _, end in long_spans)]
    )
    right_bounds = sorted(
        [max(end for _, end in spans), *(start for start, _ in long_spans)]
    )
    for rank, ((source, chain), (start, end)) in enumerate(zip(chains, spans)):
        left_limit = right_limit = settings.reach
        if rank < len(long_spans) + _MAX_SHORT_ANCHOR_SOURCES:
            left_limit += start - left_bounds[bisect_right(left_bounds, start) - 1]
            right_limit += right_bounds[bisect_left(right_bounds, end)] - end
        yield source, chain, left_limit, right_limit


def _chain_bounds(side: int) -> tuple[Column, Column]:
    """Return the start and end of a chain of ``matches`` in the document (side 0) or in its source (side 1)."""
    first = col("matches")[0]
    last = element_at("matches", -1)
    return first[side], last[side] + last[2]


def _prefilter_chains(
    matches: pa.Array,
    doc_context: pa.Array,
    source_context: pa.Array,
    settings: PassageSettings,
) -> np.ndarray:
    """Return a mask that is False for single-match chains that are too short and cannot be extended at either end."""
    lookahead = get_lookahead_words(settings.max_drop)
    if lookahead > settings.reach:
        return np.ones(len(matches), bool)
    chain_offsets = matches.offsets.to_numpy()
    steps = np.arange(lookahead).reshape(-1, 1)
    *starts, lengths = (
        matches.values.flatten().to_numpy().reshape(-1, 3)[chain_offsets[:-1]].T
    )
    is_candidate = (np.diff(chain_offsets) > 1) | (lengths >= settings.min_words)
    flanks = []
    for context, start, pad_value in zip(
        (doc_context, source_context), starts, np.int32([-1, -2])
    ):
        context_starts, buffers = (
            field.to_numpy(zero_copy_only=False) for field in context.flatten()
        )
        words = np.frombuffer(
            b"".join([*buffers, bytes(WORD_DTYPE.itemsize)]), WORD_DTYPE
        )
        sizes = np.fromiter(map(len, buffers), int) // WORD_DTYPE.itemsize
        local_start = start - context_starts
        positions = np.stack([local_start - 1 - steps, local_start + lengths + steps])
        flank_words = words.take(
            lengths_to_offsets(sizes)[:-1] + positions, mode="clip"
        )
        flanks.append(
            np.where((positions >= 0) & (positions < sizes), flank_words, pad_value)
        )
        is_candidate |= local_start + lengths > sizes
    may_extend_left, may_extend_right = map(which_may_gain, *flanks)
    return is_candidate | may_extend_left | may_extend_right


def _check_extended_length(
    matches: pa.Array,
    doc_context: pa.Array,
    source_context: pa.Array,
    settings: PassageSettings,
) -> np.ndarray:
    """Return a mask that is False for single-match chains with fewer than ``min_words`` matching words after extension."""
    chain_offsets = matches.offsets.to_numpy()
    width = _BATCHED_WORDS
    *starts, lengths = (
        matches.values.flatten().to_numpy().reshape(-1, 3)[chain_offsets[:-1]].T
    )
    is_candidate = (np.diff(chain_offsets) > 1) | (lengths >= settings.min_words)
    flanks = []
    short_idx = np.flatnonzero(~is_candidate)
    for context, start, pad_value in zip(
        (doc_context, source_context), starts, np.int32([-1, -2])
    ):
        context_starts, buffers = (
            field.to_numpy(zero_copy_only=False) for field in context.flatten()
        )
        padding = bytes(width * WORD_DTYPE.itemsize)
        windows = sliding_window_view(
            np.frombuffer(b"".join([padding, *buffers, padding]), WORD_DTYPE), width
        )
        sizes = np.fromiter(map(len, buffers), int) // WORD_DTYPE.itemsize
        is_candidate |= start - context_starts + lengths > sizes
        local_start, local_end = (
            np.minimum(pos - context_starts, sizes)[short_idx]
            for pos in (start, start + lengths)
        )
        buffer_offsets = lengths_to_offsets(sizes)[short_idx]
        flank_lengths = np.concatenate([local_start, sizes[short_idx] - local_end])
        flank_words = np.vstack(
            [
                windows[buffer_offsets + local_start, ::-1],
                windows[buffer_offsets + local_end + width],
            ]
        )
        flanks.append(
            np.where(
                np.arange(width) < flank_lengths.reshape(-1, 1), flank_words, pad_value
            )
        )
    extension_matches = (
        count_extension_matches(*flanks, settings.max_drop).reshape(2, -1).sum(axis=0)
    )
    is_candidate[short_idx] |= (
        lengths[short_idx] + extension_matches >= settings.min_words
    )
    return is_candidate


def _align_chains(
    chains_df: DataFrame,
    seeded_df: DataFrame,
    settings: PassageSettings,
    aligner: Callable = align_chain,
) -> DataFrame:
    """Return the alignments along each chain.

    Each chain carries only the words within its extension limits, regardless of document length. An alignment that ends
    close to a limit may continue beyond it, so it is not marked ``complete``.
    """

    def slice_context(side: int) -> Column:
        chain_start, chain_end = _chain_bounds(side)
        start = greatest(chain_start - col("back"), lit(0))
        word_count = chain_end + col("on") - start
        context_words = substring(
            "words", start * WORD_DTYPE.itemsize + 1, word_count * WORD_DTYPE.itemsize
        )
        return struct(start.alias("start"), context_words.alias("words"))

    def align_row(
        matches: list[list[int]],
        doc_offset: int,
        doc_words: bytes,
        source_offset: int,
        source_words: bytes,
    ) -> list[tuple]:
        chain = [
            Match(start - doc_offset, source_start - source_offset, length)
            for start, source_start, length in matches
        ]
        sequences = memoryview(doc_words).cast(WORD_DTYPE.char), memoryview(
            source_words
        ).cast(WORD_DTYPE.char)
        return [
            (
                start + doc_offset,
                end + doc_offset,
                source_start + source_offset,
                source_end + source_offset,
                edits,
            )
            for start, end, source_start, source_end, edits in aligner(
                *sequences, chain, settings.max_drop
            )
            if max(end - start, source_end - source_start) - edits >= settings.min_words
        ]

    def align_batch(
        matches: pa.Array, doc_context: pa.Array, source_context: pa.Array
    ) -> pa.Array:
        is_candidate = _prefilter_chains(matches, doc_context, source_context, settings)
        if is_candidate.any():
            candidate_columns = (
                column.filter(is_candidate)
                for column in (matches, doc_context, source_context)
            )
            is_candidate[np.flatnonzero(is_candidate)] = _check_extended_length(
                *candidate_columns, settings
            )
        if not is_candidate.any():
            return pa.nulls(len(matches), _ALIGNMENTS_ARROW_TYPE)
        matches, doc_context, source_context = (
            column.filter(is_candidate)
            for column in (matches, doc_context, source_context)
        )
        flat_matches = matches.values.flatten().to_numpy().reshape(-1, 3).tolist()
        match_lists = (
            flat_matches[start:stop]
            for start, stop in pairwise(matches.offsets.to_numpy().tolist())
        )
        fields = (
            field.to_numpy(zero_copy_only=False).tolist()
            for context in (doc_context, source_context)
            for field in context.flatten()
        )
        results = pa.array(
            list(map(align_row, match_lists, *fields)), _ALIGNMENTS_ARROW_TYPE
        )
        return results.take(pa.array(np.cumsum(is_candidate) - 1, mask=~is_candidate))

    align_udf = arrow_udf(
        align_batch, from_arrow_type(_ALIGNMENTS_ARROW_TYPE)
    ).asNondeterministic()
    words_df = seeded_df.select("id", "words")
    with_source_df = chains_df.join(
        words_df.withColumnRenamed("id", "source"), "source"
    ).withColumn("theirs", slice_context(1))
    contexts_df = (
        with_source_df.drop("words")
        .join(words_df, "id")
        .withColumn("own", slice_context(0))
        .drop("words")
    )
    (chain_start, chain_end), margin = _chain_bounds(0), settings.reach // 2
    limits = (chain_start - col("back") + margin).alias("low"), (
        chain_end + col("on") - margin
    ).alias("high")
    aligned_df = contexts_df.withColumn("found", align_udf("matches", "own", "theirs"))
    passages_df = aligned_df.select("id", "source", *limits, inline("found"))
    return passages_df.withColumn(
        "complete", expr("low <= start and end <= high")
    ).drop("low", "high")
