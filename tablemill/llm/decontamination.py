"""Detect benchmark questions and answers in a corpus using a word-level Aho-Corasick automaton.

Benchmark and corpus are normalised the same way: A-Z is lowercased, and non-alphanumeric ASCII characters are treated
as word separators. The patterns are word n-grams (windows) from each benchmark item. A document word is a hit if any
occurrence of an n-gram covers it, and hits are mapped back to offsets in the original text.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tablemill.functions.columns import as_column
from tablemill.llm.tasks import map_texts, cache_per_worker, unique_column_name
from tablemill.llm.texts import (
    ALPHANUMERIC,
    TextBlock,
    distinct_pairs,
    is_run_start,
    group_values_by_row,
    concat_ranges,
)
from tablemill.llm.word_automaton import WordAutomaton
from tablemill.sources.scratch import store

WINDOW_WORDS = 10

# The automaton uses about 40 bytes of memory per byte of benchmark text.
AUTOMATON_TEXT_BYTES = 4 * 2**20

_SPANS_SCHEMA = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)
_CONTAMINATION_SCHEMA = (
    f"struct<n_words: bigint, spans: {_SPANS_SCHEMA}, items: array<string>>"
)


class BenchmarkScanner:
    """An automaton over benchmark n-grams, with a mapping from each n-gram to the items that contain it."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int):
        words = TextBlock.of(texts).lower().words(ALPHANUMERIC)
        encoded = pc.dictionary_encode(words.to_arrow())
        self.vocabulary = encoded.dictionary
        ngram_counts = np.where(
            words.counts > 0, np.maximum(words.counts - window + 1, 1), 0
        )
        rows = np.repeat(np.arange(len(texts)), ngram_counts)
        self.automaton, final_states = WordAutomaton.build(
            encoded.indices.to_numpy(),
            concat_ranges(words.offsets[:-1], ngram_counts),
            np.minimum(words.counts, window)[rows],
        )
        self.item_ids = pc.unique(item_ids.drop_null()).sort()
        items = pc.index_in(item_ids, self.item_ids).fill_null(-1).to_numpy()[rows]
        self.final_states, self.final_items = distinct_pairs(
            final_states[items >= 0], items[items >= 0]
        )

    def hits(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count, maximal spans of matched words, and matched benchmark item ids."""
        block = TextBlock.of(texts)
        words = block.lower().words(ALPHANUMERIC)
        word_ids = (
            pc.index_in(words.to_arrow(), self.vocabulary).fill_null(-1).to_numpy()
        )
        match_ends, states = self.automaton.matches(word_ids, words.rows)

        start_counts = np.bincount(
            match_ends + 1 - self.automaton.depth[states], minlength=len(word_ids) + 1
        )
        hit_positions = np.flatnonzero(
            np.cumsum(
                start_counts - np.bincount(match_ends + 1, minlength=len(word_ids) + 1)
            )
        )
        is_span_start = is_run_start(
            hit_positions - np.arange(len(hit_positions)), words.rows[hit_positions]
        )
        first = hit_positions[is_span_start]
        last = hit_positions[np.roll(is_span_start, -1)]
        row_starts = words.offsets[words.rows[first]]
        bounds = block.code_points(
            np.concatenate(
                [words.starts[first], words.starts[last] + words.lengths[last]]
            )
        )
        spans = pa.StructArray.from_arrays(
            [first - row_starts, last + 1 - row_starts, *bounds.reshape(2, -1)],
            ["first_word", "end_word", "start", "end"],
        )

        rows, states = distinct_pairs(words.rows[match_ends], states)
        low, high = (
            np.searchsorted(self.final_states, states, side)
            for side in ("left", "right")
        )
        rows, items = distinct_pairs(
            np.repeat(rows, high - low),
            self.final_items[concat_ranges(low, high - low)],
        )
        fields = [
            words.counts,
            group_values_by_row(words.rows[first], spans, len(block)),
            group_values_by_row(rows, self.item_ids.take(items), len(block)),
        ]
        return pa.StructArray.from_arrays(fields, ["n_words", "spans", "items"])


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    out: str = "contamination",
    item_id: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Scan each full text for benchmark n-grams and add ``out``, a struct of ``n_words``, ``spans`` and ``items``.

    ``spans`` are the maximal runs of matched words, given as word offsets (``first_word``, ``end_word``) and as code
    point offsets in the original text (``start``, ``end``), with exclusive ends. ``items`` are the distinct ids of the
    items with a matching n-gram, as sorted strings. N-grams are generated separately for each ``item_texts`` column,
    such as a question and its answer. A text with fewer than ``window`` words is treated as a single n-gram.

    The benchmark size is computed first. Up to ``automaton_text_bytes``, it is broadcast as one automaton and no
    shuffle is needed. A larger benchmark is hash-partitioned into shards of about that size and scanned in one pass per
    shard, with the same result.

    Null and empty texts have no words, in both the corpus and the benchmark. Items with a null id still match but are
    omitted from ``items``, and duplicate items count once. All rows, including duplicates, and all columns are
    preserved, except that an existing ``out`` column is replaced.
    """
    fields = array(*[as_column(name).cast("string") for name in item_texts])
    items = benchmark.select(
        as_column(item_id).cast("string").alias("id"), explode(fields).alias("text")
    )
    items = items.filter(col("text") != "")
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "id", "text")))).first()[0] or 1
    )
    num_shards = math.ceil(total_bytes / automaton_text_bytes)
    if num_shards > 1:
        items = store(items.distinct())

    def scan_shard(shard: int) -> Column:
        table = items.filter(
            pmod(xxhash64("id", "text"), num_shards) == shard
        ).toArrow()
        scanner = BenchmarkScanner(
            table["id"].combine_chunks(), table["text"].combine_chunks(), window
        )
        get_scanner = cache_per_worker(docs.sparkSession, lambda: scanner)
        return map_texts(
            docs, text, lambda texts: get_scanner().hits(texts), _CONTAMINATION_SCHEMA
        )

    if num_shards == 1:
        return docs.withColumn(out, scan_shard(0))
    join_key, first_col, rest_col = (
        unique_column_name(docs, f"_{out}_{name}")
        for name in ("digest", "own", "further")
    )
    keyed = docs.withColumn(join_key, sha2(as_column(text), 256))
    shard_hits = [
        store(
            keyed.select(join_key, scan_shard(shard).alias("hits"))
            .filter(size("hits.spans") > 0)
            .distinct()
        )
        for shard in range(1, num_shards)
    ]
    hits_by_key = store(
        reduce(DataFrame.union, shard_hits)
        .groupBy(join_key)
        .agg(collect_list("hits").alias(rest_col))
    )
    joined = keyed.withColumn(first_col, scan_shard(0)).join(
        hits_by_key, join_key, "left"
    )
    merged_hits = when(col(rest_col).isNull(), col(first_col)).otherwise(
        _merge(array_append(rest_col, col(first_col)))
    )
    return joined.withColumn(out, merged_hits).drop(join_key, first_col, rest_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows that ``find_contamination`` flags with the given options. Rows with null or empty text are kept."""
    out = unique_column_name(docs, "contamination")
    return (
        find_contamination(docs, benchmark, out=out, **options)
        .filter(size(f"{out}.spans") == 0)
        .drop(out)
    )


def _merge(hits: Column) -> Column:
    """Merge the per-shard hits for one text into the result that a single automaton would produce."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end_word", greatest(last.end_word, span.end_word))
        extended = extended.withField("end", greatest(last.end, span.end))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        return when(span.first_word <= last.end_word, merged).otherwise(
            array_append(acc, span)
        )

    return struct(
        hits[0]["n_words"].alias("n_words"),
        aggregate(
            sort_array(flatten(hits["spans"])), array().cast(_SPANS_SCHEMA), merge_span
        ).alias("spans"),
        sort_array(array_distinct(flatten(hits["items"]))).alias("items"),
    )
