"""Tests for word splitting, hashing and offsets in text blocks."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tablemill.llm.texts import (
    BLOCK_BYTES,
    NOT_SPACE,
    TextBlock,
    shingles,
    iter_text_batches,
)
from tablemill.llm.word_cache import WordCache

TEXTS = st.lists(st.text("ab\0é🙂 \n", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_words_map_back_to_code_points_and_hash_by_content(texts):
    block = TextBlock.of(pa.array(texts, pa.string()))
    words = block.words(NOT_SPACE)
    expected = [word for text in texts for word in text.split()]
    spans = zip(
        words.rows,
        block.code_points(words.starts),
        block.code_points(words.starts + words.lengths),
    )
    assert [texts[row][start:end] for row, start, end in spans] == expected
    assert words.to_arrow().to_pylist() == [word.encode() for word in expected]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_shingles_do_not_cross_text_boundaries(texts, size):
    words = TextBlock.of(pa.array(texts, pa.string())).words(NOT_SPACE)
    hashes, offsets = shingles(words.hashes(), words.offsets, size)
    tokenized = [tuple(text.split()) for text in texts]
    expected = [
        tokens[start : start + size]
        for tokens in tokenized
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    ]
    assert offsets[-1] == len(hashes) == len(expected)
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_batching_preserves_order_and_does_not_split_texts():
    texts = ["a" * (BLOCK_BYTES // 3)] * 5 + [None, "b" * (2 * BLOCK_BYTES), "c"]
    batches = [batch.to_pylist() for batch in iter_text_batches(pa.array(texts))]
    assert len(batches) == 3
    assert sum(batches, []) == [text or "" for text in texts]


def test_word_cache_eviction_does_not_change_results():
    encoded_words = []

    def encode_as_bytes(words):
        encoded_words.extend(words)
        return np.array(list(b"".join(words))), np.array(list(map(len, words)))

    cache = WordCache(encode_as_bytes, slot_bits=5, pool_ids=200)
    for batch in np.random.default_rng(1).zipf(1.5, (100, 2, 10)):
        texts = [" ".join(f"word-number-{number}" for number in row) for row in batch]
        token_ids = cache.token_ids(TextBlock.of(pa.array(texts)).words(NOT_SPACE))
        assert token_ids.to_pylist() == [
            list(text.replace(" ", "").encode()) for text in texts
        ]
    assert (
        len(set(encoded_words)) < len(encoded_words) < 1_000 and len(cache.pool) < 600
    )
