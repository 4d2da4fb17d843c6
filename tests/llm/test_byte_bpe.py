"""Test segment-tree BPE merging against tiktoken."""

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tablemill.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode_tokens,
    encode_texts,
    read_ranks,
)
from tablemill.llm.merge_trees import MergeRanks
from tablemill.llm.queries import BYTE_RANKS, byte_bpe_round_trip, get_vocabulary_path
from tests.llm.brute_force import sha256
from tests.support import assert_same_rows, table


@pytest.fixture(scope="module")
def merges():
    return MergeRanks(read_ranks(get_vocabulary_path(BYTE_RANKS)))


@pytest.fixture(scope="module")
def library(merges):
    return tiktoken.Encoding(
        "split", pat_str=SPLIT_PATTERN, mergeable_ranks=merges.ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def unsplit_library(merges):
    return tiktoken.Encoding(
        "unsplit", pat_str=r"(?s).+", mergeable_ranks=merges.ranks, special_tokens={}
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.builds(
            str.__mul__,
            st.text("aehnt =é日", max_size=12),
            st.sampled_from([1, 2, 7, 64]),
        ),
        max_size=8,
    )
)
def test_merge_all_matches_tiktoken_for_short_and_long_pieces(
    merges, unsplit_library, pieces
):
    token_ids, token_counts = merges.merge_all([piece.encode() for piece in pieces])
    expected = [unsplit_library.encode_ordinary(piece) for piece in pieces]
    assert (token_ids.tolist(), token_counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_every_token_encodes_to_its_own_id(merges):
    tokens = list(filter(None, merges.ranks))
    assert merges.merge_all(tokens)[0].tolist() == [
        merges.ranks[token] for token in tokens
    ]


def test_exact_vocabulary_match_bypasses_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
    assert MergeRanks(ranks).merge_all([b"abc", b"abcd"])[0].tolist() == [256, *b"abcd"]


@pytest.mark.parametrize("split", [True, False])
def test_encoding_matches_tiktoken_for_whitespace_and_contractions(
    spark, merges, library, unsplit_library, split
):
    fragments = [
        *"  \n\t's1.é",
        "\N{NO-BREAK SPACE}",
        "\N{EM SPACE}",
        "\x1c",
        "\0",
        "'ll",
        "the",
    ]
    texts = [
        "".join(fragments[i] for i in indices)
        for indices in np.random.default_rng(1).integers(0, len(fragments), (3_000, 9))
    ]
    docs_df = table(spark, [(text,) for text in texts], "text string")
    rows = encode_texts(
        docs_df, merges.ranks, pattern=SPLIT_PATTERN if split else r"(?s).+"
    ).collect()
    assert_same_rows(
        rows,
        [
            (text, (library if split else unsplit_library).encode_ordinary(text))
            for text in texts
        ],
    )


def test_preserves_duplicate_rows_and_decodes_invalid_ids_to_replacement_characters(
    spark, merges
):
    encoded_df = encode_texts(
        table(spark, [("a",), ("a",)], "text string"), merges.ranks
    )
    assert encoded_df.collect() == [("a", [merges.ranks[b"a"]])] * 2
    edge_case_ids = [merges.ranks[b"a"], None, -5, 10**6]
    tokens_df = table(
        spark, [(1, None), (2, []), (3, edge_case_ids)], "id int, token_ids array<int>"
    )
    decoded_df = decode_tokens(tokens_df, merges.ranks).selectExpr(
        "id", "string(decoded)"
    )
    assert_same_rows(decoded_df.collect(), [(1, ""), (2, ""), (3, "a" + "�" * 3)])
