"""Tests for Re-Pair grammar compression and grammar-compressed token files."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablemill.llm.grammar import Grammar
from tablemill.llm.queries import (
    WORD_TOKENIZER,
    grammar_token_files,
    get_vocabulary_path,
)
from tablemill.llm.token_files import read_documents, read_tokens, write_token_files
from tablemill.sources.versions import resolve_current_version
from tests.support import table

REPEATED_TOKEN_SEQUENCES = st.builds(
    list.__mul__,
    st.lists(st.sampled_from([0, 1, 2, 65_530, 70_000]), max_size=4),
    st.integers(1, 30),
)


@settings(deadline=None, max_examples=200)
@given(st.lists(REPEATED_TOKEN_SEQUENCES, max_size=8), st.data())
def test_serialized_grammar_round_trips_any_range(sequences, data):
    token_ids = sum(sequences, [])
    grammar = Grammar.from_bytes(
        Grammar.compress(np.array(token_ids, np.int32)).to_bytes()
    )
    start, stop = sorted(data.draw(st.integers(0, len(token_ids))) for _ in range(2))
    assert grammar.extract(0, len(grammar)).tolist() == token_ids
    assert grammar.extract(start, stop).tolist() == token_ids[start:stop]


def test_repeated_sequences_compress_into_nested_rules():
    grammar = Grammar.compress(
        np.tile(np.random.default_rng(1).integers(0, 50_000, 500), 40)
    )
    assert (
        len(grammar.sequence) < 100
        and len(grammar.rules) < 600
        and grammar.lengths.max() >= 500
    )


@pytest.mark.usefixtures("at_scale")
def test_random_access_to_documents_and_token_ranges_across_shards(spark, tmp_path):
    rows = [(None, "no id"), (0, None), (1, "Same id"), (1, "same id"), (1, "same id")]
    rows += [(doc_id, f"Document  {doc_id} of many, " * 3) for doc_id in range(2, 60)]
    tokenizer_file = get_vocabulary_path("byte_bpe_50k.json")
    path = str(tmp_path)
    write_token_files(
        table(spark, rows, "doc_id int, text string"),
        path,
        tokenizer_file,
        50_256,
        shard_tokens=50,
    )
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, 50_256]) for doc_id, text in rows
    ]
    all_tokens = [token for _, ids in expected for token in ids]

    assert (
        read_documents(spark, path).orderBy("start").drop("start").collect() == expected
    )
    docs_in_range = (
        read_documents(spark, path, between=(10, 20)).orderBy("start").collect()
    )
    assert [
        (row.doc_id, all_tokens[row.start : row.start + len(row.token_ids)])
        for row in docs_in_range
    ] == expected[13:24]
    assert [row.token_ids for row in docs_in_range] == [
        ids for _, ids in expected[13:24]
    ]
    chunks = read_tokens(spark, path, 123, 456).orderBy("start").collect()
    assert (
        len(chunks) > 3
        and [token for row in chunks for token in row.token_ids] == all_tokens[123:456]
    )


@pytest.mark.usefixtures("at_scale")
def test_duplicate_rows_are_encoded_across_multiple_tasks(spark, tmp_path):
    duplicates_df = spark.range(0, 800, 1, 8).selectExpr(
        "7 as doc_id", "'one row' as text"
    )
    path = str(tmp_path)
    write_token_files(duplicates_df, path, get_vocabulary_path(WORD_TOKENIZER), 2)
    tokens_per_task = (
        spark.read.parquet(resolve_current_version(spark, path))
        .groupBy("part")
        .sum("n_tokens")
        .collect()
    )
    assert max(num_tokens for _, num_tokens in tokens_per_task) <= 600
    assert sorted(row.start for row in read_documents(spark, path).collect()) == list(
        range(0, 2_400, 3)
    )
