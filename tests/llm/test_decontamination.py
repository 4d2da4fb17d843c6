"""Tests for benchmark decontamination using a word-level automaton."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablemill.llm.decontamination import drop_contaminated, find_contamination
from tablemill.llm.queries import benchmark_contamination
from tablemill.llm.texts import lengths_to_offsets
from tablemill.llm.word_automaton import WordAutomaton
from tests.support import assert_same_rows, table


@settings(deadline=None, max_examples=200)
@given(
    patterns=st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=6), max_size=8),
    seed=st.integers(0, 1_000),
    size=st.integers(0, 400),
)
def test_automaton_finds_all_occurrences(patterns, seed, size):
    words = np.random.default_rng(seed).choice(
        [-1, 0, 1, 2], size, p=[0.01, 0.6, 0.3, 0.09]
    )
    row_ids = np.arange(size) // 250
    lengths = np.array(list(map(len, patterns)), int)
    automaton, final_states = WordAutomaton.build(
        np.array(sum(patterns, []), int), lengths_to_offsets(lengths)[:-1], lengths
    )
    expected = {
        (end - 1, state)
        for pattern, state in zip(patterns, final_states)
        for end in range(len(pattern), size + 1)
        if words[end - len(pattern) : end].tolist() == pattern
        and row_ids[end - len(pattern)] == row_ids[end - 1]
    }
    assert sorted(zip(*automaton.matches(words, row_ids))) == sorted(expected)


def test_question_and_answer_spans_map_to_original_text(spark):
    text = "🙂 So: WHAT is\nthe capital -- of Perú?! It's Lima, surely. Unnamed"
    items = [("q1", "What is the capital of Perú?", "lima"), (None, "unnamed", None)]
    benchmark_df = table(spark, items, "item_id string, question string, answer string")
    docs_df = table(spark, [(text,)], "text string")
    result = (
        find_contamination(
            docs_df, benchmark_df, item_texts=["question", "answer"], window=4
        )
        .first()
        .contamination
    )
    matched_texts = [text[span.start : span.end] for span in result.spans]
    assert matched_texts == ["WHAT is\nthe capital -- of Perú", "Lima", "Unnamed"]
    assert result["items"] == ["q1"]


def test_splitting_benchmark_across_automata_gives_same_result(spark):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("abcde", k=length)) for length in [5] * 20 + [60] * 10
    ]
    benchmark_df = table(spark, list(enumerate(texts[:20])), "item_id int, text string")
    docs_df = table(
        spark, [(text,) for text in [*texts[20:], texts[20], None, ""]], "text string"
    )
    expected_df = find_contamination(docs_df, benchmark_df, window=3)
    chunked_df = find_contamination(
        docs_df, benchmark_df, window=3, automaton_text_bytes=100
    )
    assert_same_rows(chunked_df.collect(), expected_df.collect())


@pytest.mark.parametrize("items, kept", [([(1, "b c")], 3), ([], 4)])
def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark, items, kept):
    rows = [("a b", 1), ("a b", 1), (None, None), ("a b c", 2)]
    docs_df = table(spark, rows, "text string, contamination int")
    assert_same_rows(
        drop_contaminated(
            docs_df, table(spark, items, "item_id int, text string")
        ).collect(),
        rows[:kept],
    )
