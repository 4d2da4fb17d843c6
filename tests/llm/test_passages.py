"""Tests for seeding, chaining and aligning repeated passages."""

import random
import time
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablemill.llm import chaining, seeds
from tablemill.llm.chaining import Match, align_chain, chain_matches
from tablemill.llm.passages import (
    PassageSettings,
    _merge_anchor_runs,
    _check_extended_length,
    _prefilter_chains,
    find_repeated_passages,
)
from tablemill.llm.queries import chained_passages
from tablemill.llm.tasks import release_shuffles
from tablemill.llm.texts import lengths_to_offsets, shingles, hash_shingles_at
from tablemill.sources.scratch import store
from tests.llm import brute_force
from tests.support import table


def chain_score(chain):
    gaps = [
        gap
        for prev, curr in pairwise(chain)
        for gap in (curr[0] - prev[0] - prev[2], curr[1] - prev[1] - prev[2])
    ]
    return (
        sum(match.length for match in chain) - 0.1 * sum(gaps)
        if min(gaps, default=0) >= 0
        else -1
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.tuples(st.integers(0, 150), st.integers(1, 20)), min_size=1, max_size=8)
)
def test_first_chain_has_highest_score_of_all_subsets(source_spans):
    matches = [Match(25 * i, *span) for i, span in enumerate(source_spans)]
    chains = chain_matches(matches, 0.1)
    subsets = (
        subset
        for size in range(1, len(matches) + 1)
        for subset in combinations(matches, size)
    )
    assert chain_score(chains[0]) == pytest.approx(max(map(chain_score, subsets)))
    assert sorted(sum(chains, [])) == matches


@settings(deadline=None, max_examples=200)
@given(*[st.lists(st.integers(0, 2), max_size=12)] * 2)
def test_gap_alignment_cost_equals_edit_distance(gap, source_gap):
    words, source = [7, *gap, 8], [7, *source_gap, 8]
    (alignment,) = align_chain(
        words,
        source,
        [Match(0, 0, 1), Match(len(words) - 1, len(source) - 1, 1)],
        max_drop=100,
    )
    assert alignment == (
        0,
        len(words),
        0,
        len(source),
        brute_force.edit_distance(gap, source_gap),
    )


def collect_repeated_passages(spark, texts):
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    return (
        find_repeated_passages(table(spark, rows, "doc_id int, text string"))
        .drop("identity")
        .collect()
    )


def test_prefilter_drops_single_matches_only_if_not_extendable():
    rng, cases = random.Random(7), []
    for _ in range(6_000):
        vocab_size, flank_lengths = rng.choice((3, 8, 30, 1000)), [
            rng.randrange(30) for _ in range(4)
        ]
        flanks = [rng.choices(range(vocab_size), k=length) for length in flank_lengths]
        cases.append(
            (
                flanks[0] + [0] * 4 + flanks[1],
                flanks[2] + [0] * 4 + flanks[3],
                Match(flank_lengths[0], flank_lengths[2], 4),
            )
        )
    matches = pa.array(
        [[[match.start + 5, match.source_start + 9, 4]] for _, _, match in cases]
    )
    doc_windows, source_windows = (
        pa.array(
            [
                {
                    "start": offset,
                    "words": np.array(case[side], seeds.WORD_DTYPE).tobytes(),
                }
                for case in cases
            ]
        )
        for side, offset in enumerate((5, 9))
    )
    for max_drop in (0, 7, 16):
        is_candidate = _prefilter_chains(
            matches, doc_windows, source_windows, PassageSettings(max_drop=max_drop)
        )
        is_extended = np.array(
            [
                next(align_chain(*case[:2], case[2:], max_drop)).matching > 4
                for case in cases
            ]
        )
        assert (
            is_candidate[is_extended].all()
            and 0.1 < is_extended.mean() < is_candidate.mean() < 0.7
        )


@pytest.mark.parametrize("max_drop", [0, 7, 16])
def test_batched_extension_agrees_with_per_match_extension(max_drop):
    # The words and their edits are synthetic test data.
    rng, cases = random.Random(9), []
    for _ in range(2_000):
        vocab, edit_rate = range(rng.choice((2, 4, 1000))), rng.random() / 2
        doc_context = [rng.choices(vocab, k=rng.randrange(45)) for _ in range(2)]
        replacements = [
            [
                (
                    rng.choices(vocab, k=rng.randrange(3))
                    if rng.random() < edit_rate
                    else [w]
                )
                for w in flank
            ]
            for flank in doc_context
        ]
        source_context = [sum(flank, []) for flank in replacements]
        match = Match(len(doc_context[0]), len(source_context[0]), 4)
        cases.append(
            (
                doc_context[0] + [0] * 4 + doc_context[1],
                source_context[0] + [0] * 4 + source_context[1],
                match,
            )
        )

    suffixes = [
        [case[side][case[2][side] + 4 :] for case in cases] for side in range(2)
    ]
    padded = (
        np.array([(suffix + [-1 - side] * 99)[:99] for suffix in suffixes[side]])
        for side in range(2)
    )
    extensions = [chaining._extend_xdrop(*pair, max_drop) for pair in zip(*suffixes)]
    assert chaining.count_extension_matches(*padded, max_drop).tolist() == [
        max(ends) - edits for *ends, edits in extensions
    ]

    matches = pa.array(
        [[[match.start + 5, match.source_start + 9, 4]] for _, _, match in cases]
    )
    doc_context, source_context = (
        pa.array(
            [
                {
                    "start": offset,
                    "words": np.array(case[side], seeds.WORD_DTYPE).tobytes(),
                }
                for case in cases
            ]
        )
        for side, offset in enumerate((5, 9))
    )
    match_counts = np.array(
        [next(align_chain(*case[:2], case[2:], max_drop)).matching for case in cases]
    )
    for min_words in (4, 12, 50):
        is_candidate = _check_extended_length(
            matches,
            doc_context,
            source_context,
            PassageSettings(min_words, max_drop=max_drop),
        )
        assert is_candidate[match_counts >= min_words].all() and is_candidate[
            match_counts < min_words
        ].sum() < 0.1 * len(cases)


def test_anchors_on_same_diagonal_are_merged_per_document():
    anchors = [
        [(2, 7, 12), (0, 7, 10), (1, 7, 11), (9, 7, 19), (10, 8, 20)],
        [],
        [(11, 8, 21), (12, 8, 30)],
    ]
    arrow_type = pa.list_(
        pa.struct({"at": pa.int32(), "source": pa.int64(), "source_at": pa.int32()})
    )
    expected = [
        [(0, 7, 10, 2), (9, 7, 19, 9), (10, 8, 20, 10)],
        [],
        [(11, 8, 21, 11), (12, 8, 30, 12)],
    ]
    assert list(_merge_anchor_runs(pa.array(anchors, arrow_type), 5)) == expected


def test_each_kmer_is_selected_in_exactly_one_pass():
    offsets = lengths_to_offsets([4, 300, 5, 80])
    words = (
        np.random.default_rng(10)
        .integers(2**16, size=offsets[-1])
        .astype(seeds.WORD_DTYPE)
    )
    starts = np.concatenate(
        [
            seeds._select_kmers_for_pass(words, offsets, 4, pass_index)
            for pass_index in range(seeds._PASSES)
        ]
    )
    assert (
        hash_shingles_at(words, np.sort(starts), 4).tolist()
        == shingles(words, offsets, 4)[0].tolist()
    )


def test_releases_shuffles_of_last_stored_dataframe(spark):
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    for _ in range(3):
        shuffle_id = spark.sparkContext._jsc.sc().newShuffleId() + 1
        df = spark.range(100).repartition(3)
        df.collect()
        store(df)
        assert tracker.containsShuffle(shuffle_id)
        del df
        release_shuffles(spark)
        deadline = time.monotonic() + 10
        while tracker.containsShuffle(shuffle_id) or tracker.containsShuffle(
            shuffle_id + 1
        ):
            assert time.monotonic() < deadline
            time.sleep(0.05)
