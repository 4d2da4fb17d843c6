"""Tests for secret scanning with a multi-pattern automaton. All credentials are fake."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablemill.llm.automata import compile_patterns
from tablemill.llm.queries import secret_spans
from tablemill.llm.secret_scan import SecretRule, SecretScanner, find_secrets
from tests.llm import brute_force
from tests.support import assert_same_rows, table

BASE_SECRET_TYPES = ["assign", "access", "hex"]
SCANNER = SecretScanner()
TEXT_FRAGMENTS = [
    "token",
    "API_Key",
    "apikey",
    "passwd",
    "ſecret",
    *'=: "é',
    "abc",
    "0123456789ab",
    "AKIA",
    "ABCD2345",
]
PATTERNS = st.recursive(
    st.sampled_from(["a", "b", "[^a]", "[bc]", ".", "(?i:A)", r"\x63"]),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "(?:{}){}".format,
        inner,
        st.sampled_from(["?", "*", "+", "{2}", "{2,}", "{0,2}", "{0}"]),
    ),
    max_leaves=5,
)


@settings(deadline=None, max_examples=300)
@given(st.lists(PATTERNS, min_size=1, max_size=2), st.text("abc", max_size=7))
def test_automata_match_regex_reference(patterns, text):
    combined_dfa = compile_patterns(patterns, anywhere=True, backwards=True)
    text_bytes = text.encode()
    is_match_start = combined_dfa.accepts[combined_dfa.states(text_bytes[::-1])][::-1]
    for pattern_index, pattern in enumerate(patterns):
        pattern_dfa = compile_patterns([pattern])
        for start in range(len(text)):
            ends = [
                end
                for end in range(start, len(text) + 1)
                if re.fullmatch(pattern, text[start:end])
            ]
            assert is_match_start[start, pattern_index] == bool(ends)
            assert pattern_dfa.longest_match(text_bytes, start) == max(
                ends, default=None
            )


def test_equivalent_patterns_compile_to_minimal_dfa():
    assert [
        len(compile_patterns([pattern]).transitions)
        for pattern in ("(a|b)*abb", "(a*b*)*a(b{2}|bb)")
    ] == [5, 5]


def test_parallel_scan_corrects_states_that_depend_on_distant_bytes():
    dfa = compile_patterns(["x(aa)*y"], anywhere=True)
    text_bytes = (b"x" + b"a" * 1_000 + b"yx" + b"a" * 777 + b"y") * 3
    assert np.flatnonzero(dfa.accepts[dfa.states(text_bytes)]).tolist() == [
        1_001,
        2_782,
        4_563,
    ]


@pytest.mark.parametrize("pattern", ["^a", r"a\b", "a+?", "(?=a)", r"(a)\1", "(?i)a"])
def test_rejects_unsupported_regex_syntax(pattern):
    with pytest.raises(ValueError):
        compile_patterns([pattern])


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=4
    )
)
def test_single_pass_scan_matches_per_rule_regexes(texts):
    for text, findings in zip(
        texts, SCANNER.findings(pa.array(texts, pa.string())).to_pylist(), strict=True
    ):
        assert [
            (finding["kind"], finding["start"], finding["end"]) for finding in findings
        ] == brute_force.secrets(text)


@pytest.mark.parametrize(
    "kind, lead, secret",
    [
        ("assign", "Password' : '", "not-real"),
        ("bearer", "authorization: Bearer ", "x" * 20),
        ("github", "", "ghp_" + "x" * 36),
        ("slack", "", "xoxb-" + "x" * 20),
        ("web_token", "", "eyJxxxxxxxxxx.eyJxxxxxxxxxx.xxxxx"),
        (
            "private_key",
            "",
            "-----BEGIN TEST PRIVATE KEY-----\nxxxx\n-----END TEST PRIVATE KEY-----",
        ),
    ],
)
def test_each_rule_reports_secret_span(kind, lead, secret):
    text = f"🙂 {lead}{secret} é"
    ((finding,),) = SCANNER.findings(pa.array([text])).to_pylist()
    assert (
        finding["kind"],
        finding["start"],
        text[finding["secret_start"] : finding["end"]],
    ) == (kind, 2, secret)


def test_custom_rules_handle_duplicate_and_null_rows(spark):
    docs_df = table(
        spark,
        [("pin 1234", 1), ("pin 1234", 1), (None, None)],
        "text string, secrets int",
    )
    actual = find_secrets(
        docs_df, rules=[SecretRule("pin", "[0-9]{4}", lead="pin ")]
    ).collect()
    assert_same_rows(actual, [("pin 1234", [("pin", 0, 8, 4)])] * 2 + [(None, [])])
