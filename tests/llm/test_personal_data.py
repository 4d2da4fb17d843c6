"""Tests for PII detection by anchor expansion. All addresses, numbers and malformed texts are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablemill.llm.personal_data import (
    AnchorScanner,
    find_personal_data,
    redact_personal_data,
)
from tablemill.llm.queries import personal_data_spans
from tests.llm import brute_force
from tests.support import assert_same_rows, get_physical_plan, table

BASE_PII_TYPES = ["email", "ip", "card", "phone"]
SCANNER = AnchorScanner()
TEXT_FRAGMENTS = [
    *"aBé@.- +(01",
    "25",
    "256",
    "1.2",
    ".3.4",
    "4111",
    "1111",
    "x.org",
    "+49 30 ",
]


@settings(deadline=None, max_examples=1_000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_anchor_expansion_matches_regex_reference(text):
    assert [
        span for span in SCANNER.spans(text) if span[0] in BASE_PII_TYPES
    ] == brute_force.personal_data(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "IBAN: GB82 WEST 1234 5698 7654 32, thanks",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN GB83WEST12345698765432", []),
        ("İ my Account no. 12345678.", [("account", "12345678")]),
        ("the accountant 12345678, in account 12", []),
        ("SSN is 123-45-6789", [("ssn", "123-45-6789")]),
        ("SSN 000-45-6789", []),
        (
            "call tel:(202) 555-0100 or the hotel 2025550100",
            [("local_phone", "(202) 555-0100")],
        ),
        ("see ftp://ann:pw@localhost/x and https://localhost/", [("login", "ann:pw")]),
        ("at 12B Old Mill Road, upstairs", [("address", "12B Old Mill Road")]),
        ("3 cars on the road, 12 Red Roadsters", []),
    ],
)
def test_context_keywords_and_url_schemes_yield_validated_spans(text, expected):
    assert [
        (pii_type, text[start:end]) for pii_type, start, end in SCANNER.spans(text)
    ] == expected


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    rows = [
        (1, "🙂 10.0.0.1@mail.example, +1 202 555 0100."),
        (None, None),
        (2, ""),
        (3, "clean"),
        (3, "clean"),
    ]
    redacted_df = redact_personal_data(
        table(spark, rows, "id int, `my.text` string"), "my.text"
    )
    assert_same_rows(redacted_df.collect(), [(1, "🙂 [EMAIL], [PHONE]."), *rows[1:]])


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    docs_df = spark.sql("SELECT concat(string(X'FF20'), 'a@b.example') AS text")
    assert find_personal_data(docs_df).first().personal_data == [("email", 2, 13)]


def test_each_text_is_scanned_once_without_a_shuffle(spark, medium_dir):
    pii_df = find_personal_data(
        spark.read.parquet(f"{medium_dir}/documents.parquet")
    ).filter("size(personal_data) > 0")
    plan = get_physical_plan(pii_df.select("personal_data.kind", "personal_data.start"))
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan
