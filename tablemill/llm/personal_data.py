"""Detect personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds anchors that may indicate PII: at-signs, URL schemes, digit pairs and keywords.
A matcher for each PII type then expands the anchor to a candidate span and validates it.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tablemill.functions.columns import as_column
from tablemill.llm.spans import SPANS_ARROW_TYPE, SPANS_SCHEMA, replace_spans
from tablemill.llm.tasks import map_texts, cache_per_worker

_DIGITS = string.digits
_ALPHANUMERIC = string.ascii_letters + _DIGITS
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC + "._%+-"

# Patterns used to expand an anchor. Each is matched at a single position rather than across the whole text.
_DOMAIN_PATTERN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_SUFFIX_PATTERN = re.compile(r"(?:\.[0-9]+){3}")
_DIGIT_GROUPS_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_INTERNATIONAL_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_USER_INFO_PATTERN = re.compile(r"[A-Za-z0-9._~%!$&'()*+,;=:-]+(?=@)")
_IBAN_PATTERN = re.compile(
    r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
)
_LOCAL_NUMBER_PATTERN = re.compile(r"\(?[0-9][ ().0-9-]+[0-9]")
_KEYWORD_SEPARATOR_PATTERN = re.compile(
    r"(?i)[ .]{0,2}(?:(?:number|num|no|nr|id)\b)?[ .:#=]{0,4}(?:is )?"
)
_STREET_PREFIX_PATTERN = re.compile(
    r"(?<![\w.,-])[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][\w'.-]*|[0-9]+(?:st|nd|rd|th))){1,4}\Z"
)
_MAX_STREET_NAME_LENGTH = 80


@dataclass(frozen=True)
class Kind:
    """Detection rule for one PII type.

    ``anchors`` must be lowercase and are matched case-insensitively. ``expand`` takes the text, the anchor's start and
    end offsets, and the end of the previous candidate, and returns the next candidate span or None. A candidate that
    fails ``valid`` is discarded, and no part of it is rescanned for this type.
    """

    name: str
    anchors: Sequence[str]
    expand: Callable[[str, int, int, int], tuple[int, int] | None]
    valid: Callable[[str], bool] = bool


def _find_run_start(text: str, position: int, allowed_chars: str, floor: int) -> int:
    while position > floor and text[position - 1] in allowed_chars:
        position -= 1
    return position


def _match_email(text: str, start: int, end: int, floor: int) -> tuple[int, int] | None:
    local_start = _find_run_start(text, start, _EMAIL_LOCAL_CHARS, floor)
    domain_match = _DOMAIN_PATTERN.match(text, end)
    return (
        (local_start, domain_match.end())
        if domain_match and local_start < start
        else None
    )


def _match_ip_address(
    text: str, start: int, _end: int, floor: int
) -> tuple[int, int] | None:
    suffix_match = _IP_SUFFIX_PATTERN.match(text, start + 1)
    return suffix_match and (
        _find_run_start(text, start, _DIGITS, floor),
        suffix_match.end(),
    )


def _match_url_credentials(
    text: str, _start: int, end: int, _floor: int
) -> tuple[int, int] | None:
    match = _USER_INFO_PATTERN.match(text, end)
    return match and match.span()


def _match_street_address(
    text: str, start: int, end: int, floor: int
) -> tuple[int, int] | None:
    if text[end : end + 1].isalnum() or not text[start + 1].isupper():
        return None
    match = _STREET_PREFIX_PATTERN.search(
        text, max(floor, start - _MAX_STREET_NAME_LENGTH), start
    )
    return match and (match.start(), end)


def _make_anchor_matcher(pattern: re.Pattern) -> Callable:
    def expand(text: str, start: int, _end: int, _floor: int) -> tuple[int, int] | None:
        match = pattern.match(text, start)
        return match and match.span()

    return expand


def _make_keyword_matcher(pattern: re.Pattern) -> Callable:
    def expand(text: str, start: int, end: int, _floor: int) -> tuple[int, int] | None:
        if start and text[start - 1].isalnum():
            return None
        match = pattern.match(text, _KEYWORD_SEPARATOR_PATTERN.match(text, end).end())
        return (
            match.span()
            if match and not text[match.end() : match.end() + 1].isalnum()
            else None
        )

    return expand


def _extract_digits(candidate: str) -> list[int]:
    return [int(character) for character in candidate if character in _DIGITS]


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda candidate: min_digits <= len(_extract_digits(candidate)) <= max_digits


def _is_ip_address(candidate: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in candidate.split(".")
    )


def _is_card_number(candidate: str) -> bool:
    digits = _extract_digits(candidate)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_iban(candidate: str) -> bool:
    compact = candidate.replace(" ", "")
    return (
        len(compact) >= 15
        and int(
            "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
        )
        % 97
        == 1
    )


def _is_social_security_number(candidate: str) -> bool:
    return bool(
        re.fullmatch(
            r"(?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\1(?!0000)[0-9]{4}", candidate
        )
    )


def _build_digit_pair_anchors(*separators: str) -> list[str]:
    return list(map("".join, product(_DIGITS, separators, _DIGITS)))


PII_TYPES = (
    Kind("email", ["@"], _match_email),
    Kind("ip", _build_digit_pair_anchors("."), _match_ip_address, _is_ip_address),
    Kind(
        "card",
        _build_digit_pair_anchors("", " ", "-"),
        _make_anchor_matcher(_DIGIT_GROUPS_PATTERN),
        _is_card_number,
    ),
    Kind(
        "phone",
        [f"+{digit}" for digit in _DIGITS],
        _make_anchor_matcher(_INTERNATIONAL_PHONE_PATTERN),
        _make_digit_count_validator(9, 15),
    ),
    Kind(
        "local_phone",
        ["tel", "telephone", "phone", "mobile", "fax"],
        _make_keyword_matcher(_LOCAL_NUMBER_PATTERN),
        _make_digit_count_validator(7, 15),
    ),
    Kind("login", ["://"], _match_url_credentials),
    Kind("iban", ["iban"], _make_keyword_matcher(_IBAN_PATTERN), _is_iban),
    Kind(
        "account",
        ["account", "acct", "routing"],
        _make_keyword_matcher(_DIGIT_GROUPS_PATTERN),
        _make_digit_count_validator(6, 20),
    ),
    Kind(
        "ssn",
        ["ssn", "social security"],
        _make_keyword_matcher(_DIGIT_GROUPS_PATTERN),
        _is_social_security_number,
    ),
    Kind(
        "address",
        [
            " street",
            " avenue",
            " ave",
            " road",
            " boulevard",
            " blvd",
            " lane",
            " drive",
        ],
        _match_street_address,
    ),
)


class AnchorScanner:
    """PII scanner backed by a single Aho-Corasick automaton over the anchors of all PII types."""

    def __init__(self, kinds: Sequence[Kind] = PII_TYPES):
        self.kinds = kinds
        kind_indices_by_anchor = defaultdict(list)
        for kind_index, kind in enumerate(kinds):
            for anchor in kind.anchors:
                kind_indices_by_anchor[anchor].append(kind_index)
        self.automaton = ahocorasick.Automaton()
        for anchor, kind_indices in kind_indices_by_anchor.items():
            self.automaton.add_word(anchor, (len(anchor), kind_indices))
        self.automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return the validated PII spans in ``text``, ordered by kind and then by start offset."""
        matches, previous_ends = [], [0] * len(self.kinds)
        for last_index, (anchor_length, kind_indices) in self.automaton.iter(
            text.encode().lower().decode()
        ):
            start = last_index + 1 - anchor_length
            for kind_index in kind_indices:
                kind = self.kinds[kind_index]
                if start >= previous_ends[kind_index] and (
                    span := kind.expand(
                        text, start, last_index + 1, previous_ends[kind_index]
                    )
                ):
                    previous_ends[kind_index] = span[1]
                    if kind.valid(text[slice(*span)]):
                        matches.append((kind_index, *span))
        return [
            (self.kinds[kind_index].name, start, end)
            for kind_index, start, end in sorted(matches)
        ]


def find_personal_data(
    docs: DataFrame,
    text: str = "text",
    out: str = "personal_data",
    kinds: Sequence[Kind] = PII_TYPES,
) -> DataFrame:
    """Add column ``out`` with the PII spans ``(kind, start, end)`` in each document's full text, without a shuffle.

    Offsets are in code points. Spans are sorted in ``kinds`` order and then by start. Spans of the same kind are the
    leftmost non-overlapping matches; spans of different kinds may overlap. Null or empty text has no spans. All rows,
    including duplicates, and all columns are preserved, except that an existing ``out`` column is overwritten.
    """
    get_scanner = cache_per_worker(docs.sparkSession, lambda: AnchorScanner(kinds))

    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(get_scanner().spans, texts.to_pylist())), SPANS_ARROW_TYPE
        )

    return docs.withColumn(out, map_texts(docs, text, find_spans, SPANS_SCHEMA))


def redact_personal_data(
    docs: DataFrame, text: str = "text", kinds: Sequence[Kind] = PII_TYPES
) -> DataFrame:
    """Replace the spans detected by ``find_personal_data`` with placeholders such as ``[EMAIL]``.

    Overlapping spans share one placeholder. All other text, including null and empty values, is unchanged, and all
    rows and other columns are preserved.
    """
    get_scanner = cache_per_worker(docs.sparkSession, lambda: AnchorScanner(kinds))

    def redact(content: str) -> str | None:
        replacements = [
            (f"[{kind.upper()}]", start, end)
            for kind, start, end in get_scanner().spans(content)
        ]
        return replace_spans(content, replacements) if replacements else None

    redacted_text = map_texts(
        docs,
        text,
        lambda texts: pa.array(list(map(redact, texts.to_pylist())), pa.string()),
        "string",
    )
    return docs.withColumn(text, coalesce(redacted_text, as_column(text)))
