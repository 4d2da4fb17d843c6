"""Detect credentials using a single automaton compiled from all rules.

The automaton scans the text in reverse, reading each byte once, so it accepts at every offset where a match starts.
Only those offsets are rescanned forwards to find the end of the match. Adding rules does not slow the reverse scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablemill.llm.automata import compile_patterns
from tablemill.llm.tasks import map_texts, cache_per_worker
from tablemill.llm.texts import TextBlock, group_values_by_row

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, secret_start: bigint>>"
)


@dataclass(frozen=True)
class SecretRule:
    """Detection rule that matches the prefix pattern ``lead`` followed by the ``secret`` pattern.

    A match is discarded if the secret is shorter than ``min_length`` bytes.
    """

    kind: str
    secret: str
    min_length: int = 1
    lead: str = ""


# Generic credential patterns, followed by the documented prefixes and delimiters of common credential formats.
SECRET_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        6,
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("bearer", r"[A-Za-z0-9+/_.~=-]+", 20, r"(?i:authorization): *Bearer +"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]+", 40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule(
        "web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30
    ),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
)


class SecretScanner:
    """Scanner that compiles secret rules into automata, each limited to ``automata.MAX_STATES`` states."""

    def __init__(self, rules: Sequence[SecretRule] = SECRET_RULES):
        patterns = [f"(?:{rule.lead})(?:{rule.secret})" for rule in rules]
        self.rules = rules
        self.beginnings = compile_patterns(patterns, anywhere=True, backwards=True)
        self.matches = [compile_patterns([pattern]) for pattern in patterns]
        self.leads = [compile_patterns([rule.lead]) for rule in rules]

    def findings(self, texts: pa.Array) -> pa.Array:
        """Return a list of findings for each text."""
        block = TextBlock.of(texts)
        states = self.beginnings.states(block.content[::-1])
        accept_offsets = np.flatnonzero(self.beginnings.accepts.any(1).take(states))[
            ::-1
        ]
        accept_indices, rule_indices = np.nonzero(
            self.beginnings.accepts[states[accept_offsets]]
        )
        findings = []
        previous_ends = [0] * len(self.rules)
        for start, rule_index in zip(
            (len(states) - 1 - accept_offsets[accept_indices]).tolist(),
            rule_indices.tolist(),
        ):
            if start >= previous_ends[rule_index]:
                end = previous_ends[rule_index] = self.matches[
                    rule_index
                ].longest_match(block.content, start)
                secret_start = self.leads[rule_index].longest_match(
                    block.content, start
                )
                if end - secret_start >= self.rules[rule_index].min_length:
                    findings.append((rule_index, start, end, secret_start))
        columns = np.array(findings, np.int64).reshape(-1, 4).T
        kinds = pa.array([rule.kind for rule in self.rules]).take(columns[0])
        code_point_offsets = block.code_points(columns[1:].ravel()).reshape(3, -1)
        spans = pa.StructArray.from_arrays(
            [kinds, *code_point_offsets], ["kind", "start", "end", "secret_start"]
        )
        return group_values_by_row(block.rows_at(columns[1]), spans, len(block))


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    out: str = "secrets",
    rules: Sequence[SecretRule] = SECRET_RULES,
) -> DataFrame:
    """Add column ``out`` with the rule matches ``(kind, start, end, secret_start)`` in each document's full text.

    Offsets are in code points, and the secret value spans ``secret_start`` to ``end``. Each rule yields non-overlapping
    leftmost-longest matches; no part of a match discarded as too short is rescanned for that rule. Matches are sorted
    by start, with ties broken by rule order. Null or empty text has no matches. All rows, including duplicates, and all
    columns are preserved, except that an existing ``out`` column is overwritten. No shuffle is required.
    """
    scanner = SecretScanner(rules)
    get_scanner = cache_per_worker(docs.sparkSession, lambda: scanner)
    return docs.withColumn(
        out,
        map_texts(
            docs, text, lambda texts: get_scanner().findings(texts), _FINDINGS_SCHEMA
        ),
    )
