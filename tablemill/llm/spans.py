"""Text spans represented as ``(kind, start, end)``, with code point offsets and an exclusive end."""

from collections.abc import Iterable

import pyarrow as pa

SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def replace_spans(text: str, spans: Iterable[tuple[str, int, int]]) -> str:
    """Apply ``(replacement, start, end)`` spans to ``text``.

    Overlapping spans are merged and use the replacement of the leftmost-longest span.
    """
    parts, cursor = [], 0
    for replacement, start, end in sorted(
        spans, key=lambda span: (span[1], -span[2], span[0])
    ):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
