"""Brute-force reference implementations of the operators."""

import hashlib
import re
from collections import Counter, defaultdict


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def split_words(text: str) -> list[bytes]:
    return text.encode().lower().split()


def personal_data(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(candidate):
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def passes_luhn(candidate):
        weighted_digits = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(candidate)))
        ]
        return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: all(
                float(octet) <= 255 for octet in candidate.split(".")
            ),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda candidate: 13 <= len(extract_digits(candidate)) <= 19
            and passes_luhn(candidate),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def secrets(text: str) -> list[tuple[str, int, int]]:
    detectors = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in detectors.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def summarize_spans(
    doc_id: int, spans: list[tuple[str, int, int]], kinds: list[str]
) -> tuple:
    counts = Counter(kind for kind, _, _ in spans)
    return (
        doc_id,
        *(counts[kind] for kind in kinds),
        sha256(",".join(":".join(map(str, span)) for span in spans)),
    )


def contamination(
    texts: dict[int, str], benchmark_items: list[tuple], size: int = 10
) -> list[tuple]:
    def tokenize(text):
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                (text or "").encode().lower().decode(),
            )
        )

    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tokenize(text)
        for start in range(max(len(words) - size + 1, bool(words))):
            ngram_index[words[start : start + size]].add(str(item_id))
    rows = []
    for doc_id, text in texts.items():
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(matched_ids),
                sha256(",".join(sorted(matched_ids))),
                bool(matched_positions),
            )
        )
    return rows


def components(nodes, edges) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def near_duplicates(
    texts: dict[int, str], size: int, threshold_percent: int
) -> list[tuple]:
    shingles_by_doc, inverted_index, edges = {}, defaultdict(list), []
    for doc_id, text in texts.items():
        words = tuple(split_words(text))
        shingles = shingles_by_doc[doc_id] = {
            words[start : start + size]
            for start in range(max(len(words) - size + 1, bool(words)))
        }
        overlap_counts = Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        )
        union_sizes = {
            other_id: len(shingles) + len(shingles_by_doc[other_id]) - count
            for other_id, count in overlap_counts.items()
        }
        edges += [
            (doc_id, other_id)
            for other_id in overlap_counts
            if 100 * overlap_counts[other_id]
            >= threshold_percent * union_sizes[other_id]
        ]
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (doc_id, len(shingles_by_doc[doc_id]), cluster_id, cluster_id == doc_id)
        for doc_id, cluster_id in components(texts, edges).items()
    ]


def find_duplicate_word_positions(
    texts: dict[int, str], size: int
) -> dict[int, set[int]]:
    """Return each document's word positions covered by a ``size``-gram that also occurs in a lower-ID document."""
    first_doc_by_hash = {}
    duplicate_positions = defaultdict(set)
    for doc_id, text in sorted(texts.items()):
        words = tuple(split_words(text))
        for start in range(len(words) - size + 1):
            if (
                first_doc_by_hash.setdefault(hash(words[start : start + size]), doc_id)
                < doc_id
            ):
                duplicate_positions[doc_id].update(range(start, start + size))
    return duplicate_positions


def edit_distance(source, target) -> int:
    row = list(range(len(target) + 1))
    for i, source_word in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_word in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_word != target_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]
