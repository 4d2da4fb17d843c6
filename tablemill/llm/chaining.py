"""Build aligned passages from exact matches between two texts, using collinear chaining and X-drop extension."""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Penalty per edit. A matching word scores 1, so an alignment keeps extending while more than 3 in 4 words match.
EDIT_COST = 3
# Consecutive matching words needed to outweigh one edit. Every alignment that gains score past an edit has such a run.
MIN_GAIN_MATCHES = EDIT_COST + 1


class Match(NamedTuple):
    """A match of ``length`` words, at ``start`` in a document and at ``source_start`` in its source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        """Exclusive end position of the match in the document."""
        return self.start + self.length


class Alignment(NamedTuple):
    """A document span aligned to a source span, with the number of word-level edits between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def matching(self) -> int:
        """Number of matching words: the length of the longer span minus the edits."""
        return (
            max(self.end - self.start, self.source_end - self.source_start) - self.edits
        )

    def holds(self, match: Match) -> bool:
        """Return whether this alignment contains the match in both texts."""
        in_source = (
            self.source_start <= match.source_start <= self.source_end - match.length
        )
        return in_source and self.start <= match.start <= self.end - match.length


class MaxFenwickTree:
    """Fenwick tree for prefix-maximum queries in logarithmic time."""

    def __init__(self, size: int, identity: tuple):
        self.nodes = [identity] * (size + 1)

    def store(self, position: int, value: tuple) -> None:
        node = position + 1
        while node < len(self.nodes):
            self.nodes[node] = max(self.nodes[node], value)
            node += node & -node

    def before(self, position: int) -> tuple:
        prefix_max = self.nodes[0]
        while position:
            prefix_max = max(prefix_max, self.nodes[position])
            position &= position - 1
        return prefix_max


def chain_matches(matches: Sequence[Match], gap_cost: float) -> list[list[Match]]:
    """Partition matches into collinear chains, highest score first. Matches must not overlap in the document.

    A chain's score is its matched word count minus ``gap_cost`` per word skipped in either text. The gap penalty
    separates into one term per adjacent match, so the best predecessor is a prefix maximum over source positions.
    """
    if len(matches) == 1:
        return [list(matches)]
    matches = sorted(matches)
    source_ends = sorted(match.source_start + match.length for match in matches)
    tree = MaxFenwickTree(len(matches), (-math.inf, -1))
    scores = []
    predecessors = []
    for index, (start, source_start, length) in enumerate(matches):
        prefix_max, predecessor = tree.before(
            bisect_left(source_ends, source_start + 1)
        )
        gain = prefix_max - gap_cost * (start + source_start)
        scores.append(length + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else None)
        adjusted_score = scores[-1] + gap_cost * (start + source_start + 2 * length)
        tree.store(
            bisect_left(source_ends, source_start + length), (adjusted_score, index)
        )

    chains, visited = [], {None}
    for index in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def align_chain(
    words: Sequence[int], source: Sequence[int], chain: Sequence[Match], max_drop: int
) -> Iterator[Alignment]:
    """Align a chain's gaps and extend its ends, splitting wherever the score would drop by more than ``max_drop``."""
    current, cursor, source_cursor = None, 0, 0
    for match, next_match in zip(
        chain, [*chain[1:], Match(len(words), len(source), 0)]
    ):
        end = match.end
        source_end = match.source_start + match.length
        if current is None:
            left_context = (
                words[cursor : match.start][::-1],
                source[source_cursor : match.source_start][::-1],
            )
            left_ext, source_left_ext, edits = _extend_xdrop(*left_context, max_drop)
            current = Alignment(
                match.start - left_ext,
                end,
                match.source_start - source_left_ext,
                source_end,
                edits,
            )
        doc_span = words[match.start : end]
        source_span = source[match.source_start : source_end]
        mismatches = (
            0
            if doc_span == source_span
            else sum(map(int.__ne__, doc_span, source_span))
        )
        gap = (
            words[end : next_match.start],
            source[source_end : next_match.source_start],
        )
        right_ext, source_right_ext, edits = _extend_xdrop(
            *gap, max_drop, to_the_end=next_match.length > 0
        )
        cursor = end + right_ext
        source_cursor = source_end + source_right_ext
        current = current._replace(
            end=cursor,
            source_end=source_cursor,
            edits=current.edits + mismatches + edits,
        )
        if not next_match.length or (cursor, source_cursor) != next_match[:2]:
            yield current
            current = None


def align_short_matches(
    words: Sequence[int],
    source: Sequence[int],
    chain: Sequence[Match],
    max_drop: int,
    min_words: int,
) -> Iterator[Alignment]:
    """Variant of ``align_chain`` for short matches whose gap penalties may exceed their scores.

    A chained alignment is accepted if it has at least ``min_words`` matching words and more than 3 in 4 words match.
    Matches that no accepted alignment covers are extended individually.
    """
    chained = align_chain(words, source, chain, max_drop) if len(chain) > 1 else ()
    accepted = [
        aln
        for aln in chained
        if aln.matching >= min_words and aln.matching > EDIT_COST * aln.edits
    ]
    yield from accepted
    last_extended = []
    for match in chain:
        index = bisect_left(accepted, match.end, key=lambda aln: aln.end)
        if not any(
            aln.holds(match) for aln in last_extended + accepted[index : index + 1]
        ):
            last_extended = list(align_chain(words, source, [match], max_drop))
            yield from last_extended


def get_lookahead_words(max_drop: int) -> int:
    """Return the word count within which an extension has ``MIN_GAIN_MATCHES`` matches or drops past ``max_drop``."""
    return math.ceil((MIN_GAIN_MATCHES * (MIN_GAIN_MATCHES + 1) + max_drop) / EDIT_COST)


def which_may_gain(words: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Prefilter a batch of extensions, returning a mask that is false only for those that cannot score above zero.

    Each column holds the first ``get_lookahead_words`` words of one extension. A positive score requires either a
    matching first word or a longest common subsequence (LCS) of at least ``MIN_GAIN_MATCHES`` words.
    """
    lcs = np.zeros((len(source) + 1, source.shape[1]), np.int32)
    for word in words:
        lcs[1:] = np.maximum.accumulate(
            np.maximum(lcs[1:], lcs[:-1] + (source == word))
        )
    return (words[0] == source[0]) | (lcs[-1] >= MIN_GAIN_MATCHES)


def count_extension_matches(
    words: np.ndarray, source: np.ndarray, max_drop: int
) -> np.ndarray:
    """Count the matching words ``_extend_xdrop`` would add for a batch of extensions, one row of leading words each.

    Texts shorter than a row must be padded with a negative value that differs between ``words`` and ``source``. The
    count is infinite if an alignment reaches the last column, because the result then depends on later words.
    """
    count, width = words.shape
    sizes, source_sizes = (
        np.count_nonzero(side[:, :-1] >= 0, axis=1).astype(np.int32)
        for side in (words, source)
    )
    gains = np.zeros(count)
    best_scores = np.zeros(count, np.int32)
    rows = np.arange(count)
    # One row per diagonal and one column per active extension, holding the furthest offset reached or -1.
    front, edits = np.zeros((1, count), np.int32), 0
    while len(rows):
        diagonals = np.arange(-edits, edits + 1, dtype=np.int32).reshape(-1, 1)
        cells = np.flatnonzero(front >= 0)
        flat_positions = front + rows * width
        doc_pos = flat_positions.take(cells)
        source_pos = (flat_positions + diagonals).take(cells)
        while len(
            matched := np.flatnonzero(words.take(doc_pos) == source.take(source_pos))
        ):
            matched = matched[
                np.maximum(doc_pos[matched] % width, source_pos[matched] % width)
                < width - 1
            ]
            cells = cells[matched]
            doc_pos = doc_pos[matched] + 1
            source_pos = source_pos[matched] + 1
            front.put(cells, doc_pos % width)

        span_lengths = front + np.maximum(diagonals, 0)
        scores = np.where(
            front >= 0, span_lengths - (EDIT_COST + 1) * edits, -max_drop - 1
        )
        best = np.maximum(np.maximum.accumulate(scores), best_scores)
        viable = scores >= best - max_drop
        improved = best[-1] > best_scores
        gains[rows[improved]] = best[-1, improved] + EDIT_COST * edits
        truncated = ((front >= 0) & (span_lengths >= width - 1)).any(axis=0)
        gains[rows[truncated]] = np.inf

        active = np.flatnonzero(viable.any(axis=0) & ~truncated)
        rows = rows[active]
        best_scores = best[-1, active]
        front = front.take(active, 1)
        viable = viable.take(active, 1)
        can_delete = viable & (front < sizes[rows])
        can_insert = viable & (front + diagonals < source_sizes[rows])
        next_front = np.zeros((len(front) + 2, len(rows)), np.int32)
        next_front[:-2] = (front + 2) * can_delete
        np.maximum(
            next_front[1:-1],
            (front + 1 + (can_delete & can_insert)) * viable,
            out=next_front[1:-1],
        )
        np.maximum(next_front[2:], (front + 1) * can_insert, out=next_front[2:])
        front, edits = next_front - 1, edits + 1
    return gains


def _may_extend(words: Sequence[int], source: Sequence[int], max_drop: int) -> bool:
    """Cheap prefilter that returns false only if no alignment from the start of both sequences can score above zero.

    With fewer than ``MIN_GAIN_MATCHES`` matches in the lookahead window, an alignment can neither offset an edit inside
    the window nor get past it without dropping by more than ``max_drop``.
    """
    window = get_lookahead_words(max_drop)
    return (
        words[:1] == source[:1]
        or sum(map(set(source[:window]).__contains__, words[:window]))
        >= MIN_GAIN_MATCHES
    )


def _extend_xdrop(
    words: Sequence[int], source: Sequence[int], max_drop: int, to_the_end: bool = False
) -> tuple[int, int, int]:
    """Return ``(length, source_length, edits)`` for the best X-drop extension from the start of both sequences.

    For each edit count, tracks the furthest-reaching point on every diagonal until all are more than ``max_drop`` below
    the best score. With ``to_the_end``, a global alignment is preferred if one is reached.
    """
    if not (to_the_end or _may_extend(words, source, max_drop)):
        return 0, 0, 0
    best = (0, 0, 0)
    best_score = 0
    edits = 0
    front = {0: 0}
    size, source_size = len(words), len(source)
    while front:
        next_front, cost = {}, (EDIT_COST + 1) * edits
        for diagonal, pos in front.items():
            limit = size if size + diagonal < source_size else source_size - diagonal
            while pos < limit and words[pos] == source[pos + diagonal]:
                pos += 1
            score = (pos + diagonal if diagonal > 0 else pos) - cost
            if pos <= limit and score >= best_score - max_drop:
                if to_the_end and (pos, pos + diagonal) == (size, source_size):
                    return pos, pos + diagonal, edits
                if score > best_score:
                    best = (pos, pos + diagonal, edits)
                    best_score = score
                for new_diag, new_pos in (
                    (diagonal - 1, pos + 1),
                    (diagonal, min(pos + 1, limit)),
                    (diagonal + 1, pos),
                ):
                    if (
                        next_front.get(new_diag, -1) < new_pos <= size
                        and new_pos + new_diag <= source_size
                    ):
                        next_front[new_diag] = new_pos
        front, edits = next_front, edits + 1
    return best
