"""Compile regular expressions into the transition table of a single minimal DFA over bytes.

Patterns may use literals, escapes, character classes, ``.``, groups, ``(?i:...)``, ``|`` and greedy ``? * + {m,n}``.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np

from tablemill.llm.texts import END_OF_TEXT

MAX_STATES = 100_000
_LANE, _RUN_UP = 128, 16
_TOKEN_PATTERN = re.compile(
    rb"\(\?i?:|\[\^?\]?(?:\\.|[^\]\\])*\]|\\x[0-9A-Fa-f]{2}|\\.|(?:[?*+]|\{[0-9]+,?[0-9]*\})[?+]?|.",
    re.DOTALL,
)
_UNSUPPORTED_SYNTAX_PATTERN = re.compile(rb"[$^?*+{].*|\\[AZbB1-9]")
_QUANTIFIER_BOUNDS = {b"?": (0, 1), b"*": (0, None), b"+": (1, None)}


@dataclass(frozen=True)
class Automaton:
    """A DFA in which state ``s`` moves to ``transitions[s, classes[byte]]`` and accepts the patterns in ``accepts[s]``.

    The start state is 0.
    """

    classes: bytes
    transitions: np.ndarray
    accepts: np.ndarray

    def states(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that run in lockstep, each from a speculative start state predicted by a short
        lookback. A mispredicted lane is rescanned until it converges with its recorded states, so the result is exact.
        """
        symbols = data.translate(self.classes)
        num_lanes = len(symbols) // _LANE + 1
        grid = (
            np.frombuffer(symbols.ljust(num_lanes * _LANE, b"\0"), np.uint8)
            .reshape(num_lanes, _LANE)
            .T.copy()
        )
        flat_transitions = self.transitions.ravel()
        num_classes = self.transitions.shape[1]
        start_states = np.zeros(num_lanes, np.int32)
        for step_symbols in grid[-_RUN_UP:, :-1]:
            start_states[1:] = flat_transitions.take(
                start_states[1:] * num_classes + step_symbols
            )
        lane_states = np.empty(grid.shape, np.int32)
        current = start_states
        for step, step_symbols in enumerate(grid):
            current = lane_states[step] = flat_transitions.take(
                current * num_classes + step_symbols
            )
        states = lane_states.T.ravel()[: len(symbols)]
        for start in (
            (np.flatnonzero(start_states[1:] != current[:-1]) + 1) * _LANE
        ).tolist():
            state = states[start - 1]
            for position in range(start, len(symbols)):
                state = self._rows[state][symbols[position]]
                if states[position] == state:
                    break
                states[position] = state
        return states

    def longest_match(self, data: bytes, start: int) -> int | None:
        """Return the exclusive end offset of the longest match at ``start``, or ``None`` if there is no match."""
        state = 0
        end = start if self._accepting[0] else None
        for position in range(start, len(data)):
            state = self._rows[state][self.classes[data[position]]]
            if self._accepting[state]:
                end = position + 1
            elif self._stuck[state]:
                break
        return end

    @cached_property
    def _rows(self) -> list[list[int]]:
        return self.transitions.tolist()

    @cached_property
    def _accepting(self) -> list[bool]:
        return self.accepts.any(1).tolist()

    @cached_property
    def _stuck(self) -> list[bool]:
        return (
            (self.transitions == np.arange(len(self.transitions))[:, None])
            .all(1)
            .tolist()
        )


def compile_patterns(
    patterns: Sequence[str], anywhere: bool = False, backwards: bool = False
) -> Automaton:
    """Build a single DFA for all patterns by subset construction, then minimise it.

    With ``anywhere`` matches are unanchored, and with ``backwards`` the DFA matches reversed input. No pattern
    matches ``END_OF_TEXT``. Raises ``ValueError`` for unsupported syntax or more than ``MAX_STATES`` states.
    """
    nfa = _PositionNfa(backwards)
    fragments = [nfa.parse(pattern) for pattern in patterns]
    for fragment in fragments:
        nfa.follows[0] |= fragment.first
    class_masks = list(dict.fromkeys(nfa.matching))
    state_ids, subsets, transitions = {1: 0}, [1], []
    for subset in subsets:
        follow_set = reduce(
            int.__or__,
            (nfa.follows[position] for position in _iter_set_bits(subset)),
            0,
        )
        targets = [follow_set & class_mask | anywhere for class_mask in class_masks]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        transitions.append([state_ids[target] for target in targets])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"The patterns need over {MAX_STATES} states; count less with {{m,n}}, or scan twice"
            )
    accepts = [
        [bool(subset & (fragment.last | fragment.optional)) for fragment in fragments]
        for subset in subsets
    ]
    classes = bytes(map(class_masks.index, nfa.matching))
    return Automaton(classes, *_minimise_dfa(np.array(transitions), np.array(accepts)))


def _minimise_dfa(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent states by partition refinement (Moore's algorithm)."""
    signatures, num_groups = accepts, 0
    while True:
        group_ids: dict[bytes, int] = {}
        groups = np.array(
            [group_ids.setdefault(row.tobytes(), len(group_ids)) for row in signatures],
            np.int32,
        )
        if len(group_ids) == num_groups:
            representatives = np.unique(groups, return_index=True)[1]
            return groups[transitions[representatives]], accepts[representatives]
        signatures, num_groups = np.column_stack([groups, groups[transitions]]), len(
            group_ids
        )


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        yield (mask & -mask).bit_length() - 1
        mask &= mask - 1


class _Fragment(NamedTuple):
    """A subexpression's first and last position sets, as bitmasks, and whether it matches the empty string."""

    first: int = 0
    last: int = 0
    optional: bool = True


class _PositionNfa:
    """A Glushkov NFA, whose states are the character positions in the patterns. The start state is 0."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.follows = [0]
        self.matching = [0] * 256
        self.tokens: list[bytes] = []
        self.at = 0

    def parse(self, pattern: str) -> _Fragment:
        self.tokens, self.at = [
            *_TOKEN_PATTERN.findall(re.compile(pattern.encode()).pattern),
            b")",
        ], 0
        return self._alternatives(re.NOFLAG)

    def _take(self) -> bytes:
        self.at += 1
        return self.tokens[self.at - 1]

    def _alternatives(self, flags: re.RegexFlag) -> _Fragment:
        sequence = _Fragment()
        while self.tokens[self.at] not in (b"|", b")"):
            sequence = self._join(sequence, self._repetition(flags))
        if self._take() == b")":
            return sequence
        return _Fragment(
            *(left | right for left, right in zip(sequence, self._alternatives(flags)))
        )

    def _repetition(self, flags: re.RegexFlag) -> _Fragment:
        start, copies = self.at, [self._atom(flags)]
        if bounds_match := re.fullmatch(
            rb"\{([0-9]+)(,?)([0-9]*)\}", self.tokens[self.at]
        ):
            min_count = int(bounds_match[1])
            max_count = (
                int(bounds_match[3])
                if bounds_match[3]
                else None if bounds_match[2] else min_count
            )
        elif self.tokens[self.at] in _QUANTIFIER_BOUNDS:
            min_count, max_count = _QUANTIFIER_BOUNDS[self.tokens[self.at]]
        else:
            return copies[0]
        while len(copies) < (max_count or min_count):
            self.at = start
            copies.append(self._atom(flags))
        self.at += 1
        if max_count is None:
            self._join(copies[-1], copies[-1])
        optional_copies = [
            copy._replace(optional=True) for copy in copies[min_count:max_count]
        ]
        return reduce(self._join, copies[:min_count] + optional_copies, _Fragment())

    def _atom(self, flags: re.RegexFlag) -> _Fragment:
        token = self._take()
        if token in (b"(", b"(?:", b"(?i:"):
            return self._alternatives(re.IGNORECASE if token == b"(?i:" else flags)
        if _UNSUPPORTED_SYNTAX_PATTERN.fullmatch(token):
            raise ValueError(
                f"{token.decode()!r} can't be compiled into an automaton here"
            )
        position_bit = 1 << len(self.follows)
        char_pattern = re.compile(token, flags)
        self.follows.append(0)
        for (byte,) in char_pattern.findall(bytes(range(END_OF_TEXT))):
            self.matching[byte] |= position_bit
        return _Fragment(position_bit, position_bit, False)

    def _join(self, left: _Fragment, right: _Fragment) -> _Fragment:
        if self.backwards:
            left, right = right, left
        for position in _iter_set_bits(left.last):
            self.follows[position] |= right.first
        first = left.first | (right.first if left.optional else 0)
        return _Fragment(
            first,
            right.last | (left.last if right.optional else 0),
            left.optional and right.optional,
        )
