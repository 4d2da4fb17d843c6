"""An Aho-Corasick automaton over word ids, stored in flat arrays of about 20 bytes per state."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from tablemill.llm.texts import is_run_start, concat_ranges

_LANE_LENGTH = 64


@dataclass(frozen=True)
class WordAutomaton:
    """A multi-pattern matcher whose states are pattern prefixes, numbered breadth-first from the root, state 0.

    ``edges[s]`` packs the parent of ``s`` and the word id on the edge to ``s``. The edges are sorted, so a transition
    is a binary search. ``fail[s]`` is the longest proper suffix of ``s`` that is a state, and ``output[s]`` is the
    longest suffix that is a complete pattern, or 0 if there is none.
    """

    edges: np.ndarray
    depth: np.ndarray
    fail: np.ndarray
    output: np.ndarray

    @classmethod
    def build(
        cls, word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[Self, np.ndarray]:
        """Return the automaton for the patterns ``word_ids[start : start + length]`` and each pattern's final state."""
        levels = [np.array([-1])]
        num_states = 1
        final_states = np.zeros(len(starts), np.int64)
        for step in range(lengths.max(initial=0)):
            is_active = lengths > step
            level_edges, edge_indices = np.unique(
                final_states[is_active] << 32 | word_ids[starts[is_active] + step],
                return_inverse=True,
            )
            final_states[is_active] = num_states + edge_indices
            levels.append(level_edges)
            num_states += len(level_edges)
        depth = np.repeat(
            np.arange(len(levels), dtype=np.int32), list(map(len, levels))
        )
        automaton = cls(
            np.concatenate(levels),
            depth,
            np.zeros(num_states, np.int32),
            np.zeros(num_states, np.int32),
        )
        fail, output = automaton.fail, automaton.output
        output[final_states] = final_states
        for step, level_edges in enumerate(levels[2:], 2):
            states = np.flatnonzero(depth == step)
            fail[states] = automaton._advance(
                fail[level_edges >> 32], level_edges & 0xFFFFFFFF
            )
            output[states] = np.where(
                output[states] > 0, output[states], output[fail[states]]
            )
        return automaton, final_states

    def matches(
        self, word_ids: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find all pattern matches within each row and return their last-word positions and final states.

        An unknown word (id -1) resets the automaton to state 0, so the runs between unknown words are scanned in
        parallel. Long runs are split into lanes that overlap by the length of the longest pattern.
        """
        run_starts = np.flatnonzero(is_run_start(word_ids < 0, rows))
        run_ends = np.append(run_starts[1:], len(word_ids))[: len(run_starts)]
        lane_counts = np.where(
            word_ids[run_starts] < 0, 0, -(-(run_ends - run_starts) // _LANE_LENGTH)
        )
        lane_run_starts = np.repeat(run_starts, lane_counts)
        lane_starts = lane_run_starts + _LANE_LENGTH * concat_ranges(
            np.zeros_like(lane_counts), lane_counts
        )
        lane_ends = np.minimum(
            lane_starts + _LANE_LENGTH, np.repeat(run_ends, lane_counts)
        )
        cursors = np.maximum(lane_starts - self.depth[-1], lane_run_starts)
        lane_states = np.zeros(len(cursors), np.int32)
        states = np.zeros(len(word_ids), np.int32)
        while len(cursors):
            lane_states = self._advance(lane_states, word_ids[cursors])
            # Where lanes overlap, the one that has consumed more input is in the deeper state, which has the higher id.
            states[cursors] = np.maximum(states[cursors], lane_states)
            is_active = cursors + 1 < lane_ends
            cursors = cursors[is_active] + 1
            lane_ends = lane_ends[is_active]
            lane_states = lane_states[is_active]
        positions = np.arange(len(word_ids))
        outputs = self.output[states]
        match_positions = [positions[:0]]
        match_states = [outputs[:0]]
        while len(hits := np.flatnonzero(outputs)):
            match_positions.append(positions := positions[hits])
            match_states.append(outputs[hits])
            outputs = self.output[self.fail[outputs[hits]]]
        return np.concatenate(match_positions), np.concatenate(match_states)

    def _advance(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        next_states = np.zeros(len(states), np.int32)
        pending = np.arange(len(states))
        while len(pending):
            edge_keys = states.astype(np.int64) << 32 | word_ids
            children = np.searchsorted(self.edges, edge_keys, "right") - 1
            has_edge = self.edges[children] == edge_keys
            next_states[pending[has_edge]] = children[has_edge]
            needs_fallback = ~has_edge & (states > 0)
            pending = pending[needs_fallback]
            states = self.fail[states[needs_fallback]]
            word_ids = word_ids[needs_fallback]
        return next_states
