"""Re-Pair grammar compression: repeatedly replace frequent pairs in a sequence of ids with new symbols."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from tablemill.llm.texts import is_run_start, lengths_to_offsets

# Storing a rule takes three integers, so it only saves space when used at least four times.
_MIN_PAIR_FREQUENCY = 4
_TABLE_BITS = 18


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbols below ``terminals`` are ids, and symbol ``terminals + r`` expands to ``rules[r]``.

    ``lengths[r]`` is the number of ids in the full expansion of rule ``r``. This allows random access to any range
    without decompressing the data before it.
    """

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray, min_gain: float = 0.01) -> Self:
        """Replace pairs in rounds, stopping once a round shrinks the sequence by at most the fraction ``min_gain``.

        Each round replaces all frequent pairs at once. Where occurrences overlap, the more frequent pair has priority.
        """
        terminals = int(ids.max(initial=0)) + 1
        sequence = ids.astype(np.uint32)
        rules = [np.empty((0, 2), np.uint32)]
        lengths = np.ones(terminals, np.int64)
        while len(sequence) > _MIN_PAIR_FREQUENCY:
            positions, pair_indices, pairs = _find_frequent_pairs(
                sequence, len(lengths)
            )
            sequence[positions] = len(lengths) + pair_indices
            sequence = np.delete(sequence, positions + 1)
            rules.append(pairs)
            lengths = np.concatenate([lengths, lengths[pairs].sum(1)])
            if len(positions) <= min_gain * len(sequence):
                break
        return cls(terminals, np.concatenate(rules), lengths[terminals:], sequence)

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in ``[start, stop)``, expanding only the symbols that overlap that range."""
        first = np.searchsorted(self._offsets, start, "right") - 1
        last = np.searchsorted(self._offsets, stop)
        base = self._offsets[first]
        ids = np.empty(self._offsets[last] - base, np.int32)
        symbols = self.sequence[first:last]
        positions = self._offsets[first:last] - base
        while len(symbols):
            ids[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= self.terminals)
            (left, right), positions = (
                self.rules[symbols[nonterminals].astype(np.int64) - self.terminals].T,
                positions[nonterminals],
            )
            symbols = np.concatenate([left, right])
            positions = np.concatenate([positions, positions + self._sizes[left]])
        return ids[start - base : stop - base]

    def to_bytes(self) -> bytes:
        """Serialize as a header of four 64-bit counts, followed by the lengths, rules and sequence.

        All values are little-endian, and symbols use the smallest byte width that fits.
        """
        width = max(1, ((self.terminals + len(self.rules) - 1).bit_length() + 7) // 8)
        header = np.array(
            [self.terminals, len(self.rules), len(self.sequence), width], "<u8"
        )
        symbols = (
            np.concatenate([self.rules.ravel(), self.sequence])
            .astype("<u4")
            .view(np.uint8)
            .reshape(-1, 4)
        )
        # Store the symbols as separate byte planes, since the high bytes are nearly constant.
        return (
            header.tobytes()
            + self.lengths.astype("<u4").tobytes()
            + symbols[:, :width].T.tobytes()
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Self:
        """Deserialize a grammar written by ``to_bytes``."""
        terminals, num_rules, length, width = np.frombuffer(content, "<u8", 4).tolist()
        planes = np.frombuffer(content, np.uint8, offset=32 + 4 * num_rules).reshape(
            width, 2 * num_rules + length
        )
        symbols = sum(
            plane.astype(np.uint32) << 8 * byte_index
            for byte_index, plane in enumerate(planes)
        )
        lengths = np.frombuffer(content, "<u4", num_rules, 32)
        return cls(
            terminals,
            symbols[: 2 * num_rules].reshape(-1, 2),
            lengths,
            symbols[2 * num_rules :],
        )

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.concatenate([np.ones(self.terminals, np.int64), self.lengths])

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(self._sizes.take(self.sequence))


def _find_frequent_pairs(
    sequence: np.ndarray, num_symbols: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return non-overlapping replacement positions, the pair index at each position, and the pairs themselves."""
    dtype, symbol_bits = (np.uint32, 16) if num_symbols <= 2**16 else (np.uint64, 32)
    keys = sequence[:-1].astype(dtype) << symbol_bits | sequence[1:]
    sorted_keys = np.sort(keys)
    frequent = sorted_keys[_MIN_PAIR_FREQUENCY - 1 :][
        sorted_keys[_MIN_PAIR_FREQUENCY - 1 :] == sorted_keys[: 1 - _MIN_PAIR_FREQUENCY]
    ]
    key_starts = np.flatnonzero(is_run_start(frequent))
    frequency_order = np.argsort(
        np.diff(key_starts, append=len(frequent)), kind="stable"
    )
    candidates = np.concatenate(
        [np.zeros(1, dtype), frequent[key_starts[frequency_order]]]
    )

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return (
            values * dtype(0x9E3779B97F4A7C15 >> 64 - 2 * symbol_bits)
            >> 2 * symbol_bits - _TABLE_BITS
        ).astype(np.intp)

    # Priorities start at 1 and increase with frequency. A hash collision defers the rarer pair to the next round.
    hash_table = np.zeros(2**_TABLE_BITS, np.int32)
    np.maximum.at(
        hash_table,
        hash_to_slots(candidates),
        np.arange(len(candidates), dtype=np.int32),
    )
    priority = hash_table.take(hash_to_slots(keys))
    priority *= candidates.take(priority) == keys

    is_selected = priority > 0
    is_selected[1:] &= priority[1:] >= priority[:-1]
    is_selected[:-1] &= priority[:-1] >= priority[1:]
    # In a run of one repeated symbol every pair is selected, so drop alternate pairs to avoid overlaps.
    overlaps = np.flatnonzero(is_selected[1:] & is_selected[:-1]) + 1
    run_starts = np.maximum.accumulate(
        overlaps * is_run_start(overlaps - np.arange(len(overlaps)))
    )
    is_selected[overlaps[(overlaps - run_starts) % 2 == 0]] = False

    positions = np.flatnonzero(is_selected)
    candidate_ids = priority[positions]
    is_frequent = (
        np.bincount(candidate_ids, minlength=len(candidates)) >= _MIN_PAIR_FREQUENCY
    )
    pairs = np.stack(
        [
            candidates[is_frequent] >> symbol_bits,
            candidates[is_frequent] & 2**symbol_bits - 1,
        ],
        1,
    ).astype(np.uint32)
    keep_mask = is_frequent[candidate_ids]
    return (
        positions[keep_mask],
        (np.cumsum(is_frequent) - 1)[candidate_ids[keep_mask]],
        pairs,
    )
