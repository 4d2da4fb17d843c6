"""Vectorized word splitting and hashing over batches of texts packed into a single byte buffer."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# This byte never occurs in valid UTF-8, so it is a safe terminator for each text in a block.
END_OF_TEXT = 0xFF

BLOCK_BYTES = 2**20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_class(ascii_chars: bytes) -> bytes:
    """Build a lookup table for ``TextBlock.words`` that matches ``ascii_chars`` and all non-ASCII characters."""
    return bytes(
        byte in ascii_chars or 0x80 <= byte < END_OF_TEXT for byte in range(256)
    )


ALPHANUMERIC = build_byte_class(
    bytes(byte for byte in range(128) if chr(byte).isalnum())
)
NOT_SPACE = build_byte_class(
    bytes(byte for byte in range(128) if byte not in b" \t\n\v\f\r")
)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = (values ^ (values >> 31)) * _HASH_MULTIPLIER
    values = (values ^ (values >> 29)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> 32)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first entry and all entries that differ from their predecessor in any key."""
    mask = np.ones(len(keys[0]), bool)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return mask


def distinct_pairs(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (row, value) pairs and return them in ascending order. Values must be below 2**32."""
    packed = np.sort(rows.astype(np.int64) << 32 | values.astype(np.int64))
    packed = packed[is_run_start(packed)]
    return packed >> 32, packed & 0xFFFFFFFF


def group_values_by_row(
    rows: np.ndarray, values: np.ndarray | pa.Array, row_count: int
) -> pa.ListArray:
    """Group values into one list per row. ``rows`` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(row_count + 1)).astype(np.int32), values
    )


def packed_ids(lists: pa.Array) -> pa.Array:
    """Serialize each list of ids as little-endian 32-bit integers. Nulls are not supported."""
    offsets = 4 * lists.offsets.to_numpy()
    values = lists.values.to_numpy().astype("<i4", copy=False)
    return pa.Array.from_buffers(
        pa.binary(), len(lists), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def iter_text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield one or more batches of whole texts, about ``BLOCK_BYTES`` each. Nulls become empty strings."""
    texts = pc.fill_null(texts, "")
    batch_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1] // BLOCK_BYTES
    )
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(batch_ids)) + 1).tolist(), len(texts)]
    ):
        yield texts.slice(start, stop - start)


@dataclass(frozen=True)
class TextBlock:
    """Concatenated UTF-8 texts, each terminated by ``END_OF_TEXT``. Text ``i`` starts at ``offsets[i]``."""

    content: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Build a block from an Arrow array that contains no nulls."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return cls(
            bytes([END_OF_TEXT]).join([*encoded, b""]),
            lengths_to_offsets([len(text) + 1 for text in encoded]),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> Self:
        """Return a copy with ASCII letters lowercased. Byte offsets are unchanged."""
        return TextBlock(self.content.lower(), self.offsets)

    def words(self, byte_class: bytes) -> "Words":
        """Split the texts into maximal runs of bytes that match ``byte_class``, a table from ``build_byte_class``."""
        is_word_byte = np.frombuffer(b"\0" + self.content.translate(byte_class), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[::2].copy()
        return Words(
            self.content,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, self.offsets),
        )

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the text that contains each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def code_points(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in the block to code point offsets within their own texts."""
        if not len(positions):
            return positions
        continuations = np.flatnonzero(
            np.frombuffer(self.content, np.uint8) & 0xC0 == 0x80
        )
        starts = self.offsets[self.rows_at(positions)]
        return (
            positions
            - starts
            - (
                np.searchsorted(continuations, positions)
                - np.searchsorted(continuations, starts)
            )
        )


@dataclass(frozen=True)
class Words:
    """The words of a block as byte ranges. Text ``i`` has the words from ``offsets[i]`` up to ``offsets[i + 1]``."""

    content: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def to_arrow(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return all words, or only those at ``indices``, as an Arrow binary array."""
        bounds = np.concatenate(
            [
                np.stack([self.starts, self.starts + self.lengths], 1).ravel(),
                [len(self.content)],
            ]
        )
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.content)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        )
        return words_and_gaps.take(
            2 * (np.arange(len(self.starts)) if indices is None else indices)
        )

    def prefixes(self, size: int) -> np.ndarray:
        """Return the first ``size`` bytes (at most 8) of each word, packed into a uint64."""
        return (
            self._eight_bytes[self.starts]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths, size)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = (
            mix_hash64(self.prefixes(8))
            + self.lengths.view(np.uint64) * _HASH_MULTIPLIER
        )
        long_words = np.flatnonzero(self.lengths > 8)
        if len(long_words):
            extra_chunks = (self.lengths[long_words] - 1) // 8
            word_indices = np.repeat(long_words, extra_chunks)
            chunk_offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
            masks = _LOW_BYTE_MASKS[
                np.minimum(self.lengths[word_indices] - chunk_offsets, 8)
            ]
            chunks = (
                self._eight_bytes[self.starts[word_indices] + chunk_offsets] & masks
            )
            hashes[long_words] += np.add.reduceat(
                mix_hash64(chunks + chunk_offsets.view(np.uint64) * _HASH_MULTIPLIER),
                lengths_to_offsets(extra_chunks)[:-1],
            )
        return mix_hash64(hashes)

    @cached_property
    def _eight_bytes(self) -> np.ndarray:
        return np.ndarray(
            len(self.content) + 1, "<u8", self.content + bytes(8), strides=1
        )


def shingles(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every shingle of ``size`` words in each text. A shorter, non-empty text produces a single shingle.

    Takes word hashes and returns shingle hashes, in both cases with their per-text offsets.
    """
    word_counts = np.diff(offsets)
    shingle_counts = np.where(word_counts > 0, np.maximum(word_counts - size + 1, 1), 0)
    padded_starts = offsets[:-1] + size * np.arange(len(word_counts))
    padded = np.zeros(len(hashes) + size * (len(word_counts) + 1), np.uint64)
    padded[concat_ranges(padded_starts, word_counts)] = hashes
    rolling_hashes = padded[:-size].copy()
    for step in range(1, size):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded[step : step - size]
    return mix_hash64(
        rolling_hashes[concat_ranges(padded_starts, shingle_counts)]
    ), lengths_to_offsets(shingle_counts)


def hash_shingles_at(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Compute the same hashes as ``shingles``, but only for the full-length shingles that begin at ``starts``."""
    rolling_hashes = hashes[starts].astype(np.uint64)
    for step in range(1, size):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += hashes[step:][starts]
    return mix_hash64(rolling_hashes)
