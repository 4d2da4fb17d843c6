"""A per-worker tokenization cache that avoids re-encoding repeated words, with vectorized lookups per text block."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tablemill.llm.texts import Words, lengths_to_offsets, concat_ranges


class WordCache:
    """Caches the token ids of recent words in a fixed-size hash table and token pool (80 MiB by default).

    The cache key is a word's first eight bytes plus a 64-bit hash of the full word. A slot collision evicts the
    existing entry, and a full pool clears the cache; evicted words are re-encoded on demand. ``encode`` takes distinct
    words and returns their concatenated token ids and the token count of each word.
    """

    def __init__(
        self,
        encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
        slot_bits: int = 21,
        pool_ids: int = 2**23,
    ):
        self.encode = encode
        self.slot_bits = slot_bits
        self.pool_ids = pool_ids
        self._clear()

    def token_ids(self, words: Words) -> pa.ListArray:
        """Return the token ids of each text in a block by concatenating those of its words."""
        if self.used > self.pool_ids:
            self._clear()
        hashes = words.hashes().view(np.int64)
        prefixes = words.prefixes(8).view(np.int64)
        slots = hashes & 2**self.slot_bits - 1
        cached_hashes, cached_prefixes, pool_spans = self.table.take(slots, axis=0).T
        if len(
            misses := np.flatnonzero(
                (cached_hashes != hashes) | (cached_prefixes != prefixes)
            )
        ):
            _, first_indices, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            unique_misses = misses[first_indices]
            pool_spans[misses] = self._add(
                *self.encode(words.to_arrow(unique_misses).to_pylist())
            )[inverse]
            self.table[slots[unique_misses]] = np.column_stack(
                [
                    hashes[unique_misses],
                    prefixes[unique_misses],
                    pool_spans[unique_misses],
                ]
            )
        counts = pool_spans & 0xFFFFFFFF
        offsets = lengths_to_offsets(counts)[words.offsets].astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, self.pool.take(concat_ranges(pool_spans >> 32, counts))
        )

    def _add(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Append token ids to the pool and return each word's pool offset and token count, packed into an int64."""
        start, self.used = self.used, self.used + len(ids)
        if self.used > len(self.pool):
            self.pool = np.resize(self.pool, self.used)
        self.pool[start : self.used] = ids
        return start + lengths_to_offsets(counts)[:-1] << 32 | counts

    def _clear(self) -> None:
        self.table = np.zeros((2**self.slot_bits, 3), np.int64)
        self.pool, self.used = np.empty(self.pool_ids, np.int32), 0
