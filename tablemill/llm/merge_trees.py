"""Byte-pair encoding (BPE) merges using a segment tree over the byte positions of a piece.

The leaf of each active position stores the rank of the pair starting there, with the position in its low bits. Each
internal node stores the minimum of its children, so the root identifies the leftmost lowest-rank pair. A merge updates
three leaves: the left token, the absorbed right token and the previous active token. Merging n bytes is O(n log n).
"""

from collections.abc import Mapping, Sequence

import numpy as np

from tablemill.llm.texts import lengths_to_offsets, concat_ranges

_NO_MERGE_RANK = 2**30
_POSITION_MASK = 2**32 - 1

# Longer pieces are too rare to benefit from batching, so they are merged individually.
_MAX_BATCHED_LENGTH = 256


class MergeRanks:
    """A byte-level BPE vocabulary in which a token's rank is also its id. Every single byte must be a token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = ranks
        self.byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)])
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self.pairs, self.pair_ranks = np.array([(-1, _NO_MERGE_RANK), *pairs]).T.copy()

    def merge_all(self, pieces: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the token count per piece. A piece in the vocabulary is a single token."""
        lengths = np.array(list(map(len, pieces)), np.int64)
        offsets = lengths_to_offsets(lengths)
        tokens = self.byte_ranks[np.frombuffer(b"".join(pieces), np.uint8)]
        piece_ranks = np.array(
            [self.ranks.get(piece, -1) for piece in pieces], np.int64
        )
        in_vocab = np.flatnonzero((piece_ranks >= 0) & (lengths > 0))
        tokens[concat_ranges(offsets[in_vocab], lengths[in_vocab])] = -1
        tokens[offsets[in_vocab]], lengths[in_vocab] = piece_ranks[in_vocab], 0
        for width in (2**level for level in range(1, _MAX_BATCHED_LENGTH.bit_length())):
            if len(
                bucket := np.flatnonzero((lengths > width // 2) & (lengths <= width))
            ):
                positions = concat_ranges(offsets[bucket], lengths[bucket])
                token_mask = np.arange(width + 2) < lengths[bucket, None]
                token_matrix = np.full(token_mask.shape, -1)
                token_matrix[token_mask] = tokens[positions]
                self._merge_rows(token_matrix)
                tokens[positions] = token_matrix[token_mask]
        for piece_idx in np.flatnonzero(lengths > _MAX_BATCHED_LENGTH):
            tokens[offsets[piece_idx] : offsets[piece_idx + 1]] = self._merge_one(
                pieces[piece_idx]
            )
        return tokens[tokens >= 0], np.diff(lengths_to_offsets(tokens >= 0)[offsets])

    def _merge_one(self, piece: bytes) -> list[int]:
        """Return the id of the token starting at each byte, or -1 where no token starts."""
        size = len(piece)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        tokens = self.byte_ranks[list(piece)].tolist()
        tree = [_NO_MERGE_RANK << 32] * (2 * size)

        def update_leaf(position: int) -> None:
            has_pair = tokens[position] >= 0 and next_pos[position] < size
            rank = (
                self.ranks.get(
                    piece[position : next_pos[next_pos[position]]], _NO_MERGE_RANK
                )
                if has_pair
                else _NO_MERGE_RANK
            )
            node = size + position
            min_key = rank << 32 | position
            while node and tree[node] != min_key:
                tree[node] = min_key
                node, min_key = node >> 1, min(min_key, tree[node ^ 1])

        for position in range(size):
            update_leaf(position)
        while (rank := tree[1] >> 32) < _NO_MERGE_RANK:
            left = tree[1] & _POSITION_MASK
            right = next_pos[left]
            tokens[left], tokens[right] = rank, -1
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for position in (right, left, max(prev_pos[left], 0)):
                update_leaf(position)
        return tokens

    def _merge_rows(self, token_matrix: np.ndarray) -> None:
        """Run a vectorized ``_merge_one`` on all rows in place. Each row must end with at least two -1 padding values."""
        num_rows, stride = token_matrix.shape
        width, tokens = stride - 2, token_matrix.ravel()
        next_pos = np.arange(1, token_matrix.size + 1)
        prev_pos = np.arange(-1, token_matrix.size - 1)
        trees = np.empty((num_rows, 2 * width), np.int64)
        trees[:, width:] = self._rank(
            token_matrix[:, :width], token_matrix[:, 1:-1]
        ) << 32 | np.arange(width)
        for node in range(width - 1, 0, -1):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])
        nodes = trees.ravel()
        active_rows = np.arange(num_rows)
        while len(
            active_rows := active_rows[trees[active_rows, 1] >> 32 < _NO_MERGE_RANK]
        ):
            root = trees[active_rows, 1]
            row_offset = active_rows * stride
            tree_offset = active_rows * 2 * width
            left = row_offset + (root & _POSITION_MASK)
            right = next_pos[left]
            tokens[left], tokens[right] = root >> 32, -1
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            changed = np.stack([right, left, np.maximum(prev_pos[left], row_offset)])
            ranks = np.full(changed.shape, _NO_MERGE_RANK)
            ranks[1:] = self._rank(tokens[changed[1:]], tokens[next_pos[changed[1:]]])
            node = width + changed - row_offset
            nodes[tree_offset + node] = ranks << 32 | changed - row_offset
            for _ in range(width.bit_length() - 1):
                child = tree_offset + (node & -2)
                node >>= 1
                nodes[tree_offset + node] = np.minimum(nodes[child], nodes[child + 1])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_key = np.maximum(left << 32 | right, -1)
        idx = np.searchsorted(self.pairs, pair_key, "right") - 1
        return np.where(
            self.pairs[idx] == pair_key, self.pair_ranks[idx], _NO_MERGE_RANK
        )
