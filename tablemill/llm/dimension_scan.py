"""Maximum inner product search that scans one block of dimensions at a time and prunes most candidates early.

After a random rotation, the fraction of the squared distance between two unit vectors that falls in the first d of D
dimensions follows Beta(d/2, (D-d)/2), regardless of the vectors. A partial distance therefore gives a hypothesis test
for whether a candidate can enter a query's current top k. Only candidates that pass the test after every block are
scored on the original vectors.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from tablemill.llm.texts import is_run_start

_PRUNING_TOLERANCE = 1e-4
_MAX_PAIR_BATCH_VALUES = 2**20


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized vectors and their original norms."""
    scales = np.abs(vectors).max(1, keepdims=True)
    norms = np.linalg.norm(vectors / scales, axis=1, keepdims=True)
    return vectors / scales / norms, (scales * norms)[:, 0]


@dataclass(frozen=True)
class VectorBatch:
    """Vectors with their ids and norms, plus the rotated unit vectors as one matrix per block of dimensions."""

    ids: np.ndarray
    originals: np.ndarray
    norms: np.ndarray
    blocks: list[np.ndarray]

    def __getitem__(self, rows: np.ndarray) -> Self:
        return VectorBatch(
            self.ids[rows],
            self.originals[rows],
            self.norms[rows],
            [block[rows] for block in self.blocks],
        )


class TopKNeighbours:
    """Running top ``k`` per query, by descending score and then ascending id. A score of -inf marks an empty slot."""

    def __init__(self, num_queries: int, k: int):
        self.scores = np.full((num_queries, k), -np.inf)
        self.ids = np.zeros((num_queries, k), np.int64)

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored pairs into the top k. The pairs must be sorted by ascending query index."""
        k = self.scores.shape[1]
        qualifies = scores >= self.scores[queries, -1]
        queries = queries[qualifies]
        ids = ids[qualifies]
        scores = scores[qualifies]
        updated = queries[is_run_start(queries)]
        queries = np.concatenate([queries, np.repeat(updated, k)])
        ids = np.append(ids, self.ids[updated])
        scores = np.append(scores, self.scores[updated])
        order = np.lexsort([ids, -scores, queries])
        top_k = order[np.searchsorted(queries[order], updated)[:, None] + np.arange(k)]
        self.ids[updated], self.scores[updated] = ids[top_k], scores[top_k]


@dataclass(frozen=True)
class DimensionScan:
    """A random rotation, block boundaries, and an upper confidence bound on the distance fraction at each boundary."""

    rotation: np.ndarray
    ends: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(
        cls, dimensions: int, block_size: int, significance: float, seed: int
    ) -> Self:
        """Build a scan in which each test wrongly prunes a candidate with probability at most ``significance``."""
        q, r = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((dimensions, dimensions))
        )
        ends = np.arange(block_size, dimensions, block_size)
        grid = np.linspace(0, 1, 4097)[1:-1]
        log_pdf = np.outer(ends / 2 - 1, np.log(grid)) + np.outer(
            (dimensions - ends) / 2 - 1, np.log1p(-grid)
        )
        cdf = np.cumsum(np.exp(log_pdf - log_pdf.max(1, keepdims=True)), axis=1)
        quantiles = (
            grid[np.argmax(cdf >= (1 - significance) * cdf[:, -1:], axis=1)] + grid[0]
        )
        return cls(
            q * np.sign(np.diag(r)), ends, np.append(quantiles, 1).astype(np.float32)
        )

    def prepare(self, ids: np.ndarray, vectors: np.ndarray) -> VectorBatch:
        """Normalize and rotate the vectors, then split them into blocks of dimensions."""
        unit_vectors, norms = normalize_vectors(vectors)
        blocks = np.split(unit_vectors @ self.rotation, self.ends, axis=1)
        return VectorBatch(
            ids,
            vectors,
            norms,
            [np.ascontiguousarray(block, np.float32) for block in blocks],
        )

    def survivors(
        self, queries: VectorBatch, candidates: VectorBatch, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and candidate row indices of the pairs left after pruning against each query's threshold."""
        rows, columns = np.nonzero(queries.ids[:, None] != candidates.ids)
        # A pair reaches the minimum score if and only if its unit vectors are within this squared distance.
        max_distance = np.clip(
            2 - 2 * (min_scores / queries.norms)[rows] / candidates.norms[columns],
            -1,
            1e30,
        )
        max_distance = max_distance.astype(np.float32)
        distance = np.zeros(len(rows), np.float32)
        for query_block, candidate_block, fraction in zip(
            queries.blocks, candidates.blocks, self.shares
        ):
            # A dense matrix product is much faster per pair, so use it until few pairs remain.
            if 32 * len(rows) > len(query_block) * len(candidate_block):
                products = (query_block @ candidate_block.T)[rows, columns]
            else:
                products = np.einsum(
                    "ij,ij->i", query_block[rows], candidate_block[columns]
                )
            distance += (
                (query_block**2).sum(1)[rows]
                + (candidate_block**2).sum(1)[columns]
                - 2 * products
            )
            passed = np.flatnonzero(
                distance <= fraction * max_distance + _PRUNING_TOLERANCE
            )
            rows = rows[passed]
            columns = columns[passed]
            max_distance = max_distance[passed]
            distance = distance[passed]
        return rows, columns


def compute_exact_scores(
    queries: np.ndarray, candidates: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute each pair's inner product, using a fixed summation order so that identical vectors tie exactly."""
    batch_size = max(1, _MAX_PAIR_BATCH_VALUES // queries.shape[1])
    batches = [
        slice(start, start + batch_size)
        for start in range(0, max(len(rows), 1), batch_size)
    ]
    return np.concatenate(
        [
            (queries[rows[batch]] * candidates[columns[batch]]).sum(1)
            for batch in batches
        ]
    )
