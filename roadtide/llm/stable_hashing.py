"""Multi-probe locality-sensitive hashing (LSH) for Euclidean distance via 2-stable projections (Datar et al., 2004)."""

import heapq

import numpy as np

from roadtide.llm.arrays import mix64


class StableHashes:
    """Hash each vector to ``tables`` keys, each from ``hashes`` Gaussian projections quantised to slots of ``width``."""

    def __init__(
        self,
        dimensions: int,
        tables: int,
        hashes: int,
        width: float,
        probes: int,
        seed: int = 0,
    ) -> None:
        rng = np.random.default_rng([seed % 2**64, hashes])
        self.directions = rng.standard_normal((dimensions, tables * hashes)) / width
        self.shifts = rng.random((tables, hashes))
        # A key is a random linear combination of slot indices, so an adjacent slot's key differs by just that factor.
        self.factors = rng.integers(2**64, size=(tables, hashes), dtype=np.uint64)
        self.table_keys = rng.integers(2**64, size=tables, dtype=np.uint64)
        self.perturbations = likeliest_perturbations(hashes, probes)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket in each hash table."""
        return mix64(self._keys(self._positions(vectors))).view(np.int64)

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe per vector and table: its own, then those most likely to contain neighbours."""
        positions = self._positions(vectors)
        fractions = positions - np.floor(positions)
        boundary_order = np.argsort(
            np.concatenate([fractions, 1 - fractions], axis=2), axis=2, kind="stable"
        )
        key_deltas = np.take_along_axis(
            np.hstack([-self.factors, self.factors])[None], boundary_order, axis=2
        )
        return mix64(
            self._keys(positions)[..., None] + key_deltas @ self.perturbations.T
        ).view(np.int64)

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        positions = (vectors @ self.directions).reshape(
            len(vectors), *self.shifts.shape
        ) + self.shifts
        return np.nan_to_num(positions).clip(-(2.0**62), 2.0**62)

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.floor(positions).astype(np.int64).view(np.uint64) * self.factors
        ).sum(axis=2) + self.table_keys


def likeliest_perturbations(hashes: int, n_probes: int) -> np.ndarray:
    """Return the top ``n_probes`` perturbation sets as binary masks over slot boundaries, ordered nearest to farthest.

    A set's probability of finding a neighbour decreases with the sum of squared distances to its boundaries.
    Sets are popped from a min-heap keyed on the expected value of that sum (Lv et al., 2007). Sets that cross
    both boundaries of a slot are skipped.
    """
    rank = np.arange(1, hashes + 1)
    near_sq_dists = rank * (rank + 1) / (4 * (hashes + 1) * (hashes + 2))
    expected_sq_dists = np.concatenate(
        [near_sq_dists, (1 - rank / (hashes + 1) + near_sq_dists)[::-1]]
    ).tolist()
    last_idx = len(expected_sq_dists) - 1

    perturbations = [()]
    heap = [(expected_sq_dists[0], (0,))]
    while heap and len(perturbations) < n_probes:
        _, boundaries = heapq.heappop(heap)
        if not any(last_idx - i in boundaries for i in boundaries):
            perturbations.append(boundaries)
        if (next_idx := boundaries[-1] + 1) <= last_idx:
            for successor in ((*boundaries[:-1], next_idx), (*boundaries, next_idx)):
                heapq.heappush(
                    heap, (sum(expected_sq_dists[i] for i in successor), successor)
                )
    return np.array(
        [
            [i in boundaries for i in range(last_idx + 1)]
            for boundaries in perturbations
        ],
        np.uint64,
    )
