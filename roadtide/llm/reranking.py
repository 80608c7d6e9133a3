"""Rerank nearest-neighbour candidates from probed buckets within a single task.

Distances between a bucket's vectors and all queries probing it are computed in one matrix product. This is
fast but prone to rounding error, so it only prunes candidates that are too far even after allowing for the
error bound. Exact distances are computed for the remaining candidates.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from roadtide.llm.arrays import (
    columns_to_numpy,
    chunk_by_size,
    concat_ranges,
    run_offsets,
)

CANDIDATES_PER_CHUNK = 2**20

_COMPONENTS_PER_CHUNK = 2**16


def vectors_to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(-1, dimensions)
    )


class Cell:
    """An in-memory partition of index entries (``id``, ``vector``, ``bucket``), which must be sorted by bucket."""

    def __init__(self, entries: pa.Table, dimensions: int) -> None:
        self.ids, self.buckets = columns_to_numpy(entries, "id", "bucket")
        self.vectors = vectors_to_matrix(entries["vector"], dimensions)
        self.dimensions = dimensions
        self.most_per_id = np.unique(self.ids, return_counts=True)[1].max()

    def nearest(
        self,
        queries: pa.RecordBatch,
        k: int,
        candidates_at_once: int = CANDIDATES_PER_CHUNK,
    ) -> Iterator[pa.RecordBatch]:
        """Find each query's ``k`` nearest neighbours in its probed buckets, excluding its own id.

        A query with null ``probes`` scans the whole cell.
        """
        query_idx, _, sizes = self._visits(queries["probes"])
        candidate_counts = np.bincount(query_idx, sizes, len(queries)).astype(np.int64)
        return (
            self._rerank(queries[chunk], k)
            for chunk in chunk_by_size(candidate_counts, candidates_at_once)
        )

    def _rerank(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        vectors = vectors_to_matrix(queries["vector"], self.dimensions)
        candidates = self._contenders(
            vectors, queries["probes"], (k + 1) * self.most_per_id
        )
        query_idx, entry_idx = map(np.concatenate, zip(*candidates))
        scores = np.empty(len(entry_idx))
        for chunk in chunk_by_size(
            np.full(len(entry_idx), self.dimensions), _COMPONENTS_PER_CHUNK
        ):
            scores[chunk] = np.sqrt(
                np.square(
                    self.vectors[entry_idx[chunk]] - vectors[query_idx[chunk]]
                ).sum(axis=1)
            )

        pairs = pd.DataFrame(
            {
                "query_id": queries["id"].to_numpy()[query_idx],
                "vec_id": self.ids[entry_idx],
                "score": scores,
            }
        )
        pairs = pairs[pairs["query_id"] != pairs["vec_id"]].sort_values(
            ["score", "vec_id"]
        )
        top_k = (
            pairs.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)
        )
        return pa.RecordBatch.from_pandas(top_k, preserve_index=False, nthreads=1)

    def _contenders(
        self, vectors: np.ndarray, probes: pa.Array, top_n: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate (query, entry) indices covering each query's ``top_n`` nearest entries, including ties."""
        query_idx, starts, sizes = self._visits(probes)
        small = np.flatnonzero(sizes <= top_n)
        large = np.flatnonzero(sizes > top_n)
        yield np.repeat(query_idx[small], sizes[small]), concat_ranges(
            starts[small], sizes[small]
        )

        # Process the largest buckets first, as they tighten a query's distance bound the most.
        large = large[np.lexsort((starts[large], -sizes[large]))]
        bounds = np.full(len(vectors), np.inf)
        for lo, hi in pairwise(run_offsets(starts[large], sizes[large])):
            bucket_queries = query_idx[large[lo:hi]]
            start = starts[large[lo]]
            size = sizes[large[lo]]
            sq_dists, error = _squared_distances(
                vectors[bucket_queries], self.vectors[start : start + size]
            )
            bounds[bucket_queries] = np.fmin(
                bounds[bucket_queries],
                np.partition(sq_dists, top_n - 1)[:, top_n - 1] + error,
            )
            is_too_far = sq_dists > (bounds[bucket_queries] + error)[:, None]
            query_pos, entry_pos = np.nonzero(~is_too_far)
            yield bucket_queries[query_pos], start + entry_pos

    def _visits(self, probes: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, start offset and length of each range of entries to scan."""
        buckets = probes.flatten().to_numpy()
        full_scan_idx = np.flatnonzero(probes.is_null())
        query_idx = np.repeat(
            np.arange(len(probes)), probes.value_lengths().fill_null(0).to_numpy()
        )
        starts = np.append(
            np.searchsorted(self.buckets, buckets), np.zeros_like(full_scan_idx)
        )
        stops = np.append(
            np.searchsorted(self.buckets, buckets, "right"),
            np.full_like(full_scan_idx, len(self.ids)),
        )
        return np.append(query_idx, full_scan_idx), starts, stops - starts


def _squared_distances(
    queries: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared distance from each query to each vector, and a per-query bound on the rounding error."""
    queries = queries - vectors[0]
    vectors = vectors - vectors[0]
    query_sq_norms = np.square(queries).sum(axis=1)
    vec_sq_norms = np.square(vectors).sum(axis=1)
    finfo = np.finfo(np.float64)
    sq_dists = -2 * queries @ vectors.T
    sq_dists += vec_sq_norms
    sq_dists += query_sq_norms[:, None]
    return (
        sq_dists,
        8 * (vectors.shape[1] + 4) * finfo.eps * (query_sq_norms + vec_sq_norms.max())
        + finfo.tiny,
    )
