"""Word shingle sets, their MinHash signatures, and exact pairwise intersection sizes."""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from roadtide.llm.arrays import (
    GOLDEN_GAMMA,
    extend,
    mix64,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    split_and_hash_words,
)

SIGNATURE_TOKENS = 128

_CELLS_PER_CHUNK = 2**21


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, and the per-text offsets.

    A text with fewer than ``shingle_size`` words produces one shingle, and a text with no words produces none.
    """
    words = split_and_hash_words(texts)
    n_words = np.diff(words.offsets)
    starts = counts_to_offsets(n_words + shingle_size)
    padded_hashes = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded_hashes[concat_ranges(starts[:-1], n_words)] = mix64(words.hashes)
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA + padded_hashes[shift : shift + starts[-1]]
        )

    counts = np.maximum(n_words - shingle_size + 1, n_words > 0)
    shingles = mix64(rolling_hashes[concat_ranges(starts[:-1], counts)])
    offsets = counts_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_offsets = run_offsets(shingles, offsets_to_segment_ids(offsets))
    return shingles[distinct_offsets[:-1]], np.searchsorted(distinct_offsets, offsets)


def minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, seed: int
) -> np.ndarray:
    """Return one row of 16-bit MinHash values per set. The fraction of matching values estimates Jaccard similarity."""
    multipliers = extend(
        np.full(SIGNATURE_TOKENS, seed % 2**64, np.uint64),
        np.arange(SIGNATURE_TOKENS, dtype=np.uint64),
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    values = shingles.astype(np.uint32)
    starts = offsets[non_empty]
    signatures = np.zeros((len(offsets) - 1, SIGNATURE_TOKENS), np.uint16)
    for i, multiplier in enumerate(multipliers.astype(np.uint32) | 1):
        signatures[non_empty, i] = np.minimum.reduceat(values * multiplier, starts)
    return signatures


def intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between shingle sets. The diagonal is not meaningful."""
    col_idx, _ = pd.factorize(shingles)
    is_shared = np.bincount(col_idx) > 1
    row_idx = np.repeat(np.arange(len(sizes)), sizes)[is_shared[col_idx]]
    col_idx = (np.cumsum(is_shared) - 1)[col_idx[is_shared[col_idx]]]

    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    n_columns = is_shared.sum()
    chunk_width = max(1, min(n_columns, _CELLS_PER_CHUNK // len(sizes)))
    for start in range(0, n_columns, chunk_width):
        in_chunk = (col_idx >= start) & (col_idx < start + chunk_width)
        incidence = np.zeros((len(sizes), chunk_width), np.float32)
        incidence[row_idx[in_chunk], col_idx[in_chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
