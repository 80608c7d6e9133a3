"""Suffix arrays by induced sorting (SA-IS; Nong, Zhang and Chan, 2009), and permuted LCP arrays."""

import numpy as np

from roadtide.llm.arrays import (
    sliding_uint64,
    counts_to_offsets,
    chunk_by_size,
    concat_ranges,
    run_offsets,
)

_UNFILLED = -1
_SHORT_WAVE, _LONGEST_WAVE = 24, 2**15
_CELLS_PER_CHUNK = 2**17


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order."""
    return _sort_suffixes(np.append(data.astype(np.int32) + 1, np.int32(0)))[1:]


def permuted_lcp_array(data: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """Return, in text order, the longest common prefix (LCP) length of each suffix and its predecessor in ``sa``.

    If both suffixes are preceded by the same byte, the value is the previous position's minus one. Only the
    remaining, irreducible values are computed directly (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(data)
    prev_bytes = np.append(np.int16(-1), data[:-1])[sa]
    irreducible = np.ones(size, bool)
    irreducible[1:] = prev_bytes[1:] != prev_bytes[:-1]
    suffixes = sa[irreducible]
    predecessors = np.append(np.int32(size), sa[:-1])[:size][irreducible]
    match_ends = np.zeros(size, np.int32)
    match_ends[suffixes] = suffixes + _common_prefix_lengths(
        data, suffixes, predecessors
    )
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text terminated by a unique zero sentinel."""
    run_bounds = run_offsets(text)
    symbols = text[run_bounds[:-1]]
    is_s_type = np.repeat(
        np.append(symbols[:-1] < symbols[1:], True), np.diff(run_bounds)
    )
    lms_positions = (np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1).astype(
        np.int32
    )
    del run_bounds, symbols

    lms_order = np.arange(len(lms_positions))
    if len(lms_positions) > 1:
        lms_idx = np.full(len(text), -1, np.int32)
        lms_idx[lms_positions] = lms_order
        lms_idx = lms_idx[_induced_sort(text, is_s_type, lms_positions)]
        lms_order = lms_idx[lms_idx >= 0]
        names = _name_lms_substrings(text, lms_positions, lms_order)
        if names.max() + 1 < len(names):
            lms_order = _sort_suffixes(names)
    return _induced_sort(text, is_s_type, lms_positions[lms_order])


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Name each leftmost S-type (LMS) substring by its dense rank, so that equal substrings share a name."""
    starts = lms_positions[lms_order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_order] + 1
    is_new = np.append(False, lengths[1:] != lengths[:-1])
    same_length_ranks = np.flatnonzero(~is_new)[1:]
    for chunk in chunk_by_size(lengths[same_length_ranks], _CELLS_PER_CHUNK):
        ranks = same_length_ranks[chunk]
        counts = lengths[ranks]
        positions = concat_ranges(starts[ranks], counts)
        is_mismatch = (
            text[positions]
            != text[positions + np.repeat(starts[ranks - 1] - starts[ranks], counts)]
        )
        is_new[ranks] = np.logical_or.reduceat(
            is_mismatch, counts_to_offsets(counts)[:-1]
        )
    names = np.empty(len(lms_order), np.int32)
    names[lms_order] = np.cumsum(is_new)
    return names


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the order of the L-type suffixes from the LMS suffixes, then the S-type order from the L-type."""
    bucket_sizes = np.bincount(2 * text + is_s_type, minlength=2 * text.max() + 2)
    bucket_bounds = counts_to_offsets(bucket_sizes)
    is_s_slot = np.repeat(np.arange(len(bucket_sizes)) % 2 == 1, bucket_sizes)

    # Suffix 0 induces nothing, so it serves as a placeholder for the non-LMS S-type suffixes.
    sa = np.where(is_s_slot, np.int32(0), np.int32(_UNFILLED))
    _append_to_buckets(
        sa, bucket_bounds[1::2].copy(), text[lms_positions], lms_positions
    )
    _induction_scan(
        sa,
        bucket_bounds[:-1:2].copy(),
        np.append(np.int32(-1), np.where(is_s_type, -1, text)[:-1]),
    )

    sa = np.where(is_s_slot, np.int32(_UNFILLED), sa)[::-1].copy()
    sa[-1] = len(text) - 1
    _induction_scan(
        sa,
        len(text) - bucket_bounds[2::2],
        np.append(np.int32(-1), np.where(is_s_type, text, -1)[:-1]),
    )
    return sa[::-1]


def _induction_scan(
    sa: np.ndarray, heads: np.ndarray, prev_buckets: np.ndarray
) -> None:
    """Scan ``sa`` and, for each suffix ``i``, append ``i - 1`` to bucket ``prev_buckets[i]`` unless that is -1.

    All slots up to the next unfilled one are final, so they are processed as one vectorised batch. For
    small batches, as in a long run of one symbol, a scalar loop is faster.
    """
    slots, next_slot, buckets = map(memoryview, (sa, heads, prev_buckets))
    cursor, batch = 0, sa[:0]
    while cursor < len(sa):
        batch = sa[cursor : cursor + min(2 * len(batch) + 2048, _LONGEST_WAVE)]
        if batch[gap := batch.argmin()] == _UNFILLED:
            batch = batch[:gap]
        if len(batch) > _SHORT_WAVE:
            target_buckets = prev_buckets.take(batch)
            inducing_idx = (target_buckets >= 0).nonzero()[0]
            _append_to_buckets(
                sa, heads, target_buckets[inducing_idx], batch[inducing_idx] - 1
            )
            cursor += len(batch)
            continue
        for suffix in slots[cursor : cursor + 4 * _SHORT_WAVE]:
            if (bucket := buckets[suffix]) >= 0:
                slots[next_slot[bucket]] = suffix - 1
                next_slot[bucket] += 1
        cursor += 4 * _SHORT_WAVE


def _append_to_buckets(
    sa: np.ndarray, heads: np.ndarray, buckets: np.ndarray, suffixes: np.ndarray
) -> None:
    """Write suffixes at the heads of their buckets, preserving input order, and advance the heads."""
    indices = np.arange(len(buckets))
    keys = buckets.astype(np.int64) << 32 | indices
    keys.sort()
    buckets, run_starts = keys >> 32, indices.copy()
    run_starts[1:] *= buckets[1:] != buckets[:-1]
    slots = heads[buckets] + indices - np.maximum.accumulate(run_starts)
    sa[slots] = suffixes[keys & 0xFFFFFFFF]
    heads[buckets] = slots + 1


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes, comparing 64-bit words in increasing strides."""
    words = sliding_uint64(data.tobytes())
    size = len(data)
    max_lengths = size - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    stride = 1
    while len(active):
        offsets = lengths[active, None] + 8 * np.arange(stride)
        xor_words = words[np.minimum(left[active, None] + offsets, size)]
        xor_words ^= words[np.minimum(right[active, None] + offsets, size)]
        first_mismatch = (xor_words != 0).argmax(axis=1)
        bits = xor_words[np.arange(len(active)), first_mismatch]
        lengths[active] += np.where(
            bits == 0,
            8 * stride,
            8 * first_mismatch + np.bitwise_count(~bits & (bits - 1)) // 8,
        )
        active = active[(bits == 0) & (lengths[active] < max_lengths[active])]
        stride = min(2 * stride, 1 + _CELLS_PER_CHUNK // (len(active) + 1))
    return np.minimum(lengths, max_lengths)
