"""Arrow and NumPy helpers for the work inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


class Words(NamedTuple):
    """The words of several texts. Those of text ``i`` are ``offsets[i]`` up to ``offsets[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_and_hash_words(texts: pa.Array) -> Words:
    """Split texts at ASCII white space, and hash each word to 64 bits with A-Z lower-cased."""
    data, offsets = to_byte_buffer(texts)
    inside = (data != 32) & ((data < 9) | (data > 13))
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1

    eights = sliding_uint64(data.tobytes().lower())
    lengths = ends - starts
    hashes = (
        mix64(eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long = np.flatnonzero(lengths > 8)
    counts = (lengths[long] - 1) // 8
    word = np.repeat(long, counts)
    place = 8 * concat_ranges(1, counts)
    rest = (
        eights[starts[word] + place]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word] - place, 8)]
    )
    np.add.at(hashes, word, mix64(mix64(rest) + place.view(np.uint64)))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def extend(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """The hashes of sequences after one more item each."""
    return mix64((hashes + 1) * GOLDEN_GAMMA + items)


def to_byte_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries without nulls, end to end, and the offsets between them."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of an array between offsets, each as one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sliding_uint64(data: bytes) -> np.ndarray:
    """For each position and the end, the next eight bytes as a little-endian integer, padded with zeros."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)


def columns_to_numpy(rows: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Columns without nulls as NumPy arrays."""
    return [rows[name].to_numpy(zero_copy_only=False) for name in names]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Zero and the running totals of ``counts``."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each item, the number of the stretch between offsets that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive integers from each ``starts[i]``, end to end."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets between runs of rows that are equal in all ``columns``."""
    differs = np.ones(len(columns[0]) + 1, bool)
    differs[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(differs)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive portions that exceed ``limit`` by less than their last item."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(counts_to_offsets(sizes)[:-1] // limit).tolist()
        )
    )


def text_portions(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Portions of whole texts with about ``limit`` bytes, which bounds the arrays made from them."""
    return chunk_by_size(pc.binary_length(texts).to_numpy() + 1, limit)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of ``text``."""
    return (
        batch[portion]
        for batch in batches
        for portion in text_portions(batch["text"], limit)
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Each key of a sorted partition with a stream of its rows, so that no group has to fit in memory."""

    def runs() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = columns_to_numpy(batch, *keys)
            for start, stop in pairwise(run_offsets(*columns).tolist()):
                yield tuple(column[start] for column in columns), batch[start:stop]

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(runs(), itemgetter(0))
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, limit: int
) -> Iterator[pa.Table]:
    """A partition sorted by ``key`` as tables of about ``limit`` bytes that split no group."""
    held, n_bytes, last = [], 0, None
    for batch in batches:
        step = max(1, len(batch) * limit // (8 * batch.nbytes + 1))
        for rows in (
            batch[start : start + step] for start in range(0, len(batch), step)
        ):
            keys = rows[key].to_numpy()
            if n_bytes >= limit and keys[-1] != last:
                cut = int(np.searchsorted(keys, last, "right"))
                yield pa.Table.from_batches([*held, rows[:cut]])
                held, n_bytes, rows = [], 0, rows[cut:]
            held.append(rows)
            n_bytes, last = n_bytes + rows.nbytes, keys[-1]
    if held:
        yield pa.Table.from_batches(held)
