"""Distributed sums and lookups by 64-bit key across data blocks, for key sets too large for one process.

Each block sends every distinct key once to that key's bucket, which limits a hot key to one entry
per block. Keys and values are shuffled in packed binary form, with one row per block and bucket.
"""

import struct
from collections import defaultdict
from collections.abc import Callable, Generator, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtide.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    counts_to_offsets,
    chunk_by_size,
    run_offsets,
    iter_sorted_groups,
)
from roadtide.llm.corpus import releasing_shuffles

PACKED_SCHEMA = "bucket int, keys binary, values binary"

# Takes a block's row and yields requests. For ``BucketedKeys`` with integer values, it receives the sums across all
# blocks and a mask of the keys this block owns; each key has one owner. For ``BucketRoutes`` with columns, it
# receives the buckets' response columns. Its final yield is the result batches.
BlockCoroutine = Callable[[pa.RecordBatch], Generator]
BatchMap = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

NO_BLOCK = _NO_STEP = -1

_RESPONSE_SCHEMA = "block long, bucket int, values binary"
_SHUFFLE_BATCH_BYTES = 2**23
# The header for packed columns holds the row count and the byte plane count.
_HEADER, _HEADER_BYTES = "<II", 8
_VARINT_LIMITS = np.array([2 ** (7 * n) for n in range(1, 10)], np.uint64)


class BucketedKeys:
    """Dictionary-encoded keys: ``distinct`` is sorted by bucket, and ``place`` holds each input key's index in it."""

    def __init__(self, keys: np.ndarray, n_buckets: int) -> None:
        codes, distinct_keys = pd.factorize(keys)
        bucket = (distinct_keys % n_buckets).astype(np.min_scalar_type(n_buckets))
        order = np.argsort(bucket, kind="stable")
        inverse_order = np.empty(len(distinct_keys), np.int32)
        inverse_order[order] = np.arange(len(order))
        self.distinct = distinct_keys[order]
        self.place = inverse_order[codes]
        self._bucket = bucket[order]

    def sums(self, values: np.ndarray | int) -> np.ndarray:
        """Sum ``values``, one integer per input key, by distinct key."""
        sums = np.zeros(len(self.distinct), np.int64)
        np.add.at(sums, self.place, np.asarray(values, np.int64))
        return sums

    def one_of_each(self, selected: np.ndarray) -> np.ndarray:
        """Return a mask over the input keys that marks one occurrence of each ``selected`` distinct key."""
        occurrence_indices = np.empty(len(self.distinct), np.int32)
        mask = np.zeros(len(self.place), bool)
        occurrence_indices[self.place] = np.arange(len(self.place))
        mask[occurrence_indices[selected]] = True
        return mask

    def packed(self, values: np.ndarray) -> pa.RecordBatch:
        """Pack the distinct keys and their values into one row per bucket. All keys need the same number of values."""
        offsets = run_offsets(self._bucket)
        return pa.record_batch(
            {
                "bucket": self._bucket[offsets[:-1]].astype(np.int32),
                "keys": to_binary_array(self.distinct, offsets),
                "values": pack_integers(values.ravel(), offsets * values[:1].size),
            }
        )

    def answered(
        self, values: np.ndarray, packed: pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode the response into the global sums for ``values`` and this block's ownership mask."""
        responses = unpack_integers(packed).reshape(values.shape)
        return responses >> 1, responses & 1 == 1


class BucketRoutes:
    """Routes items to buckets, skipping bucket -1. ``order`` sorts them by bucket; each expects ``n_response_columns`` integers."""

    def __init__(self, bucket: np.ndarray, n_response_columns: int = 0) -> None:
        routed_indices = np.flatnonzero(bucket >= 0)
        bucket = bucket[routed_indices].astype(
            np.min_scalar_type(bucket.max(initial=0))
        )
        order = np.argsort(bucket, kind="stable")
        self.order = routed_indices[order]
        self._bucket = bucket[order]
        self._n_answers = n_response_columns

    def packed(self, columns: Iterable[np.ndarray]) -> pa.RecordBatch:
        """Pack the routed items' columns into one row per bucket, with null ``keys``."""
        offsets = run_offsets(self._bucket)
        return pa.record_batch(
            {
                "bucket": self._bucket[offsets[:-1]].astype(np.int32),
                "keys": pa.nulls(len(offsets) - 1, pa.binary()),
                "values": pack_columns(
                    (column[self.order] for column in columns), offsets
                ),
            }
        )

    def answered(
        self, _: Iterable[np.ndarray], packed: pa.ChunkedArray
    ) -> list[np.ndarray]:
        """Decode the response columns, aligned with the items in ``order``."""
        return unpack_columns(packed, self._n_answers)


class Exchange:
    """Runs a coroutine on each stored block (a row of ``block``, ``keys`` and ``values``), one request per step.

    Only responses are persisted under ``folder``, since the coroutine's state would be many times larger.
    Each step replays the coroutine from the start, so its requests must be deterministic.
    """

    def __init__(self, blocks_df: DataFrame, folder: str, n_partitions: int) -> None:
        self._folder = folder
        self._tasks = n_partitions
        self._n_steps = 0
        self._known = blocks_df.withColumns(
            {"step": F.lit(_NO_STEP), "bucket": F.lit(0)}
        )

    def step(
        self,
        coroutine: BlockCoroutine,
        lookup_df: DataFrame | None = None,
        handler: BatchMap | None = None,
    ) -> None:
        """Process each block's next request, including the packed rows of ``lookup_df`` in the sums.

        For ``BucketRoutes``, ``handler`` receives each bucket's rows, lookup rows first, and yields block, bucket and values.
        """

        def encode_request(
            block_id: int, request: tuple[BucketedKeys | BucketRoutes, Any]
        ) -> list[pa.RecordBatch]:
            batch = request[0].packed(request[1])
            return [
                batch.append_column(
                    "block", pa.array(np.full(len(batch), block_id, np.int64))
                )
            ]

        requests_df = self._replayed(
            coroutine, encode_request, f"{PACKED_SCHEMA}, block long"
        )
        if lookup_df is not None:
            requests_df = requests_df.unionByName(
                lookup_df.withColumn("block", F.lit(NO_BLOCK)), allowMissingColumns=True
            )
        responses_df = repartition_by_bucket(
            requests_df, self._tasks, "block"
        ).mapInArrow(handler or _answer_requests, _RESPONSE_SCHEMA)
        responses_df = materialize(
            responses_df, f"{self._folder}/step-{self._n_steps}"
        ).withColumn("step", F.lit(self._n_steps))
        self._known = self._known.unionByName(responses_df, allowMissingColumns=True)
        self._n_steps += 1

    def result(self, coroutine: BlockCoroutine, schema: str) -> DataFrame:
        """Return the blocks' final output once all their requests have been processed."""
        return self._replayed(coroutine, lambda _, batches: batches, schema)

    def _replayed(
        self,
        coroutine: BlockCoroutine,
        emit: Callable[[int, Any], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        n_steps = self._n_steps

        def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for (block_id,), group in iter_sorted_groups(batches, "block"):
                batches_by_step = defaultdict(
                    list,
                    {
                        step: list(step_batches)
                        for (step,), step_batches in iter_sorted_groups(group, "step")
                    },
                )
                generator = coroutine(batches_by_step[_NO_STEP][0])
                yielded = next(generator)
                for step in range(n_steps):
                    responses = pa.chunked_array(
                        [batch["values"] for batch in batches_by_step[step]],
                        pa.binary(),
                    )
                    yielded = generator.send(yielded[0].answered(yielded[1], responses))
                yield from emit(block_id, yielded)

        partition_id = F.pmod(F.xxhash64("block"), F.lit(self._tasks)).cast("int")
        partitioned_df = self._known.repartitionById(
            self._tasks, partition_id
        ).sortWithinPartitions("block", "step", "bucket")
        return partitioned_df.mapInArrow(replay, schema)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write packed rows to a new Parquet directory at ``path``, clean up upstream shuffle files, and read the rows back."""
    with releasing_shuffles(df.sparkSession):
        df.write.option("parquet.enable.dictionary", "false").parquet(
            path, compression="zstd"
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repartition_by_bucket(
    df: DataFrame, n_partitions: int, *sort_columns: str
) -> DataFrame:
    """Distribute buckets evenly across partitions and sort each partition by bucket, then ``sort_columns``."""
    return df.repartitionById(n_partitions, "bucket").sortWithinPartitions(
        "bucket", *sort_columns
    )


def rebucket(packed_df: DataFrame, n_buckets: int) -> DataFrame:
    """Repack rows of distinct keys into ``n_buckets`` buckets."""

    def rebucket_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[row_slice]
                for row_slice in chunk_by_size(
                    np.diff(to_byte_buffer(batch["keys"])[1]), _SHUFFLE_BATCH_BYTES
                )
            ):
                keys = BucketedKeys(
                    to_byte_buffer(chunk["keys"])[0].view(np.uint64), n_buckets
                )
                values = unpack_integers(chunk["values"]).reshape(len(keys.place), -1)
                yield keys.packed(
                    np.column_stack([keys.sums(column) for column in values.T])
                )

    return packed_df.mapInArrow(rebucket_batches, PACKED_SCHEMA)


def pack_integers(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode 64-bit integers as ZigZag varints, with one binary value per segment defined by ``offsets``."""
    remaining = (values << 1 ^ values >> 63).view(np.uint64)
    byte_offsets = counts_to_offsets(
        1 + np.searchsorted(_VARINT_LIMITS, remaining, "right")
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(remaining):
        has_more = remaining > 127
        data[positions] = (
            remaining.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        )
        remaining = remaining[has_more] >> 7
        positions = positions[has_more] + 1
    return to_binary_array(data, byte_offsets[offsets])


def unpack_integers(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the output of :func:`pack_integers` into one flat integer array."""
    data, _ = to_byte_buffer(packed)
    end_positions = np.flatnonzero(data < 128)
    values = data[end_positions].astype(np.uint64)
    pending_indices = np.flatnonzero(data[end_positions - 1] > 127)
    positions = end_positions[pending_indices] - 1
    while len(pending_indices):
        values[pending_indices] = values[pending_indices] << 7 | data[positions] & 127
        has_more = data[positions - 1] > 127
        pending_indices = pending_indices[has_more]
        positions = positions[has_more] - 1
    return (values >> 1).view(np.int64) ^ -(values & 1).view(np.int64)


def pack_columns(columns: Iterable[np.ndarray], offsets: np.ndarray) -> pa.Array:
    """Encode non-negative integer columns, with one binary value per segment defined by ``offsets``.

    Each column is split into byte planes, one per byte position, because the high-order planes compress well.
    """
    plane_ids, planes = [], []
    for column_index, column in enumerate(columns):
        byte_width = (int(column.max(initial=0)).bit_length() + 7) // 8
        plane_ids.extend(range(8 * column_index, 8 * column_index + byte_width))
        planes.extend(
            (column >> 8 * byte).astype(np.uint8) for byte in range(byte_width)
        )
    planes = np.array(planes, np.uint8).reshape(len(plane_ids), offsets[-1])
    plane_id_bytes = np.array(plane_ids, np.uint16).tobytes()
    codec = pa.Codec("zstd", 1)
    segments = (
        (
            struct.pack(_HEADER, stop - start, len(planes)),
            plane_id_bytes,
            codec.compress(planes[:, start:stop].ravel()),
        )
        for start, stop in pairwise(offsets.tolist())
    )
    return pa.array(list(map(b"".join, segments)), pa.binary())


def column_offsets(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the row offsets of the segments encoded by :func:`pack_columns`."""
    return counts_to_offsets(
        [struct.unpack_from(_HEADER, value.as_buffer())[0] for value in packed]
    )


def unpack_columns(
    packed: pa.Array | pa.ChunkedArray, n_columns: int
) -> list[np.ndarray]:
    """Decode and concatenate the segments from :func:`pack_columns`. Columns that fit in three bytes use int32."""
    offsets = column_offsets(packed).tolist()
    codec = pa.Codec("zstd")
    planes = defaultdict(lambda: np.zeros(offsets[-1], np.uint8))
    for data, start in zip((value.as_buffer() for value in packed), offsets):
        n_rows, n_planes = struct.unpack_from(_HEADER, data)
        plane_ids = np.frombuffer(data, np.uint16, n_planes, _HEADER_BYTES)
        decompressed = codec.decompress(
            data[_HEADER_BYTES + plane_ids.nbytes :], n_planes * n_rows, asbytes=True
        )
        for plane_id, plane in zip(
            plane_ids.tolist(),
            np.frombuffer(decompressed, np.uint8).reshape(n_planes, n_rows),
        ):
            planes[plane_id][start : start + n_rows] = plane

    def decode_column(first_plane_id: int) -> np.ndarray:
        plane_ids = [
            plane_id
            for plane_id in range(first_plane_id, first_plane_id + 8)
            if plane_id in planes
        ]
        values = np.zeros(offsets[-1], np.int32 if len(plane_ids) <= 3 else np.int64)
        for plane_id in reversed(plane_ids):
            values <<= 8
            values |= planes.pop(plane_id)
        return values

    return [decode_column(8 * column_index) for column_index in range(n_columns)]


def _answer_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the global sums for each row's keys, shifted left one bit, with the low bit set if the row owns the key."""
    for _, group in iter_sorted_groups(batches, "bucket"):
        requests = pa.Table.from_batches(group)
        data, offsets = to_byte_buffer(requests["keys"])
        keys, offsets = BucketedKeys(data.view(np.uint64), 1), offsets // 8
        values = unpack_integers(requests["values"]).reshape(len(keys.place), -1)
        sums = np.column_stack([keys.sums(column)[keys.place] for column in values.T])
        is_owner = keys.one_of_each(np.ones(len(keys.distinct), bool))
        responses = {name: requests[name].to_numpy() for name in ("block", "bucket")}
        responses["values"] = pack_integers(
            (sums << 1 | is_owner[:, None]).ravel(), offsets * values.shape[1]
        )
        yield pa.record_batch(responses).filter(responses["block"] != NO_BLOCK)
