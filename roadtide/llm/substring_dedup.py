"""Exact substring deduplication using suffix arrays over shards of the corpus.

A *window* is a substring of ``length`` bytes within one text. In a shard's suffix array, identical windows
are adjacent and share a long common prefix, and all but the earliest are duplicates. The remaining problem
is to route identical windows to the same shard. For that, each window has an *anchor* (a minimizer): the
minimum hash over its substrings of a fixed, shorter length. Identical windows have the same anchor, so a
window with a unique anchor can be skipped.

1. Contiguous spans of windows with shared anchors are partitioned by their minimum anchor. This co-locates
   most duplicates, and each byte is sorted once.
2. Windows that were the first occurrence in their shard are repartitioned by their own anchor, which
   resolves them.
3. An anchor too frequent for one shard is salted across several. Its unresolved windows are routed again
   with the whole window as the anchor, and each pass leaves at most one copy per shard.

Hashes are only used for routing; every duplicate is verified on the bytes, so the result is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtide.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    to_byte_buffer,
    sliding_uint64,
    extend,
    mix64,
    columns_to_numpy,
    counts_to_offsets,
    run_offsets,
    text_portions,
    rebatch_by_group,
)
from roadtide.llm.corpus import (
    IDENTITY_COLUMNS,
    distinct_documents,
    document_identity,
    assign_blocks,
    record,
    checkpoint_with_metrics,
    estimate_num_partitions,
)
from roadtide.llm.suffix_array import permuted_lcp_array, suffix_array
from roadtide.operators.joins import Dimension

SHARD_BYTES = 2 * 2**20

_BLOCK_BYTES = 8 * 2**20
_HASHES_PER_CHUNK = 2**15
_POSITION_BITS = 26
_NO_WINDOW = np.uint64(2**64 - 1)
_FIRST, _REPEAT = 1, 2


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove from the UTF-8 texts every byte covered by a ``length``-byte substring that also starts earlier.

    "Earlier" means in a document with a smaller ``doc_id``, or at a lower offset in the same text. Adds two
    columns: ``removed``, the maximal removed spans as (``start``, ``stop``), and ``kept_bytes``, which is
    binary because a span boundary may split a character. Texts shorter than ``length`` are unchanged.
    Duplicate rows are treated as one document and all get the same result.
    """
    spans = find_duplicate_spans(docs, length, shard_bytes)
    spans_by_doc = spans.groupBy(*IDENTITY_COLUMNS).agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("removed")
    )
    records = docs.drop("removed", "kept_bytes").select(record(), *document_identity())
    return (
        Dimension(spans_by_doc)
        .join_to(records, IDENTITY_COLUMNS, "left")
        .selectExpr(
            "record",
            "coalesce(removed, array()) AS removed",
            "binary(coalesce(record.text, '')) AS text",
        )
        .selectExpr(
            "record.*",
            "removed",
            """binary(array_join(zip_with(
                array_prepend(removed.stop, 0L), array_append(removed.start, bigint(length(text))),
                (start, stop) -> string(substring(text, start + 1, stop - start))), '')) AS kept_bytes""",
        )
    )


def find_duplicate_spans(
    docs: DataFrame, length: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return the maximal duplicate byte spans as the document's ``id`` and ``version``, ``start`` and ``stop``."""
    if not 8 <= length <= shard_bytes // 32 or shard_bytes > 2**_POSITION_BITS:
        raise ValueError(
            "length must be at least 8, and shard_bytes between 32 times that and 64 MiB"
        )
    texts = distinct_documents(docs).select(
        *IDENTITY_COLUMNS, F.col("text").cast("binary")
    )
    chunks = _split_with_overlap(
        texts.where(F.length("text") >= length), length, shard_bytes // 8
    )
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    duplicate_dfs = []
    while n_bytes or not duplicate_dfs:
        spans, metrics = checkpoint_with_metrics(
            _DedupPass(len(duplicate_dfs), length, shard_bytes).run(chunks, n_bytes),
            undecided=F.sum(F.length("text")),
        )
        duplicate_dfs.append(
            spans.where("repeated").select(*IDENTITY_COLUMNS, "start", "stop")
        )
        chunks = spans.where("NOT repeated").select(*IDENTITY_COLUMNS, "start", "text")
        n_bytes = metrics["undecided"]

    doc_window = Window.partitionBy(*IDENTITY_COLUMNS).orderBy("start")
    return (
        reduce(DataFrame.union, duplicate_dfs)
        .withColumn("is_apart", F.col("start") > F.lag("stop").over(doc_window))
        .withColumn("span", F.count_if("is_apart").over(doc_window))
        .groupBy(*IDENTITY_COLUMNS, "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("span")
    )


def _split_with_overlap(texts: DataFrame, length: int, max_windows: int) -> DataFrame:
    """Split texts into overlapping chunks of at most ``max_windows`` windows, with each window in exactly one chunk.

    Every text must be at least ``length`` bytes long.
    """
    starts = F.explode(
        F.sequence(F.lit(0), F.length("text") - length, F.lit(max_windows))
    )
    chunk = F.substring("text", F.col("start") + 1, F.lit(max_windows + length - 1))
    return texts.withColumn("start", starts).select(
        *IDENTITY_COLUMNS, F.col("start").cast("long"), chunk.alias("text")
    )


@dataclass(frozen=True)
class _DedupPass:
    """One pass of routing chunks to shards and suffix-sorting each shard; see the module docstring."""

    number: int
    length: int
    shard_bytes: int

    def run(self, chunks: DataFrame, n_bytes: int) -> DataFrame:
        """Return the duplicate spans, flagged as ``repeated``, and the unresolved spans with their ``text``."""
        n_partitions = estimate_num_partitions(chunks.sparkSession, n_bytes)
        blocks = assign_blocks(chunks, n_bytes, _BLOCK_BYTES).groupBy("block")
        shared_anchors = (
            blocks.applyInArrow(
                lambda block: self._count_anchors(block),
                "block int, anchor long, count long",
            )
            .withColumn("count", F.sum("count").over(Window.partitionBy("anchor")))
            .where("count > 1")
            .repartitionById(n_partitions, "block")
        )
        return (
            blocks.cogroup(shared_anchors.groupBy("block"))
            .applyInArrow(
                lambda block, anchors: self._route(block, anchors),
                "id long, version long, start long, text binary, route long, decisive boolean",
            )
            .repartition(n_partitions, "route")
            .sortWithinPartitions("route")
            .mapInArrow(
                lambda batches: map(
                    self._judge, rebatch_by_group(batches, "route", self.shard_bytes)
                ),
                "id long, version long, start long, text binary, stop long, repeated boolean",
            )
        )

    def _count_anchors(self, block: pa.Table) -> pa.Table:
        anchors, counts = np.unique(
            self._anchored_runs(block["text"].combine_chunks())[2], return_counts=True
        )
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(counts)),
                "anchor": anchors.view(np.int64),
                "count": counts,
            }
        )

    def _route(self, block: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Extract the spans with shared anchors and assign each a partition key, ``route``.

        A route is ``decisive`` if all identical windows are guaranteed to share it.
        """
        counts = shared_anchors["count"].to_numpy()
        anchor_index = pd.Index(shared_anchors["anchor"].to_numpy().view(np.uint64))
        runs = self._anchored_runs(block["text"].combine_chunks())
        is_shared = anchor_index.get_indexer(runs[2]) >= 0
        starts, stops, anchors = (column[is_shared] for column in runs)

        gaps = starts[1:] - stops[:-1]
        is_first = np.ones(len(starts), bool)
        # Spans less than a window apart have overlapping bytes, so merging them adds no data.
        is_first[1:] = (
            (gaps > 0) | (anchors[1:] != anchors[:-1])
            if self.number
            else gaps >= self.length - 1
        )
        first_idx = np.flatnonzero(is_first)
        starts = starts[first_idx]
        stops = np.maximum.reduceat(stops, first_idx)
        anchors = np.minimum.reduceat(anchors, first_idx)

        spans = _slice_pieces(block, starts, sizes := stops - starts + self.length - 1)
        expected_bytes = counts[anchor_index.get_indexer(anchors)] * (
            2 * self.length if self.number else sizes
        )
        n_salts = (1 + 4 * expected_bytes // self.shard_bytes).view(np.uint64)
        position_hash = reduce(
            extend,
            (spans[name].view(np.uint64) for name in (*IDENTITY_COLUMNS, "start")),
        )
        route = extend(anchors, mix64(position_hash + self.number) % n_salts)
        return pa.table(
            spans
            | {
                "route": route.view(np.int64),
                "decisive": (n_salts == 1) & (self.number > 0),
            }
        )

    def _judge(self, shard: pa.Table) -> pa.RecordBatch:
        """Build one shard's suffix array and mark all but the earliest of each group of identical windows as duplicates."""
        shard = shard.sort_by(
            [(name, "ascending") for name in (*IDENTITY_COLUMNS, "start")]
        )
        data, offsets = to_byte_buffer(shard["text"])
        sa = suffix_array(data)
        group_ids = np.cumsum(
            permuted_lcp_array(data, sa)[sa] < self.length, dtype=np.int32
        )

        labels = np.full(len(data), _REPEAT, np.int8)
        labels[self._tails(offsets[1:])] = 0
        is_window = labels[sa] > 0
        labels[
            np.minimum.reduceat(sa[is_window], run_offsets(group_ids[is_window])[:-1])
        ] = _FIRST
        labels[
            (labels == _FIRST)
            & np.repeat(shard["decisive"].to_numpy(), np.diff(offsets))
        ] = 0

        run_bounds = run_offsets(labels)
        should_emit = labels[run_bounds[:-1]] > 0
        starts = run_bounds[:-1][should_emit]
        sizes = np.diff(run_bounds)[should_emit] + self.length - 1
        is_duplicate = labels[starts] == _REPEAT
        spans = _slice_pieces(shard, starts, np.where(is_duplicate, 0, sizes))
        return pa.record_batch(
            spans | {"stop": spans["start"] + sizes, "repeated": is_duplicate}
        )

    def _anchored_runs(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the start, stop and anchor of each run of windows that share the same anchor occurrence."""
        anchor_bytes = max(8, 2 * self.length // 5) if self.number < 2 else self.length
        runs, base_offset = [], 0
        for batch_slice in text_portions(texts, _HASHES_PER_CHUNK):
            data, offsets = to_byte_buffer(texts[batch_slice])
            hashes = mix64(sliding_uint64(data.tobytes())[:-8] + self.number)
            for width, step in _doubling_steps(8, anchor_bytes):
                hashes = hashes[:-step] * (GOLDEN_GAMMA + 2 * width) + hashes[step:]
            minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
                len(hashes), dtype=np.uint64
            )
            for _, step in _doubling_steps(1, self.length - anchor_bytes + 1):
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            minimizers[self._tails(offsets[1:-1])] = _NO_WINDOW

            run_bounds = run_offsets(minimizers)
            valid_runs = np.flatnonzero(minimizers[run_bounds[:-1]] != _NO_WINDOW)
            anchors = hashes[minimizers[run_bounds[valid_runs]] % 2**_POSITION_BITS]
            runs.append(
                (
                    base_offset + run_bounds[valid_runs],
                    base_offset + run_bounds[valid_runs + 1],
                    anchors,
                )
            )
            base_offset += len(data)
        return [np.concatenate(column) for column in zip(*runs)]

    def _tails(self, ends: np.ndarray) -> np.ndarray:
        """Return the positions too close to the end of their chunk to start a window."""
        return (ends[:, None] - np.arange(1, self.length)).ravel()


def _slice_pieces(
    chunks: pa.Table, starts: np.ndarray, sizes: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Slice new chunks out of ``chunks``, with ``starts`` given as byte offsets into their concatenated text."""
    data, offsets = to_byte_buffer(chunks["text"])
    chunk_idx = np.searchsorted(offsets, starts, "right") - 1
    ids, versions, chunk_starts = (
        column[chunk_idx]
        for column in columns_to_numpy(chunks, *IDENTITY_COLUMNS, "start")
    )
    slices = [
        data[start : start + size]
        for start, size in zip(starts.tolist(), sizes.tolist())
    ]
    text = to_binary_array(
        np.concatenate([data[:0], *slices]), counts_to_offsets(sizes)
    )
    return {
        "id": ids,
        "version": versions,
        "start": chunk_starts + starts - offsets[chunk_idx],
        "text": text,
    }


def _doubling_steps(width: int, target: int) -> Iterator[tuple[int, int]]:
    """Yield the (width, step) pairs that grow ``width`` to ``target``, at most doubling it each time."""
    while width < target:
        yield width, (step := min(width, target - width))
        width += step
