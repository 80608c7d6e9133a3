"""Per-bucket operations on suffix tree branches. See :mod:`roadtide.llm.context_tree` for terminology.

A bucket receives every token in its branches, so it can count, evaluate and prune them locally. For trunk
contexts it emits partial sums over its own tokens.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from roadtide.llm.arrays import (
    to_byte_buffer,
    counts_to_offsets,
    chunk_by_size,
    iter_sorted_groups,
)
from roadtide.llm.context_tree import (
    TreeLayout,
    SmoothingParams,
    TrunkStats,
    extend_contexts,
    extend_context_hashes,
)
from roadtide.llm.exchange import (
    NO_BLOCK,
    PACKED_SCHEMA,
    BucketedKeys,
    column_offsets,
    pack_columns,
    unpack_columns,
)

NODE_COUNTS_SCHEMA = (
    "depth long, node long, total long, followers long, once long, twice long"
)
PARTS_SCHEMA = f"part string, {PACKED_SCHEMA}, followers binary, node long, excess long, votes long"

_PARTS_ARROW_SCHEMA = pa.schema(
    {"part": pa.string(), "bucket": pa.int32()}
    | dict.fromkeys(("keys", "values", "followers"), pa.binary())
    | dict.fromkeys(("node", "excess", "votes"), pa.int64())
)
# Sum divergences as fixed-point integers so the result doesn't depend on how tokens are bucketed.
_UNITS_PER_NAT = 2**24
_TOKENS_PER_CHUNK = 2**16


class _Level(NamedTuple):
    """Candidate contexts at one depth (first four fields) and their tokens. ``owner`` flags one token per event."""

    contexts: np.ndarray
    node: np.ndarray
    total: np.ndarray
    followers: np.ndarray
    position: np.ndarray
    place: np.ndarray
    count: np.ndarray
    owner: np.ndarray


def tally(
    batches: Iterator[pa.RecordBatch], layout: TreeLayout
) -> Iterator[pa.RecordBatch]:
    """Count tokens, distinct events, and events seen exactly once and twice, per depth and node.

    Yields ``NODE_COUNTS_SCHEMA`` rows. Node -1 aggregates all branches.
    """
    for _, group in iter_sorted_groups(batches, "bucket"):
        for depth, level in enumerate(_levels(_columns(group, layout), layout), 1):
            node_codes, node = pd.factorize(level.node)
            token_nodes = node_codes[level.place]
            event_nodes = token_nodes[level.owner]
            count = level.count[level.owner]
            codes_by_metric = {
                "total": token_nodes,
                "followers": event_nodes,
                "once": event_nodes[count == 1],
                "twice": event_nodes[count == 2],
            }
            metrics = {
                name: np.bincount(codes, minlength=len(node))
                for name, codes in codes_by_metric.items()
            }
            yield pa.record_batch(
                {"depth": np.full(len(node), depth), "node": node} | metrics
            )


def prune(
    batches: Iterator[pa.RecordBatch],
    layout: TreeLayout,
    trunk: TrunkStats,
    smoothing: SmoothingParams,
    min_divergence: float,
) -> Iterator[pa.RecordBatch]:
    """Prune each bucket's branches and yield ``PARTS_SCHEMA`` rows.

    The parts are the retained ``branches`` and the trunk's ``events`` and ``divergences``. A node's
    ``excess`` is its divergence above ``min_divergence``, and its ``votes`` come from retained branches below it.
    """

    def prune_bucket(
        bucket: int, columns: list[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        symbol = columns[0]
        levels = list(_levels(columns, layout))
        excess_gains = list(
            _iter_excess_gains(levels, columns[1], trunk, smoothing, min_divergence)
        )
        has_retained_descendant = np.zeros(len(symbol), bool)
        retained = []
        trunk_events = []
        for level, excess in zip(levels[::-1], excess_gains[::-1]):
            in_trunk = level.node >= 0
            should_retain = (excess >= 0) & ~in_trunk
            should_retain[level.place[has_retained_descendant[level.position]]] = True
            has_retained_descendant[level.position] = should_retain[level.place]
            votes = should_retain[in_trunk].astype(np.int64)
            yield _build_part_batch(
                "divergences",
                node=level.node[in_trunk],
                excess=excess[in_trunk],
                votes=votes,
            )

            owner_idx = np.flatnonzero(level.owner)
            context_idx = level.place[owner_idx]
            next_symbol = symbol[level.position[owner_idx]]
            count = level.count[owner_idx]
            is_trunk_event = in_trunk[context_idx]
            is_retained_branch = should_retain & ~in_trunk
            trunk_events.append(
                (
                    extend_context_hashes(
                        level.contexts[context_idx[is_trunk_event]],
                        next_symbol[is_trunk_event],
                    ),
                    count[is_trunk_event],
                )
            )
            event_idx = np.flatnonzero(is_retained_branch[context_idx])
            event_idx = event_idx[np.argsort(context_idx[event_idx])]
            retained.append(
                (
                    level.contexts[is_retained_branch],
                    level.followers[is_retained_branch],
                    next_symbol[event_idx],
                    count[event_idx],
                )
            )

        keys, count = map(np.concatenate, zip(*trunk_events))
        events = BucketedKeys(keys, layout.n_buckets)
        packed_events = events.packed(events.sums(count))
        yield _build_part_batch(
            "events", **dict(zip(packed_events.column_names, packed_events.columns))
        )
        contexts, followers, next_symbol, count = map(np.concatenate, zip(*retained))
        yield _build_part_batch(
            "branches",
            bucket=[bucket],
            keys=[contexts.tobytes()],
            followers=pack_columns([followers], np.array([0, len(followers)])),
            values=pack_columns([next_symbol, count], np.array([0, len(count)])),
        )

    for (bucket,), group in iter_sorted_groups(batches, "bucket"):
        yield from prune_bucket(bucket, _columns(group, layout))


def look_up(
    batches: Iterator[pa.RecordBatch], max_depth: int
) -> Iterator[pa.RecordBatch]:
    """Look up each token's event count, context total and distinct follower count at every depth.

    Contexts not retained in any branch get zeros. Each bucket's branch data row must come first. The
    lookup requests after it are streamed, so there is no limit on their number.
    """
    for _, group in iter_sorted_groups(batches, "bucket"):
        branch_index = _BranchIndex(_PARTS_ARROW_SCHEMA.empty_table())
        for batch in group:
            if batch["block"][0].as_py() == NO_BLOCK:
                branch_index, batch = _BranchIndex(batch[:1]), batch[1:]
            for requests in (
                batch[chunk]
                for chunk in chunk_by_size(
                    np.diff(column_offsets(batch["values"])), _TOKENS_PER_CHUNK
                )
            ):
                stats = branch_index.figures(
                    *unpack_columns(requests["values"], 1 + max_depth)
                )
                values = pack_columns(stats, column_offsets(requests["values"]))
                yield requests.select(["block", "bucket"]).append_column(
                    "values", values
                )


class _BranchIndex:
    """Lookup index over a bucket's retained contexts and their events."""

    def __init__(self, row: pa.RecordBatch | pa.Table) -> None:
        contexts, (symbol, count) = to_byte_buffer(row["keys"])[0].view(
            np.uint64
        ), unpack_columns(row["values"], 2)
        (self._followers,) = unpack_columns(row["followers"], 1)
        self._contexts = pd.Index(contexts)
        self._events = pd.Index(
            extend_context_hashes(np.repeat(contexts, self._followers), symbol)
        )
        self._total = np.diff(
            counts_to_offsets(count)[counts_to_offsets(self._followers)]
        )
        self._count = np.append(count, 0)

    def figures(
        self, symbol: np.ndarray, *histories: np.ndarray
    ) -> Iterator[np.ndarray]:
        position = np.arange(len(symbol))
        context = np.zeros(len(symbol), np.uint64)
        for history in histories:
            position, context = extend_contexts(position, context, history)
            context_idx = self._contexts.get_indexer(context)
            matched_idx = np.flatnonzero(context_idx >= 0)
            token_idx = position[matched_idx]
            context_idx = context_idx[matched_idx]
            count, total, followers = np.zeros((3, len(symbol)), np.int64)
            count[token_idx] = self._count[
                self._events.get_indexer(
                    extend_context_hashes(context[matched_idx], symbol[token_idx])
                )
            ]
            total[token_idx], followers[token_idx] = (
                self._total[context_idx],
                self._followers[context_idx],
            )
            yield from (count, total, followers)


def _columns(group: Iterator[pa.RecordBatch], layout: TreeLayout) -> list[np.ndarray]:
    """Unpack the per-token columns: symbol, unigram count, trunk count at each depth, and history at each depth."""
    return unpack_columns(
        pa.Table.from_batches(group)["values"], 2 + 2 * layout.max_depth
    )


def _levels(columns: list[np.ndarray], layout: TreeLayout) -> Iterator[_Level]:
    symbol = columns[0]
    position = np.arange(len(symbol))
    context = np.zeros(len(symbol), np.uint64)
    for trunk_counts, history in zip(columns[2:], columns[2 + layout.max_depth :]):
        position, context = extend_contexts(position, context, history)
        context_idx, contexts = pd.factorize(context)
        encoded_counts = trunk_counts[position]
        total = np.bincount(context_idx)
        is_candidate = total >= layout.min_count
        is_candidate[context_idx[encoded_counts > 0]] = True
        active_idx = np.flatnonzero(is_candidate[context_idx])
        position = position[active_idx]
        context = context[active_idx]
        encoded_counts = encoded_counts[active_idx]
        context_idx = (np.cumsum(is_candidate) - 1)[context_idx[active_idx]]
        contexts = contexts[is_candidate]

        count = encoded_counts >> 1
        is_owner = encoded_counts & 1 == 1
        branch_token_idx = np.flatnonzero(encoded_counts == 0)
        event_idx, events = pd.factorize(
            extend_context_hashes(
                context[branch_token_idx], symbol[position[branch_token_idx]]
            )
        )
        owner_idx = np.empty(len(events), np.int64)
        owner_idx[event_idx] = branch_token_idx
        count[branch_token_idx], is_owner[owner_idx] = (
            np.bincount(event_idx)[event_idx],
            True,
        )
        followers = np.bincount(context_idx[is_owner], minlength=len(contexts))
        yield _Level(
            contexts,
            layout.nodes(contexts),
            total[is_candidate],
            followers,
            position,
            context_idx,
            count,
            is_owner,
        )


def _iter_excess_gains(
    levels: list[_Level],
    unigram_counts: np.ndarray,
    trunk: TrunkStats,
    smoothing: SmoothingParams,
    min_divergence: float,
) -> Iterator[np.ndarray]:
    """Yield, per depth, each context's leave-one-out log-likelihood gain over its suffix.

    ``min_divergence`` is subtracted from each token's gain before summing.
    """
    probability = smoothing.unigram_probability(unigram_counts, left_out=1)
    for depth, level in enumerate(levels, 1):
        total = level.total.copy()
        followers = level.followers.copy()
        in_trunk = level.node >= 0
        total[in_trunk], followers[in_trunk] = (
            trunk.total[level.node[in_trunk]],
            trunk.followers[level.node[in_trunk]],
        )
        backoff_prob = probability[level.position]
        remaining_followers = followers[level.place] - (level.count == 1)
        context_prob = smoothing.probability(
            depth,
            level.count - 1,
            total[level.place] - 1,
            remaining_followers,
            backoff_prob,
        )
        gain = np.rint(
            (np.log(context_prob / backoff_prob) - min_divergence) * _UNITS_PER_NAT
        )
        excess = np.zeros_like(total)
        np.add.at(excess, level.place, gain.astype(np.int64))
        probability[level.position] = context_prob
        yield excess


def _build_part_batch(
    name: str, **columns: np.ndarray | pa.Array | list
) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    null_columns = {
        field.name: pa.nulls(n_rows, field.type) for field in _PARTS_ARROW_SCHEMA
    }
    return pa.record_batch(
        null_columns | {"part": [name] * n_rows} | columns, _PARTS_ARROW_SCHEMA
    )
