"""Per-block operations for training a probabilistic suffix tree and scoring texts with it.

A *context* is the sequence of words before a token, most recent first, and an *event* is a (context, token) pair.
An ``END`` before a text's first word marks its start, and no context extends past it. The few contexts that are
too frequent for one task form the tree's *trunk*; blocks count their events using the *walks* (request/response
generators) of :mod:`roadtide.llm.exchange`. Every other context belongs to a *branch*, a subtree off the trunk,
and its tokens are shuffled to the bucket that holds that branch.
"""

from collections.abc import Generator, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from roadtide.llm.arrays import (
    to_byte_buffer,
    extend,
    counts_to_offsets,
    iter_sorted_groups,
    text_portions,
    split_and_hash_words,
)
from roadtide.llm.exchange import (
    PACKED_SCHEMA,
    BucketedKeys,
    BucketRoutes,
    pack_columns,
    pack_integers,
    unpack_columns,
    unpack_integers,
)

END = np.uint64(0)

BLOCKS_SCHEMA = "keys binary, values binary, doc_ids array<long>, lengths binary"
VOCABULARY_SCHEMA = f"{PACKED_SCHEMA}, n_tokens long, n_symbols long"
CONTEXTS_SCHEMA = "context long, suffix long"
COUNTS_SCHEMA = "values binary"
SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

# Symbols are integer IDs for vocabulary words. Zero is reserved for missing or out-of-vocabulary words.
_END_SYMBOL = 1
_HASHES_PER_CHUNK = 2**13


class SmoothingParams(NamedTuple):
    """Training token count, vocabulary size, and the discount for each depth, starting at depth 1."""

    n_tokens: int
    n_symbols: int
    discounts: list[float]

    def unigram_probability(self, count: np.ndarray, left_out: int = 0) -> np.ndarray:
        """Apply add-one smoothing, reserving one extra symbol for all out-of-vocabulary words."""
        return (count - left_out + 1) / float(
            self.n_tokens - left_out + self.n_symbols + 1
        )

    def probability(
        self,
        depth: int,
        count: np.ndarray,
        total: np.ndarray,
        followers: np.ndarray,
        backoff_prob: np.ndarray,
    ) -> np.ndarray:
        """Apply absolute discounting, interpolated with the lower-order probability ``backoff_prob``."""
        discount = self.discounts[depth - 1]
        return (
            np.maximum(count - discount, 0) + discount * followers * backoff_prob
        ) / total


class TreeLayout(NamedTuple):
    """Depth and count limits for candidate contexts, the trunk's context hashes, and the number of branch buckets."""

    max_depth: int
    min_count: int
    trunk: np.ndarray
    n_buckets: int

    def nodes(self, contexts: np.ndarray) -> np.ndarray:
        """Return each context's index in the trunk, or -1 if it is not in the trunk."""
        return pd.Index(self.trunk).get_indexer(contexts)


class TrunkStats(NamedTuple):
    """Total and distinct counts of the tokens that follow each trunk context, and whether it is retained."""

    total: np.ndarray
    followers: np.ndarray
    retained: np.ndarray


class _TrunkTraversal(NamedTuple):
    """Positions and nodes of the tokens still in the trunk at each depth, their events, and each token's bucket."""

    positions: list[np.ndarray]
    nodes: list[np.ndarray]
    events: BucketedKeys
    bucket: np.ndarray

    def by_depth(self, values: np.ndarray) -> list[np.ndarray]:
        return np.split(
            values,
            np.cumsum(
                [len(position) for position in self.positions[:-1]], dtype=np.int64
            ),
        )


def as_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Pack documents into a single row of dictionary-encoded word hashes, appending ``END`` to each text."""
    tokens, lengths = [], []
    for words in (
        split_and_hash_words(docs["text"][chunk])
        for chunk in text_portions(docs["text"])
    ):
        tokens.append(np.insert(words.hashes, words.offsets[1:], END))
        lengths.append(np.diff(words.offsets) + 1)
    codes, vocabulary = pd.factorize(np.concatenate(tokens))
    return pa.record_batch(
        {
            "keys": [vocabulary.tobytes()],
            "values": pack_columns([codes], np.array([0, len(codes)])),
            "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
            "lengths": pack_integers(np.concatenate(lengths), np.array([0, len(docs)])),
        }
    )


def count_words(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's word counts as ``PACKED_SCHEMA`` rows."""
    for block in _iter_single_row_batches(batches):
        words = BucketedKeys(_decode_key_hashes(block), n_buckets)
        yield words.packed(
            words.sums(np.bincount(unpack_columns(block["values"], 1)[0]))
        )


def number_words(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Sum word counts and assign symbols, yielding one ``VOCABULARY_SCHEMA`` row per bucket.

    Frequent words get smaller symbols, which pack more compactly.
    """
    for (bucket,), group in iter_sorted_groups(batches, "bucket"):
        table = pa.Table.from_batches(group)
        words = BucketedKeys(_decode_key_hashes(table), n_buckets)
        count = words.sums(unpack_integers(table["values"]))
        symbol = np.empty(len(words.distinct), np.int64)
        symbol[np.lexsort([words.distinct, -count])] = (
            np.arange(len(count)) * n_buckets + bucket + _END_SYMBOL + 1
        )
        symbol[words.distinct == END] = _END_SYMBOL
        row = words.packed(np.column_stack([count, symbol])).append_column(
            "n_tokens", pa.array([count.sum()])
        )
        yield row.append_column("n_symbols", pa.array([len(count)]))


def draw_contexts(
    block: pa.RecordBatch, n_buckets: int, max_depth: int, min_count: int, share: float
) -> Generator:
    """Sample a fraction ``share`` of the tokens. This walk outputs their contexts as ``CONTEXTS_SCHEMA`` rows."""
    unigram_counts, symbol = yield from _lookup_symbols(block, n_buckets)
    rng = _block_rng(block)
    position = rng.choice(
        len(symbol), rng.binomial(len(symbol), min(share, 1)), replace=False
    )
    context = np.zeros(len(position), np.uint64)
    context_batches = []
    for history in _preceding_symbols(unigram_counts, symbol, max_depth, min_count):
        suffix = context[history[position] > 0]
        position, context = extend_contexts(position, context, history)
        context_batches.append(
            pa.record_batch(
                {"context": context.view(np.int64), "suffix": suffix.view(np.int64)}
            )
        )
    yield context_batches


def count_trunk(block: pa.RecordBatch, layout: TreeLayout) -> Generator:
    """Count trunk events. This walk outputs a ``COUNTS_SCHEMA`` row with each token's bucket, symbol and event counts.

    Trunk counts are encoded as ``count << 1 | is_owner``, where exactly one token in the corpus owns each event.
    """
    unigram_counts, symbol = yield from _lookup_symbols(block, layout.n_buckets)
    histories = _preceding_symbols(
        unigram_counts, symbol, layout.max_depth, layout.min_count
    )
    traversal = _descend(
        symbol, histories, layout, np.ones(len(layout.trunk), bool), layout.n_buckets
    )
    counts, owned = yield traversal.events, traversal.events.sums(1)
    encoded_counts = counts[traversal.events.place] << 1 | traversal.events.one_of_each(
        owned
    )
    trunk_counts = np.zeros((layout.max_depth, len(symbol)), np.int64)
    for column, position, values in zip(
        trunk_counts, traversal.positions, traversal.by_depth(encoded_counts)
    ):
        column[position] = values
    # Tokens that never leave the trunk already carry all their counts, so any bucket can evaluate them.
    is_trunk_only = (traversal.bucket < 0) & (histories[0] > 0)
    traversal.bucket[is_trunk_only] = _block_rng(block).integers(
        layout.n_buckets, size=is_trunk_only.sum()
    )
    columns = [traversal.bucket + 1, symbol, unigram_counts, *trunk_counts]
    yield [
        pa.record_batch({"values": pack_columns(columns, np.array([0, len(symbol)]))})
    ]


def deal(
    batches: Iterator[pa.RecordBatch], layout: TreeLayout, buckets: range
) -> Iterator[pa.RecordBatch]:
    """Route the tokens of ``COUNTS_SCHEMA`` blocks that belong to ``buckets``, along with their counts and histories."""
    for block in _iter_single_row_batches(batches):
        bucket, symbol, unigram_counts, *trunk_counts = unpack_columns(
            block["values"], 3 + layout.max_depth
        )
        routes = BucketRoutes(
            np.where(
                (bucket > buckets.start) & (bucket <= buckets.stop), bucket - 1, -1
            )
        )
        histories = _preceding_symbols(
            unigram_counts, symbol, layout.max_depth, layout.min_count
        )
        yield routes.packed([symbol, unigram_counts, *trunk_counts, *histories])


def score(
    block: pa.RecordBatch,
    n_buckets: int,
    layout: TreeLayout,
    trunk: TrunkStats,
    smoothing: SmoothingParams,
) -> Generator:
    """Score a block by querying the vocabulary, trunk events, then branches. This walk outputs ``SCORES_SCHEMA`` rows.

    ``n_buckets`` must be a multiple of ``layout.n_buckets``. Their ratio is the number of branch replicas,
    and each block queries one replica.
    """
    unigram_counts, symbol = yield from _lookup_symbols(block, n_buckets)
    histories = _preceding_symbols(
        unigram_counts, symbol, layout.max_depth, layout.min_count
    )
    traversal = _descend(symbol, histories, layout, trunk.retained, n_buckets)
    counts, _ = yield traversal.events, np.zeros(
        len(traversal.events.distinct), np.int64
    )
    replica_offset = layout.n_buckets * _block_rng(block).integers(
        n_buckets // layout.n_buckets
    )
    routes = BucketRoutes(
        np.where(traversal.bucket < 0, -1, replica_offset + traversal.bucket),
        3 * layout.max_depth,
    )
    branch_stats = yield routes, [symbol, *histories]

    probability = smoothing.unigram_probability(unigram_counts)
    lengths = unpack_integers(block["lengths"])
    token_metrics = {
        "n_known": (unigram_counts > 0).astype(np.int64),
        "base_score": np.log10(probability),
    }
    trunk_levels = zip(
        traversal.positions,
        traversal.nodes,
        traversal.by_depth(counts[traversal.events.place]),
    )
    for depth, (position, node, count) in enumerate(trunk_levels, 1):
        stats = count, trunk.total[node], trunk.followers[node]
        probability[position] = smoothing.probability(
            depth, *stats, probability[position]
        )
        count, total, followers = branch_stats[3 * depth - 3 : 3 * depth]
        matched_idx = np.flatnonzero(total)
        position = routes.order[matched_idx]
        stats = (count[matched_idx], total[matched_idx], followers[matched_idx])
        probability[position] = smoothing.probability(
            depth, *stats, probability[position]
        )
    token_metrics["score"] = np.log10(probability)
    doc_metrics = {
        name: np.add.reduceat(values, counts_to_offsets(lengths)[:-1])
        for name, values in token_metrics.items()
    }
    yield [
        pa.record_batch(
            {"doc_id": block["doc_ids"].flatten(), "n_tokens": lengths} | doc_metrics
        )
    ]


def extend_contexts(
    position: np.ndarray, context: np.ndarray, history: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions that have a nonzero symbol in ``history``, and their contexts extended by that symbol."""
    previous_symbol = history[position]
    can_extend = previous_symbol > 0
    return position[can_extend], extend_context_hashes(
        context[can_extend], previous_symbol[can_extend]
    )


def extend_context_hashes(context: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    """Extend each context hash by one symbol, in chunks small enough to fit in the CPU cache."""
    hashes = np.empty_like(context)
    for chunk in (
        slice(start, start + _HASHES_PER_CHUNK)
        for start in range(0, len(context), _HASHES_PER_CHUNK)
    ):
        hashes[chunk] = extend(context[chunk], symbol[chunk].astype(np.uint64))
    return hashes


def _lookup_symbols(block: pa.RecordBatch, n_buckets: int) -> Generator:
    """Look up each token's unigram count and symbol in the vocabulary."""
    words = BucketedKeys(_decode_key_hashes(block), n_buckets)
    responses, _ = yield words, np.zeros((len(words.distinct), 2), np.int64)
    (codes,) = unpack_columns(block["values"], 1)
    downcast_responses = (
        responses.astype(np.int32) if responses.max() < 2**31 else responses
    )
    return [column[words.place].take(codes) for column in downcast_responses.T]


def _preceding_symbols(
    unigram_counts: np.ndarray, symbol: np.ndarray, max_depth: int, min_count: int
) -> list[np.ndarray]:
    """Return the symbols lagged by each depth. Zero ends a context, past the start of a text or at a rare word."""
    histories = [np.roll(symbol * (unigram_counts >= min_count), 1)]
    can_extend = histories[0] > _END_SYMBOL
    while len(histories) < max_depth:
        histories.append(np.roll(histories[-1], 1) * can_extend)
    return histories


def _descend(
    symbol: np.ndarray,
    histories: list[np.ndarray],
    layout: TreeLayout,
    retained: np.ndarray,
    n_buckets: int,
) -> _TrunkTraversal:
    """Traverse the ``retained`` trunk nodes for each token. Tokens that reach no branch are assigned bucket -1."""
    position = np.arange(len(symbol))
    context = np.zeros(len(symbol), np.uint64)
    positions = []
    nodes = []
    events = []
    bucket = np.full(len(symbol), -1, np.int32)
    for history in histories:
        position, context = extend_contexts(position, context, history)
        node = layout.nodes(context)
        branch_token_idx = np.flatnonzero(node < 0)
        active_idx = np.flatnonzero(np.append(retained, False)[node])
        bucket[position[branch_token_idx]] = (
            context[branch_token_idx] % layout.n_buckets
        )
        position = position[active_idx]
        context = context[active_idx]
        positions.append(position)
        nodes.append(node[active_idx])
        events.append(extend_context_hashes(context, symbol[position]))
    return _TrunkTraversal(
        positions, nodes, BucketedKeys(np.concatenate(events), n_buckets), bucket
    )


def _iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_idx : row_idx + 1]
        for batch in batches
        for row_idx in range(len(batch))
    )


def _decode_key_hashes(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return to_byte_buffer(batch["keys"])[0].view(np.uint64)


def _block_rng(block: pa.RecordBatch) -> np.random.Generator:
    """Return an RNG seeded by the block ID, so that replaying a block is deterministic."""
    return np.random.default_rng(block["block"][0].as_py())
