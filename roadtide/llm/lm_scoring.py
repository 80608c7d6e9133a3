"""Text scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Every context that precedes a minimum number of training tokens is a candidate, so the tree grows with the
corpus. A candidate is retained if its next-symbol distribution diverges from its suffix's. The divergence
is a leave-one-out estimate, since with a large vocabulary every raw distribution looks different.
Distributions are smoothed by absolute discounting towards the suffix's distribution, down to add-one
unigrams. A token is scored in its longest retained context.

The tree is distributed. Each token is shuffled to the bucket holding its branch, which processes all depths at once.
Contexts too frequent for one bucket form the trunk, whose next-symbol counts are hash-partitioned separately to avoid skew.
The trunk is chosen by sampling, which affects load balancing but not the counts. Words and n-grams are keyed by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtide.llm import branches, context_tree
from roadtide.llm.arrays import rebatch_by_text_size
from roadtide.llm.context_tree import TreeLayout, SmoothingParams, TrunkStats
from roadtide.llm.corpus import checkpoint_rows, estimate_num_partitions, text_or_empty
from roadtide.llm.exchange import (
    PACKED_SCHEMA,
    BatchMap,
    Exchange,
    repartition_by_bucket,
    rebucket,
    materialize,
)
from roadtide.session import new_workspace, get_shared_folder
from roadtide.sources.files import Files

BLOCK_BYTES = 6 * 2**20

# Tokens with their contexts are larger than the texts, so they are shuffled in waves, with one wave on disk at a time.
_LEARNING_WAVES, _SCORING_WAVES = 2, 3
# A context belongs to the trunk if it would fill this fraction of a bucket, as estimated from this many samples.
_TRUNK_SHARE = 0.25
_TRUNK_SAMPLES = 64


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted suffix tree. ``n_retained`` counts the retained contexts, including the empty context.

    The vocabulary, trunk event counts and retained branches are DataFrames, packed by bucket.
    """

    smoothing: SmoothingParams
    layout: TreeLayout
    trunk: TrunkStats
    vocabulary: DataFrame
    trunk_events: DataFrame
    branches: DataFrame
    n_retained: int

    @property
    def n_tokens(self) -> int:
        """The number of training tokens."""
        return self.smoothing.n_tokens


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    min_count: int = 8,
    min_divergence: float = 0.02,
    block_bytes: int = BLOCK_BYTES,
) -> SuffixTreeModel:
    """Fit a suffix tree on ``text``, tokenized into words (with A-Z lower-cased) plus one end token per row.

    A context of up to ``max_depth`` words is retained, with its suffixes, if it precedes at least
    ``min_count`` tokens and diverges from its suffix by ``min_divergence`` nats per token. Duplicate rows
    are all counted. If the input is empty, every token is unknown and has probability one.
    """
    if not (max_depth >= 1 and min_count >= 2):
        raise ValueError("need max_depth >= 1 and min_count >= 2")
    spark = docs.sparkSession
    texts = docs.select(
        F.lit(0).cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    n_buckets = _n_blocks(texts, block_bytes)
    shared_dir = get_shared_folder(spark)
    model_dir = new_workspace(spark, "suffix-tree")
    n_tasks = _n_tasks(texts, n_buckets, block_bytes)
    fs = Files(spark, shared_dir)
    with fs.scratch_folder(shared_dir) as folder:
        with fs.scratch_folder(shared_dir) as exchange_dir:
            blocks = _write_blocks(texts, f"{exchange_dir}/blocks", block_bytes)
            vocabulary = materialize(
                _build_vocabulary(blocks, n_buckets, n_tasks), f"{model_dir}/vocabulary"
            )
            n_tokens, n_symbols = _collect_sums(
                vocabulary.select("n_tokens", "n_symbols")
            )
            vocabulary, exchange = vocabulary.drop("n_tokens", "n_symbols"), Exchange(
                blocks, exchange_dir, n_tasks
            )
            layout, suffixes = _plan_tree_layout(
                exchange, vocabulary, n_tokens, n_buckets, max_depth, min_count
            )
            exchange.step(
                count_trunk := partial(context_tree.count_trunk, layout=layout)
            )
            counted = materialize(
                exchange.result(count_trunk, context_tree.COUNTS_SCHEMA),
                f"{folder}/counted",
            )

        map_buckets = partial(_map_buckets, counted, layout, block_bytes)
        node_counts = map_buckets(
            partial(branches.tally, layout=layout),
            branches.NODE_COUNTS_SCHEMA,
            f"{folder}/tallies",
        )
        # Estimate each depth's discount from its candidates' events seen once or twice (Ney et al., 1994).
        n_singletons, n_doubletons = _collect_sums_by_key(
            node_counts, "depth", max_depth + 1, "once", "twice"
        )[:, 1:]
        smoothing = SmoothingParams(
            n_tokens,
            n_symbols,
            ((n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)).tolist(),
        )
        trunk = TrunkStats(
            *_collect_sums_by_key(
                node_counts, "node", len(suffixes), "total", "followers"
            ),
            np.ones(len(suffixes), bool),
        )
        prune = partial(
            branches.prune,
            layout=layout,
            trunk=trunk,
            smoothing=smoothing,
            min_divergence=min_divergence,
        )
        parts = map_buckets(prune, branches.PARTS_SCHEMA, f"{model_dir}/parts")

    excess, votes = _collect_sums_by_key(
        parts.filter("part = 'divergences'"), "node", len(suffixes), "excess", "votes"
    )
    retained = (excess >= 0) | (votes > 0)
    for _ in range(max_depth - 1):
        retained[suffixes[retained & (suffixes >= 0)]] = True
    events = parts.filter("part = 'events'").select("bucket", "keys", "values")
    pruned = parts.filter("part = 'branches'").select(
        "bucket", "keys", "values", "followers"
    )
    n_retained = (
        1
        + int(retained.sum())
        + _collect_sums(pruned.selectExpr("octet_length(keys) div 8 AS n_contexts"))[0]
    )
    return SuffixTreeModel(
        smoothing,
        layout,
        trunk._replace(retained=retained),
        vocabulary,
        events,
        pruned,
        n_retained,
    )


def score_texts(
    docs: DataFrame, model: SuffixTreeModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and ``score`` (the text's log10 probability) for each row.

    ``base_score`` is the log10 probability under the add-one unigram model. An empty text has only its
    end token. Duplicate rows are scored separately.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    n_blocks = _n_blocks(texts, block_bytes)
    shared_dir = get_shared_folder(spark)
    layout = model.layout
    waves = _split_into_waves(texts, n_blocks, _SCORING_WAVES)
    fs = Files(spark, shared_dir)
    n_replicas = math.ceil(len(waves[-1]) / layout.n_buckets)
    n_buckets, tables = n_replicas * layout.n_buckets, [
        model.vocabulary,
        model.trunk_events,
    ]
    if n_replicas > 1:
        tables = [rebucket(table, n_buckets) for table in tables]
    replica_buckets = F.explode(
        F.sequence("bucket", F.lit(n_buckets - 1), F.lit(layout.n_buckets))
    )
    look_up = partial(branches.look_up, max_depth=layout.max_depth)
    score_fn = partial(
        context_tree.score,
        n_buckets=n_buckets,
        layout=layout,
        trunk=model.trunk,
        smoothing=model.smoothing,
    )
    n_tasks = _n_tasks(texts, max(n_blocks, layout.n_buckets), block_bytes, len(waves))
    scores = []
    with fs.scratch_folder(shared_dir) as folder:
        blocks = _write_blocks(texts, f"{folder}/blocks", block_bytes)
        for wave in range(len(waves)):
            with fs.scratch_folder(shared_dir) as exchange_dir:
                exchange = Exchange(
                    blocks.filter(F.pmod(F.hash("block"), F.lit(len(waves))) == wave),
                    exchange_dir,
                    n_tasks,
                )
                for table in tables:
                    exchange.step(score_fn, table)
                exchange.step(
                    score_fn,
                    model.branches.withColumn("bucket", replica_buckets),
                    look_up,
                )
                scores.append(
                    checkpoint_rows(
                        exchange.result(score_fn, context_tree.SCORES_SCHEMA)
                    )
                )
    return reduce(DataFrame.union, scores)


def _write_blocks(texts: DataFrame, path: str, block_bytes: int) -> DataFrame:
    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(context_tree.as_block, rebatch_by_text_size(batches, block_bytes))

    return materialize(
        texts.mapInArrow(split_into_blocks, context_tree.BLOCKS_SCHEMA).withColumn(
            "block", F.monotonically_increasing_id()
        ),
        path,
    )


def _build_vocabulary(blocks: DataFrame, n_buckets: int, n_tasks: int) -> DataFrame:
    counts = repartition_by_bucket(
        blocks.mapInArrow(
            partial(context_tree.count_words, n_buckets=n_buckets), PACKED_SCHEMA
        ),
        n_tasks,
    )
    return counts.mapInArrow(
        partial(context_tree.number_words, n_buckets=n_buckets),
        context_tree.VOCABULARY_SCHEMA,
    )


def _plan_tree_layout(
    exchange: Exchange,
    vocabulary: DataFrame,
    n_tokens: int,
    n_buckets: int,
    max_depth: int,
    min_count: int,
) -> tuple[TreeLayout, np.ndarray]:
    """Look up each block's symbols and select the trunk (a few contexts per bucket) from a sample.

    Returns the layout and the suffix node of each trunk context. Tokens are sampled without replacement,
    so every trunk context is a candidate, and its suffix is also in the trunk.
    """
    min_samples = max(_TRUNK_SAMPLES, min_count)
    sample_fraction = min_samples * n_buckets / (_TRUNK_SHARE * max(n_tokens, 1))
    candidate_params = {"max_depth": max_depth, "min_count": min_count}
    sample_contexts = partial(
        context_tree.draw_contexts,
        n_buckets=n_buckets,
        share=sample_fraction,
        **candidate_params,
    )
    exchange.step(sample_contexts, vocabulary)
    sample_counts = (
        exchange.result(sample_contexts, context_tree.CONTEXTS_SCHEMA)
        .groupBy("context", "suffix")
        .count()
    )
    frequent_contexts = checkpoint_rows(
        sample_counts.filter(F.col("count") >= min_samples).drop("count")
    ).collect()
    contexts, suffixes = (
        np.array(sorted(frequent_contexts), np.int64).view(np.uint64).reshape(-1, 2).T
    )
    layout = TreeLayout(trunk=contexts, n_buckets=n_buckets, **candidate_params)
    return layout, layout.nodes(suffixes)


def _map_buckets(
    counted: DataFrame,
    layout: TreeLayout,
    block_bytes: int,
    work: BatchMap,
    schema: str,
    folder: str,
) -> DataFrame:
    """Apply ``work`` to the tokens of each bucket, materializing the results one wave at a time."""
    results = []
    waves = _split_into_waves(counted, layout.n_buckets, _LEARNING_WAVES)
    n_tasks = _n_tasks(counted, layout.n_buckets, block_bytes, len(waves))
    for wave, buckets in enumerate(waves):
        tokens = counted.mapInArrow(
            partial(context_tree.deal, layout=layout, buckets=buckets), PACKED_SCHEMA
        )
        results.append(
            materialize(
                repartition_by_bucket(tokens, n_tasks).mapInArrow(work, schema),
                f"{folder}/wave-{wave}",
            )
        )
    return reduce(DataFrame.union, results)


def _split_into_waves(df: DataFrame, n_blocks: int, max_waves: int) -> list[range]:
    """Split blocks or buckets into near-equal ranges, the longest last. Use fewer waves if cores would be idle."""
    n_waves = min(
        max_waves, max(n_blocks // df.sparkSession.sparkContext.defaultParallelism, 1)
    )
    return [
        range(*bounds)
        for bounds in pairwise(
            n_blocks * wave // n_waves for wave in range(n_waves + 1)
        )
    ]


def _n_tasks(df: DataFrame, n_blocks: int, block_bytes: int, n_waves: int = 1) -> int:
    """Return the number of tasks per wave, at least one per core."""
    total_tasks = min(
        n_blocks, estimate_num_partitions(df.sparkSession, n_blocks * block_bytes)
    )
    return max(
        math.ceil(total_tasks / n_waves),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def _n_blocks(texts: DataFrame, block_bytes: int) -> int:
    """Estimate the number of blocks, at least one per core, allowing per-row overhead for the end token."""
    (n_bytes,) = _collect_sums(
        texts.select((F.octet_length("text") + 16).alias("n_bytes"))
    )
    return max(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_bytes / block_bytes),
    )


def _collect_sums(df: DataFrame) -> list[int]:
    return [total or 0 for total in df.agg(*map(F.sum, df.columns)).first()]


def _collect_sums_by_key(
    df: DataFrame, key: str, n_keys: int, *value_columns: str
) -> np.ndarray:
    """Sum each value column by ``key``, for keys in ``range(n_keys)``. Negative keys are ignored."""
    sums = np.zeros((len(value_columns), n_keys), np.int64)
    for key_idx, *values in (
        df.filter(F.col(key) >= 0).groupBy(key).sum(*value_columns).collect()
    ):
        sums[:, key_idx] = values
    return sums
