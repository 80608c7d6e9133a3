"""Chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018), adapted to find connected components.

Every tree starts with all sets at its root. A node samples ``1 / threshold`` MinHash tokens on average,
and routes each set to one child per sampled token, based on that token's value. A pair at the threshold
therefore shares one child on average, while less similar pairs separate quickly. Small nodes are compared
pairwise: first by signature, then on the full sets. The target recall determines the number of independent trees.

Spark splits a node, three levels per shuffle, until it fits in a single task, which processes the remaining
subtree. Only connectivity matters, so comparisons emit a spanning forest instead of every edge. A large
cluster of near-duplicates, which branching cannot split, is first connected in linear time; after that its
members are compared only with sets outside the cluster. Nodes that are still large at the last level are
compared in tiles, so no candidate is dropped.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtide.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    extend,
    mix64,
    columns_to_numpy,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    iter_sorted_groups,
    rebatch_by_text_size,
    rebatch_by_group,
)
from roadtide.llm.corpus import (
    IDENTITY_COLUMNS,
    checkpoint_rows,
    checkpoint_with_metrics,
    with_group_aggregates,
)
from roadtide.llm.shingles import SIGNATURE_TOKENS, intersection_sizes, shingle_sets
from roadtide.operators.components import find_min_reachable_nodes, with_component_id
from roadtide.operators.joins import Dimension
from roadtide.operators.ordering import top_n_per_key

_LEVELS, _LEVELS_PER_PASS = 9, 3
_SHINGLES_PER_WEIGHT = 2048
_NODES_PER_TILE = 8
_SCREENED_BYTES = 4 * 2**20


@dataclass(frozen=True)
class ChosenPathJoin:
    """Links sets of ``shingle_words``-word shingles whose Jaccard similarity is at least ``threshold``.

    ``recall`` is the worst-case probability of finding a pair exactly at the threshold; it is much higher
    for more similar pairs. Nodes with up to ``small_node`` sets are compared pairwise, and nodes with up to
    ``task_node`` sets fit in one task. Where texts are shuffled, a long text is weighted as several sets.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    small_node: int = 128
    task_node: int = 8192
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.small_node < 2:
            raise ValueError("a shingle needs a word, and a small node two sets")
        if not (0.3 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "threshold must be from 0.3 to 1, and recall between 0 and 1"
            )

    @property
    def min_agreement(self) -> int:
        """Minimum matching signature tokens for a pair to be compared exactly. Uses half the false negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_odds()), (1 - self.recall) / 2, "right"
            )
        )

    @property
    def trees(self) -> int:
        """Minimum number of trees for a pair at the threshold to share a last-level node at the target recall."""
        agreement = (
            np.arange(self.min_agreement, SIGNATURE_TOKENS + 1) / SIGNATURE_TOKENS
        )
        extra_child_prob, min_children = math.modf(1 / self.threshold)
        collision_prob = np.ones(len(agreement))
        for _ in range(_LEVELS):
            collision_prob = 1 - (1 - agreement * collision_prob) ** min_children * (
                1 - extra_child_prob * agreement * collision_prob
            )
        agreement_pmf = self._agreement_odds()[self.min_agreement :]
        return next(
            n_trees
            for n_trees in count(1)
            if agreement_pmf @ (1 - collision_prob) ** n_trees <= (1 - self.recall) / 2
        )

    def links(self, sketches: DataFrame, texts: DataFrame) -> DataFrame:
        """Return verified edges ``a``, ``b`` with the same connected components as the full set of matches found.

        ``sketches`` has one row per distinct set, with a unique ``member``, its ``n_shingles`` and ``signature``,
        and the ``id`` and ``version`` join keys used to look up its ``text`` in ``texts``.
        """
        weight = F.least(
            F.ceil(F.col("n_shingles") / _SHINGLES_PER_WEIGHT),
            F.lit(self.small_node // 2),
        )
        sets = sketches.select(
            "member",
            F.col("member").alias("component"),
            weight.alias("weight"),
            "signature",
        )
        roots = F.array(
            *(F.xxhash64(F.lit(self.seed), F.lit(tree)) for tree in range(self.trees))
        )
        nodes, max_node_size = self._descend(sets.withColumn("nodes", roots))

        candidates = sketches.join(nodes.select("member").distinct(), "member")
        texts = texts.join(
            Dimension(candidates.select(*IDENTITY_COLUMNS, "member")).hinted(),
            IDENTITY_COLUMNS,
        )
        texts = checkpoint_rows(
            texts.select("member", "text").dropDuplicates(["member"])
        )

        edges = []
        if max_node_size > self.small_node:
            edges.append(
                checkpoint_rows(
                    self._confirm(
                        self._chunks(nodes.filter(F.col("size") > self.small_node)),
                        texts,
                    )
                )
            )
            sets = with_component_id(sets, "component", edges[0])

        groups, metrics = checkpoint_with_metrics(
            self._candidate_groups(nodes, max_node_size, sets), largest=F.max("size")
        )
        groups_to_verify = groups.filter(F.col("size") <= self._tile_size).select(
            "group", "member"
        )
        if (metrics["largest"] or 0) > self._tile_size:
            groups_to_verify = groups_to_verify.union(
                self._tiles(
                    groups.filter(F.col("size") > self._tile_size).join(sets, "member")
                )
            )
        return reduce(DataFrame.union, [*edges, self._confirm(groups_to_verify, texts)])

    @property
    def _tile_size(self) -> int:
        return _NODES_PER_TILE * self.small_node

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching signature tokens for a pair at the threshold."""
        n, p = SIGNATURE_TOKENS, float(self.threshold)
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    def _candidate_groups(
        self, nodes: DataFrame, max_node_size: int, sets: DataFrame
    ) -> DataFrame:
        """Traverse the trees from ``nodes`` and return candidate groups as ``group``, ``member``, ``size`` rows."""
        fits_in_task = F.col("size") <= self.task_node
        levels_left = _LEVELS - _LEVELS_PER_PASS
        subtrees = nodes.filter(fits_in_task).withColumn(
            "levels_left", F.lit(levels_left)
        )
        while max_node_size > self.task_node and levels_left:
            paths = (
                nodes.filter(~fits_in_task)
                .groupBy("member")
                .agg(F.collect_list("node").alias("nodes"))
            )
            nodes, max_node_size = self._descend(paths.join(sets, "member"))
            levels_left -= _LEVELS_PER_PASS
            subtrees = subtrees.union(
                nodes.filter(fits_in_task).withColumn("levels_left", F.lit(levels_left))
            )

        groups = self._screen(subtrees.join(sets, "member"))
        if max_node_size <= self.task_node:
            return groups
        # Sets that still share a node at the last level need no signature filtering. These nodes overlap
        # heavily across trees, so merge and deduplicate them.
        oversized_groups = (
            nodes.filter(~fits_in_task)
            .select(F.xxhash64("lowest").alias("group"), "member")
            .distinct()
        )
        return groups.union(
            oversized_groups.withColumn("size", F.lit(self._tile_size + 1))
        )

    def _descend(self, sets: DataFrame) -> tuple[DataFrame, int]:
        """Expand each set's ``nodes`` by one pass. Return the new node memberships and the maximum node ``size``.

        Nodes whose members are already in one component cannot connect anything new, so they are pruned.
        """
        children = sets.mapInArrow(
            lambda batches: map(self._branch, batches),
            "node long, member long, component long, weight long",
        )
        aggregates = {
            "size": (F.sum, "weight"),
            "lowest": (F.min, "component"),
            "highest": (F.max, "component"),
        }
        multi_component_nodes = with_group_aggregates(
            children, ["node"], "member", **aggregates
        ).filter("lowest < highest")
        nodes, metrics = checkpoint_with_metrics(
            multi_component_nodes.select("node", "member", "size", "lowest"),
            largest=F.max("size"),
        )
        return nodes, metrics["largest"] or 0

    def _branch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        signatures = _decode_signatures(batch["signature"])
        row_idx = offsets_to_segment_ids(batch["nodes"].offsets.to_numpy())
        node = batch["nodes"].flatten().to_numpy().view(np.uint64)
        for _ in range(_LEVELS_PER_PASS):
            node, row_idx = self._children(node, row_idx, signatures)
        return (
            batch.select(["member", "component", "weight"])
            .take(row_idx)
            .add_column(0, "node", node.view(np.int64))
        )

    def _children(
        self, node: np.ndarray, row_idx: np.ndarray, signatures: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route sets to child nodes. A node's hash determines which tokens it samples and whether its fanout rounds up."""
        fanout = (1 / self.threshold + (mix64(node) >> 11) / 2**53).astype(np.int64)
        edge_hash = extend(
            np.repeat(node, fanout), concat_ranges(0, fanout).view(np.uint64)
        )
        row_idx = np.repeat(row_idx, fanout)
        return (
            extend(edge_hash, signatures[row_idx, edge_hash % SIGNATURE_TOKENS]),
            row_idx,
        )

    def _chunks(self, large_nodes: DataFrame) -> DataFrame:
        """Assign each set to one chunk in each of its two largest nodes, to connect near-duplicates cheaply.

        Every chunk also includes its node's lowest member, so that matches connect across chunks.
        """
        chunk_id = F.pmod(
            F.xxhash64("node", "member"), F.ceil(F.col("size") / self.small_node)
        )
        return (
            top_n_per_key(large_nodes, ["member"], [F.desc("size"), "node"], 2)
            .select(
                F.xxhash64(chunk_id, "node").alias("group"),
                F.explode(F.array("member", "lowest")).alias("member"),
            )
            .distinct()
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Split large groups into tiles (pairs of chunks), skipping tiles within a group's largest component."""
        chunk_size = self._tile_size / 2
        layout = (
            members.groupBy("group", "component")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("group")
            .agg(
                F.max(F.struct("weight", "component"))["component"].alias("main"),
                F.ceil(F.max("weight") / chunk_size).alias("inner"),
                F.ceil((F.sum("weight") - F.max("weight")) / chunk_size).alias("outer"),
            )
        )
        in_main_component = F.col("component") == F.col("main")
        member_hash = F.xxhash64("member")
        n_outer_chunks = F.col("outer")
        tile_id = F.xxhash64(
            "group", F.least("chunk", "partner"), F.greatest("chunk", "partner")
        )
        return (
            Dimension(layout)
            .join_to(members, ["group"])
            .withColumn(
                "chunk",
                F.when(
                    in_main_component, n_outer_chunks + F.pmod(member_hash, "inner")
                ).otherwise(F.pmod(member_hash, n_outer_chunks)),
            )
            .withColumn(
                "partners",
                F.when(in_main_component, n_outer_chunks).otherwise(
                    n_outer_chunks + F.col("inner")
                ),
            )
            .withColumn(
                "partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
            )
            .filter("partner != chunk")
            .select(tile_id.alias("group"), "member")
        )

    def _screen(self, subtrees: DataFrame) -> DataFrame:
        """Traverse each subtree within a task and return candidate groups of sets with similar signatures.

        Groups overlap heavily across trees. Groups with the same first member are merged if the result stays
        small or saves comparisons, so that each text is shuffled to fewer groups.
        """
        member_lists = (
            subtrees.select(
                "node", "levels_left", "member", "component", "weight", "signature"
            )
            .repartition("node")
            .sortWithinPartitions("node", "member")
            .mapInArrow(
                lambda batches: map(
                    self._lookalikes, rebatch_by_group(batches, "node", _SCREENED_BYTES)
                ),
                "weight long, members array<long>",
            )
            .groupBy(F.get("members", 0))
            .agg(
                F.collect_set("members").alias("lists"), F.max("weight").alias("weight")
            )
            .withColumn("merged", F.sort_array(F.array_distinct(F.flatten("lists"))))
        )
        should_merge = F.expr(
            f"""size(merged) <= {self.small_node}
                OR pow(size(merged), 2) <= aggregate(lists, 0D, (pairs, members) -> pairs + pow(size(members), 2))"""
        )
        return (
            member_lists.withColumn(
                "members",
                F.explode(
                    F.when(should_merge, F.array("merged")).otherwise(F.col("lists"))
                ),
            )
            .selectExpr(
                "xxhash64(members) AS group",
                "members",
                "size(members) * weight AS size",
            )
            .select("group", F.explode("members").alias("member"), "size")
        )

    def _lookalikes(self, subtrees: pa.Table) -> pa.RecordBatch:
        """Return lists of members connected by similar signatures within the leaves of ``subtrees``."""
        member, component, weight = columns_to_numpy(
            subtrees, "member", "component", "weight"
        )
        signatures = _decode_signatures(subtrees["signature"])
        min_agreement = self.min_agreement
        labels = np.arange(len(member))
        for a, b in self._pairs_in_leaves(
            *columns_to_numpy(subtrees, "node", "levels_left"), signatures
        ):
            is_unconnected = (component[a] != component[b]) & (labels[a] != labels[b])
            a, b = a[is_unconnected], b[is_unconnected]
            if (
                is_similar := (signatures[a] == signatures[b]).sum(
                    axis=1, dtype=np.uint8
                )
                >= min_agreement
            ).any():
                labels = find_min_reachable_nodes(
                    len(labels), labels[a[is_similar]], labels[b[is_similar]]
                )[labels]

        row_idx = np.flatnonzero(np.bincount(labels)[labels] > 1)
        row_idx = row_idx[np.argsort(labels[row_idx], kind="stable")]
        group_offsets = run_offsets(labels[row_idx])
        members = pa.ListArray.from_arrays(
            group_offsets.astype(np.int32), member[row_idx]
        )
        return pa.record_batch(
            {
                "weight": np.maximum.reduceat(weight[row_idx], group_offsets[:-1]),
                "members": members,
            }
        )

    def _pairs_in_leaves(
        self, node: np.ndarray, levels_left: np.ndarray, signatures: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Split nodes until they are small or at the last level, and yield the row pairs in each leaf in small batches."""
        node, row_idx, level = node.view(np.uint64), np.arange(len(node)), 0
        while len(row_idx):
            order = np.argsort(node, kind="stable")
            node, row_idx = node[order], row_idx[order]
            sizes = np.diff(run_offsets(node))
            is_leaf = (np.repeat(sizes, sizes) <= self.small_node) | (
                levels_left[row_idx] == level
            )
            positions = np.flatnonzero(is_leaf)
            rank_in_node = concat_ranges(0, sizes)
            for lag in range(1, rank_in_node[positions].max(initial=0) + 1):
                positions = positions[rank_in_node[positions] >= lag]
                yield row_idx[positions], row_idx[positions - lag]
            (node, row_idx), level = (
                self._children(node[~is_leaf], row_idx[~is_leaf], signatures),
                level + 1,
            )

    def _confirm(self, groups: DataFrame, texts: DataFrame) -> DataFrame:
        """Verify exact Jaccard similarity within each ``group``, and link each member to the lowest in its component."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)

        def with_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches):
                shingles = to_binary_array(
                    *shingle_sets(batch["text"], self.shingle_words)
                )
                yield batch.select(["group", "member"]).append_column(
                    "shingles", shingles
                )

        def build_spanning_forests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, group_batches in iter_sorted_groups(with_shingles(batches), "group"):
                group = pa.Table.from_batches(group_batches)
                data, offsets = to_byte_buffer(group["shingles"])
                member = group["member"].to_numpy()
                sizes = np.diff(offsets) // 8
                intersections = intersection_sizes(data.view(np.uint64), sizes)
                is_match = ratio.denominator * intersections >= ratio.numerator * (
                    sizes[:, None] + sizes - intersections
                )
                root = member[
                    find_min_reachable_nodes(
                        len(member), *np.nonzero(np.triu(is_match, 1))
                    )
                ]
                yield pa.record_batch(
                    {"a": member[member != root], "b": root[member != root]}
                )

        members = (
            groups.join(texts, "member")
            .repartition("group")
            .sortWithinPartitions("group", "member")
        )
        return members.mapInArrow(build_spanning_forests, "a long, b long")


def _decode_signatures(signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return to_byte_buffer(signatures)[0].view(np.uint16).reshape(-1, SIGNATURE_TOKENS)
