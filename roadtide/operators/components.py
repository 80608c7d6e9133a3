"""Connected components by iterative graph contraction.

Each task finds the components of its own partition of the edges. Every node is then mapped to its
lowest-ranked local root, and the edges between those roots form the next, much smaller graph. Ranks are
rehashed on each iteration, so even a long chain contracts in a logarithmic number of passes (Bögeholz, Brand
and Todor, 2020). No pass needs to collect all edges of a node or component in one task.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtide.operators.joins import Dimension
from roadtide.session import checkpoint_with, drop_size_estimates

EDGES_PER_TASK = 1_000_000


def with_component_id(
    df: DataFrame,
    node_col: str,
    edges: DataFrame,
    edges_per_task: int = EDGES_PER_TASK,
    seed: int = 0,
) -> DataFrame:
    """Replace each node id in ``node_col`` with the id of its connected component.

    Node ids are bigint; ``edges`` has the columns ``a`` and ``b``.
    """
    distinct_edges = (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    edges, metrics = checkpoint_with(distinct_edges, n=F.count("*"))
    n_partitions = math.ceil(metrics["n"] / edges_per_task)
    if not n_partitions:
        return df
    # A single-partition pass is the final one, so its task must see every edge.
    partitioned_edges = (
        edges.repartitionByRange(n_partitions, "a", "b")
        if n_partitions > 1
        else edges.repartition(1)
    )
    roots = Dimension(
        partitioned_edges.select(
            "a", "b", *(F.xxhash64(endpoint, F.lit(seed)) for endpoint in "ab")
        )
        .mapInArrow(_find_local_roots, "_node long, _leader long, rank long")
        .groupBy("_node")
        .agg(F.min_by("_leader", "rank").alias("_leader"))
    )

    def map_to_roots(table: DataFrame, column: str) -> DataFrame:
        joined = roots.join_to(
            table.withColumn("_node", F.col(column)), ["_node"], "left"
        )
        return joined.withColumn(column, F.coalesce("_leader", column)).select(
            *table.columns
        )

    if n_partitions > 1:
        contracted_edges = drop_size_estimates(
            map_to_roots(map_to_roots(edges, "a"), "b")
        )
        membership = roots.rows.toDF("member", "group")
        merged = with_component_id(
            membership, "group", contracted_edges, edges_per_task, seed + 1
        )
        roots = Dimension(drop_size_estimates(merged).toDF("_node", "_leader"))
    return map_to_roots(df, node_col)


def find_min_reachable_nodes(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node connected to each zero-based node by the edges ``(a, b)``. Runs within one task."""
    parent = np.arange(n_nodes)
    while (is_unmerged := a != b).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        a, b = parent[a], parent[b]
    return parent


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition of edges to the lowest-ranked node of its local component."""
    batch_arrays = [
        np.array([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not batch_arrays:
        return
    edges = np.hstack(batch_arrays)
    nodes, first_idx, endpoints = np.unique(
        edges[:2].ravel(), return_index=True, return_inverse=True
    )
    ranks = edges[2:].ravel()[first_idx]
    rank_order = np.argsort(ranks)
    nodes = nodes[rank_order]
    ranks = ranks[rank_order]
    root_idx = find_min_reachable_nodes(
        len(nodes), *np.argsort(rank_order)[endpoints].reshape(2, -1)
    )
    yield pa.record_batch(
        [nodes, nodes[root_idx], ranks[root_idx]], ["_node", "_leader", "rank"]
    )
