"""Interpolate missing zone levels by diffusion over the adjacency graph, until each missing level is the
weighted mean of its neighbours.

Iterative averaging would need thousands of iterations, each a Spark pass. However, observed zones split each
day's unobserved zones into independent connected components (the ``void`` column). These are partitioned into
tiles of bounded size, and each tile is solved in one task with all levels outside it held fixed. A component
that fits in one tile needs a single pass. A larger one is first solved on a coarse grid of patches that fits in
a tile, which propagates levels across the whole component at once. That initial guess is refined over offset
tilings, so that tile boundaries move between passes (the Schwarz alternating method). Each pass processes only
the components that changed in the previous one.
"""

import itertools
import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtide.operators.components import with_component_id
from roadtide.operators.joins import Dimension
from roadtide.operators.ordering import with_row_number
from roadtide.session import (
    checkpoint,
    checkpoint_with,
    over_all_cores,
    parallelism,
    drop_size_estimates,
)

ZONES_PER_TILE = 50_000
TOLERANCE = 0.005

_TILING_OFFSETS = (0, 1 / 3, 2 / 3)
_ESTIMATES_SCHEMA = "cell bigint, hops int, k double"


def interpolate_by_diffusion(
    cells: DataFrame,
    neighbours: DataFrame,
    anchors: DataFrame,
    zones_per_tile: int = ZONES_PER_TILE,
) -> DataFrame:
    """Add ``hops`` to the nearest observed zone and the level ``k``; both are null if no observed zone is reachable.

    ``cells`` has one row per ``reading_date`` and ``c_qu``, with a nullable ``observed_k``.
    ``neighbours`` holds weighted edges between zones, and ``anchors`` holds each zone's ``x, y`` coordinates.
    """
    indexed_cells = checkpoint(
        cells.withColumn("cell", F.monotonically_increasing_id())
    )
    state = _build_initial_state(
        _get_unobserved_cells(indexed_cells, neighbours), anchors, zones_per_tile
    )
    converged_dfs = []
    for tiling in itertools.cycle(range(len(_TILING_OFFSETS))):
        neighbour_state = state.where("is_cut").selectExpr(
            "cell AS other", "hops AS other_hops", "k AS other_k"
        )
        updates = (
            state.selectExpr(
                "cell",
                "void",
                "hops",
                "k",
                f"tiles[{tiling}] AS tile",
                "inline(around)",
            )
            .join(neighbour_state, "other", "left")
            .withColumn("other_hops", F.expr("IF(border_k IS NULL, other_hops, 0)"))
            .withColumn("other_k", F.coalesce("border_k", "other_k"))
            .transform(over_all_cores, "tile")
            .groupBy("tile")
            .applyInPandas(_solve_tile, _ESTIMATES_SCHEMA)
            .select("cell", F.struct("hops", "k").alias("new"))
        )
        state, metrics = checkpoint_with(
            state.join(updates, "cell", "left")
            .withColumns(
                {name: F.coalesce(f"new.{name}", name) for name in ("hops", "k")}
            )
            .withColumn("moved", F.expr("is_cut AND new IS NOT NULL"))
            .drop("new"),
            moved=F.count_if("moved"),
        )
        if not metrics["moved"]:
            break
        active_components = Dimension(state.where("moved").select("void").distinct())
        converged_dfs.append(
            checkpoint(
                active_components.join_to(state, ["void"], "anti").select(
                    "cell", "hops", "k"
                )
            )
        )
        state = drop_size_estimates(active_components.join_to(state, ["void"], "semi"))

    estimates = reduce(
        DataFrame.union, converged_dfs, state.select("cell", "hops", "k")
    )
    return indexed_cells.join(estimates, "cell", "left").selectExpr(
        *cells.columns,
        "IF(observed_k IS NULL, hops, 0) AS hops",
        "coalesce(observed_k, k) AS k",
    )


def _get_unobserved_cells(cells: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return unobserved cells that have neighbours, with their component ID (``void``) and edges (``around``)."""
    neighbour_cells = cells.selectExpr(
        "reading_date", "c_qu AS neighbour", "cell AS other", "observed_k AS border_k"
    )
    unobserved = checkpoint(
        cells.where("observed_k IS NULL")
        .join(neighbours, "c_qu")
        .join(neighbour_cells, ["reading_date", "neighbour"])
        .groupBy("cell", "c_qu")
        .agg(F.collect_list(F.struct("other", "weight", "border_k")).alias("around"))
    )
    edges = (
        unobserved.selectExpr("cell AS a", "inline(around)")
        .where("border_k IS NULL")
        .withColumnRenamed("other", "b")
    )
    return with_component_id(
        unobserved.withColumn("void", F.col("cell")), "void", edges
    )


def _build_initial_state(
    cells: DataFrame, anchors: DataFrame, zones_per_tile: int
) -> DataFrame:
    """Add each cell's tile ID in every tiling (``tiles``) and its initial ``hops`` and ``k``.

    Components larger than a tile are flagged ``is_cut`` and start from coarse levels; smaller ones share tiles.
    """
    cells = cells.selectExpr("*", "int(NULL) AS hops", "double(NULL) AS k")
    sizes = Dimension(
        cells.groupBy("void").agg(F.count("*").alias("size")),
        largest=F.max("size"),
        total=F.sum("size"),
    )
    cells = sizes.join_to(cells, ["void"]).withColumn(
        "is_cut", F.col("size") > zones_per_tile
    )
    num_shared_tiles = max(
        parallelism(cells.sparkSession), (sizes.figures["total"] or 0) // zones_per_tile
    )
    shared_tile_ids = F.array_repeat(
        F.pmod(F.xxhash64("void"), F.lit(num_shared_tiles)), len(_TILING_OFFSETS)
    )
    unsplit_df = cells.where("NOT is_cut").withColumn("tiles", shared_tile_ids)
    if (sizes.figures["largest"] or 0) <= zones_per_tile:
        return unsplit_df

    split_df = with_row_number(
        cells.where("is_cut").join(anchors, "c_qu"),
        "northwards",
        ["y", "c_qu"],
        within=["void"],
    )
    split_df = split_df.withColumn("tiles", F.array().cast("array<bigint>"))
    tiles_per_side = F.sqrt(F.col("size") / zones_per_tile)
    for offset in _TILING_OFFSETS:
        split_df = _with_spatial_partition(split_df, tiles_per_side, offset).withColumn(
            "tiles", F.array_append("tiles", F.col("square"))
        )
    split_df = _with_coarse_levels(
        split_df, patches_per_side=math.isqrt(zones_per_tile)
    )
    return unsplit_df.union(split_df.select(*unsplit_df.columns))


def _with_spatial_partition(
    cells: DataFrame, partitions_per_side: Column | int, offset: float = 0
) -> DataFrame:
    """Add a partition ID, ``square``, by splitting each component into strips, then blocks of equal cell count."""
    # Split by fractional rank, not row count: in a narrow outer strip, counts would cancel the offset.
    strips = cells.withColumn(
        "strip",
        F.floor(
            (F.col("northwards") - 1) / F.col("size") * partitions_per_side + offset
        ),
    )
    ranked_by_x = with_row_number(
        strips, "place", ["x", "c_qu"], within=["void", "strip"]
    )
    with_counts = Dimension(strips.groupBy("void", "strip").count()).join_to(
        ranked_by_x, ["void", "strip"]
    )
    partition_id = F.xxhash64(
        "void",
        "strip",
        F.floor((F.col("place") - 1) / F.col("count") * partitions_per_side + offset),
    )
    return drop_size_estimates(
        with_counts.withColumn("square", partition_id).drop("strip", "place", "count")
    )


def _with_coarse_levels(cells: DataFrame, patches_per_side: int) -> DataFrame:
    """Aggregate each component's cells into patches, solve the coarse graph, and give each cell its patch's ``k``."""
    cells = (
        _with_spatial_partition(cells, patches_per_side)
        .withColumnRenamed("square", "patch")
        .drop("k")
    )
    # Patches n zones wide share n edges but lie n hops apart, so scale weights by 1/n to match a pair of zones.
    weight = F.expr(
        f"IF(border_k IS NULL, weight * {patches_per_side} / sqrt(size), weight)"
    )
    patch_levels = (
        cells.selectExpr("void", "size", "patch AS cell", "inline(around)")
        .join(cells.selectExpr("cell AS other", "patch"), "other", "left")
        .where("NOT cell <=> patch")
        .groupBy("void", "cell", "patch")
        .agg(
            F.sum(weight).alias("weight"),
            F.expr("sum(weight * border_k) / sum(weight)").alias("other_k"),
        )
        .withColumns(
            {
                "other": F.coalesce("patch", F.lit(-1)),
                "other_hops": F.expr("IF(patch IS NULL, 0, NULL)"),
            }
        )
        .selectExpr("* EXCEPT (patch)", "int(NULL) AS hops", "double(NULL) AS k")
        .transform(over_all_cores, "void")
        .groupBy("void")
        .applyInPandas(_solve_tile, _ESTIMATES_SCHEMA)
    )
    return Dimension(patch_levels.selectExpr("cell AS patch", "k")).join_to(
        cells, ["patch"], "left"
    )


def _solve_tile(pairs: pd.DataFrame) -> pd.DataFrame:
    """Return updated hops and levels for one tile's unobserved zones, or no rows if it has already converged."""
    cell_idx, cell_ids = pd.factorize(pairs["cell"])
    neighbour_idx = cell_ids.get_indexer(pairs["other"])
    in_tile = neighbour_idx >= 0
    first_row = np.unique(cell_idx, return_index=True)[1]
    old_hops = pairs["hops"].to_numpy(float, na_value=np.inf)[first_row]
    boundary_hops = pairs["other_hops"].to_numpy(float, na_value=np.inf)

    hops = old_hops.copy()
    while (
        (candidate_hops := np.where(in_tile, hops[neighbour_idx], boundary_hops) + 1)
        < hops[cell_idx]
    ).any():
        np.minimum.at(hops, cell_idx, candidate_hops)
    is_boundary = ~in_tile & pairs["other_k"].notna().to_numpy()
    changed = np.zeros(len(cell_ids), bool)
    k = pairs["k"].to_numpy(float)[first_row]

    if is_boundary.any():
        boundary_k = pairs["other_k"].to_numpy(float)[is_boundary]
        weights = pairs["weight"].to_numpy(float)
        degree = np.bincount(cell_idx, weights * (in_tile | is_boundary))
        rhs = np.bincount(
            cell_idx[is_boundary], weights[is_boundary] * boundary_k, len(cell_ids)
        )
        sources = neighbour_idx[in_tile]
        targets = cell_idx[in_tile]
        interior_weights = weights[in_tile]

        def apply_laplacian(levels: np.ndarray) -> np.ndarray:
            return degree * levels - np.bincount(
                targets, interior_weights * levels[sources], len(cell_ids)
            )

        boundary_stats = (
            pairs[is_boundary].groupby("void")["other_k"].agg(["min", "mean", "max"])
        )
        component_ids = pairs["void"].iloc[first_row]
        min_k, mean_k, max_k = (
            boundary_stats.reindex(component_ids, fill_value=0).to_numpy().T
        )
        k = np.where(np.isnan(k), mean_k, k)
        tolerance = max(TOLERANCE, 1e-14 * np.abs(boundary_k).max())
        if (hops < old_hops).any() or (
            np.abs(rhs - apply_laplacian(k)) > tolerance * degree
        ).any():
            k = np.clip(
                _solve_conjugate_gradient(apply_laplacian, rhs, k), min_k, max_k
            )
            changed = component_ids.isin(boundary_stats.index).to_numpy()

    hops = pd.array(np.where(np.isfinite(hops), hops, np.nan), "Int32")
    return pd.DataFrame({"cell": cell_ids, "hops": hops, "k": k})[changed]


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, x: np.ndarray
) -> np.ndarray:
    residual = direction = rhs - matvec(x)
    while np.abs(residual).max() > 1e-6:
        product = matvec(direction)
        residual_norm_sq = residual @ residual
        step = residual_norm_sq / (direction @ product)
        x = x + step * direction
        residual = residual - step * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return x
