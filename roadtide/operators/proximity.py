"""Exact nearest-neighbour search and distance-based clustering of geographic points at any density.

Points are indexed in a 3D grid of cubes, which avoids special cases at the poles and the date line.
Sparse cubes are compared point by point. Dense cubes are subdivided repeatedly, pruning subcubes
that cannot affect the result, so dense areas never need an all-pairs comparison.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtide.functions.globe import distance_metres, to_cartesian, is_valid_lat_lon
from roadtide.operators.components import with_component_id
from roadtide.operators.joins import Dimension
from roadtide.operators.ordering import top_n_per_key
from roadtide.session import (
    checkpoint,
    checkpoint_with,
    over_all_cores,
    drop_size_estimates,
)

SITES_PER_CUBE = 256
PAIRS_PER_CUBE_PAIR = 4096

# In metres: the floating-point error margin for bounds, and the tolerance for tied distances.
_DISTANCE_MARGIN = 1e-6
_TIE_TOLERANCE = 1e-7


def find_nearest_sites(
    query_points: DataFrame,
    keys: Sequence[str],
    sites: DataFrame,
    n_neighbours: int,
    radius_m: float,
    sites_per_cube: int = SITES_PER_CUBE,
) -> DataFrame:
    """Find up to ``n_neighbours`` nearest sites within the radius of each query point.

    ``query_points`` have a ``point`` and are uniquely identified by non-null ``keys``. ``sites`` have
    a ``point`` and a unique struct ``site``, whose order breaks distance ties. Returns the keys,
    ``site``, ``distance`` and ``rank_no``.

    Each pass compares query points with a limited number of sites per cube. The remaining sites move
    to smaller cubes, which are searched only if they are closer than a point's best matches so far.
    """
    cube_size = 2 * radius_m
    # Of the sites that share a point, only the first n_neighbours can appear in any result.
    pending_sites = top_n_per_key(
        sites.filter(is_valid_lat_lon("point")), ["point"], ["site"], n_neighbours
    ).select(
        "site",
        F.col("point").alias("site_point"),
        to_cartesian("point").alias("site_xyz"),
    )
    pending_sites = pending_sites.withColumn("cube", _cube_index("site_xyz", cube_size))
    queries = (
        over_all_cores(query_points.filter(is_valid_lat_lon("point")), *keys)
        .select(
            *keys,
            "point",
            to_cartesian("point").alias("xyz"),
            F.lit(radius_m).alias("reach"),
        )
        .withColumn("cube", _cube_index("xyz", cube_size, shift=-radius_m))
        .transform(_explode_to_nearby_cubes, itertools.product((0, 1), repeat=3))
    )
    candidates = []
    while True:
        site_batch = top_n_per_key(
            pending_sites, ["cube"], [F.xxhash64("site"), "site"], sites_per_cube
        )
        site_batch = Dimension(site_batch, fullest=F.max("rank_no"))
        candidates.append(
            site_batch.join_to(queries, ["cube"])
            .filter(
                _min_box_distance("xyz", "xyz", "site_xyz", "site_xyz")
                <= F.col("reach")
            )
            .select(
                *keys, "site", distance_metres("point", "site_point").alias("distance")
            )
            .filter(F.col("distance") <= radius_m)
        )
        distance_order = [F.rint(F.col("distance") / _TIE_TOLERANCE), "site"]
        nearest = top_n_per_key(
            reduce(DataFrame.union, candidates), keys, distance_order, n_neighbours
        )
        if site_batch.figures["fullest"] != sites_per_cube:
            return nearest

        nearest = drop_size_estimates(checkpoint(nearest))
        candidates = [nearest.drop("rank_no")]
        cube_size /= 8
        pending_sites = checkpoint(
            pending_sites.join(site_batch.rows, "site", "anti").withColumns(
                {"parent": F.col("cube"), "cube": _cube_index("site_xyz", cube_size)}
            )
        )
        subcubes = Dimension(
            pending_sites.groupBy("parent", "cube").agg(*_bounding_box_aggs("site_xyz"))
        )
        search_radii = nearest.filter(F.col("rank_no") == n_neighbours).select(
            *keys, F.col("distance").alias("reach")
        )
        narrowed_queries = drop_size_estimates(queries.drop("reach")).join(
            search_radii, list(keys), "left"
        )
        narrowed_queries = narrowed_queries.fillna(radius_m, "reach")
        queries = checkpoint(
            subcubes.join_to(
                narrowed_queries.withColumnRenamed("cube", "parent"), ["parent"]
            )
            .filter(_min_box_distance("xyz", "xyz", "low", "high") <= F.col("reach"))
            .select(*queries.columns)
        )


def with_cluster_id(
    points: DataFrame, radius_m: float, pairs_per_cube_pair: int = PAIRS_PER_CUBE_PAIR
) -> DataFrame:
    """Add ``chain``, a cluster id shared by rows whose ``point`` is connected by hops within the radius.

    A cube is small enough for all of its points to be within the radius of each other, so only
    connectivity between nearby cubes needs checking. Points must have a valid latitude and longitude.
    """
    cube_size = 0.999 * radius_m / math.sqrt(3)
    indexed_points = checkpoint(
        points.withColumn("xyz", to_cartesian("point")).withColumn(
            "cube", _cube_index("xyz", cube_size)
        )
    )
    cube_ids = Dimension(
        indexed_points.select("cube")
        .distinct()
        .withColumn("b", F.monotonically_increasing_id())
    )
    forward_offsets = (
        offset
        for offset in itertools.product(range(-2, 3), repeat=3)
        if offset > (0, 0, 0)
    )
    neighbours = _explode_to_nearby_cubes(
        cube_ids.rows.selectExpr("b AS a", "cube AS cube_a", "cube"), forward_offsets
    )
    candidate_pairs = cube_ids.join_to(neighbours, ["cube"]).withColumnRenamed(
        "cube", "cube_b"
    )
    edges = _find_connected_cubes(
        candidate_pairs,
        indexed_points.select("point", "xyz", "cube"),
        cube_size,
        radius_m,
        pairs_per_cube_pair,
    )
    labelled_points = cube_ids.join_to(indexed_points, ["cube"]).select(
        *points.columns, F.col("b").alias("chain")
    )
    return with_component_id(labelled_points, "chain", edges)


def _find_connected_cubes(
    candidate_pairs: DataFrame,
    points: DataFrame,
    cube_size: float,
    radius_m: float,
    max_pairs: int,
) -> DataFrame:
    """Return an edge ``(a, b)`` where ``cube_a`` has a point within the radius of a point in ``cube_b``."""
    edges = []
    points = points.withColumn("parent", F.col("cube"))
    while True:
        subcubes = points.groupBy("parent", "cube").agg(
            F.count("*").alias("n"),
            F.min("point").alias("point"),
            *_bounding_box_aggs("xyz"),
        )
        subcubes = subcubes.select(
            F.col("parent").alias("cube"), F.struct("*").alias("it")
        )
        is_linked = distance_metres("it_a.point", "it_b.point") <= radius_m
        is_small = F.expr(
            f"double(it_a.n) * it_b.n <= {max_pairs} OR {cube_size < _DISTANCE_MARGIN}"
        )
        pairs, metrics = checkpoint_with(
            _join_both_cubes(candidate_pairs, subcubes)
            .filter(
                _min_box_distance("it_a.low", "it_a.high", "it_b.low", "it_b.high")
                <= radius_m
            )
            .withColumn(
                "state",
                F.when(is_linked, "linked")
                .when(is_small, "small")
                .otherwise("crowded"),
            )
            .selectExpr(
                "a", "b", "it_a.cube AS cube_a", "it_b.cube AS cube_b", "state"
            ),
            states=F.collect_set("state"),
        )
        edges.append(pairs.filter("state = 'linked'").select("a", "b").distinct())
        unresolved_pairs = pairs.join(edges[-1], ["a", "b"], "anti")
        if "small" in metrics["states"]:
            cube_points = points.select("cube", F.struct("point").alias("it"))
            point_pairs = _join_both_cubes(
                unresolved_pairs.filter("state = 'small'"), cube_points
            )
            edges.append(point_pairs.filter(is_linked).select("a", "b"))
        if "crowded" not in metrics["states"]:
            return reduce(DataFrame.union, edges)
        candidate_pairs = drop_size_estimates(
            unresolved_pairs.filter("state = 'crowded'")
        )
        cube_size /= 4
        points = points.withColumns(
            {"parent": F.col("cube"), "cube": _cube_index("xyz", cube_size)}
        )


def _join_both_cubes(pairs: DataFrame, cube_data: DataFrame) -> DataFrame:
    """Join rows of ``cube`` and ``it`` to both cubes of each pair, as ``it_a`` and ``it_b``."""
    dimension = Dimension(cube_data)
    for suffix in "ab":
        pairs = dimension.join_to(
            pairs.withColumn("cube", F.col(f"cube_{suffix}")), ["cube"]
        )
        pairs = pairs.withColumnRenamed("it", f"it_{suffix}")
    return pairs


def _cube_index(xyz: str, cube_size: float, shift: float = 0.0) -> Column:
    index_exprs = (
        f"floor(({xyz}.{axis} + {shift}D) / {cube_size}D) AS {axis}" for axis in "xyz"
    )
    return F.expr(f"struct({', '.join(index_exprs)})")


def _explode_to_nearby_cubes(
    rows: DataFrame, steps: Iterable[tuple[int, ...]]
) -> DataFrame:
    """Replicate each row once per offset in ``steps``, shifting its ``cube`` by that offset."""
    shifted_fields = ", ".join(
        f"cube.{axis} + step[{i}] AS {axis}" for i, axis in enumerate("xyz")
    )
    return (
        rows.withColumn(
            "step", F.expr(f"explode(array({', '.join(f'array{s}' for s in steps)}))")
        )
        .withColumn("cube", F.expr(f"struct({shifted_fields})"))
        .drop("step")
    )


def _bounding_box_aggs(xyz: str) -> list[Column]:
    """Return aggregates for the ``low`` and ``high`` corners of a group's bounding box."""
    return [
        F.struct(*(agg_func(f"{xyz}.{axis}").alias(axis) for axis in "xyz")).alias(
            corner
        )
        for agg_func, corner in ((F.min, "low"), (F.max, "high"))
    ]


def _min_box_distance(low_a: str, high_a: str, low_b: str, high_b: str) -> Column:
    """Return a lower bound on the distance between points in two bounding boxes."""
    axis_gaps = (
        f"greatest({low_a}.{axis} - {high_b}.{axis}, {low_b}.{axis} - {high_a}.{axis}, 0D)"
        for axis in "xyz"
    )
    return F.expr(
        f"sqrt({' + '.join(f'pow({gap}, 2)' for gap in axis_gaps)}) - {_DISTANCE_MARGIN}D"
    )
