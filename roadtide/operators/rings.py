"""Assemble the boundary segments from :mod:`roadtide.operators.overlay` into rings and polygons.

Spark links segments at their endpoints, labels the closed walks and finds each hole's shell. A task
simplifies one walk at a time, and only finished rings are aggregated per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtide.functions import planar
from roadtide.functions.stitching import stitch_rings
from roadtide.functions.sweep import X_TOLERANCE
from roadtide.operators.components import with_component_id
from roadtide.operators.grid import BoxIndex
from roadtide.operators.zoning import split_rings_into_bands
from roadtide.session import checkpoint, drop_size_estimates


def build_multipolygons(segments: DataFrame, key: str) -> DataFrame:
    """Build multipolygon ``coordinates`` per key from boundary segments, with each shell followed by its holes."""
    rings = _with_unique_id(
        trace_closed_walks(segments, key).select(
            key, F.inline(stitch_rings(F.col("turns")))
        )
    )
    shells = rings.filter("area > 0").select(
        F.struct("area", "id", F.col(key).alias("key")).alias("shell"), "ring"
    )
    holes = rings.filter("area < 0")
    enclosing_shells = (
        BoxIndex(split_rings_into_bands(shells))
        .around_points(holes.select(key, "id", "point"))
        .filter(F.col(key) == F.col("shell.key"))
        .filter(planar.contains("edges", "point"))
        .groupBy("id")
        .agg(F.min("shell").alias("shell"))
    )
    return (
        shells.withColumn("is_hole", F.lit(False))
        .unionByName(
            holes.join(enclosing_shells, "id").select(
                "shell", "ring", F.lit(True).alias("is_hole")
            )
        )
        .withColumn(
            "ring", F.expr("transform(ring, vertex -> array(vertex.x, vertex.y))")
        )
        .groupBy("shell")
        .agg(F.expr("sort_array(collect_list(struct(is_hole, ring))).ring AS polygon"))
        .groupBy(F.col("shell.key").alias(key))
        .agg(
            F.expr(
                "sort_array(collect_list(struct(shell.area, polygon))).polygon AS coordinates"
            )
        )
    )


def trace_closed_walks(segments: DataFrame, key: str) -> DataFrame:
    """Return one row per closed boundary walk, turning left at junctions, with its unordered ``turns``."""
    rays_sql = """inline(array(
        struct(start AS vertex, finish AS other, true AS is_exit),
        struct(finish AS vertex, start AS other, false AS is_exit)))"""
    ray_angle_sql = "struct(atan2(other.y - vertex.y, other.x - vertex.x) AS angle, id)"
    # Incoming and outgoing edges alternate around a vertex, and the leftmost exit is the next one clockwise.
    leftmost_exit_sql = (
        "exits[pmod(i - IF(exits[0].angle < entries[0].angle, 0, 1), size(exits))]"
    )
    turns = checkpoint(
        _with_unique_id(_build_directed_segments(segments, key))
        .select(key, "id", F.expr(rays_sql))
        .groupBy(key, "vertex")
        .agg(
            F.expr(
                f"sort_array(collect_list(IF(is_exit, NULL, {ray_angle_sql}))) AS entries"
            ),
            F.expr(
                f"sort_array(collect_list(IF(is_exit, {ray_angle_sql}, NULL))) AS exits"
            ),
        )
        .select(
            key,
            "vertex.*",
            F.expr("size(exits) > 1 AS is_junction"),
            F.expr(
                f"inline(transform(entries, (entry, i) -> struct(entry.id AS a, {leftmost_exit_sql}.id AS b)))"
            ),
        )
    )
    return (
        with_component_id(
            turns.withColumn("walk", F.col("a")), "walk", turns.select("a", "b")
        )
        .groupBy(key, "walk")
        .agg(F.collect_list(F.struct("a", "b", "x", "y", "is_junction")).alias("turns"))
    )


def _build_directed_segments(segments: DataFrame, key: str) -> DataFrame:
    """Return the boundary as segments from ``start`` to ``finish``, with the region on their left."""

    def endpoint_sql(y: str, direction: str) -> str:
        x = f"IF({y} = y2, x2, x1 + ({y} - y1) / (y2 - y1) * (x2 - x1))"
        return f"struct({x} AS x, {y} AS y, int(signum({direction})) AS arriving)"

    scanline_window = Window.partitionBy(key, "y").orderBy("x")
    vertex = F.struct("x", "y")
    endpoints = checkpoint(
        _with_unique_id(segments.select(key, "piece.*"))
        .select(
            key,
            "id",
            F.expr(
                f"inline(array({endpoint_sql('low', 'step')}, {endpoint_sql('high', '-step')}))"
            ),
        )
        .withColumn(
            "is_new",
            F.coalesce(
                F.col("x") - F.lag("x").over(scanline_window) > X_TOLERANCE, F.lit(True)
            ),
        )
        .withColumn(
            "x", F.max(F.when(F.col("is_new"), F.col("x"))).over(scanline_window)
        )
    )
    non_horizontal_segments = endpoints.groupBy(key, "id").agg(
        F.min_by(vertex, "arriving").alias("start"),
        F.max_by(vertex, "arriving").alias("finish"),
    )
    # Input segments are never horizontal, so add horizontal ones from where they end to where others start.
    horizontal_segments = (
        endpoints.groupBy(key, "y", "x")
        .agg(F.sum("arriving").alias("arriving"))
        .withColumns(
            {
                "west": vertex,
                "east": F.lead(vertex).over(scanline_window),
                "carried": F.sum("arriving").over(scanline_window),
            }
        )
        .filter("carried != 0")
        .withColumn("copy", F.expr("explode(sequence(1, abs(carried)))"))
        .select(
            key,
            F.expr("IF(carried > 0, west, east) AS start"),
            F.expr("IF(carried > 0, east, west) AS finish"),
        )
    )
    return non_horizontal_segments.drop("id").unionByName(horizontal_segments)


def _with_unique_id(df: DataFrame) -> DataFrame:
    """Add a unique ``id`` and checkpoint the result so that all consumers see the same ids."""
    return drop_size_estimates(
        checkpoint(df.withColumn("id", F.monotonically_increasing_id()))
    )
