"""Zone adjacency based on shared edges.

Pairs are computed between distinct outlines, each represented by its first zone in the struct ``a``
or ``b``. A duplicated outline is also paired with itself, to cover the pairs among its duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtide.functions import planar
from roadtide.operators.joins import Dimension
from roadtide.operators.zoning import deduplicate_outlines, get_zone_rings
from roadtide.session import over_all_cores


def outline_rings(zones: DataFrame) -> DataFrame:
    """Return the ``ring`` of each distinct outline, with its first ``zone`` as a struct."""
    return get_zone_rings(
        deduplicate_outlines(zones),
        F.struct("zone_ord", "c_qu", "n_copies", "last_copy").alias("zone"),
    )


def shared_edges(zones: DataFrame) -> DataFrame:
    """Return one row per outline pair and shared ``edge``.

    The edge itself is the join key, so the join produces no false positives.
    """
    edges = outline_rings(zones).select(
        F.col("zone").alias("b"), F.explode(planar.ring_edges("ring")).alias("edge")
    )
    edges_dim = Dimension(edges.distinct())
    return edges_dim.join_to(edges_dim.rows.toDF("a", "edge"), ["edge"]).filter(
        "a < b OR a = b AND a.n_copies > 1"
    )


def neighbours(zones: DataFrame) -> DataFrame:
    """Return the ``(c_qu, neighbour)`` pairs of zones that share an edge, in both directions.

    An outline's duplicates after the first zone are interchangeable, so the last one represents
    them all. ``weight`` is the number of zone pairs that a row represents.
    """

    def representatives_sql(side: str) -> str:
        return f"explode(array(struct({side}.c_qu, 1L AS n), struct({side}.last_copy AS c_qu, {side}.n_copies - 1 AS n)))"

    return (
        shared_edges(zones)
        .selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
        .withColumn("a", F.expr(representatives_sql("a")))
        .withColumn("b", F.expr(representatives_sql("b")))
        .selectExpr("a.c_qu", "b.c_qu AS neighbour", "a.n * b.n AS weight")
        .filter("weight > 0 AND c_qu != neighbour")
        .distinct()
    )


def copies(zones: DataFrame) -> Dimension:
    """Return each ``copy`` of a duplicated outline, with its ``original`` and ``last_copy`` zone codes."""
    duplicated_outlines = deduplicate_outlines(zones).filter(
        "n_copies > 1 AND geom != ''"
    )
    originals = Dimension(
        duplicated_outlines.selectExpr("geom", "c_qu AS original", "last_copy")
    )
    if originals.is_empty:
        return originals
    zone_geometries = zones.selectExpr("geom", "struct(zone_ord, c_qu) AS copy")
    return Dimension(originals.join_to(zone_geometries, ["geom"]).drop("geom"))


def expand_to_zone_pairs(outline_pairs: DataFrame, zones: DataFrame) -> DataFrame:
    """Expand each outline pair into all pairs of distinct zones with those outlines."""
    duplicates = copies(zones)
    if duplicates.is_empty:
        return outline_pairs
    zone_pairs = outline_pairs.withColumn("same_outline", F.expr("a = b"))
    for side in "ab":
        repartitioned = over_all_cores(zone_pairs, "a", "b").withColumn(
            "original", F.col(f"{side}.c_qu")
        )
        zone_pairs = (
            duplicates.join_to(repartitioned, ["original"], "left")
            .withColumn(
                side, F.expr(f"coalesce(copy, struct({side}.zone_ord, {side}.c_qu))")
            )
            .select(*zone_pairs.columns)
        )
    return zone_pairs.filter("NOT same_outline OR a < b").drop("same_outline")
