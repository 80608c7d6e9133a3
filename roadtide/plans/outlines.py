"""Zone geometry operations: validation, centroids and areas, adjacency, overlaps, dissolve and simplification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtide.functions import geojson, planar
from roadtide.functions.crossing import is_self_intersecting
from roadtide.functions.globe import distance_metres
from roadtide.functions.sweep import area_term
from roadtide.functions.text import parse_point
from roadtide.functions.thinning import simplify_ring
from roadtide.operators.borders import outline_rings, expand_to_zone_pairs, shared_edges
from roadtide.operators.columns import with_columns_evaluated_once
from roadtide.operators.overlay import (
    PIECES_PER_STRIP,
    compute_intersection_areas,
    compute_union_boundary,
)
from roadtide.operators.rings import build_multipolygons
from roadtide.operators.zoning import with_geometry, get_zone_rings
from roadtide.session import checkpoint, over_all_cores

# Approximate size of a city map pixel in degrees, and the overlap in square degrees below which zones only touch.
PIXEL_DEGREES = 0.0003
MIN_OVERLAP_AREA = 1e-9


def compute_centroids(zones: DataFrame) -> DataFrame:
    """Return each zone's centroid and area in square degrees, or nulls if it has no ring or no area."""
    geometries = with_columns_evaluated_once(
        with_geometry(zones), centroid=planar.centroid("ring")
    )
    return geometries.select("c_qu", "centroid.lat", "centroid.lon", "centroid.area")


def audit_outlines(zones: DataFrame) -> DataFrame:
    """Validate each zone's geometry and, if it has a ring, check for issues that could affect rendering."""
    status_sql = """CASE WHEN geom IS NULL THEN 'missing' WHEN geometry IS NULL THEN 'not_json'
                      WHEN ring IS NULL THEN 'no_ring' ELSE 'ok' END AS verdict"""
    geometries = with_columns_evaluated_once(
        with_geometry(zones),
        edges=planar.ring_edges("ring"),
        label=parse_point("geom_x_y"),
    )
    checks = {
        "n_vertices": F.size("ring"),
        "n_holes": geojson.hole_count("geometry"),
        "closed": planar.is_closed("ring"),
        "self_crossing": is_self_intersecting("ring"),
        "label_inside": planar.contains("edges", "label"),
    }
    has_ring = F.col("ring").isNotNull()
    return geometries.select(
        "c_qu",
        F.expr(status_sql),
        *(F.when(has_ring, check).alias(name) for name, check in checks.items()),
    )


def compute_adjacency(zones: DataFrame) -> DataFrame:
    """Return one row per pair of adjacent zones, with the count and total length of their shared edges."""
    borders = (
        shared_edges(zones)
        .selectExpr(
            "*",
            "struct(edge.y1 AS lat, edge.x1 AS lon) AS start",
            "struct(edge.y2 AS lat, edge.x2 AS lon) AS finish",
        )
        .groupBy("a", "b")
        .agg(
            F.count("*").cast("int").alias("n_edges"),
            F.sum(F.coalesce(distance_metres("start", "finish"), F.lit(0))).alias(
                "border_m"
            ),
        )
    )
    return expand_to_zone_pairs(borders, zones).selectExpr(
        "least(a.c_qu, b.c_qu) AS c_qu",
        "greatest(a.c_qu, b.c_qu) AS neighbour",
        "n_edges",
        "border_m",
    )


def find_overlaps(zones: DataFrame, min_area: float = MIN_OVERLAP_AREA) -> DataFrame:
    """Return pairs of overlapping zones. Sensors in the overlap are assigned to ``c_qu``, not ``hidden_c_qu``."""
    intersections = compute_intersection_areas(outline_rings(zones)).filter(
        F.col("area") > min_area
    )
    return expand_to_zone_pairs(intersections, zones).selectExpr(
        "least(a, b).c_qu AS c_qu",
        "greatest(a, b).c_qu AS hidden_c_qu",
        "area AS overlap_area",
    )


def dissolve_districts(
    zones: DataFrame, pieces_per_strip: int = PIECES_PER_STRIP
) -> DataFrame:
    """Dissolve each district's zones into a MultiPolygon without internal borders, and compute its area.

    Only the final boundary rings are collected per district, since they form a single geometry value.
    """
    rings = checkpoint(get_zone_rings(zones.filter("c_ar != ''"), "c_ar"))
    boundary_segments = checkpoint(
        compute_union_boundary(rings, "c_ar", pieces_per_strip)
    )
    geom_sql = "to_json(named_struct('type', 'MultiPolygon', 'coordinates', coalesce(coordinates, array()))) AS geom"
    geometries = (
        boundary_segments.groupBy("c_ar")
        .agg(F.sum(area_term("piece")).alias("area"))
        .filter(F.col("area") >= planar.MIN_AREA)
        .join(build_multipolygons(boundary_segments, "c_ar"), "c_ar", "left")
        .selectExpr("c_ar", "area", geom_sql)
    )
    districts = rings.groupBy("c_ar").agg(F.count("*").cast("int").alias("n_zones"))
    return districts.join(geometries, "c_ar", "left")


def simplify_outlines(zones: DataFrame, tolerance: float = PIXEL_DEGREES) -> DataFrame:
    """Simplify each ring to a Polygon with a near-minimal vertex count, staying within ``tolerance`` degrees."""
    n_before = F.size("ring") - planar.is_closed("ring").cast("int")
    # Keep vertices exactly at the tolerance, so floating-point error can't push the deviation over it.
    tolerance *= 1 - 1e-9
    return (
        get_zone_rings(zones, "c_qu")
        .withColumn("n_before", n_before)
        .withColumn(
            "kept", simplify_ring(F.expr("slice(ring, 1, n_before)"), tolerance)
        )
        .select(
            "c_qu",
            "n_before",
            F.size("kept").alias("n_after"),
            geojson.polygon_json("kept").alias("geom"),
        )
    )
