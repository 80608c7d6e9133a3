"""Parse zone geometries and match positions to zones with point-in-polygon joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtide.functions import geojson, planar
from roadtide.functions.text import ColumnOrName, parse_point
from roadtide.operators.columns import (
    empty_strings_to_null,
    with_columns_evaluated_once,
)
from roadtide.operators.grid import BoxIndex
from roadtide.operators.joins import Dimension
from roadtide.session import checkpoint, over_all_cores

ZONE_ATTRIBUTES = ("l_qu", "c_ar", "geom", "geom_x_y")
ZONE_COLUMNS = ("c_qu", *ZONE_ATTRIBUTES)

VERTICES_PER_BAND = 32


def with_geometry(zones: DataFrame) -> DataFrame:
    """Add ``geometry``, the parsed GeoJSON object, and its outer ``ring``; either may be null."""
    parsed = with_columns_evaluated_once(
        over_all_cores(empty_strings_to_null(zones), "c_qu"),
        geometry=geojson.parse_object("geom"),
    )
    return with_columns_evaluated_once(parsed, ring=geojson.outer_ring("geometry"))


def with_coordinates(zones: DataFrame) -> DataFrame:
    """Add ``geom_custom``: just the geometry's coordinates, as JSON for external mapping tools."""
    return (
        empty_strings_to_null(zones)
        .withColumn("geom_custom", geojson.parse_object("geom"))
        .withColumn("geom_custom", geojson.coordinates_json("geom_custom"))
    )


def get_zone_rings(zones: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select the given columns and the outer ``ring``, dropping zones without one."""
    return (
        with_geometry(zones).filter(F.col("ring").isNotNull()).select(*columns, "ring")
    )


def deduplicate_outlines(zones: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Keep the first zone per geometry, adding ``n_copies`` and the last zone's code as ``last_copy``.

    The first zone takes precedence over later zones with an identical geometry. Processing each
    geometry once avoids work that is quadratic in the number of duplicates.
    """
    zone_struct = F.struct(*dict.fromkeys(["zone_ord", "c_qu", *attributes]))
    return (
        zones.groupBy("geom")
        .agg(
            F.min(zone_struct).alias("first"),
            F.max(zone_struct).alias("last"),
            F.count("*").alias("n_copies"),
        )
        .selectExpr("geom", "first.*", "n_copies", "last.c_qu AS last_copy")
    )


def split_rings_into_bands(rings: DataFrame) -> DataFrame:
    """Split each ring into latitude bands, each with its bounding ``box`` and the ``edges`` crossing it.

    Most rings produce one band. Those with many vertices produce several, so that a point-in-polygon
    test against a long boundary checks only the edges near the point's latitude.
    """

    def band_boundary_sql(band_index: str) -> str:
        interpolated_sql = (
            f"whole.south + (whole.north - whole.south) * ({band_index}) / n_bands"
        )
        return f"CASE {band_index} WHEN 0 THEN whole.south WHEN n_bands THEN whole.north ELSE {interpolated_sql} END"

    rings_with_edges = with_columns_evaluated_once(
        rings,
        whole=planar.ring_bbox("ring"),
        all_edges=planar.ring_edges("ring"),
        n_bands=F.expr(f"int(ceil(sqrt(size(ring) / {VERTICES_PER_BAND})))"),
    )
    boxes_sql = f"""transform(sequence(0, n_bands - 1), band -> struct(
        whole.west AS west, {band_boundary_sql("band")} AS south,
        whole.east AS east, {band_boundary_sql("band + 1")} AS north))"""
    crossing_edges_sql = "IF(n_bands = 1, all_edges, filter(all_edges, e -> e.y1 < box.north AND e.y2 > box.south))"
    bands_sql = f"""transform(filter({boxes_sql}, box -> box.south < box.north),
                          box -> struct(box AS box, {crossing_edges_sql} AS edges))"""
    return rings_with_edges.select(*rings.columns, F.inline(F.expr(bands_sql))).drop(
        "ring"
    )


def join_containing_zones(
    positions: DataFrame, zones: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Join each row to every zone containing its ``geo_point_2d``. Input rows must be distinct.

    The struct ``zone`` holds ``zone_ord`` and the attributes. Edges are exploded and counted as rows, because
    that compiles into the join's generated loop, whereas a lambda over the array would be interpreted.
    """
    rings = get_zone_rings(zones, F.struct("zone_ord", *attributes).alias("zone"))
    points = with_columns_evaluated_once(
        over_all_cores(positions, *positions.columns), point=parse_point("geo_point_2d")
    )
    return (
        BoxIndex(split_rings_into_bands(rings))
        .around_points(points)
        .select(*positions.columns, "zone", "point", F.explode("edges").alias("edge"))
        .filter(planar.ray_crosses_edge("edge", "point"))
        .groupBy(*positions.columns, "zone")
        .count()
        .filter("count % 2 = 1")
        .drop("count")
    )


def join_first_zone(
    positions: DataFrame, zones: DataFrame, attributes: Sequence[str] = ("c_qu",)
) -> DataFrame:
    """Add the containing zone's attributes, dropping unmatched rows. Input rows must be distinct.

    Where zones overlap, the lowest ``zone_ord`` is selected; ``n_matches`` counts all matching zones.
    """
    return _select_first_match(
        _join_containing_outlines(positions, zones, attributes), attributes
    )


def locate_positions(
    positions: DataFrame, zones: DataFrame, attributes: Sequence[str] = ("c_qu",)
) -> DataFrame:
    """Add the containing zone's attributes, or nulls for unmatched rows. Input rows must be distinct."""
    positions = checkpoint(positions)
    matches = _join_containing_outlines(positions, zones, attributes)
    return _select_first_match(
        matches.unionByName(positions, allowMissingColumns=True), attributes
    ).drop("n_matches")


def locate_rows(
    df: DataFrame, zones: DataFrame, attributes: Sequence[str] = ("c_qu",)
) -> DataFrame:
    """Add zone attributes and ``n_matches`` to all rows, including duplicates. Each position is tested once."""
    zone_lookup = Dimension(
        join_first_zone(df.select("geo_point_2d").distinct(), zones, attributes)
    )
    return zone_lookup.join_to(df, ["geo_point_2d"], "left").fillna(0, ["n_matches"])


def _join_containing_outlines(
    positions: DataFrame, zones: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    return join_containing_zones(
        positions, deduplicate_outlines(zones, attributes), [*attributes, "n_copies"]
    )


def _select_first_match(matches: DataFrame, attributes: Sequence[str]) -> DataFrame:
    keys = [name for name in matches.columns if name != "zone"]
    return (
        matches.groupBy(*keys)
        .agg(
            F.expr("min(zone) AS zone"), F.expr("int(sum(zone.n_copies)) AS n_matches")
        )
        .select(*keys, *(f"zone.{name}" for name in attributes), "n_matches")
    )
