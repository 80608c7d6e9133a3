"""Planar geometry for rings and edges, with longitude as x and latitude as y.

An *edge* is a ``struct<x1, y1, x2, y2>`` oriented south to north, or west to east if horizontal.
A shared border therefore has the same representation in both zones, regardless of winding order. As in
:mod:`roadtide.functions.geojson`, arguments are column names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRES_PER_DEGREE = 111_195
MIN_AREA = 1e-12


def ring_edges(ring: str) -> Column:
    """Return a ring's edges, including the closing edge and excluding zero-length edges."""
    return F.expr(f"""filter(
            zip_with({ring}, {_next_vertices_sql(ring)}, (a, b) ->
                IF(a.y < b.y OR a.y = b.y AND a.x < b.x,
                   named_struct('x1', a.x, 'y1', a.y, 'x2', b.x, 'y2', b.y),
                   named_struct('x1', b.x, 'y1', b.y, 'x2', a.x, 'y2', a.y))),
            e -> e.x1 != e.x2 OR e.y1 != e.y2)""")


def ring_bbox(ring: str) -> Column:
    """Return a ring's bounding box as ``struct<west, south, east, north>``."""
    return F.expr(f"""struct(array_min({ring}.x) AS west, array_min({ring}.y) AS south,
                   array_max({ring}.x) AS east, array_max({ring}.y) AS north)""")


def is_closed(ring: str) -> Column:
    """Return whether the last vertex equals the first."""
    return F.expr(f"{ring}[0] = element_at({ring}, -1)")


def ray_crosses_edge(edge: str, point: str) -> Column:
    """Return whether an eastward ray from a point crosses an edge strictly east of the point.

    By the even-odd rule, a ring contains the point if the crossing count is odd. Left and bottom borders
    are inclusive and right and top borders exclusive, so a point on a shared border is in exactly one zone.
    """
    return F.expr(_ray_crosses_edge_sql(edge, point))


def contains(edges: str, point: str) -> Column:
    """Run a point-in-polygon test against a ring's edges. Return false if the ring or point is null."""
    crossings = f"filter({edges}, e -> {_ray_crosses_edge_sql('e', point)})"
    return F.expr(f"coalesce(array_size({crossings}) % 2 = 1, false)")


def centroid(ring: str) -> Column:
    """Return a ring's centroid and area as ``struct<lat, lon, area>``, or null if it has no area.

    Uses the shoelace formula relative to the first vertex to avoid precision loss for small zones.
    """
    x0, y0 = f"{ring}[0].x", f"{ring}[0].y"
    triangles = f"""zip_with(slice({ring}, 1, size({ring}) - 1), slice({ring}, 2, size({ring})),
        (a, b) -> struct(
            ((a.x - {x0}) * (b.y - {y0}) - (b.x - {x0}) * (a.y - {y0})) / 2 AS area,
            ((a.x - {x0}) + (b.x - {x0})) / 3 AS x,
            ((a.y - {y0}) + (b.y - {y0})) / 3 AS y))"""
    return F.expr(
        f"""aggregate({triangles}, struct(0D AS area, 0D AS x, 0D AS y),
            (s, t) -> struct(s.area + t.area AS area, s.x + t.area * t.x AS x,
                             s.y + t.area * t.y AS y),
            s -> CASE WHEN abs(s.area) >= {MIN_AREA} THEN struct(
                {y0} + s.y / s.area AS lat, {x0} + s.x / s.area AS lon, abs(s.area) AS area) END)"""
    )


def distance_to_segment_metres(start: str, end: str, point: str) -> Column:
    """Return the point-to-segment distance in an equirectangular projection centred on the point."""
    lon_scale = f"cos(radians({point}.lat))"
    x = f"(({start}.x - {point}.lon) * {lon_scale})"
    y = f"({start}.y - {point}.lat)"
    dx = f"(({end}.x - {start}.x) * {lon_scale})"
    dy = f"({end}.y - {start}.y)"
    fraction = f"least(greatest(try_divide(-({x} * {dx} + {y} * {dy}), {dx} * {dx} + {dy} * {dy}), 0D), 1D)"
    return F.expr(
        f"hypot({x} + {fraction} * {dx}, {y} + {fraction} * {dy}) * {METRES_PER_DEGREE}"
    )


def distance_to_bbox_metres(bbox: str, point: str) -> Column:
    """Return the distance to a bounding box in an equirectangular projection centred on the point."""
    x = f"greatest({bbox}.west - {point}.lon, {point}.lon - {bbox}.east, 0D) * cos(radians({point}.lat))"
    y = f"greatest({bbox}.south - {point}.lat, {point}.lat - {bbox}.north, 0D)"
    return F.expr(f"hypot({x}, {y}) * {METRES_PER_DEGREE}")


def _ray_crosses_edge_sql(edge: str, point: str) -> str:
    x, y = f"{point}.lon", f"{point}.lat"
    return (
        f"{edge}.y1 <= {y} AND {y} < {edge}.y2 AND {_orientation_sql(edge, x, y)} > 0"
    )


def _next_vertices_sql(ring: str) -> str:
    return f"array_append(slice({ring}, 2, size({ring})), {ring}[0])"


def _orientation_sql(edge: str, x: str, y: str) -> str:
    """Build SQL that returns 1, 0 or -1 for a point left of, on or right of an edge's line.

    Near-collinear cases fall back to decimal arithmetic, matching the feeds' coordinate format, so that
    floating-point error doesn't misclassify a point on a diagonal border.
    """
    cross_product = "({2} - {0}) * ({5} - {1}) - ({4} - {0}) * ({3} - {1})"
    values = [f"{edge}.x1", f"{edge}.y1", f"{edge}.x2", f"{edge}.y2", x, y]
    double_sql = cross_product.format(*values)
    decimal_sql = cross_product.format(
        *(f"try_cast({value} AS decimal(17, 14))" for value in values)
    )
    return f"signum(IF(abs({double_sql}) > 1e-10, {double_sql}, coalesce({decimal_sql}, {double_sql})))"
