"""Parse and serialize GeoJSON zone geometries.

A *ring* is an ``array<struct<x, y>>`` of longitudes and latitudes. The functions here take column
names, because nested array logic is far easier to follow as SQL than as chained lambdas.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_RING_PATTERN = r"^\[(?:\[[-+.\dE]++(?:,[-+.\dE]++)++\],?+){3,}+\]\z"


def parse_object(text: str) -> Column:
    """Parse text as a variant. Return null unless it is exactly one valid JSON object."""
    # The parser stops after the first value, so wrap the text in an array to detect trailing content.
    return F.expr(
        rf"""CASE WHEN {text} RLIKE r'^\s*\{{' AND json_array_length('[' || {text} || ',0]') = 2
                  THEN try_parse_json({text}) END"""
    )


def coordinates_json(geometry: str) -> Column:
    """Return a parsed geometry's ``coordinates`` array as compact JSON, or null if it has none."""
    coordinates_sql = f"try_variant_get({geometry}, '$.coordinates', 'array<variant>')"
    return F.expr(f"to_json({coordinates_sql})")


def hole_count(geometry: str) -> Column:
    """Count the elements of ``coordinates`` after the outer ring."""
    return F.expr(
        f"array_size(try_variant_get({geometry}, '$.coordinates', 'array<variant>')) - 1"
    )


def outer_ring(geometry: str) -> Column:
    """Extract a parsed geometry's first ring: at least three vertices of at least two numbers each.

    Return null for any other structure, including a MultiPolygon, which nests one level deeper.
    """
    return F.expr(_parse_ring_sql(f"try_variant_get({geometry}, '$.coordinates[0]')"))


def to_valid_polygon(geometry: str) -> Column:
    """Convert a parsed geometry that has an outer ring to a valid GeoJSON Polygon struct.

    Rings are closed and wound by the right-hand rule. Elevations and malformed holes are dropped.
    """
    coordinates_sql = f"try_variant_get({geometry}, '$.coordinates', 'array<variant>')"
    closed_rings_sql = f"""transform(transform({coordinates_sql}, member -> {_parse_ring_sql("member")}),
                           r -> IF(r[0] = element_at(r, -1), r, array_append(r, r[0])))"""
    is_ccw_sql = """aggregate(sequence(1, size(r) - 1), 0D,
        (area, i) -> area + (r[i - 1].x - r[i].x) * (r[i - 1].y + r[i].y - 2 * r[0].y)) > 0"""
    return F.expr(f"""named_struct('type', 'Polygon', 'coordinates', transform(
                filter({closed_rings_sql}, r -> size(r) > 3),
                (r, place) -> transform(IF(({is_ccw_sql}) = (place = 0), r, reverse(r)),
                                        v -> array(v.x, v.y))))""")


def polygon_json(open_ring: str) -> Column:
    """Close a ring and serialize it as a GeoJSON Polygon."""
    vertices_sql = (
        f"transform(array_append({open_ring}, {open_ring}[0]), v -> array(v.x, v.y))"
    )
    return F.expr(
        f"to_json(named_struct('type', 'Polygon', 'coordinates', array({vertices_sql})))"
    )


def _parse_ring_sql(ring_variant: str) -> str:
    # Validate the structure on the compact JSON, because a cast would also accept strings and booleans.
    ring_json = f"regexp_extract(to_json({ring_variant}), r'{_RING_PATTERN}', 0)"
    # Adding zero normalizes -0.0 to 0.0, so that equal vertices are byte-identical.
    return f"""transform(from_json({ring_json}, 'array<array<double>>'),
                         v -> named_struct('x', v[0] + 0D, 'y', v[1] + 0D))"""
