"""Spherical geometry: great-circle distances, Cartesian coordinates and web map tiles.

A *point* is a ``struct<lat, lon>`` in degrees; arguments are column names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000


def is_valid_lat_lon(point: str) -> Column:
    """Return whether latitude and longitude are within their valid ranges."""
    return F.expr(f"abs({point}.lat) <= 90 AND abs({point}.lon) <= 180")


def distance_metres(a: str, b: str) -> Column:
    """Return the haversine great-circle distance, or null if either point has invalid coordinates."""
    haversine = f"""pow(sin(radians({b}.lat - {a}.lat) / 2), 2)
        + cos(radians({a}.lat)) * cos(radians({b}.lat))
        * pow(sin(radians({b}.lon - {a}.lon) / 2), 2)"""
    distance = F.expr(f"2 * {EARTH_RADIUS_M} * asin(least(sqrt({haversine}), 1D))")
    return F.when(is_valid_lat_lon(a) & is_valid_lat_lon(b), distance)


def to_cartesian(point: str) -> Column:
    """Convert to Earth-centred ``struct<x, y, z>`` in metres, avoiding pole and antimeridian edge cases."""
    lat = f"radians({point}.lat)"
    lon = f"radians({point}.lon)"
    return F.expr(f"""struct({EARTH_RADIUS_M} * cos({lat}) * cos({lon}) AS x,
                   {EARTH_RADIUS_M} * cos({lat}) * sin({lon}) AS y,
                   {EARTH_RADIUS_M} * sin({lat}) AS z)""")


def map_tile(point: str, zoom: int) -> Column:
    """Return the Web Mercator tile containing a point as ``struct<x, y>``, or null if out of bounds."""
    lat, lon = f"{point}.lat", f"{point}.lon"
    return F.expr(
        f"""CASE WHEN abs({lat}) <= 85 AND {lon} >= -180 AND {lon} < 180 THEN struct(
            int(floor({2**zoom} * ({lon} + 180) / 360)) AS x,
            int(floor({2**zoom} * (1 - asinh(tan(radians({lat}))) / pi()) / 2)) AS y) END"""
    )
