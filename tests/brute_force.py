"""Brute-force reference implementations used to verify the geometry and graph jobs."""

from __future__ import annotations

import itertools
import json
import math
from fractions import Fraction


def parse_outer_ring(geom):
    """Return the outer ring as ``(x, y)`` pairs, or None if the geometry is invalid."""
    try:
        ring = json.loads(geom)["coordinates"][0]
        is_numeric = all(
            len(v) >= 2 and all(type(c) in (int, float) for c in v) for v in ring
        )
    except (TypeError, ValueError, LookupError):
        return None
    return [(v[0], v[1]) for v in ring] if is_numeric and len(ring) >= 3 else None


def edges(ring):
    return list(zip(ring, [*ring[1:], ring[0]]))


def find_crossings(ring, y):
    return sorted(
        x1 + (y - y1) * (x2 - x1) / (y2 - y1)
        for (x1, y1), (x2, y2) in edges(ring)
        if (y1 > y) != (y2 > y)
    )


def contains(ring, x, y):
    return sum(crossing > x for crossing in find_crossings(ring, y)) % 2 == 1


def to_exact_ring(ring):
    return [(Fraction(str(x)), Fraction(str(y))) for x, y in ring]


def compute_combined_area(rings, predicate):
    """Return the area of the rings' union (``predicate`` is ``any``) or intersection (``all``)."""
    scanlines = {y for ring in rings for _, y in ring}
    all_edges = [edge for ring in rings for edge in edges(ring)]
    for (a, b), (c, d) in itertools.combinations(all_edges, 2):
        cross_product = (b[0] - a[0]) * (d[1] - c[1]) - (b[1] - a[1]) * (d[0] - c[0])
        t = (
            cross_product
            and ((c[0] - a[0]) * (d[1] - c[1]) - (c[1] - a[1]) * (d[0] - c[0]))
            / cross_product
        )
        y = a[1] + t * (b[1] - a[1])
        if 0 < t < 1 and min(c[1], d[1]) < y < max(c[1], d[1]):
            scanlines.add(y)
    area = 0
    for south, north in itertools.pairwise(sorted(scanlines)):
        crossings_per_ring = [
            find_crossings(ring, (south + north) / 2) for ring in rings
        ]
        for west, east in itertools.pairwise(sorted(sum(crossings_per_ring, []))):
            if predicate(
                sum(x > (west + east) / 2 for x in xs) % 2 for xs in crossings_per_ring
            ):
                area += (east - west) * (north - south)
    return area


def signed_area(ring):
    x0, y0 = ring[0]
    return (
        sum(
            (a[0] - x0) * (b[1] - y0) - (b[0] - x0) * (a[1] - y0)
            for a, b in edges(ring)
        )
        / 2
    )


def distance_to_edge(point, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    t = ((point[0] - a[0]) * dx + (point[1] - a[1]) * dy) / (dx * dx + dy * dy or 1)
    t = min(max(t, 0), 1)
    return math.dist(point, (a[0] + t * dx, a[1] + t * dy))


def min_vertex_count(ring, tolerance):
    """Return the minimum vertex count (at least three) of an open ring simplified within ``tolerance``."""
    path = [*ring, ring[0]]
    lengths = [{0}]
    for end in range(1, len(path)):
        lengths.append(
            {
                length + 1
                for start in range(end)
                if all(
                    distance_to_edge(p, path[start], path[end]) <= tolerance
                    for p in path[start:end]
                )
                for length in lengths[start]
            }
        )
    return min(length for length in lengths[-1] if length >= min(3, len(ring)))


def distance_metres(a, b):
    """Return the haversine distance between two ``(lat, lon)`` points, or infinity if either is out of range."""
    if any(abs(lat) > 90 or abs(lon) > 180 for lat, lon in (a, b)):
        return math.inf
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(min(1, math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)))
    )


def find_connected_components(nodes, get_neighbours):
    """Return the connected components as sets of nodes, using breadth-first search."""
    unvisited, components = set(nodes), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            new_neighbours = unvisited & set(get_neighbours(node))
            unvisited -= new_neighbours
            component += new_neighbours
        components.append(set(component))
    return components


def zone_neighbours(zones):
    """Map each zone code to the codes of the zones that share an edge with it."""
    edges_by_zone = {
        zone["c_qu"]: {
            frozenset(edge)
            for edge in edges(parse_outer_ring(zone["geom"]) or [0])
            if edge[0] != edge[1]
        }
        for zone in zones
    }
    return {
        a: [b for b in edges_by_zone if a != b and edges_by_zone[a] & edges_by_zone[b]]
        for a in edges_by_zone
    }
