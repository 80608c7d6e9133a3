"""Ring self-intersection detection using a south-to-north sweep line (Shamos and Hoey, 1976).

Active edges keep their order until the first intersection, and the first pair to intersect is adjacent
in that order. Only adjacent edges therefore need comparing, regardless of how many are active.
"""

from bisect import bisect_left
from decimal import Decimal
from functools import cmp_to_key
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from roadtide.functions.sweep import structs_to_matrix

DECIMALS = 14

Point = tuple[int, int]
Edge = tuple[Point, Point]


def is_self_intersecting(ring: str) -> Column:
    """Return whether any two edges intersect at a single point interior to both, or null for a null ring."""

    @F.arrow_udf("boolean")
    def check_self_intersections(rings: pa.Array) -> pa.Array:
        results = [
            (
                ring_self_intersects(structs_to_matrix(rings[i : i + 1]))
                if rings[i].is_valid
                else None
            )
            for i in range(len(rings))
        ]
        return pa.array(results, pa.bool_())

    return check_self_intersections(ring)


def ring_self_intersects(ring: np.ndarray) -> bool:
    """Check one ring for self-intersection, using exact arithmetic on the feeds' decimal coordinates."""
    points = [
        (_to_fixed_point(y), _to_fixed_point(x))
        for x, y in np.nan_to_num(ring).tolist()
    ]
    edges = {
        (min(a, b), max(a, b)) for a, b in pairwise([*points, points[0]]) if a != b
    }
    active_edges = []
    sort_key = cmp_to_key(_compare_edges)
    # At each point, process end events before start events.
    for _, is_start, edge in sorted(
        (edge[end], not end, edge) for edge in edges for end in (0, 1)
    ):
        index = bisect_left(active_edges, sort_key(edge), key=sort_key)
        active_edges[index : index + (not is_start)] = [edge] * is_start
        neighbours = active_edges[max(index - 1, 0) : index + 1 + is_start]
        if any(_straddles(a, b) and _straddles(b, a) for a, b in pairwise(neighbours)):
            return True
    return False


def _to_fixed_point(coordinate: float) -> int:
    return round(Decimal(repr(coordinate)).scaleb(DECIMALS))


def _orientation(edge: Edge, point: Point) -> int:
    (y1, x1), (y2, x2) = edge
    return (y2 - y1) * (point[1] - x1) - (x2 - x1) * (point[0] - y1)


def _straddles(edge: Edge, line: Edge) -> bool:
    return _orientation(line, edge[0]) * _orientation(line, edge[1]) < 0


def _compare_edges(a: Edge, b: Edge) -> int:
    """Compare two edges in west-to-east order at the start point of the later edge."""
    return (
        -_compare_edges(b, a)
        if a < b
        else _orientation(b, a[0]) or _orientation(b, a[1]) or int(a != b)
    )
