"""Simplify a ring to a near-minimal number of vertices within a tolerance.

The optimal solution is a shortest path through the graph of valid shortcuts (Imai and Iri, 1988). A beam
search adds one edge at a time and expands only the vertices furthest along the ring. It runs in linear
time and, unlike Douglas-Peucker, rarely keeps more vertices than necessary.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from roadtide.functions.sweep import structs_to_matrix

MIN_VERTICES = 3
BEAM = 24


def simplify_ring(open_ring: Column, tolerance: float) -> Column:
    """Simplify a ring, keeping its first vertex. Dropped vertices lie within tolerance of their replacement edge."""

    @F.arrow_udf("array<struct<x: double, y: double>>")
    def simplify_rings(rings: pa.Array) -> pa.Array:
        result = []
        for i in range(len(rings)):
            ring = structs_to_matrix(rings[i : i + 1])
            result.append(
                list(map(tuple, ring[select_vertex_indices(ring, tolerance)].tolist()))
            )
        return pa.array(
            result, pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())]))
        )

    return simplify_rings(open_ring)


def select_vertex_indices(ring: np.ndarray, tolerance: float) -> list[int]:
    """Return the indices of the vertices to keep: at least three, unless the ring has fewer."""
    if len(ring) <= MIN_VERTICES:
        return list(range(len(ring)))
    path = np.append(ring @ [1, 1j], ring[0] @ [1, 1j])
    # frontiers[s] maps the furthest vertices reachable in s edges to their predecessors.
    frontiers, visited = [{0: 0}], set()
    while len(ring) not in frontiers[-1]:
        min_remaining = max(MIN_VERTICES - len(frontiers), 0)
        if not min_remaining:
            visited.update(frontiers[-1])
        next_frontier, cutoff = {}, 0
        for start in frontiers[-1]:
            end_indices, may_overshoot = _find_shortcuts(path, start, tolerance)
            for i in np.flatnonzero(end_indices <= len(ring) - min_remaining)[::-1]:
                if (end := int(end_indices[i])) <= cutoff:
                    break
                if (
                    end in next_frontier
                    or end in visited
                    or may_overshoot[i]
                    and not _is_within_tolerance(path[start : end + 1], tolerance)
                ):
                    continue
                next_frontier[end] = start
                if len(next_frontier) > BEAM:
                    del next_frontier[cutoff := min(next_frontier)]
        frontiers.append(next_frontier)

    selected_indices = [len(ring)]
    for frontier in reversed(frontiers[1:]):
        selected_indices.append(frontier[selected_indices[-1]])
    return selected_indices[:0:-1]


def _find_shortcuts(
    path: np.ndarray, start: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of vertices whose ray from ``start`` is within tolerance of all intermediate vertices.

    Each vertex narrows the wedge of allowed directions, and the search ends when the wedge is empty.
    Also returns a mask of shortcuts where an intermediate vertex is further away and may overshoot the endpoint.
    """
    lookahead = 64
    while True:
        offsets = path[start + 1 : start + 1 + lookahead] - path[start]
        distances = np.abs(offsets)
        exceeds_tolerance = distances > tolerance
        bearings = np.angle(offsets * np.conj(offsets[np.argmax(exceeds_tolerance)]))
        half_angles = np.full(len(offsets), np.inf)
        half_angles[exceeds_tolerance] = np.arcsin(
            tolerance / distances[exceeds_tolerance]
        )
        left = np.minimum.accumulate(bearings + half_angles)
        right = np.maximum.accumulate(bearings - half_angles)
        if left[-1] < right[-1] or len(offsets) < lookahead:
            candidates = np.flatnonzero((right <= bearings) & (bearings <= left))
            return (
                start + 1 + candidates,
                (distances < np.maximum.accumulate(distances * exceeds_tolerance))[
                    candidates
                ],
            )
        lookahead *= 4


def _is_within_tolerance(subpath: np.ndarray, tolerance: float) -> bool:
    """Return whether all vertices of a subpath are within tolerance of the segment joining its endpoints."""
    points = subpath - subpath[0]
    edge = points[-1]
    fraction = np.clip((points / edge).real, 0, 1) if edge else 0
    return bool(np.all(np.abs(points - fraction * edge) <= tolerance))
