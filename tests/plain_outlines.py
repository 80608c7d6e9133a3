"""Single-process polygon assembly from boundary segments, for testing the kernels on many shapes without Spark."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from roadtide.functions.stitching import (
    Vertex,
    split_into_rings,
    signed_area,
    turn_angle,
)
from roadtide.functions.sweep import HIGH, LOW, X_TOLERANCE, STEP, interpolate_x


def build_polygons(segments: np.ndarray) -> list:
    """Return MultiPolygon coordinates: each counterclockwise shell, followed by its clockwise holes."""
    graph = _build_boundary_graph(segments)
    junctions = {vertex for vertex, targets in graph.items() if len(targets) > 1}
    rings = [
        ring
        for path in _trace_boundaries(graph)
        for ring in split_into_rings(path, junctions)
    ]
    shells = sorted((ring for ring in rings if signed_area(ring) > 0), key=signed_area)
    bboxes = np.array([[*shell.min(0), *shell.max(0)] for shell in shells]).reshape(
        -1, 4
    )
    polygons = [[shell.tolist()] for shell in shells]
    for hole in (ring for ring in rings if signed_area(ring) < 0):
        longest_edge = np.argmax(np.hypot(*np.diff(hole, axis=0).T))
        midpoint = hole[longest_edge : longest_edge + 2].mean(0)
        candidates = np.flatnonzero(
            ((bboxes[:, :2] <= midpoint) & (midpoint <= bboxes[:, 2:])).all(1)
        )
        smallest_enclosing = next(
            (i for i in candidates if _encloses(shells[i], *midpoint)), None
        )
        if smallest_enclosing is not None:
            polygons[smallest_enclosing].append(hole.tolist())
    return polygons


def _build_boundary_graph(segments: np.ndarray) -> dict[Vertex, list[Vertex]]:
    """Build the boundary's adjacency list, with each edge directed so the interior is on its left."""
    graph = defaultdict(list)
    if not len(segments):
        return graph
    is_southward = segments[:, [STEP]] > 0
    y = np.where(
        is_southward, segments[:, [HIGH, LOW]], segments[:, [LOW, HIGH]]
    ).ravel()
    x = interpolate_x(np.repeat(segments, 2, axis=0), y)
    order = np.lexsort((x, y))
    is_new_vertex = np.r_[
        True, (np.diff(y[order]) != 0) | (np.diff(x[order]) > X_TOLERANCE)
    ]
    vertices = list(
        zip(x[order][is_new_vertex].tolist(), y[order][is_new_vertex].tolist())
    )
    starts, ends = (np.cumsum(is_new_vertex) - 1)[np.argsort(order)].reshape(-1, 2).T
    for start, end in zip(starts, ends):
        graph[vertices[start]].append(vertices[end])

    # Input segments are never horizontal. Add horizontal edges from where segments end to where others start.
    net_flow = np.cumsum(
        np.bincount(ends, None, len(vertices))
        - np.bincount(starts, None, len(vertices))
    )
    for west in np.flatnonzero(net_flow):
        start, end = (west, west + 1) if net_flow[west] > 0 else (west + 1, west)
        graph[vertices[start]] += [vertices[end]] * abs(net_flow[west])
    return graph


def _trace_boundaries(graph: dict[Vertex, list[Vertex]]) -> Iterator[list[Vertex]]:
    """Yield boundary paths, taking the leftmost turn at each junction. Consumes the edges of ``graph``."""
    for start in list(graph):
        path, previous = [start], start
        while graph[current := path[-1]]:
            path.append(
                max(
                    graph[current],
                    key=lambda target: turn_angle(previous, current, target),
                )
            )
            graph[current].remove(path[-1])
            previous = current
        yield path[:-1]


def _encloses(ring: np.ndarray, x: float, y: float) -> bool:
    edges = np.hstack([ring[:-1], ring[1:]])
    crossing_edges = edges[(edges[:, 1] > y) != (edges[:, 3] > y)]
    return np.count_nonzero(interpolate_x(crossing_edges, y) > x) % 2 == 1
