"""Split a closed boundary walk into simple rings."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

Vertex = tuple[float, float]

_RING_TYPE = pa.struct(
    {
        "ring": pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})),
        "area": pa.float64(),
        "point": pa.struct({"lon": pa.float64(), "lat": pa.float64()}),
    }
)


def stitch_rings(turns: Column) -> Column:
    """Return each ``ring`` of a walk with its signed ``area`` and the midpoint (``point``) of its longest edge.

    Each turn links segment ``a`` to segment ``b`` at vertex ``x, y``; ``is_junction`` flags junction vertices.
    """
    fields_ddl = "ring: array<struct<x: double, y: double>>, area: double, point: struct<lon: double, lat: double>"

    @F.arrow_udf(f"array<struct<{fields_ddl}>>")
    def build_rings(walks: pa.Array) -> pa.Array:
        return pa.array(
            [list(_iter_ring_records(walk.as_py())) for walk in walks],
            pa.list_(_RING_TYPE),
        )

    return build_rings(turns)


def split_into_rings(
    walk: list[Vertex], junctions: set[Vertex]
) -> Iterator[np.ndarray]:
    """Split a closed walk into rings at each repeated vertex."""
    path, index_by_vertex = [], {}
    for vertex in walk + walk[:1]:
        if vertex in index_by_vertex:
            if (
                len(
                    ring := _drop_collinear_vertices(
                        path[index_by_vertex[vertex] :], junctions
                    )
                )
                > 3
            ):
                yield ring
            while path[-1] != vertex:
                del index_by_vertex[path.pop()]
        else:
            index_by_vertex[vertex] = len(path)
            path.append(vertex)


def turn_angle(a: Vertex, b: Vertex, c: Vertex) -> float:
    """Return the signed turn angle at ``b`` on the path from ``a`` to ``c``. Left turns are positive."""
    ux = b[0] - a[0]
    uy = b[1] - a[1]
    vx = c[0] - b[0]
    vy = c[1] - b[1]
    return math.atan2(ux * vy - uy * vx, ux * vx + uy * vy)


def signed_area(ring: np.ndarray) -> float:
    """Return the signed area of a closed ring, negative for clockwise winding."""
    x, y = (ring - ring[0]).T
    return float(x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2


def _iter_ring_records(turns: list[dict]) -> Iterator[tuple]:
    successors = {turn["a"]: turn["b"] for turn in turns}
    vertices = {turn["a"]: (turn["x"], turn["y"]) for turn in turns}
    # Start from the smallest vertex so that the rings don't depend on segment numbering.
    walk = []
    segment = min(successors, key=lambda a: (vertices[a], vertices[successors[a]]))
    for _ in turns:
        walk.append(vertices[segment])
        segment = successors[segment]
    for ring in split_into_rings(
        walk, {vertices[turn["a"]] for turn in turns if turn["is_junction"]}
    ):
        longest_idx = np.argmax(np.hypot(*np.diff(ring, axis=0).T))
        yield list(map(tuple, ring.tolist())), signed_area(ring), tuple(
            ring[longest_idx : longest_idx + 2].mean(0)
        )


def _drop_collinear_vertices(
    vertices: list[Vertex], junctions: set[Vertex]
) -> np.ndarray:
    """Remove collinear vertices, except junctions, and return the closed ring."""
    triples = zip(vertices[-1:] + vertices, vertices, vertices[1:] + vertices[:1])
    corners = [
        b for a, b, c in triples if b in junctions or abs(turn_angle(a, b, c)) > 1e-10
    ]
    return np.array(corners + corners[:1])
