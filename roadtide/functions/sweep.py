"""Compute the boundary of an overlay of rings, such as their union, by slab decomposition.

A *piece* is the edge ``x1, y1, x2, y2`` clipped to latitudes ``low`` to ``high``. Crossing it
eastwards adds its ``step`` to a winding depth that starts at zero. The plane is split into slabs within
which no pieces intersect; in each slab, the boundary lies where the depth changes between outside and
inside. Floating-point error can therefore misplace a sliver, but never leave a boundary open.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE_FIELDS = ("x1", "y1", "x2", "y2", "low", "high", "step")
LOW, HIGH, STEP = 4, 5, 6

# Longitudes within this tolerance (about one micrometre) are treated as equal.
X_TOLERANCE = 1e-11
CROSSINGS_AT_ONCE = 1_000_000

DepthTest = Callable[[np.ndarray], np.ndarray]


def extract_boundary(pieces: Column, is_inside: DepthTest) -> Column:
    """Extract the boundary pieces from each array, with step 1 on the interior's west side and -1 on its east."""
    fields_ddl = ", ".join(f"{name}: double" for name in PIECE_FIELDS)

    @F.arrow_udf(f"array<struct<{fields_ddl}>>")
    def trace_boundaries(shapes: pa.Array) -> pa.Array:
        shape_idx, boundary = trace(
            shapes.value_parent_indices().to_numpy(),
            structs_to_matrix(shapes),
            is_inside,
        )
        offsets = np.searchsorted(shape_idx, np.arange(len(shapes) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(boundary.T, PIECE_FIELDS)
        )

    return trace_boundaries(pieces)


def area_term(piece: str) -> Column:
    """Return a piece's signed area contribution. Summing over a full boundary gives the enclosed area."""
    x1, y1, x2, y2, low, high, step = (f"{piece}.{name}" for name in PIECE_FIELDS)
    midpoint_x = (
        f"{x1} + (({low} - {y1}) + ({high} - {y1})) / 2 / ({y2} - {y1}) * ({x2} - {x1})"
    )
    return F.expr(f"-{step} * ({midpoint_x}) * ({high} - {low})")


def structs_to_matrix(list_array: pa.Array) -> np.ndarray:
    """Flatten an Arrow array of struct lists into a matrix with one row per struct."""
    return np.column_stack(
        [field.to_numpy() for field in list_array.flatten().flatten()]
    )


def interpolate_x(pieces: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Interpolate each piece's longitude at latitude ``y``. The result is exact at edge endpoints."""
    x1, y1, x2, y2 = pieces[:, :4].T
    return np.where(y == y2, x2, x1 + (y - y1) / (y2 - y1) * (x2 - x1))


def trace(
    shape_idx: np.ndarray, pieces: np.ndarray, is_inside: DepthTest
) -> tuple[np.ndarray, np.ndarray]:
    """Trace the boundaries of a batch of shapes, returning each boundary piece's shape index and the pieces."""
    if not len(pieces):
        return shape_idx, pieces
    # Complex numbers sort by real, then imaginary part, giving a composite (shape, latitude) sort key.
    endpoint_keys = shape_idx[:, None] + 1j * pieces[:, [LOW, HIGH]]
    slab_bounds, bound_idx = np.unique(endpoint_keys, return_inverse=True)
    active_counts = np.cumsum(
        np.bincount(bound_idx.ravel(), np.tile([1, -1], len(endpoint_keys)))
    )
    batch_splits = (
        np.flatnonzero(np.diff(np.cumsum(active_counts) // CROSSINGS_AT_ONCE)) + 1
    )
    batch_results = [
        _trace_slabs(pieces, endpoint_keys, slab_bounds[first : last + 1], is_inside)
        for first, last in zip([0, *batch_splits], [*batch_splits, len(slab_bounds)])
    ]
    piece_idx, low, high, step = (
        np.concatenate(column) for column in zip(*batch_results)
    )

    order = np.lexsort((low, piece_idx))
    piece_idx = piece_idx[order]
    low = low[order]
    high = high[order]
    step = step[order]
    is_start = np.ones(len(piece_idx), bool)
    is_start[1:] = (
        (piece_idx[1:] != piece_idx[:-1])
        | (low[1:] != high[:-1])
        | (step[1:] != step[:-1])
    )
    merged = [
        pieces[piece_idx[is_start], :4],
        low[is_start],
        high[np.roll(is_start, -1)],
        step[is_start],
    ]
    return shape_idx[piece_idx[is_start]], np.column_stack(merged)


def _trace_slabs(
    pieces: np.ndarray,
    endpoint_keys: np.ndarray,
    slab_bounds: np.ndarray,
    is_inside: DepthTest,
) -> tuple[np.ndarray, ...]:
    """Return the piece index, low, high and step of the boundary pieces in each slab."""
    while True:
        first, last = np.minimum(
            np.searchsorted(slab_bounds, endpoint_keys), len(slab_bounds) - 1
        ).T
        piece_idx = np.repeat(np.arange(len(pieces)), last - first)
        slab_idx = np.arange(len(piece_idx)) + np.repeat(
            last - np.cumsum(last - first), last - first
        )
        south_x = interpolate_x(pieces[piece_idx], slab_bounds.imag[slab_idx])
        north_x = interpolate_x(pieces[piece_idx], slab_bounds.imag[slab_idx + 1])

        x_order = np.lexsort((south_x + north_x, slab_idx))
        piece_idx = piece_idx[x_order]
        slab_idx = slab_idx[x_order]
        low = slab_bounds.imag[slab_idx]
        high = slab_bounds.imag[slab_idx + 1]
        gaps = np.diff([south_x[x_order], north_x[x_order]])
        same_slab = np.diff(slab_idx) == 0

        swap_idx = np.flatnonzero(
            same_slab & (gaps.min(0) < -X_TOLERANCE) & (gaps.max(0) > X_TOLERANCE)
        )
        y = low[swap_idx] + (high - low)[swap_idx] * gaps[0, swap_idx] / (
            gaps[0, swap_idx] - gaps[1, swap_idx]
        )
        intersections = (slab_bounds.real[slab_idx[swap_idx]] + 1j * y)[
            (low[swap_idx] < y) & (y < high[swap_idx])
        ]
        if not len(intersections):
            break
        slab_bounds = np.union1d(slab_bounds, intersections)

    # Treat coincident pieces as one group so that shared borders are dissolved.
    is_group_end = np.ones(len(piece_idx), bool)
    is_group_end[:-1] = ~same_slab | (np.abs(gaps).max(0) > X_TOLERANCE)
    depth = np.cumsum(pieces[piece_idx, STEP].astype(np.int64))
    step = np.diff(is_inside(depth[is_group_end]).astype(np.int8), prepend=0)
    boundary_idx = np.flatnonzero(is_group_end)[step != 0]
    return (
        piece_idx[boundary_idx],
        low[boundary_idx],
        high[boundary_idx],
        step[step != 0],
    )
