"""Intersections and unions of zones.

Spark splits the rings into bands, finds candidate pairs of bands, and cancels out shared borders. Only
small batches of edges are then passed to :func:`roadtide.functions.sweep.extract_boundary`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtide.functions.sweep import PIECE_FIELDS, area_term, extract_boundary
from roadtide.operators.grid import BoxIndex
from roadtide.operators.joins import Dimension
from roadtide.operators.zoning import split_rings_into_bands
from roadtide.session import checkpoint, over_all_cores

PIECES_PER_STRIP = 5_000

# The crossing counts of two rings are packed into the low and high 32 bits of one depth value.
_SECOND_RING_WEIGHT = 2**32


def compute_intersection_areas(rings: DataFrame) -> DataFrame:
    """Return the intersection ``area`` of each pair of zones ``a`` and ``b`` whose interiors overlap.

    ``rings`` is the output of :func:`roadtide.operators.borders.outline_rings`.
    """
    bands = split_rings_into_bands(rings)
    self_pairs = bands.filter("zone.n_copies > 1").selectExpr(
        "struct(*) AS a", "struct(*) AS b"
    )
    pairs = (
        BoxIndex(bands)
        .meeting_pairs(["zone"])
        .filter("a.zone != b.zone")
        .union(self_pairs)
    )
    south = "greatest(a.box.south, b.box.south)"
    north = "least(a.box.north, b.box.north)"
    segments = F.concat(
        _clip_edges("a.edges", south, north),
        _clip_edges("b.edges", south, north, _SECOND_RING_WEIGHT),
    )
    parity_mask = _SECOND_RING_WEIGHT + 1
    return (
        pairs.select(
            F.least("a.zone", "b.zone").alias("a"),
            F.greatest("a.zone", "b.zone").alias("b"),
            F.explode(
                extract_boundary(
                    segments, lambda depth: depth & parity_mask == parity_mask
                )
            ).alias("piece"),
        )
        .groupBy("a", "b")
        .agg(F.sum(area_term("piece")).alias("area"))
    )


def compute_union_boundary(
    rings: DataFrame, key: str, segments_per_strip: int = PIECES_PER_STRIP
) -> DataFrame:
    """Return one row per boundary segment (``piece``) of the union of each key's rings.

    A border between two zones is the west side of one and the east side of the other, so it cancels
    out in a plain aggregation. The remaining segments are processed per strip, so even a key that
    covers most of the zones is distributed across tasks.
    """
    edge_cols = PIECE_FIELDS[:-1]
    ring_boundary = extract_boundary(
        _clip_edges("edges", "box.south", "box.north"), lambda depth: depth % 2 == 1
    )
    outer_segments = checkpoint(
        split_rings_into_bands(rings)
        .select(key, F.inline(ring_boundary))
        .groupBy(key, *edge_cols)
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
    return (
        _split_into_strips(outer_segments, key, segments_per_strip)
        .transform(over_all_cores, key, "strip")
        .groupBy(key, "strip")
        .agg(F.array_sort(F.collect_list(F.struct(*PIECE_FIELDS))).alias("pieces"))
        .select(
            key,
            F.explode(extract_boundary(F.col("pieces"), lambda depth: depth > 0)).alias(
                "piece"
            ),
        )
    )


def _clip_edges(edges_col: str, south: str, north: str, step: int = 1) -> Column:
    """Clip edges to the latitude range from ``south`` to ``north``."""
    return F.expr(f"""filter(transform({edges_col}, e -> named_struct(
                'x1', e.x1, 'y1', e.y1, 'x2', e.x2, 'y2', e.y2,
                'low', greatest(e.y1, {south}), 'high', least(e.y2, {north}), 'step', {step}D)),
            piece -> piece.low < piece.high)""")


def _split_into_strips(
    segments: DataFrame, key: str, segments_per_strip: int
) -> DataFrame:
    """Split each key's segments at a sample of their own latitudes, so that dense regions get narrow strips."""
    is_sampled = F.pmod(F.xxhash64(*PIECE_FIELDS), F.lit(segments_per_strip)) == 0
    split_points = (
        segments.filter(is_sampled)
        .groupBy(key)
        .agg(F.array_sort(F.collect_set("low")).alias("cuts"))
    )
    first_strip = "coalesce(array_size(filter(cuts, cut -> cut <= low)), 0)"
    last_strip = "coalesce(array_size(filter(cuts, cut -> cut < high)), 0)"
    return (
        Dimension(split_points)
        .join_to(segments, [key], "left")
        .withColumn(
            "strip", F.explode(F.expr(f"sequence({first_strip}, {last_strip})"))
        )
        .withColumns(
            {
                "low": F.expr("greatest(low, get(cuts, strip - 1))"),
                "high": F.expr("least(high, get(cuts, strip))"),
            }
        )
    )
