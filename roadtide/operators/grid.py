"""Spatial joins implemented as equi-joins on the cells of a hierarchical grid.

Each bounding box is indexed at the level whose cells roughly match its size, so it covers at most
four cells, whether the zone is a province or a city block. A query probes the cells it overlaps
at each populated level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtide.operators.columns import with_columns_evaluated_once
from roadtide.operators.joins import Dimension
from roadtide.session import checkpoint

# A cell at level L is 4^L degrees wide: from about ten centimetres to more than the largest double.
FINEST_LEVEL = -10
COARSEST_LEVEL = 512

_CELL_KEY = ["level", "cell_x", "cell_y"]


class BoxIndex:
    """A spatial grid index over rows with a ``box`` column (``west, south, east, north``)."""

    def __init__(self, boxes: DataFrame) -> None:
        self._columns = boxes.columns
        extent = "greatest(box.east - box.west, box.north - box.south)"
        level = f"int(least(greatest(ceil(log(4, {extent})), {FINEST_LEVEL}), {COARSEST_LEVEL}))"
        cells = _explode_to_cells(
            with_columns_evaluated_once(boxes, level=F.expr(level)), "box"
        )
        self._cells = Dimension(cells, levels=F.collect_set("level"))
        self._levels = F.lit(sorted(self._cells.figures["levels"])).cast("array<int>")

    def around_points(self, points: DataFrame) -> DataFrame:
        """Join each row of ``points`` to every box that contains its ``point``.

        A box includes its southern boundary but not its northern one.
        """
        if not self._cells.fits_broadcast:
            # A shuffle join reads the points twice: once to detect hot cells and once to join.
            points = checkpoint(points)
        probes = (
            points.filter(F.col("point").isNotNull())
            .withColumn("level", F.explode(self._levels))
            .withColumns(
                {"cell_x": _cell_index("point.lon"), "cell_y": _cell_index("point.lat")}
            )
        )
        return (
            self._cells.join_to(probes, _CELL_KEY)
            .filter("point.lon BETWEEN box.west AND box.east")
            .filter("point.lat >= box.south AND point.lat < box.north")
            .drop(*_CELL_KEY)
        )

    def meeting_pairs(self, id_cols: Sequence[str]) -> DataFrame:
        """Return each pair of rows with intersecting boxes once, as the structs ``a`` and ``b``.

        ``id_cols`` distinguish the rows. The smaller box of a pair probes the index at the level of the
        larger one.
        """
        in_first_cell = (F.col("cell_x") == _cell_index("box.west")) & (
            F.col("cell_y") == _cell_index("box.south")
        )
        probes = (
            self._cells.rows.filter(in_first_cell)
            .select(F.struct(*self._columns, "level").alias("a"))
            .withColumn("level", F.explode(self._levels))
            .filter("level >= a.level")
        )
        in_canonical_order = F.struct(
            *(f"a.{name}" for name in ["level", *id_cols])
        ) < F.struct("level", *id_cols)
        # Boxes can share several cells; deduplicate by keeping the one at their intersection's south-west corner.
        west = "greatest(a.box.west, box.west)"
        south = "greatest(a.box.south, box.south)"
        return (
            self._cells.join_to(_explode_to_cells(probes, "a.box"), _CELL_KEY)
            .filter(f"{west} <= least(a.box.east, box.east)")
            .filter(f"{south} <= least(a.box.north, box.north)")
            .filter(
                (F.col("cell_x") == _cell_index(west))
                & (F.col("cell_y") == _cell_index(south))
            )
            .filter(in_canonical_order)
            .select(
                F.col("a").dropFields("level").alias("a"),
                F.struct(*self._columns).alias("b"),
            )
        )


def _cell_index(coordinate: str) -> Column:
    return F.expr(f"floor({coordinate} / pow(4, level))")


def _explode_to_cells(df: DataFrame, box_col: str) -> DataFrame:
    x_indices = F.sequence(
        _cell_index(f"{box_col}.west"), _cell_index(f"{box_col}.east")
    )
    y_indices = F.sequence(
        _cell_index(f"{box_col}.south"), _cell_index(f"{box_col}.north")
    )
    return df.withColumn("cell_x", F.explode(x_indices)).withColumn(
        "cell_y", F.explode(y_indices)
    )
