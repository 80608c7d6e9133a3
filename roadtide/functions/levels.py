"""Mean traffic levels and their congestion classes.

A mean is represented by an exact decimal ``total`` and a count ``n``. These partial aggregates can be
merged across partitions and batches, and compared with a threshold or each other without floating-point error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadtide.functions.text import ColumnOrName, as_column

# Lower bounds of classes 1, 2 and 3, and the map colours of classes 0 to 3.
CLASS_THRESHOLDS = (15, 30, 50)
CLASS_COLOURS = ("green", "yellow", "orange", "red")
ORANGE = CLASS_COLOURS.index("orange")
BUSY_LEVEL, CONGESTED_LEVEL, JAMMED_LEVEL = CLASS_THRESHOLDS

_FIXED_POINT_SCALE = 1_000_000


def mean_level(total: ColumnOrName = "total", n: ColumnOrName = "n") -> Column:
    """Return the mean as a double, using a single division of whole numbers so that equal means stay equal."""
    return (as_column(total) * _FIXED_POINT_SCALE).cast("double") / (
        as_column(n) * float(_FIXED_POINT_SCALE)
    )


def exact_mean_sort_key(total: str = "total", n: str = "n") -> Column:
    """Build a key for sorting and grouping by the exact mean, even beyond double precision."""
    scaled_decimal = f"{total} * {_FIXED_POINT_SCALE}"
    # Decimal division is slow, so use it only as a fallback for totals that overflow a bigint.
    scaled_bigint = f"try_cast({scaled_decimal} AS bigint)"
    return F.expr(
        f"""struct(coalesce({scaled_bigint} div {n}, {scaled_decimal} div {n}) AS millionths,
                   coalesce({scaled_bigint} % {n}, bigint({scaled_decimal} % {n})) / {n} AS rest)"""
    )


def congestion_class(
    total: ColumnOrName = "total",
    n: ColumnOrName | None = "n",
    thresholds: Sequence[int] = CLASS_THRESHOLDS,
) -> Column:
    """Return the congestion class of the mean ``total / n``, or of ``total`` itself if ``n`` is None.

    Values outside the lower classes, including negative levels, default to the highest class.
    """
    total = as_column(total)
    n = F.lit(1) if n is None else as_column(n)
    risk = F.when(total < 0, len(thresholds))
    for class_index, threshold in enumerate(thresholds):
        risk = risk.when(total < n * threshold, class_index)
    return risk.otherwise(len(thresholds))


def class_colour(
    risk: ColumnOrName = "risk", colours: Sequence[str] = CLASS_COLOURS
) -> Column:
    """Return the fill colour of a congestion class. Unknown classes default to the last colour."""
    return F.coalesce(F.get(F.lit(list(colours)), as_column(risk)), F.lit(colours[-1]))
