"""Shared model utilities: weekly time slots, the baseline estimate, and evaluation reports.

Models use one row per zone or sensor per hour, so every window partition is bounded by the date range.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtide.functions import times

log = logging.getLogger(__name__)


def with_time_slot(hourly_df: DataFrame) -> DataFrame:
    """Add ``hour_of_day`` and ``weekend``, which together identify a row's weekly time slot."""
    return hourly_df.withColumns(
        {"hour_of_day": times.hour_of_day(), "weekend": times.is_weekend()}
    )


def baseline(key_col: str, level_col: str) -> Column:
    """Return the baseline estimate: the key's mean for that hour of day, falling back to its overall mean."""
    hour_window = Window.partitionBy(key_col, "hour_of_day")
    key_window = Window.partitionBy(key_col)
    return F.coalesce(
        F.avg(level_col).over(hour_window), F.avg(level_col).over(key_window)
    )


def with_clipped_level(hourly_df: DataFrame, key_col: str, level_col: str) -> DataFrame:
    """Add ``tamed``: the level, clipped so that a single outlier can't distort all of a key's estimates.

    Also adds ``low`` and ``high``, the key's 2nd and 98th percentiles. The clipping bounds extend that
    range by its own width on each side.
    """
    percentiles = F.percentile_approx(level_col, [0.02, 0.98]).over(
        Window.partitionBy(key_col)
    )
    return (
        hourly_df.withColumn("ordinary", percentiles)
        .selectExpr("* EXCEPT (ordinary)", "ordinary[0] AS low", "ordinary[1] AS high")
        .withColumn(
            "tamed",
            clamp(F.col(level_col), F.expr("2 * low - high"), F.expr("2 * high - low")),
        )
    )


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` between ``low`` and ``high``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def write_report(report: DataFrame, path: str) -> None:
    """Write a single-row evaluation report as JSON under ``path/report``, and log it."""
    report.write.json(f"{path}/report")
    log.info(
        "%s/report: %s",
        path,
        report.sparkSession.read.text(f"{path}/report").first().value,
    )


def error_report(scored_df: DataFrame, estimate_col: str) -> DataFrame:
    """Return the mean absolute errors of ``estimate_col`` and ``baseline`` over rows with an observed ``k``."""
    return scored_df.selectExpr(
        "count(k) AS n",
        f"avg(abs({estimate_col} - k)) AS model_error",
        "avg(abs(baseline - k)) AS baseline_error",
    )
