"""Filter and parse raw sensor readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtide.functions import times
from roadtide.functions.levels import mean_level
from roadtide.functions.text import parse_measure, parse_point
from roadtide.operators.columns import (
    empty_strings_to_null,
    with_columns_evaluated_once,
)
from roadtide.periods import TimeRange

READING_COLUMNS = ("iu_ac", "t_1h", "k", "geo_point_2d")

_MAX_UTC_OFFSET = timedelta(hours=18)


def with_timestamp(readings: DataFrame) -> DataFrame:
    """Convert empty strings to null and parse ``t_1h`` into ``ts``, which is null if invalid."""
    return with_columns_evaluated_once(
        empty_strings_to_null(readings), ts=times.parse_instant("t_1h")
    )


def filter_valid_timestamps(readings: DataFrame) -> DataFrame:
    """Keep readings with a valid timestamp and add it as ``ts``."""
    return with_timestamp(readings).filter("ts IS NOT NULL")


def filter_non_missing_measures(readings: DataFrame) -> DataFrame:
    """Keep readings whose ``k`` is neither null nor empty, even if it is not numeric."""
    return readings.filter("k != ''")


def filter_numeric_measures(readings: DataFrame) -> DataFrame:
    """Keep readings with a numeric ``k`` and add it as ``measure``. String columns are unchanged."""
    return with_columns_evaluated_once(
        filter_non_missing_measures(readings), measure=parse_measure("k")
    ).filter("measure IS NOT NULL")


def get_hourly_measures(readings: DataFrame) -> DataFrame:
    """Add ``ts``, ``hour`` and ``measure``, dropping readings that fail to parse. String columns are unchanged."""
    parsed = with_columns_evaluated_once(
        filter_non_missing_measures(readings),
        ts=times.parse_instant("t_1h"),
        measure=parse_measure("k"),
    )
    return parsed.filter("ts IS NOT NULL AND measure IS NOT NULL").withColumn(
        "hour", times.hour_number("ts")
    )


def with_point(df: DataFrame) -> DataFrame:
    """Parse ``geo_point_2d`` into ``point``, dropping rows that fail to parse."""
    return with_columns_evaluated_once(df, point=parse_point("geo_point_2d")).filter(
        "point IS NOT NULL"
    )


def in_time_range(readings: DataFrame, period: TimeRange) -> DataFrame:
    """Keep readings whose timestamp falls in ``period``, leaving their columns unchanged.

    A timestamp string starts with its local date, so a string comparison is applied first. This
    predicate is pushed down to the file scan, so most rows are never parsed.
    """
    start_date = (period.start - _MAX_UTC_OFFSET).date().isoformat()
    end_date_exclusive = (
        (period.end + _MAX_UTC_OFFSET + timedelta(days=1)).date().isoformat()
    )
    prefiltered = readings.filter(
        (F.col("t_1h") >= start_date) & (F.col("t_1h") < end_date_exclusive)
    )
    ts = F.col("_ts")
    before_end = ts <= F.lit(period.end) if period.closed else ts < F.lit(period.end)
    return (
        with_columns_evaluated_once(prefiltered, _ts=times.parse_instant("t_1h"))
        .filter((ts >= F.lit(period.start)) & before_end)
        .drop("_ts")
    )


def tiebreak_order() -> list[Column]:
    """Return sort expressions on the raw reading columns for deterministic tie-breaking."""
    return [F.asc_nulls_last(name) for name in READING_COLUMNS]


def sensor_hours(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate readings by sensor and ``hour``, including any ``extra_aggs``.

    ``n``, ``total`` and the mean ``k`` cover the readings with a measure; ``k`` is null if there
    are none. This reduces hot-key sensors to one row per hour before any window function runs.
    """
    return (
        filter_valid_timestamps(readings.filter("iu_ac != ''"))
        .withColumns({"hour": times.hour_number("ts"), "measure": parse_measure("k")})
        .groupBy("iu_ac", "hour")
        .agg(
            F.count("measure").alias("n"), F.sum("measure").alias("total"), *extra_aggs
        )
        .withColumn("k", F.when(F.col("n") > 0, mean_level()))
    )
