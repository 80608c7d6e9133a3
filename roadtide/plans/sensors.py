"""Per-sensor health checks and history.

Readings are first reduced to one row per sensor and hour or timestamp, so high-volume sensors
do not skew the window partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadtide.functions import times
from roadtide.functions.levels import CONGESTED_LEVEL, exact_mean_sort_key
from roadtide.operators.joins import Dimension
from roadtide.operators.ordering import (
    first_per_key,
    aggregate_consecutive_hours,
    top_n_per_key,
)
from roadtide.operators.placement import POSITION_KEY, build_placements
from roadtide.operators.readings import (
    sensor_hours,
    filter_valid_timestamps,
    with_point,
)
from roadtide.operators.zoning import locate_rows
from roadtide.session import checkpoint


def get_most_congested_per_district(
    readings: DataFrame, zones: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top ``count`` sensors per district by congested hours, breaking ties by sensor ID."""
    congested_sensors = (
        sensor_hours(readings)
        .filter("n > 0")
        .groupBy("iu_ac")
        .agg(
            F.count("*").alias("n_hours"),
            F.count_if(F.col("total") >= F.col("n") * CONGESTED_LEVEL).alias(
                "n_congested"
            ),
        )
        .filter("n_congested > 0")
    )
    district_sensors = congested_sensors.join(
        build_placements(readings, zones, ["c_ar"]).rows, "iu_ac"
    )
    ranked = top_n_per_key(
        district_sensors, ["c_ar"], [F.desc("n_congested"), "iu_ac"], count
    )
    return ranked.select("c_ar", "rank_no", "iu_ac", "n_hours", "n_congested")


def find_outages(readings: DataFrame) -> DataFrame:
    """Find the gaps between each sensor's hours with a valid measure.

    ``n_blank_hours`` counts the hours in which the sensor reported but had no valid value.
    """
    sensor_window = Window.partitionBy("iu_ac").orderBy("hour")
    return (
        sensor_hours(readings)
        .withColumn("report_no", F.row_number().over(sensor_window).cast("bigint"))
        .filter("n > 0")
        .select(
            "iu_ac",
            times.hour_start(F.lag("hour").over(sensor_window) + 1).alias("first_hour"),
            times.hour_start(F.col("hour") - 1).alias("last_hour"),
            (F.col("hour") - F.lag("hour").over(sensor_window) - 1).alias("n_hours"),
            (F.col("report_no") - F.lag("report_no").over(sensor_window) - 1).alias(
                "n_blank_hours"
            ),
        )
        .filter("n_hours > 0")
    )


def find_stuck_periods(readings: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive hours in which a sensor's mean is exactly constant."""
    hourly_means = (
        sensor_hours(readings)
        .filter("n > 0")
        .withColumn("exact", exact_mean_sort_key())
    )
    return aggregate_consecutive_hours(
        hourly_means, "iu_ac", min_hours, F.max("k").alias("k"), same=["exact"]
    )


def interpolate_gaps(readings: DataFrame, max_gap_hours: int = 3) -> DataFrame:
    """Return each sensor's hourly means, linearly interpolating gaps of up to ``max_gap_hours``."""
    sensor_window = Window.partitionBy("iu_ac").orderBy("hour")
    last_step_sql = f"IF(to_next <= {max_gap_hours + 1}, to_next - 1, 0)"
    return (
        sensor_hours(readings)
        .filter("n > 0")
        .withColumns(
            {
                "to_next": F.lead("hour").over(sensor_window) - F.col("hour"),
                "next_k": F.lead("k").over(sensor_window),
            }
        )
        .withColumn("step", F.explode(F.expr(f"sequence(0, {last_step_sql})")))
        .select(
            "iu_ac",
            times.hour_start(F.expr("hour + step")).alias("hour_start"),
            F.expr("IF(step = 0, k, k + (next_k - k) * step / to_next) AS k"),
            F.expr("step > 0 AS filled"),
        )
    )


def build_position_history(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each sensor's position and zone.

    Most sensors never move and only need their first timestamp. Only the remaining sensors' readings
    are sorted. Changes are detected within each day first, so the final per-sensor window only
    processes one row per day plus one per position change.
    """
    first_seen = (
        filter_valid_timestamps(readings.filter("iu_ac != ''"))
        .groupBy(*POSITION_KEY)
        .agg(F.min("ts").alias("ts"))
    )
    positions = checkpoint(with_point(first_seen).drop("point"))
    moved_sensors = Dimension(positions.groupBy("iu_ac").count().filter("count > 1"))
    moved_sensor_positions = Dimension(
        moved_sensors.join_to(positions, ["iu_ac"], "semi")
    )
    deduplicated = first_per_key(
        filter_valid_timestamps(
            moved_sensor_positions.join_to(readings, POSITION_KEY, "semi")
        ),
        ["iu_ac", "ts"],
        [F.desc("received_at"), "geo_point_2d"],
    )
    sensor_day_window = Window.partitionBy("iu_ac", times.utc_date("ts")).orderBy("ts")
    sensor_window = Window.partitionBy("iu_ac").orderBy("ts")
    candidate_changes = _filter_position_changes(
        deduplicated.select(*positions.columns), sensor_day_window
    ).union(moved_sensors.join_to(positions, ["iu_ac"], "anti"))
    periods = _filter_position_changes(candidate_changes, sensor_window).select(
        "iu_ac",
        F.col("ts").alias("valid_from"),
        F.lead("ts").over(sensor_window).alias("valid_to"),
        "geo_point_2d",
    )
    return locate_rows(checkpoint(periods), zones).select(*periods.columns, "c_qu")


def _filter_position_changes(positions: DataFrame, window: WindowSpec) -> DataFrame:
    is_unchanged = F.lag("geo_point_2d").over(window).eqNullSafe(F.col("geo_point_2d"))
    return (
        positions.withColumn("stayed", is_unchanged).filter("NOT stayed").drop("stayed")
    )
