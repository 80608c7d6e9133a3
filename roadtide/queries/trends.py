"""Queries on traffic trends over time and congestion propagation between zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadtide.operators.joins import estimate_partitions_and_hot_keys
from roadtide.operators.placement import zone_hours
from roadtide.periods import DateLike
from roadtide.plans import spread, trends
from roadtide.sources.tables import read_readings_and_zones


def daily_zone_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean traffic level, peak hour and congested hours per zone and day."""
    return trends.compute_daily_summary(
        zone_hours(*read_readings_and_zones(spark, tables))
    )


def zone_hour_grid(
    spark: SparkSession,
    tables: str,
    first: DateLike = "2023-12-28",
    last: DateLike = "2024-01-17",
) -> DataFrame:
    """Build a dense zone-hour grid for a date range, forward-filling the traffic level."""
    readings, zones = read_readings_and_zones(spark, tables)
    return trends.build_hourly_grid(zone_hours(readings, zones), zones, first, last)


def congestion_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Find periods of three or more hours in which a zone stayed orange or red."""
    return trends.find_congestion_episodes(
        zone_hours(*read_readings_and_zones(spark, tables))
    )


def class_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Count the zones' hour-to-hour congestion class transitions per district."""
    readings, zones = read_readings_and_zones(spark, tables)
    num_partitions, _ = estimate_partitions_and_hot_keys(readings, ["iu_ac"])
    return trends.class_transitions(
        zone_hours(readings, zones, ["c_qu", "c_ar"]), num_partitions
    )


def rolling_zone_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the rolling 24-hour mean and maximum for each zone-hour."""
    return trends.compute_rolling_24h_stats(
        zone_hours(*read_readings_and_zones(spark, tables))
    )


def week_over_week_change(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each zone's daily traffic with the same day of the previous week."""
    return trends.compare_week_over_week(
        zone_hours(*read_readings_and_zones(spark, tables))
    )


def unusual_zone_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Find zone-hours that are outliers relative to the zone's baseline for that time."""
    return trends.find_outlier_hours(
        zone_hours(*read_readings_and_zones(spark, tables))
    )


def neighbour_lag_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Correlate each zone's traffic with each neighbour's at lags of zero, one and two hours."""
    readings, zones = read_readings_and_zones(spark, tables)
    return spread.compute_lag_correlations(zone_hours(readings, zones), zones)


def congestion_events(spark: SparkSession, tables: str) -> DataFrame:
    """Group congested zone-hours that are adjacent in space or time into events."""
    readings, zones = read_readings_and_zones(spark, tables)
    return spread.events(zone_hours(readings, zones), zones)


def fill_empty_zones(spark: SparkSession, tables: str) -> DataFrame:
    """Return each zone's daily traffic level, imputing missing values from its neighbours."""
    return spread.fill_empty_zones(*read_readings_and_zones(spark, tables))
