"""Health and history queries for individual sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadtide.plans import sensors
from roadtide.sources.tables import read_table, read_readings_and_zones


def worst_sensors_per_district(
    spark: SparkSession, tables: str, count: int = 5
) -> DataFrame:
    """Return the road segments with the most congested hours in each district."""
    return sensors.get_most_congested_per_district(
        *read_readings_and_zones(spark, tables), count
    )


def sensor_outages(spark: SparkSession, tables: str) -> DataFrame:
    """Find periods in which a sensor reported no valid measure."""
    return sensors.find_outages(read_table(spark, tables, "readings"))


def stuck_sensors(spark: SparkSession, tables: str) -> DataFrame:
    """Find periods of six or more hours in which a sensor reported a constant value."""
    return sensors.find_stuck_periods(read_table(spark, tables, "readings"))


def sensor_position_history(spark: SparkSession, tables: str) -> DataFrame:
    """Build each sensor's position and zone history, with validity intervals."""
    return sensors.build_position_history(*read_readings_and_zones(spark, tables))


def fill_sensor_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Return each sensor's hourly time series, interpolating gaps of up to three hours."""
    return sensors.interpolate_gaps(read_table(spark, tables, "readings"))
