"""Queries for sketch-based approximations and model predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roadtide.models import drift, forecast, imputation, next_hour, zone_types
from roadtide.operators.placement import zone_hours
from roadtide.periods import DateLike
from roadtide.plans import sketches
from roadtide.session import new_workspace
from roadtide.sources.tables import read_table, read_readings_and_zones


def approx_district_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return the median, 90th and 99th percentiles of the measure per district and day."""
    return sketches.estimate_district_percentiles(
        *read_readings_and_zones(spark, tables)
    )


def approx_active_sensors(
    spark: SparkSession, tables: str, path: str | None = None
) -> DataFrame:
    """Write daily sketches to ``path`` and use them to estimate daily and trailing 7-day sensor counts."""
    path = path or new_workspace(spark, "sensor-sketches")
    sketches.store_daily_sketches(read_table(spark, tables, "readings"), path)
    return sketches.estimate_active_sensors(sketches.read_daily_sketches(spark, path))


def approx_flooding_sensors(spark: SparkSession, tables: str) -> DataFrame:
    """Find heavy-hitter sensors that each account for roughly 1% or more of all readings."""
    return sketches.find_heavy_hitter_sensors(read_table(spark, tables, "readings"))


def forecast_zone_congestion(
    spark: SparkSession,
    tables: str,
    cutoff: DateLike = "2024-01-15",
    path: str | None = None,
) -> DataFrame:
    """Forecast each zone's level for three days from ``cutoff``, saving the model and errors to ``path``."""
    hourly_levels = zone_hours(*read_readings_and_zones(spark, tables))
    return forecast.backtest(
        hourly_levels, cutoff, path or new_workspace(spark, "forecast")
    )


def predict_next_hour_class(
    spark: SparkSession,
    tables: str,
    cutoff: DateLike = "2024-01-15",
    path: str | None = None,
) -> DataFrame:
    """Predict each zone-hour's next class from ``cutoff`` onwards, saving the model and scores to ``path``."""
    hourly_levels = zone_hours(*read_readings_and_zones(spark, tables))
    return next_hour.backtest(
        hourly_levels, cutoff, path or new_workspace(spark, "next-hour")
    )


def cluster_zone_profiles(
    spark: SparkSession, tables: str, path: str | None = None
) -> DataFrame:
    """Group the zones' daily profiles into four clusters, saving the centroids to ``path``."""
    profiles = zone_types.daily_profiles(
        zone_hours(*read_readings_and_zones(spark, tables))
    )
    return zone_types.cluster_profiles(
        profiles, path or new_workspace(spark, "zone-types")
    )


def impute_missing_measures(
    spark: SparkSession,
    tables: str,
    held_out: Sequence[DateLike] = ("2024-01-10", "2024-01-13"),
    path: str | None = None,
) -> DataFrame:
    """Impute sensor-hours with missing measures and held-out days, saving the holdout errors to ``path``."""
    readings = read_table(spark, tables, "readings")
    return imputation.backtest(
        readings, held_out, path or new_workspace(spark, "imputation")
    )


def detect_drifting_sensors(spark: SparkSession, tables: str) -> DataFrame:
    """Return each sensor's trend relative to its peers, a drift flag, and the resulting bias in its zone."""
    return drift.assess_drift(*read_readings_and_zones(spark, tables))
