"""Streaming jobs that process all available input, then return their output table.

Rerunning a job with the same ``path`` resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadtide.session import new_workspace
from roadtide.sources.tables import read_readings_and_zones, stream_table
from roadtide.streaming import aggregates, alerts, ingest
from roadtide.streaming.running import run_available_now


def stream_hourly_congestion(
    spark: SparkSession,
    tables: str,
    path: str | None = None,
    lookup_from: str | None = None,
) -> DataFrame:
    """Compute each zone's hourly mean and congestion class.

    The sensor lookup is built from ``lookup_from``, which defaults to ``tables``.
    """
    path = path or new_workspace(spark, "zone-hours")
    stream = stream_table(spark, tables, "readings")
    run_available_now(
        aggregates.build_zone_hours_writer(
            stream, *read_readings_and_zones(spark, lookup_from or tables), path
        )
    )
    return aggregates.zone_hours_table(spark, path).read().drop("total", "reading_date")


def stream_trailing_day_mean(
    spark: SparkSession,
    tables: str,
    path: str | None = None,
    lookup_from: str | None = None,
) -> DataFrame:
    """Compute each district's mean over 24-hour windows that slide every six hours."""
    path = path or new_workspace(spark, "trailing-days")
    stream = stream_table(spark, tables, "readings")
    run_available_now(
        aggregates.build_trailing_days_writer(
            stream, *read_readings_and_zones(spark, lookup_from or tables), path
        )
    )
    return (
        aggregates.trailing_days_table(spark, path).read().drop("total", "start_date")
    )


def stream_sensor_status(
    spark: SparkSession, tables: str, path: str | None = None
) -> DataFrame:
    """Track each sensor's latest valid value and last-seen time."""
    path = path or new_workspace(spark, "sensor-status")
    run_available_now(
        aggregates.build_sensor_status_writer(
            stream_table(spark, tables, "readings"), path
        )
    )
    return aggregates.read_sensor_status(spark, path)


def stream_dedup_readings(
    spark: SparkSession, tables: str, path: str | None = None
) -> DataFrame:
    """Deduplicate the readings stream."""
    path = path or new_workspace(spark, "distinct-readings")
    run_available_now(
        ingest.build_distinct_readings_writer(
            stream_table(spark, tables, "readings"), path
        )
    )
    return ingest.distinct_readings_table(spark, path).read().drop("reading_date")


def stream_congestion_alerts(
    spark: SparkSession, tables: str, path: str | None = None
) -> DataFrame:
    """Detect periods of two or more hours in which a sensor reported red-level congestion."""
    path = path or new_workspace(spark, "alerts")
    run_available_now(
        alerts.build_alerts_writer(stream_table(spark, tables, "readings"), path)
    )
    return alerts.read_alerts(spark, path)


def stream_land_downloads(
    spark: SparkSession, tables: str, path: str | None = None
) -> DataFrame:
    """Land downloads and summarise the selected download and its stored data per feed and run date."""
    landing = ingest.DownloadLanding(spark, path or new_workspace(spark, "landing"))
    run_available_now(landing.writer(stream_table(spark, tables, "reading_exports")))
    return landing.summary()
