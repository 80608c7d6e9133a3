"""Congestion queries by zone, district and tile, and map layer exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtide.operators.placement import zone_hours
from roadtide.periods import DateLike
from roadtide.plans import congestion, maps
from roadtide.session import new_workspace
from roadtide.sources.csv_files import csv_writer, read_csv
from roadtide.sources.downloads import DownloadBatch
from roadtide.sources.tables import read_table, read_readings_and_zones


def hourly_congestion(spark: SparkSession, tables: str) -> DataFrame:
    """Return the mean measure and congestion class per zone and hour."""
    return congestion.hourly_congestion(*read_readings_and_zones(spark, tables))


def congestion_from_downloads(
    spark: SparkSession, tables: str, root: str | None = None
) -> DataFrame:
    """Compute hourly congestion classes per zone from the raw downloads, writing rejects under ``root``."""
    root = root or new_workspace(spark, "downloads")
    readings = DownloadBatch.of_readings(read_table(spark, tables, "reading_exports"))
    zones = DownloadBatch.of_zones(read_table(spark, tables, "zone_exports"))
    return congestion.compute_congestion_from_downloads(
        readings.set_aside(f"{root}/rejected_readings"),
        zones.set_aside(f"{root}/rejected_zones"),
    )


def hourly_map_layers(
    spark: SparkSession,
    tables: str,
    as_of: DateLike = "2024-01-15T12:30:00Z",
    folder: str | None = None,
) -> DataFrame:
    """Write the GeoJSON layers of the last 24 hours to ``folder``; return one row per feature."""
    folder = folder or new_workspace(spark, "layers")
    return maps.publish_hourly_layers(
        *read_readings_and_zones(spark, tables), as_of, folder
    )


def zone_label_layer(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Write the labels of zones with data as GeoJSON points to ``folder``; return them as rows."""
    folder = folder or new_workspace(spark, "labels")
    return maps.publish_labels(*read_readings_and_zones(spark, tables), folder)


def join_geometry_after_agg(
    spark: SparkSession,
    tables: str,
    folder: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Export the hourly zone means with plain coordinates as CSV to a new ``folder``; return the export.

    Every row repeats its zone's coordinates, so the files are compressed unless ``compression`` is ``none``.
    """
    folder = folder or new_workspace(spark, "zone-means")
    hourly_means = congestion.compute_hourly_means_with_coordinates(
        *read_readings_and_zones(spark, tables)
    )
    csv_writer(hourly_means, ",").save(folder, compression=compression)
    return read_csv(spark, folder, ",").withColumn("k", F.col("k").cast("double"))


def hourly_district_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Return the mean measure and congestion class per district and hour."""
    return congestion.compute_hourly_district_means(
        *read_readings_and_zones(spark, tables)
    )


def hourly_congestion_by_position(spark: SparkSession, tables: str) -> DataFrame:
    """Return hourly zone levels, counting each reading once in the zone containing its position."""
    return congestion.compute_congestion_by_position(
        *read_readings_and_zones(spark, tables)
    )


def district_hour_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return each district's traffic profile by hour of day, for weekdays and weekends."""
    return congestion.district_hour_profile(*read_readings_and_zones(spark, tables))


def congestion_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up totals by city, district and zone, per day and across all days."""
    return congestion.compute_rollup(*read_readings_and_zones(spark, tables))


def hourly_class_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Count the green, yellow, orange, red and no-data zones in each hour with data."""
    readings, zones = read_readings_and_zones(spark, tables)
    return congestion.compute_class_distribution(zone_hours(readings, zones), zones)


def top_congested_zones(spark: SparkSession, tables: str, count: int = 10) -> DataFrame:
    """Return the ``count`` most congested zones per hour."""
    readings, zones = read_readings_and_zones(spark, tables)
    return congestion.get_top_zones(zone_hours(readings, zones), zones, count)


def map_tile_congestion(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate hourly traffic by web map tile at zoom levels 10, 12 and 14."""
    return congestion.compute_tile_congestion(read_table(spark, tables, "readings"))
