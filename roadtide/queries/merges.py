"""Merge queries that write an initial load, merge a batch into it and return the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtide.operators.columns import empty_strings_to_null
from roadtide.operators.placement import build_placements
from roadtide.periods import DateLike, to_instant
from roadtide.plans import merges
from roadtide.session import new_workspace
from roadtide.sources.downloads import DownloadBatch, build_zone_edition
from roadtide.sources.tables import read_table, read_readings_and_zones

FIRST_LOAD = "first load"
LATER_BATCH = "later batch"


def upsert_latest_readings(
    spark: SparkSession, tables: str, cutoff: DateLike = "2024-01-08"
) -> DataFrame:
    """Upsert an incremental batch and return the latest reading per sensor and timestamp."""
    table = merges.latest_readings_table(spark, new_workspace(spark, "latest-readings"))
    initial, incremental = _split_by_arrival(
        read_table(spark, tables, "readings"), cutoff
    )
    merges.upsert_readings(initial, table, FIRST_LOAD)
    merges.upsert_readings(incremental, table, LATER_BATCH)
    return table.read().selectExpr(
        "iu_ac", "ts", "double(k) AS k", "geo_point_2d", "received_at"
    )


def merge_downloaded_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Merge all downloads into the stored readings and return each reading with its merge outcome."""
    root = new_workspace(spark, "revisions")
    table = merges.latest_readings_table(spark, f"{root}/readings")
    merges.upsert_readings(read_table(spark, tables, "readings"), table, FIRST_LOAD)
    batch = DownloadBatch.of_readings(
        read_table(spark, tables, "reading_exports"), superseded=True
    )
    changes = merges.merge_revisions(
        batch.set_aside(f"{root}/rejects"), table, LATER_BATCH
    )
    return (
        table.read()
        .join(changes, merges.READING_KEY, "left")
        .selectExpr(
            *merges.READING_KEY,
            "double(IF(outcome IS NULL, k, k_before)) AS k_before",
            "double(k) AS k",
            "coalesce(outcome, 'kept') AS outcome",
        )
    )


def update_sensor_zone_lookup(
    spark: SparkSession, tables: str, cutoff: DateLike = "2024-01-08"
) -> DataFrame:
    """Merge sensor positions from an incremental batch and return the updated lookup table."""
    readings, zones = read_readings_and_zones(spark, tables)
    table = merges.lookup_table(spark, new_workspace(spark, "lookup"))
    initial, incremental = _split_by_arrival(readings, cutoff)
    merges.update_lookup(initial, zones, table)
    return merges.update_lookup(incremental, zones, table)


def update_hourly_congestion(
    spark: SparkSession, tables: str, cutoff: DateLike = "2024-01-15T12:30:00Z"
) -> DataFrame:
    """Merge an incremental batch and return the stored zone-hours with their previous class."""
    readings, zones = read_readings_and_zones(spark, tables)
    placements = build_placements(readings, zones)
    table = merges.congestion_table(spark, new_workspace(spark, "congestion"))
    initial, incremental = _split_by_arrival(readings, cutoff)
    merges.update_congestion(initial, placements, table, FIRST_LOAD)
    merges.update_congestion(incremental, placements, table, LATER_BATCH)
    return merges.get_congestion_changes(table, LATER_BATCH)


def merge_zone_edition(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the downloaded edition into the stored zones and return each with its merge outcome."""
    root = new_workspace(spark, "edition")
    table = merges.zone_table(spark, f"{root}/zones")
    table.write(empty_strings_to_null(read_table(spark, tables, "zones")))
    batch = DownloadBatch.of_zones(read_table(spark, tables, "zone_exports"))
    return merges.merge_edition(
        build_zone_edition(batch.set_aside(f"{root}/rejects")), table
    )


def rezone_sensors(spark: SparkSession, tables: str) -> DataFrame:
    """Find sensor positions whose zone changes in the downloaded edition."""
    edition = build_zone_edition(
        DownloadBatch.of_zones(read_table(spark, tables, "zone_exports"))
    )
    return merges.find_rezoned_positions(
        *read_readings_and_zones(spark, tables), edition
    )


def _split_by_arrival(
    readings: DataFrame, cutoff: DateLike
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("received_at") < to_instant(cutoff)
    return readings.filter(is_before_cutoff), readings.filter(~is_before_cutoff)
