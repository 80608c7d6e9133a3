"""Ingestion and data quality queries for raw downloads and raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadtide.operators.ordering import with_row_number
from roadtide.operators.readings import READING_COLUMNS
from roadtide.operators.zoning import ZONE_COLUMNS
from roadtide.periods import DateLike, TimeRange
from roadtide.plans import quality
from roadtide.session import new_workspace
from roadtide.sources import downloads, portal
from roadtide.sources.tables import read_table, read_readings_and_zones


def readings_export_source(
    spark: SparkSession,
    tables: str,
    start: DateLike = "2023-12-30T06:00:00Z",
    end: DateLike = "2024-01-15T12:30:00Z",
    root: str | None = None,
) -> DataFrame:
    """Fetch the readings in a time range from the archived daily exports.

    Requests with no response are reported in ``root/unanswered``.
    """
    exports = read_table(spark, tables, "reading_exports")
    readings, failed_requests = portal.fetch_readings(
        exports.select("feed_id").distinct(),
        TimeRange.between(start, end),
        portal.archive_fetcher(exports),
    )
    root = root or new_workspace(spark, "exports")
    downloads.report_problems(
        failed_requests, f"{root}/unanswered", "requests without an answer"
    )
    return readings


def zones_export_source(
    spark: SparkSession, tables: str, root: str | None = None
) -> DataFrame:
    """Return all zones from each feed's latest valid download, numbered in file order.

    Invalid data is quarantined in ``root/rejects``. Feeds with no zones are reported in
    ``root/unanswered``.
    """
    root = root or new_workspace(spark, "exports")
    exports = read_table(spark, tables, "zone_exports")
    batch = downloads.DownloadBatch.of_zones(exports).set_aside(f"{root}/rejects")
    missing_feeds = batch.unanswered(exports.select("feed_id").distinct())
    downloads.report_problems(
        missing_feeds, f"{root}/unanswered", "feeds without a good download"
    )
    zones = with_row_number(batch.unbroken(), "zone_ord", downloads.FILE_ORDER)
    return zones.select("zone_ord", "feed_id", *ZONE_COLUMNS)


def csv_payload_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Parse all valid readings downloads into records, flagging malformed records."""
    columns = ["iu_ac", "road_name", "t_1h", "k", "geo_point_2d"]
    inspected = downloads.inspect_readings(read_table(spark, tables, "reading_exports"))
    records = downloads.records(downloads.good(inspected), columns)
    return records.select("fetch_id", "record_no", *columns, "broken")


def download_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Return the validation status of each readings download, with record counts for valid ones."""
    return quality.audit_downloads(read_table(spark, tables, "reading_exports"))


def daily_request_manifest(
    spark: SparkSession,
    tables: str,
    first: DateLike = "2023-12-29",
    last: DateLike = "2024-01-18",
) -> DataFrame:
    """List the request for each feed and run date, and whether it is still pending."""
    return quality.build_request_manifest(
        read_table(spark, tables, "reading_exports"), first, last
    )


def validate_readings(
    spark: SparkSession, tables: str, root: str | None = None
) -> DataFrame:
    """Split readings into typed and quarantine tables; return all rows with their validation status."""
    readings = read_table(spark, tables, "readings")
    validated = quality.validate_and_quarantine(
        readings, root or new_workspace(spark, "validated")
    )
    return validated.select(*READING_COLUMNS, "ts", "measure", "lat", "lon", "verdict")


def filter_calendar_day(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each reading to the run dates whose request windows contain it.

    A reading at midnight falls in two windows.
    """
    return quality.assign_request_windows(read_table(spark, tables, "readings"))


def latest_n_readings(
    spark: SparkSession, tables: str, count: int = 10_000
) -> DataFrame:
    """Return the latest ``count`` readings."""
    return quality.get_latest_readings(read_table(spark, tables, "readings"), count)


def preview_rows(spark: SparkSession, tables: str, count: int = 20) -> DataFrame:
    """Return the first ``count`` readings by arrival time."""
    return quality.preview_readings(read_table(spark, tables, "readings"), count)


def table_shape(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the readings and zones tables: size and missing values per column."""
    return quality.profile_tables(
        {name: read_table(spark, tables, name) for name in ("readings", "zones")}
    )


def feed_quality_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Count duplicate, blank, late, unmatched and fanned-out readings per day."""
    return quality.compute_daily_feed_quality(*read_readings_and_zones(spark, tables))
