"""Queries that run the daily load, end to end or one stage at a time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtide.functions.text import quoted
from roadtide.functions.times import date_from_parts, parse_local_date
from roadtide.operators.columns import get_original_header_name
from roadtide.operators.zoning import ZONE_ATTRIBUTES, ZONE_COLUMNS
from roadtide.periods import DateLike, date_range, to_date, to_instant
from roadtide.plans import daily
from roadtide.session import checkpoint, new_workspace
from roadtide.sources.csv_files import read_csv
from roadtide.sources.downloads import DAILY_FILE_KEY
from roadtide.sources.portal import FEED_COLUMNS, DownloadSource
from roadtide.sources.stored import empty_dataframe
from roadtide.sources.tables import read_table, read_readings_and_zones
from roadtide.sources.warehouse import DATE_PARTS, Warehouse

AS_OF = "2024-01-15T12:30:00Z"


def daily_run(
    spark: SparkSession,
    tables: str,
    run_date: DateLike = "2024-01-15",
    root: str | None = None,
) -> DataFrame:
    """Publish the lookup, then land, store and export one run date; return the export."""
    readings, zones = read_readings_and_zones(spark, tables)
    warehouse = open_warehouse(spark, root)
    daily.publish_lookup(readings, zones, warehouse)
    daily.run_day(daily.table_source(readings), warehouse, run_date)
    return warehouse.read_export(to_date(run_date)).select(
        *readings.columns, *DATE_PARTS, *ZONE_COLUMNS
    )


def ingest_daily(
    spark: SparkSession,
    tables: str,
    run_date: DateLike = "2024-01-02T06:45:10+00:00",
    root: str | None = None,
) -> DataFrame:
    """Land one run date's readings as raw CSV; return the landed rows."""
    warehouse = open_warehouse(spark, root)
    daily.land_raw(
        daily.table_source(read_table(spark, tables, "readings")), warehouse, [run_date]
    )
    return warehouse.read_raw([to_date(run_date)])


def land_raw_downloads(
    spark: SparkSession,
    tables: str,
    run_dates: Sequence[DateLike] = (),
    root: str | None = None,
) -> DataFrame:
    """Land the downloads for ``run_dates`` (default: all); return each stored download's size and checksum."""
    exports = read_table(spark, tables, "reading_exports")
    warehouse = open_warehouse(spark, root)
    dates = _resolve_run_dates(run_dates, exports)
    daily.land_raw(DownloadSource.of_archive(exports), warehouse, dates)
    landed_files = warehouse.read_downloads(dates).selectExpr(
        *DAILY_FILE_KEY,
        "fetch_id",
        "good",
        "bigint(length(body)) AS n_bytes",
        "sha2(body, 256) AS sha256",
    )
    requested_files = exports.select(
        "feed_id", parse_local_date("execution_date").alias("run_date")
    ).distinct()
    return requested_files.filter(F.col("run_date").isin(dates)).join(
        landed_files, list(DAILY_FILE_KEY), "left"
    )


def export_from_downloads(
    spark: SparkSession,
    tables: str,
    run_dates: Sequence[DateLike] = (),
    root: str | None = None,
) -> DataFrame:
    """Land, store and export the downloads for ``run_dates`` (default: all); return the exports.

    Extra feed columns stay separate in the exported files but are returned together in ``other_fields``.
    """
    exports = read_table(spark, tables, "reading_exports")
    warehouse = open_warehouse(spark, root)
    dates = _resolve_run_dates(run_dates, exports)
    daily.load_downloads(
        DownloadSource.of_archive(exports),
        warehouse,
        dates,
        read_table(spark, tables, "zones"),
    )

    column_types = {"feed_id": "bigint", "record_no": "int", "broken": "boolean"}
    known_cols = [*column_types, *FEED_COLUMNS, *DATE_PARTS, *ZONE_COLUMNS]
    exported_rows = (
        warehouse.read_export(*dates)
        if dates
        else empty_dataframe(spark, ", ".join(f"{name} string" for name in known_cols))
    )
    extra_fields = (
        F.concat(F.lit(f"{get_original_header_name(c)}="), F.col(quoted(c)))
        for c in exported_rows.columns
        if c not in known_cols
    )
    return exported_rows.select(
        *(F.col(name).cast(dtype) for name, dtype in column_types.items()),
        *FEED_COLUMNS,
        F.sort_array(F.array_compact(F.array(*extra_fields)))
        .cast("array<string>")
        .alias("other_fields"),
        *DATE_PARTS,
        *ZONE_COLUMNS,
    )


def clean_daily(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Write the records of all daily downloads as Parquet partitioned by run date; return the stored rows."""
    warehouse = open_warehouse(spark, root)
    run_dates = daily.store_downloads(
        read_table(spark, tables, "reading_exports"), warehouse
    )
    string_cols = [*FEED_COLUMNS, *DATE_PARTS]
    if not run_dates:
        return empty_dataframe(
            spark,
            ", ".join(["feed_id bigint", *(f"{name} string" for name in string_cols)]),
        )
    return warehouse.read_clean(run_dates).select("feed_id", *string_cols)


def enrich_daily(
    spark: SparkSession,
    tables: str,
    run_date: DateLike = "2024-01-17",
    lookup_as_of: DateLike = AS_OF,
    root: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export a stored run date enriched with zones from a previously published lookup; return the export."""
    readings, zones = read_readings_and_zones(spark, tables)
    warehouse = open_warehouse(spark, root)
    daily.publish_lookup(readings, zones, warehouse, lookup_as_of)
    daily.backfill(daily.table_source(readings), warehouse, run_date, run_date)
    daily.export_enriched(warehouse, run_date, single_file)
    export = warehouse.read_export(to_date(run_date))
    return export.select("c_qu", *readings.columns, *DATE_PARTS, *ZONE_ATTRIBUTES)


def build_sensor_zone_lookup(
    spark: SparkSession, tables: str, as_of: DateLike = AS_OF, root: str | None = None
) -> DataFrame:
    """Publish the zone table and the sensor-to-zone lookup for the 24 hours up to ``as_of``; return the lookup."""
    warehouse = open_warehouse(spark, root)
    daily.publish_lookup(*read_readings_and_zones(spark, tables), warehouse, as_of)
    return read_csv(spark, warehouse.lookup)


def publish_zone_table(
    spark: SparkSession, tables: str, root: str | None = None
) -> DataFrame:
    """Publish the zones as CSV with plain coordinates; return the published table."""
    warehouse = open_warehouse(spark, root)
    daily.publish_zones(read_table(spark, tables, "zones"), warehouse)
    return read_csv(spark, warehouse.zones).selectExpr(
        *ZONE_COLUMNS,
        "bigint(zone_ord) AS zone_ord",
        "geom_custom",
        "geom_custom IS NOT NULL AS has_coordinates",
    )


def backfill_date_range(
    spark: SparkSession,
    tables: str,
    first: DateLike = "2023-12-29",
    last: DateLike = "2024-01-18",
    root: str | None = None,
) -> DataFrame:
    """Backfill a range of run dates in one job; return the stored rows."""
    warehouse = open_warehouse(spark, root)
    daily.backfill(
        daily.table_source(read_table(spark, tables, "readings")),
        warehouse,
        first,
        last,
    )
    return warehouse.read_clean(date_range(first, last))


def refresh_late_partitions(
    spark: SparkSession, tables: str, cutoff: DateLike = AS_OF
) -> DataFrame:
    """Load readings received before ``cutoff``, then late arrivals; return before/after row counts per run date."""
    readings = read_table(spark, tables, "readings")
    warehouse = open_warehouse(spark)
    is_late = F.col("received_at") >= to_instant(cutoff)
    daily.add_late_readings(readings.filter(~is_late), warehouse, "first load")
    counts_before = checkpoint(_count_rows_per_run_date(warehouse, "n_before"))
    affected_dates = daily.add_late_readings(
        readings.filter(is_late), warehouse, f"since {cutoff}"
    )
    return (
        _count_rows_per_run_date(warehouse, "n_after")
        .join(counts_before, "run_date", "left")
        .fillna(0)
        .selectExpr("run_date", "n_before", "n_after - n_before AS n_added", "n_after")
        .withColumn("touched", F.col("run_date").cast("string").isin(affected_dates))
    )


def open_warehouse(spark: SparkSession, root: str | None = None) -> Warehouse:
    """Return the warehouse at ``root``, or an empty one in a new workspace if ``root`` is not given."""
    return Warehouse(spark, root or new_workspace(spark, "warehouse"))


def _resolve_run_dates(run_dates: Sequence[DateLike], exports: DataFrame) -> list[date]:
    run_dates = (
        run_dates
        or exports.agg(F.collect_set(parse_local_date("execution_date"))).first()[0]
    )
    return sorted(set(map(to_date, run_dates)))


def _count_rows_per_run_date(warehouse: Warehouse, count_col: str) -> DataFrame:
    if not warehouse.has_clean_rows():
        return empty_dataframe(warehouse.spark, f"run_date date, {count_col} bigint")
    partition_counts = (
        warehouse.spark.read.parquet(warehouse.clean).groupBy(*DATE_PARTS).count()
    )
    return partition_counts.select(
        date_from_parts().alias("run_date"), F.col("count").alias(count_col)
    )
