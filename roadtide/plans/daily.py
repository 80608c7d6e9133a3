"""Daily load: land a day's raw readings, store them as Parquet, enrich them with zones and export them.

The run for date D loads the readings from the day before D. Every step overwrites only the run dates
it is given, so it is safe to rerun. A source is either a table of readings, whose rows are landed
as CSV, or a :class:`~roadtide.sources.portal.DownloadSource`, whose responses are landed unmodified.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtide.functions.times import date_from_parts, run_date_of
from roadtide.operators.columns import require_columns
from roadtide.operators.placement import enrich_readings, build_sensor_lookup
from roadtide.operators.readings import (
    READING_COLUMNS,
    in_time_range,
    filter_valid_timestamps,
)
from roadtide.operators.zoning import ZONE_COLUMNS, with_coordinates
from roadtide.periods import DateLike, TimeRange, date_range, to_date
from roadtide.plans import landing
from roadtide.session import concurrent_partition_writers
from roadtide.sources.csv_files import read_csv, write_csv, write_partitioned_csv
from roadtide.sources.downloads import good
from roadtide.sources.portal import DownloadSource
from roadtide.sources.stored import BatchId
from roadtide.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TableSource = Callable[[TimeRange], DataFrame]
Source = TableSource | DownloadSource

RETRY_DELAY_SECONDS = 10

# Approximate size of an exported row, excluding its geometry.
_BYTES_PER_READING = 200


def table_source(readings: DataFrame) -> TableSource:
    """Wrap a readings DataFrame as a source that can be queried by time range."""
    return partial(
        in_time_range, require_columns(readings, READING_COLUMNS, "readings")
    )


def with_run_date(readings: DataFrame) -> DataFrame:
    """Filter to readings with a valid timestamp and add the ``run_date`` that loads each one."""
    return (
        filter_valid_timestamps(readings)
        .withColumn("run_date", run_date_of("ts"))
        .drop("ts")
    )


def run_day(
    source: Source,
    warehouse: Warehouse,
    run_date: DateLike,
    single_file: bool = False,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> None:
    """Land, store and export one run date. A failed step is retried once; a second failure aborts the run."""
    day = to_date(run_date)
    steps = (
        partial(land_raw, source, warehouse, [day]),
        partial(_get_store_function(source), warehouse, [day]),
        partial(export_enriched, warehouse, day, single_file),
    )
    for step in steps:
        try:
            step()
        except Exception:
            log.warning(
                "%s failed for %s; trying again", step.func.__name__, day, exc_info=True
            )
            time.sleep(retry_delay)
            step()


def load_downloads(
    source: DownloadSource,
    warehouse: Warehouse,
    run_dates: Sequence[DateLike],
    zones: DataFrame | None = None,
) -> None:
    """Land, store and export downloads for multiple run dates, in one job per step.

    If ``zones`` is given, the zones and a sensor lookup built from the well-formed stored records are
    published before the export. Otherwise, the export uses the previously published versions.
    """
    days = sorted(set(map(to_date, run_dates)))
    land_raw(source, warehouse, days)
    if days:
        landing.store_records(warehouse, days)
        if zones is not None:
            publish_lookup(
                warehouse.read_clean(days).filter("NOT broken"), zones, warehouse
            )
        export_run_dates(warehouse, days)


def land_raw(
    source: Source, warehouse: Warehouse, run_dates: Sequence[DateLike]
) -> None:
    """Fetch the readings for the run dates and land them unmodified. On failure, the previous copy is preserved."""
    days = [to_date(run_date) for run_date in run_dates]
    if isinstance(source, DownloadSource):
        landing.fetch_and_land(source, warehouse, days)
    else:
        warehouse.write_raw(_fetch_run_dates(source, days), days)


def store_landed(warehouse: Warehouse, run_dates: Sequence[DateLike]) -> None:
    """Store the raw files for the run dates as Parquet partitions, without dropping any rows."""
    days = [to_date(run_date) for run_date in run_dates]
    warehouse.write_clean(warehouse.read_raw(days), days)
    warehouse.mark_stored(days)


def export_enriched(
    warehouse: Warehouse, run_date: DateLike, single_file: bool = False
) -> None:
    """Export a stored run date enriched with zones from the stored lookup. Fails if an input is missing."""
    export_run_dates(warehouse, [to_date(run_date)], single_file)


def export_run_dates(
    warehouse: Warehouse, run_dates: Sequence[date], single_file: bool = False
) -> None:
    """Export multiple stored run dates in one job. On failure, their previous exports are preserved."""
    lookup = require_columns(
        read_csv(warehouse.spark, warehouse.lookup), ["iu_ac", "c_qu"], "lookups"
    )
    zones = require_columns(
        read_csv(warehouse.spark, warehouse.zones), ZONE_COLUMNS, "zones"
    )
    readings = warehouse.read_clean(run_dates).withColumn("run_date", date_from_parts())
    enriched = enrich_readings(readings, lookup, zones, within=["run_date"]).selectExpr(
        "c_qu", "* EXCEPT (c_qu)"
    )
    row_bytes = _BYTES_PER_READING + (
        zones.selectExpr("ceil(avg(octet_length(geom)))").first()[0] or 0
    )
    with concurrent_partition_writers(warehouse.spark):
        write_partitioned_csv(
            enriched,
            "run_date",
            list(map(str, run_dates)),
            warehouse.export,
            ",",
            single_file,
            row_bytes,
        )


def publish_lookup(
    readings: DataFrame,
    zones: DataFrame,
    warehouse: Warehouse,
    as_of: DateLike | None = None,
) -> None:
    """Publish the zone table and a sensor lookup built from all readings, or from the 24 hours up to ``as_of``."""
    require_columns(readings, READING_COLUMNS, "readings")
    require_columns(zones, [*ZONE_COLUMNS, "zone_ord"], "zones")
    if as_of is not None:
        readings = in_time_range(readings, TimeRange.trailing_day(as_of))
    write_csv(build_sensor_lookup(readings, zones), warehouse.lookup)
    publish_zones(zones, warehouse)


def publish_zones(zones: DataFrame, warehouse: Warehouse) -> None:
    """Publish the zone table with each geometry's coordinates in ``geom_custom``."""
    write_csv(with_coordinates(zones), warehouse.zones)


def backfill(
    source: Source, warehouse: Warehouse, start_date: DateLike, end_date: DateLike
) -> None:
    """Store the run dates from ``start_date`` to ``end_date`` in one pass over the source."""
    days = date_range(start_date, end_date)
    if isinstance(source, DownloadSource):
        land_raw(source, warehouse, days)
        landing.store_records(warehouse, days)
    else:
        warehouse.write_clean(_fetch_run_dates(source, days), days)


def catch_up(
    source: Source, warehouse: Warehouse, start_date: DateLike, end_date: DateLike
) -> list[date]:
    """Land and store the run dates in the range that are not marked as finished, and return those dates."""
    pending_dates = [
        day
        for day in date_range(start_date, end_date)
        if not warehouse.is_finished(day)
    ]
    if pending_dates:
        log.info(
            "catching up on %d run dates, from %s on",
            len(pending_dates),
            pending_dates[0],
        )
        land_raw(source, warehouse, pending_dates)
        _get_store_function(source)(warehouse, pending_dates)
    return pending_dates


def count_stored_rows(warehouse: Warehouse, run_dates: Sequence[date]) -> DataFrame:
    """Count raw rows, clean rows and distinct sensors per run date. The two row counts should match."""
    date_spine = warehouse.spark.range(1).select(
        F.explode(F.lit(list(run_dates))).alias("run_date")
    )
    raw_counts = (
        warehouse.read_raw(run_dates)
        .groupBy("run_date")
        .agg(F.count("*").alias("n_raw"))
    )
    clean_counts = (
        warehouse.read_clean(run_dates)
        .groupBy(date_from_parts().alias("run_date"))
        .agg(
            F.count("*").alias("n_clean"), F.count_distinct("iu_ac").alias("n_sensors")
        )
    )
    return (
        date_spine.join(raw_counts, "run_date", "left")
        .join(clean_counts, "run_date", "left")
        .fillna(0)
    )


def add_late_readings(
    readings: DataFrame, warehouse: Warehouse, batch_id: BatchId
) -> list[str]:
    """Append late-arriving readings to their run dates, regardless of age, and return those dates in ISO format.

    Duplicate rows are valid data, so a replayed batch can only be detected by its ``batch_id``.
    """
    return warehouse.append_clean(with_run_date(readings), batch_id)


def store_downloads(responses: DataFrame, warehouse: Warehouse) -> list[date]:
    """Land a table of downloads, store every run date that has a valid download, and return those dates."""
    validation_results = landing.land(responses, warehouse)
    days = sorted(good(validation_results).agg(F.collect_set("run_date")).first()[0])
    landing.store_records(warehouse, days)
    return days


def _get_store_function(source: Source) -> Callable[[Warehouse, Sequence[date]], None]:
    return landing.store_records if isinstance(source, DownloadSource) else store_landed


def _fetch_run_dates(source: TableSource, run_dates: Sequence[date]) -> DataFrame:
    readings = source(TimeRange.of_runs(min(run_dates), max(run_dates)))
    require_columns(readings, READING_COLUMNS, "readings")
    return with_run_date(readings).filter(F.col("run_date").isin(*run_dates))
