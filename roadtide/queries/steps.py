"""Individual steps of the daily load and hourly analysis, each applied to a full table.

Use them to inspect intermediate results when debugging an unexpected output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtide.functions import levels, times
from roadtide.functions.text import parse_measure, parse_point
from roadtide.operators import placement
from roadtide.operators.columns import (
    empty_strings_to_null,
    with_columns_evaluated_once,
)
from roadtide.operators.readings import (
    READING_COLUMNS,
    in_time_range,
    filter_non_missing_measures,
    filter_numeric_measures,
    filter_valid_timestamps,
    with_timestamp,
)
from roadtide.operators.zoning import (
    join_containing_zones,
    with_coordinates,
    get_zone_rings,
)
from roadtide.periods import DateLike, TimeRange, date_range, to_date
from roadtide.plans import daily, maps
from roadtide.plans.congestion import compute_hourly_zone_means
from roadtide.queries.daily import AS_OF, open_warehouse
from roadtide.session import new_workspace
from roadtide.sources.csv_files import read_csv, cast_received_at, write_csv
from roadtide.sources.tables import read_table, read_readings_and_zones
from roadtide.sources.warehouse import with_date_parts

FIRST_RUN, LAST_RUN = "2023-12-29", "2024-01-18"


def csv_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Write road segments as ``;``-delimited CSV and read them back by header as string columns."""
    path = new_workspace(spark, "segments")
    write_csv(read_table(spark, tables, "road_segments"), path)
    return read_csv(spark, path)


def raw_landing_sink(
    spark: SparkSession,
    tables: str,
    first: DateLike = FIRST_RUN,
    last: DateLike = LAST_RUN,
) -> DataFrame:
    """Land the readings for a range of run dates as raw CSV, one folder per date."""
    warehouse = open_warehouse(spark)
    run_dates = date_range(first, last)
    daily.land_raw(
        daily.table_source(read_table(spark, tables, "readings")), warehouse, run_dates
    )
    return warehouse.read_raw(run_dates)


def parquet_partitioned_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Write readings with a valid timestamp to Parquet, partitioned by run year, month and day."""
    warehouse = open_warehouse(spark)
    readings = daily.with_run_date(read_table(spark, tables, "readings"))
    warehouse.append_clean(readings, "first load")
    return (
        warehouse.read_clean()
        if warehouse.has_clean_rows()
        else with_date_parts(readings).limit(0)
    )


def parquet_scan(
    spark: SparkSession, tables: str, run_date: DateLike = "2024-01-15"
) -> DataFrame:
    """Read the stored readings for one run date using partition pruning."""
    readings = parquet_partitioned_sink(spark, tables)
    return readings.filter(times.date_from_parts() == to_date(run_date))


def lookup_csv_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Build the sensor lookup from all readings and publish it as ``;``-delimited CSV."""
    warehouse = open_warehouse(spark)
    daily.publish_lookup(*read_readings_and_zones(spark, tables), warehouse)
    return read_csv(spark, warehouse.lookup)


def csv_export_sink(
    spark: SparkSession,
    tables: str,
    single_file: bool = False,
    compression: str = "gzip",
) -> DataFrame:
    """Export all readings, enriched with zone attributes, as comma-delimited CSV.

    Every row repeats its zone's outline, so the files are compressed unless ``compression`` is ``none``.
    """
    readings, zones = read_readings_and_zones(spark, tables)
    path = new_workspace(spark, "enriched")
    enriched = placement.enrich_readings(
        readings, placement.build_sensor_lookup(readings, zones), zones
    )
    write_csv(enriched, path, ",", single_file, compression)
    return cast_received_at(read_csv(spark, path, ","))


def project_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Select the four reading columns used in the analysis, converting empty strings to null."""
    return empty_strings_to_null(_readings(spark, tables))


def add_partition_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Add the year, month and day of each reading's run date, or nulls if it has no valid timestamp."""
    readings = with_timestamp(read_table(spark, tables, "readings"))
    return readings.withColumns(times.date_parts(times.run_date_of("ts"))).drop("ts")


def filter_trailing_24h(
    spark: SparkSession, tables: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return the readings in the 24-hour window ending at ``as_of``."""
    return empty_strings_to_null(
        in_time_range(_readings(spark, tables), TimeRange.trailing_day(as_of))
    )


def filter_measure_present(spark: SparkSession, tables: str) -> DataFrame:
    """Drop readings with a missing ``k``."""
    return empty_strings_to_null(filter_non_missing_measures(_readings(spark, tables)))


def cast_measure(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each reading's ``k`` into a numeric ``measure``, or null if it is invalid."""
    return project_columns(spark, tables).withColumn(
        "measure", parse_measure("k").cast("double")
    )


def distinct_sensor_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distinct (sensor, position) pairs."""
    return placement.get_sensor_positions(_readings(spark, tables))


def join_sensor_zone(spark: SparkSession, tables: str) -> DataFrame:
    """Join each reading to the zone of each of its sensor's positions."""
    lookup = placement.build_sensor_lookup(*read_readings_and_zones(spark, tables))
    return placement.add_zone(_readings(spark, tables), lookup)


def filter_matched_zone(spark: SparkSession, tables: str) -> DataFrame:
    """Return the readings that feed the hourly means: those with both an hour and a zone."""
    return join_sensor_zone(spark, tables).dropna(subset=["t_1h", "c_qu"])


def join_zone_attributes(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich each reading with its zone's name, district, outline and label position."""
    readings, zones = read_readings_and_zones(spark, tables)
    lookup = placement.build_sensor_lookup(readings, zones)
    return placement.enrich_readings(readings.select(*READING_COLUMNS), lookup, zones)


def hourly_zone_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the count and mean of the measures per zone and hour."""
    means = compute_hourly_zone_means(*read_readings_and_zones(spark, tables))
    return means.select("t_1h", "c_qu", "c_ar", "n", "k")


def filter_hour(
    spark: SparkSession, tables: str, t_1h: str = "2024-01-15T08:00:00+00:00"
) -> DataFrame:
    """Return the zone means for one hour, pushing the predicate down to the readings scan."""
    return hourly_zone_mean(spark, tables).filter(F.col("t_1h") == t_1h)


def sort_by_group_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Sort the zone means in map order: by hour, then lexicographically by zone code."""
    return hourly_zone_mean(spark, tables).orderBy("t_1h", "c_qu")


def distinct_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distinct hours for which a map is generated."""
    return hourly_zone_mean(spark, tables).select("t_1h").distinct()


def hour_title(spark: SparkSession, tables: str) -> DataFrame:
    """Return the map title for each hour."""
    return distinct_hours(spark, tables).withColumn("title", maps.hour_title())


def distinct_zone_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Return the label position, as a string, of each zone that appears on any map."""
    return maps.get_zones_with_data(*read_readings_and_zones(spark, tables)).select(
        "geom_x_y", "c_qu"
    )


def congestion_class(spark: SparkSession, tables: str) -> DataFrame:
    """Assign a congestion class to each reading with a numeric measure."""
    risk = levels.congestion_class("measure", None)
    return filter_numeric_measures(project_columns(spark, tables)).select(
        "iu_ac", "t_1h", "k", risk.alias("risk")
    )


def congestion_colour(spark: SparkSession, tables: str) -> DataFrame:
    """Return the congestion class and map colour per zone and hour."""
    means = compute_hourly_zone_means(*read_readings_and_zones(spark, tables))
    return means.select("t_1h", "c_qu", "risk", levels.class_colour().alias("colour"))


def parse_iso_timestamp(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each reading's ``t_1h`` into a timestamp, or null if it is invalid."""
    return with_timestamp(_readings(spark, tables)).select("iu_ac", "t_1h", "ts")


def truncate_timestamp(spark: SparkSession, tables: str) -> DataFrame:
    """Truncate each reading's timestamp to the day and to the second."""
    midnight = times.truncate("ts", times.DAY_SECONDS)
    whole_second = times.truncate("ts", 1)
    return _read_timestamps(spark, tables).withColumns(
        {"midnight": midnight, "whole_second": whole_second}
    )


def previous_day(spark: SparkSession, tables: str) -> DataFrame:
    """Return each reading's timestamp and the start of its trailing 24-hour window."""
    return _read_timestamps(spark, tables).withColumn(
        "day_before", times.add_hours("ts", -times.DAY_HOURS)
    )


def format_iso_timestamp(spark: SparkSession, tables: str) -> DataFrame:
    """Format each reading's timestamp in UTC, using both ISO 8601 forms that portals accept."""
    iso_columns = {
        "with_offset": times.format_instant("ts"),
        "with_z": times.format_instant("ts", "Z"),
    }
    return _read_timestamps(spark, tables).withColumns(iso_columns)


def date_parts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each download's run date and zero-padded date parts, or nulls if its date is invalid."""
    exports = read_table(spark, tables, "reading_exports")
    run_dates = exports.select(
        "fetch_id", times.parse_local_date("execution_date").alias("run_date")
    )
    return run_dates.withColumns(times.date_parts("run_date"))


def parse_lat_lon(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each road segment's position into latitude and longitude, or nulls if it is invalid."""
    segments = empty_strings_to_null(
        read_table(spark, tables, "road_segments"), "iu_ac", "geo_point_2d"
    )
    points = with_columns_evaluated_once(segments, point=parse_point("geo_point_2d"))
    return points.select(*segments.columns, "point.*")


def geojson_coordinates(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the coordinates from each zone's GeoJSON outline."""
    return with_coordinates(read_table(spark, tables, "zones")).select(
        "c_qu", "geom_custom"
    )


def outer_ring_lat_lon(spark: SparkSession, tables: str) -> DataFrame:
    """Explode each zone's outer ring into vertices, numbered from 1."""
    rings = get_zone_rings(read_table(spark, tables, "zones"), "c_qu")
    vertices = rings.select("c_qu", F.posexplode("ring").alias("place", "vertex"))
    return vertices.selectExpr(
        "c_qu", "place + 1 AS vertex_no", "vertex.y AS lat", "vertex.x AS lon"
    )


def point_in_polygon(spark: SparkSession, tables: str) -> DataFrame:
    """Join each distinct road segment position to all zones that contain it, not just the first."""
    positions = (
        read_table(spark, tables, "road_segments").select("geo_point_2d").distinct()
    )
    matches = join_containing_zones(
        positions, read_table(spark, tables, "zones"), ["c_qu"]
    )
    return matches.select("geo_point_2d", "zone.c_qu")


def _readings(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "readings").select(*READING_COLUMNS)


def _read_timestamps(spark: SparkSession, tables: str) -> DataFrame:
    return filter_valid_timestamps(_readings(spark, tables)).select("iu_ac", "ts")
