"""Data quality checks for the feeds: sampling, profiling, validation and audits."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtide.functions import times
from roadtide.functions.text import parse_measure, parse_point, quoted
from roadtide.operators.columns import (
    empty_strings_to_null,
    require_columns,
    with_columns_evaluated_once,
)
from roadtide.operators.joins import estimate_partitions_and_hot_keys
from roadtide.operators.placement import build_sensor_lookup
from roadtide.operators.readings import (
    READING_COLUMNS,
    tiebreak_order,
    filter_valid_timestamps,
    with_timestamp,
)
from roadtide.periods import DateLike, date_range
from roadtide.session import over_all_cores, concurrent_partition_writers
from roadtide.sources import downloads
from roadtide.sources.portal import build_daily_requests
from roadtide.sources.stored import PARQUET_CODEC

LATE_AFTER_HOURS = 24


def preview_readings(readings: DataFrame, count: int = 20) -> DataFrame:
    """Return the first ``count`` readings received, with row numbers and deterministic tie-breaking."""
    sort_cols = [F.col("received_at"), *tiebreak_order()]
    earliest = (
        empty_strings_to_null(readings, "received_at", *READING_COLUMNS)
        .orderBy(*sort_cols)
        .limit(count)
    )
    return earliest.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("row_no"), "*"
    )


def get_latest_readings(readings: DataFrame, count: int = 10_000) -> DataFrame:
    """Return the latest ``count`` readings by event time, with deterministic tie-breaking."""
    valid_readings = filter_valid_timestamps(readings).select("ts", *READING_COLUMNS)
    hour = times.hour_number("ts")
    n_newer = F.sum("count").over(Window.orderBy(F.desc("hour"))) - F.col("count")
    hourly_counts = (
        valid_readings.groupBy(hour.alias("hour"))
        .count()
        .withColumn("n_newer", n_newer)
    )
    cutoff_hour = (
        hourly_counts.filter(F.col("n_newer") < count).agg(F.min("hour")).first()[0]
    )
    # Each task emits its own top N rows, so the task count must not grow with the table size.
    return (
        over_all_cores(valid_readings.filter(hour >= cutoff_hour))
        .orderBy(F.desc("ts"), *tiebreak_order())
        .limit(count)
    )


def assign_request_windows(readings: DataFrame) -> DataFrame:
    """Assign each reading to every run date whose request window contains it (both midnights inclusive)."""
    run_date = times.run_date_of("ts")
    first_run_date = F.date_sub(run_date, F.col("in_two_runs").cast("int"))
    return (
        filter_valid_timestamps(readings)
        .withColumn(
            "in_two_runs", F.col("ts") == times.truncate("ts", times.DAY_SECONDS)
        )
        .withColumn(
            "run_date", F.explode(F.array_distinct(F.array(first_run_date, run_date)))
        )
        .select("run_date", "iu_ac", "t_1h", "k", "ts", "in_two_runs")
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table column with its missing-value count and the table's row and column counts."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        column_stats = (
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.count("*").alias("n_rows"),
                F.lit(len(df.columns)).alias("n_columns"),
                F.expr(f"count_if({quoted(column)} IS NULL) AS n_missing"),
            )
            for column in df.columns
        )
        return (
            empty_strings_to_null(df)
            .agg(F.array(*column_stats).alias("all"))
            .select(F.inline("all"))
        )

    return reduce(
        DataFrame.unionByName, (profile_table(*entry) for entry in tables.items())
    )


def with_verdict(readings: DataFrame) -> DataFrame:
    """Add typed ``ts``, ``measure``, ``lat`` and ``lon`` columns, and the validation result as ``verdict``."""
    parsed = with_columns_evaluated_once(
        with_timestamp(require_columns(readings, READING_COLUMNS, "readings")),
        measure=parse_measure("k").cast("double"),
        point=parse_point("geo_point_2d"),
    )
    verdict_sql = """CASE WHEN iu_ac IS NULL THEN 'no_sensor'
                      WHEN ts IS NULL THEN 'bad_time'
                      WHEN k IS NULL THEN 'missing_measure'
                      WHEN measure IS NULL THEN 'bad_measure'
                      WHEN point IS NULL THEN 'bad_position'
                      ELSE 'ok' END AS verdict"""
    return parsed.selectExpr("*", "point.lat", "point.lon", verdict_sql).drop("point")


def validate_and_quarantine(readings: DataFrame, path: str) -> DataFrame:
    """Write usable readings to ``path/output=typed`` and all others to ``path/output=quarantine``.

    ``path`` must be new. One pass and one commit fill both outputs, so each row is in exactly one.
    Returns both as read back.
    """
    validated = with_verdict(readings).selectExpr(
        "*", "IF(verdict = 'ok', 'typed', 'quarantine') AS output"
    )
    with concurrent_partition_writers(readings.sparkSession):
        validated.write.parquet(path, partitionBy="output", compression=PARQUET_CODEC)
    return readings.sparkSession.read.schema(validated.schema).parquet(path)


def compute_daily_feed_quality(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Count the readings per day that are duplicated, lack a measure, are late, or match zero or multiple zones.

    Counts roll up from distinct readings to sensors to days. Most readings are distinct, so they are first
    repartitioned into bounded partitions; only hot keys are pre-aggregated before the shuffle.
    """
    readings = empty_strings_to_null(readings, *READING_COLUMNS, "received_at")
    n_partitions, is_hot_key = estimate_partitions_and_hot_keys(readings, ["iu_ac"])
    parsed = with_timestamp(readings)
    non_skewed = parsed.filter(~is_hot_key).repartition(n_partitions, "iu_ac")
    sensor_days = _aggregate_sensor_days(non_skewed).unionByName(
        _aggregate_sensor_days(parsed.filter(is_hot_key))
    )
    placement_counts = (
        build_sensor_lookup(readings, zones)
        .groupBy("iu_ac")
        .agg(F.count("c_qu").alias("placed"))
    )
    return (
        sensor_days.join(placement_counts, "iu_ac", "left")
        .groupBy("reading_date")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("iu_ac").alias("n_sensors"),
            *(
                F.sum(name).alias(name)
                for name in ("n_repeats", "n_no_measure", "n_late")
            ),
            F.expr("sum(IF(placed > 0, 0, n_rows)) AS n_unplaced"),
            F.expr("sum(IF(placed > 1, n_rows, 0)) AS n_multiplied"),
        )
    )


def audit_downloads(exports: DataFrame) -> DataFrame:
    """Each download of readings with its verdict and, if good, its records and broken records.

    Records are counted inside their download's row, so nothing is shuffled.
    """
    inspected = downloads.inspect_readings(exports)
    return downloads.with_record_counts(inspected).select(
        "fetch_id", "feed_id", "run_date", "verdict", "n_records", "n_broken"
    )


def build_request_manifest(
    exports: DataFrame, start_date: DateLike, end_date: DateLike
) -> DataFrame:
    """Return one request per feed and run date, with its attempt count and whether it still needs fetching."""
    requests = build_daily_requests(
        exports.select("feed_id").distinct(), date_range(start_date, end_date)
    )
    attempts = (
        downloads.inspect_readings(exports)
        .groupBy(*downloads.DAILY_FILE_KEY)
        .agg(
            F.count("*").alias("n_attempts"),
            F.expr("every(verdict != 'good') AS needs_fetch"),
        )
    )
    manifest = requests.join(attempts, list(downloads.DAILY_FILE_KEY), "left")
    return manifest.fillna({"n_attempts": 0, "needs_fetch": True})


def _aggregate_sensor_days(readings: DataFrame) -> DataFrame:
    is_late = F.col("received_at") > times.add_hours("ts", LATE_AFTER_HOURS)
    return (
        readings.groupBy(times.utc_date("ts").alias("reading_date"), *READING_COLUMNS)
        .agg(F.count("*").alias("n"), F.count_if(is_late).alias("n_late"))
        .groupBy("reading_date", "iu_ac")
        .agg(
            F.sum("n").alias("n_rows"),
            F.expr("sum(n - 1) AS n_repeats"),
            F.sum(F.when(parse_measure("k").isNull(), F.col("n")).otherwise(0)).alias(
                "n_no_measure"
            ),
            F.sum("n_late").alias("n_late"),
        )
    )
