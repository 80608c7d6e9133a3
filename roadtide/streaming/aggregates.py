"""Incremental aggregates over a stream of readings, upserted into a table after each micro-batch.

Late readings are accepted without limit, so Spark's state store could never evict an aggregate. The
streams are stateless instead: each batch is aggregated separately and merged into the table by key.

The sensor lookup is built from ``history`` when a stream starts and is static afterwards. Restarting
with a longer history affects the zone assignment of new readings, but not of those already aggregated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roadtide.functions import times
from roadtide.functions.levels import mean_level
from roadtide.functions.text import parse_measure
from roadtide.operators.placement import (
    aggregate_hourly_area_totals,
    build_placements,
    with_congestion_level,
)
from roadtide.operators.readings import get_hourly_measures, with_timestamp
from roadtide.sources.stored import PartitionedTable
from roadtide.streaming.running import build_foreach_batch_writer

SENSOR_BUCKETS = 16

_MEASUREMENT_COLUMNS = ["iu_ac", "t_1h", "k"]


def zone_hours_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the target table of :func:`build_zone_hours_writer`."""
    columns = "c_qu string, hour_start timestamp, n bigint, total decimal(38,6), k double, risk int"
    return PartitionedTable(
        spark, path, f"{columns}, reading_date date", ["reading_date"]
    )


def build_zone_hours_writer(
    stream: DataFrame, history: DataFrame, zones: DataFrame, path: str
) -> DataStreamWriter:
    """Build a writer that upserts each zone's hourly mean and congestion level.

    Sensor positions come from ``history``.
    """
    placements = build_placements(history, zones)
    merge_keys = ["c_qu", "hour_start"]

    def aggregate_batch(readings: DataFrame) -> DataFrame:
        totals = aggregate_hourly_area_totals(
            get_hourly_measures(readings), placements, "hour"
        )
        return totals.withColumns(
            {"hour_start": times.hour_start(), "reading_date": times.date_of_hour()}
        )

    def merge_aggregates(totals: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in ("n", "total"))
        return with_congestion_level(
            totals.groupBy(*merge_keys, "reading_date").agg(*sum_exprs)
        )

    table = zone_hours_table(stream.sparkSession, path)
    return _build_incremental_agg_writer(
        stream.select(*_MEASUREMENT_COLUMNS),
        path,
        table,
        merge_keys,
        aggregate_batch,
        merge_aggregates,
    )


def trailing_days_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the target table of :func:`build_trailing_days_writer`."""
    columns = "c_ar string, window_start timestamp, window_end timestamp"
    schema = f"{columns}, n bigint, total decimal(38,6), k double, max_k double, start_date date"
    return PartitionedTable(spark, path, schema, ["start_date"])


def build_trailing_days_writer(
    stream: DataFrame, history: DataFrame, zones: DataFrame, path: str
) -> DataStreamWriter:
    """Build a writer that upserts each district's mean over 24-hour windows sliding every 6 hours."""
    placements = build_placements(history, zones, ["c_ar"])
    merge_keys = ["c_ar", "window_start"]

    def aggregate_batch(readings: DataFrame) -> DataFrame:
        totals = aggregate_hourly_area_totals(
            get_hourly_measures(readings), placements, "hour"
        ).withColumn("ts", times.hour_start())
        return totals.withColumn(
            "window", F.window("ts", "24 hours", "6 hours")
        ).select(
            "c_ar",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "n",
            "total",
            F.col("peak").cast("double").alias("max_k"),
            times.utc_date("window.start").alias("start_date"),
        )

    def merge_aggregates(totals: DataFrame) -> DataFrame:
        return (
            totals.groupBy(*merge_keys, "window_end", "start_date")
            .agg(
                F.sum("n").alias("n"),
                F.sum("total").alias("total"),
                F.max("max_k").alias("max_k"),
            )
            .withColumn("k", mean_level())
        )

    table = trailing_days_table(stream.sparkSession, path)
    return _build_incremental_agg_writer(
        stream.select(*_MEASUREMENT_COLUMNS),
        path,
        table,
        merge_keys,
        aggregate_batch,
        merge_aggregates,
    )


def sensor_status_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the target table of :func:`build_sensor_status_writer`."""
    latest_type = "struct<ts timestamp, received_at timestamp, measure decimal(18,6)>"
    schema = f"iu_ac string, n_rows bigint, last_received timestamp, latest {latest_type}, bucket int"
    return PartitionedTable(spark, path, schema, ["bucket"])


def read_sensor_status(spark: SparkSession, path: str) -> DataFrame:
    """Read each sensor's status, including the timestamp and measure of its latest valid reading."""
    status = sensor_status_table(spark, path).read()
    return status.selectExpr(
        "* EXCEPT (latest, bucket)",
        "latest.ts AS last_ts",
        "double(latest.measure) AS last_k",
    )


def build_sensor_status_writer(stream: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer that upserts each sensor's latest valid value and last received time.

    "Latest" is based on event time, so a late-arriving reading never overwrites a newer value.
    """

    def aggregate_batch(readings: DataFrame) -> DataFrame:
        valid_reading_expr = (
            "IF(ts IS NULL OR measure IS NULL, NULL, struct(ts, received_at, measure))"
        )
        parsed = with_timestamp(readings).withColumn("measure", parse_measure("k"))
        return merge_aggregates(
            parsed.selectExpr(
                "iu_ac",
                "1L AS n_rows",
                "received_at AS last_received",
                f"{valid_reading_expr} AS latest",
            )
        )

    def merge_aggregates(rows: DataFrame) -> DataFrame:
        max_exprs = (F.max(name).alias(name) for name in ("last_received", "latest"))
        status = rows.groupBy("iu_ac").agg(F.sum("n_rows").alias("n_rows"), *max_exprs)
        return status.withColumn(
            "bucket", F.expr(f"pmod(hash(iu_ac), {SENSOR_BUCKETS})")
        )

    readings = stream.filter("iu_ac != ''").select(*_MEASUREMENT_COLUMNS, "received_at")
    return _build_incremental_agg_writer(
        readings,
        path,
        sensor_status_table(stream.sparkSession, path),
        ["iu_ac"],
        aggregate_batch,
        merge_aggregates,
    )


def _build_incremental_agg_writer(
    stream: DataFrame,
    path: str,
    table: PartitionedTable,
    merge_keys: Sequence[str],
    aggregate_batch: Callable[[DataFrame], DataFrame],
    merge_aggregates: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Build a writer that aggregates each micro-batch and merges the result into ``table`` on ``merge_keys``."""

    def combine(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return merge_aggregates(existing.unionByName(updates, allowMissingColumns=True))

    return build_foreach_batch_writer(
        stream,
        path,
        lambda batch, batch_id: table.merge(
            aggregate_batch(batch), merge_keys, combine, batch_id
        ),
    )
