"""Alerts for sensors that report sustained red-level congestion.

A *jam* is a session of one sensor's red-level readings, with gaps of at most one hour. A late reading
can extend a jam or merge two, which a session window could only handle by delaying its output.
Instead, all jams are persisted in a table, including those still too short for an alert, and each
micro-batch is merged only with the jams that are within an hour of one of its readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roadtide.functions import times
from roadtide.functions.levels import JAMMED_LEVEL
from roadtide.operators.joins import Dimension
from roadtide.operators.readings import filter_numeric_measures, filter_valid_timestamps
from roadtide.session import checkpoint
from roadtide.sources.stored import BatchId, PartitionedTable
from roadtide.streaming.running import build_foreach_batch_writer

LINK_HOURS = 1
ALERT_HOURS = 2


def jams_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of all jams, partitioned by end date. ``is_alert`` flags those long enough to alert on."""
    columns = "iu_ac string, first_ts timestamp, last_ts timestamp, peak_k double"
    return PartitionedTable(
        spark, path, f"{columns}, is_alert boolean, end_date date", ["end_date"]
    )


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read the current alerts, including ongoing jams."""
    return (
        jams_table(spark, path).read().filter("is_alert").drop("is_alert", "end_date")
    )


def build_alerts_writer(
    stream: DataFrame, path: str, level: int = JAMMED_LEVEL
) -> DataStreamWriter:
    """Build a writer that incrementally updates the jams table at ``path``."""
    congested_readings = filter_valid_timestamps(
        filter_numeric_measures(stream.filter("iu_ac != ''")).filter(
            F.col("measure") >= level
        )
    )
    table = jams_table(stream.sparkSession, path)
    return build_foreach_batch_writer(
        congested_readings.select("iu_ac", "ts", "measure"),
        path,
        lambda batch, batch_id: _merge_jams(batch, table, batch_id),
    )


def _merge_jams(
    congested_readings: DataFrame, table: PartitionedTable, batch_id: BatchId
) -> None:
    if not table.is_pending(batch_id):
        return
    # A sensor's readings within a clock hour always belong to the same jam, so pre-aggregate
    # to one row per hour to limit skew from high-volume sensors.
    spans = Dimension(
        congested_readings.groupBy("iu_ac", times.hour_number("ts").alias("hour"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max("measure").cast("double").alias("peak_k"),
        )
        .drop("hour"),
        since=F.min(times.utc_date(times.add_hours("first_ts", -LINK_HOURS))).cast(
            "string"
        ),
    )
    recent_jams = table.read().filter(
        F.col("end_date") >= F.lit(spans.figures["since"]).cast("date")
    )
    padded_spans = spans.hinted().select(
        F.col("iu_ac").alias("sensor"),
        times.add_hours("first_ts", -LINK_HOURS).alias("earliest"),
        times.add_hours("last_ts", LINK_HOURS).alias("latest"),
    )
    overlap_condition = F.expr(
        "iu_ac = sensor AND last_ts >= earliest AND first_ts <= latest"
    )
    matched_jams = checkpoint(recent_jams.join(padded_spans, overlap_condition, "semi"))
    merged_jams = _chain(matched_jams.select(*spans.rows.columns).union(spans.rows))
    table.replace(
        matched_jams.select("iu_ac", "first_ts", "end_date"), merged_jams, batch_id
    )


def _chain(spans: DataFrame) -> DataFrame:
    """Sessionize existing jams and new spans, starting a new jam after a gap longer than ``LINK_HOURS``."""
    sensor_window = Window.partitionBy("iu_ac").orderBy("first_ts", "last_ts")
    max_previous_end = F.max("last_ts").over(
        sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_break",
            F.col("first_ts") > times.add_hours(max_previous_end, LINK_HOURS),
        )
        .withColumn("jam", F.count_if("after_break").over(sensor_window))
        .groupBy("iu_ac", "jam")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.max("peak_k").alias("peak_k"),
        )
        .withColumns(
            {
                "is_alert": F.col("last_ts")
                >= times.add_hours("first_ts", ALERT_HOURS),
                "end_date": times.utc_date("last_ts"),
            }
        )
        .drop("jam")
    )
