"""Incremental merges of resent readings, revisions and new zone editions into stored tables.

Each merge is idempotent, and reads and rewrites only the data affected by its batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtide.functions import times
from roadtide.functions.text import parse_measure
from roadtide.operators.columns import empty_strings_to_null
from roadtide.operators.joins import Dimension
from roadtide.operators.ordering import (
    first_per_key,
    with_row_number,
    sorted_first_per_key,
)
from roadtide.operators.placement import (
    POSITION_KEY,
    aggregate_hourly_area_totals,
    get_sensor_positions,
    with_congestion_level,
)
from roadtide.operators.readings import (
    get_hourly_measures,
    filter_numeric_measures,
    filter_valid_timestamps,
)
from roadtide.operators.zoning import ZONE_ATTRIBUTES, ZONE_COLUMNS, locate_positions
from roadtide.session import checkpoint
from roadtide.sources.downloads import DownloadBatch, newest_first
from roadtide.sources.stored import BatchId, PartitionedTable, VersionedTable

READING_KEY = ["iu_ac", "ts"]


def latest_readings_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table holding the latest reading per sensor and timestamp, partitioned by date."""
    columns = "iu_ac string, ts timestamp, k decimal(18,6), geo_point_2d string"
    schema = f"{columns}, received_at timestamp, reading_date date"
    return PartitionedTable(spark, path, schema, ["reading_date"])


def upsert_readings(
    readings: DataFrame, table: PartitionedTable, batch_id: BatchId
) -> None:
    """Upsert readings, keeping the latest version per sensor and timestamp.

    Versions are ranked by latest arrival, then highest measure, then lowest position. This is a total
    order, so the result doesn't depend on how readings are split into batches.
    """
    precedence = [
        F.desc("received_at"),
        F.desc_nulls_last("k"),
        F.asc_nulls_last("geo_point_2d"),
    ]
    versions = filter_valid_timestamps(readings.filter("iu_ac != ''")).select(
        *READING_KEY,
        parse_measure("k").alias("k"),
        "geo_point_2d",
        "received_at",
        times.utc_date("ts").alias("reading_date"),
    )

    def keep_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return sorted_first_per_key(
            existing.unionByName(incoming), ["reading_date", *READING_KEY], precedence
        )

    table.merge(versions, READING_KEY, keep_latest, batch_id, is_arranged=True)


def merge_revisions(
    batch: DownloadBatch, table: PartitionedTable, batch_id: BatchId
) -> DataFrame:
    """Upsert downloaded measures, overriding the latest stored versions.

    Returns each downloaded key with ``k_before`` and its ``outcome``: ``inserted``, ``updated`` or
    ``unchanged``. Only files with changed rows are rewritten.
    """
    is_pending = table.is_pending(batch_id)
    valid_readings = filter_valid_timestamps(
        filter_numeric_measures(batch.unbroken().filter("iu_ac IS NOT NULL"))
    )
    incoming = checkpoint(
        first_per_key(
            valid_readings, READING_KEY, [*newest_first(), F.desc("record_no")]
        ).select(
            *READING_KEY,
            F.col("measure").alias("k"),
            "geo_point_2d",
            F.col("fetched_at").alias("received_at"),
            times.utc_date("ts").alias("reading_date"),
        )
    )
    existing = table.matching(incoming.select(*READING_KEY, "reading_date"))
    existing = existing.select(
        *READING_KEY, F.struct("k", "received_at").alias("before")
    )
    compared = checkpoint(
        incoming.join(existing, READING_KEY, "left").withColumns(
            {
                "k_before": F.col("before.k"),
                "received_at": F.greatest("received_at", "before.received_at"),
                "outcome": _merge_outcome(
                    is_new="before IS NULL", is_same="k <=> before.k"
                ),
            }
        )
    )
    if is_pending:
        changes = compared.filter("outcome != 'unchanged'").select(*incoming.columns)
        table.replace(changes.select(*READING_KEY, "reading_date"), changes, batch_id)
    return compared.select(*READING_KEY, "k_before", "outcome")


def lookup_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the sensor lookup table, which tracks when each position was first and last received."""
    columns = "iu_ac string, geo_point_2d string, c_qu string"
    return VersionedTable(
        spark, path, f"{columns}, first_received timestamp, last_received timestamp"
    )


def update_lookup(
    readings: DataFrame, zones: DataFrame, table: VersionedTable
) -> DataFrame:
    """Upsert the readings' positions into the stored lookup, assigning zones only to new positions.

    Returns the updated lookup with an ``outcome``: ``inserted``, ``seen_again`` or ``kept``.
    """
    incoming = empty_strings_to_null(readings).selectExpr(
        *POSITION_KEY,
        "received_at AS first_received",
        "received_at AS last_received",
        "false AS is_stored",
    )
    outcome_sql = (
        "CASE WHEN every(is_stored) THEN 'kept' WHEN any(is_stored) THEN 'seen_again'"
    )
    merged = checkpoint(
        table.read()
        .withColumn("is_stored", F.lit(True))
        .unionByName(incoming, allowMissingColumns=True)
        .groupBy(*POSITION_KEY)
        .agg(
            F.max("c_qu").alias("c_qu"),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
            F.expr(f"{outcome_sql} ELSE 'inserted' END AS outcome"),
        )
    )
    new_positions = locate_positions(
        merged.filter("outcome = 'inserted'").drop("c_qu"), zones
    )
    lookup = checkpoint(
        merged.filter("outcome != 'inserted'").unionByName(new_positions)
    )
    table.write(lookup)
    return lookup


def congestion_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the zone-hour table, partitioned by date. ``risk_before`` is the class prior to ``last_batch``."""
    columns = "c_qu string, hour_start timestamp, n bigint, total decimal(38,6), k double, risk int"
    schema = f"{columns}, risk_before int, last_batch string, reading_date date"
    return PartitionedTable(spark, path, schema, ["reading_date"])


def update_congestion(
    readings: DataFrame,
    placements: Dimension,
    table: PartitionedTable,
    batch_id: BatchId,
) -> None:
    """Add a batch's totals to the stored zone-hour aggregates without reprocessing earlier readings."""
    join_keys = ["c_qu", "hour_start", "reading_date"]
    batch_totals = aggregate_hourly_area_totals(
        get_hourly_measures(readings), placements, "hour"
    ).select(
        "c_qu",
        times.hour_start().alias("hour_start"),
        times.date_of_hour().alias("reading_date"),
        F.struct("n", "total").alias("added"),
    )

    def merge_totals(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        is_in_batch = F.col("added").isNotNull()
        return with_congestion_level(
            existing.join(incoming, join_keys, "full").select(
                *join_keys,
                F.expr("coalesce(n, 0) + coalesce(added.n, 0) AS n"),
                F.expr("coalesce(total, 0) + coalesce(added.total, 0) AS total"),
                F.when(is_in_batch, F.col("risk"))
                .otherwise(F.col("risk_before"))
                .alias("risk_before"),
                F.when(is_in_batch, str(batch_id))
                .otherwise(F.col("last_batch"))
                .alias("last_batch"),
            )
        )

    table.merge(batch_totals, ["c_qu", "hour_start"], merge_totals, batch_id)


def get_congestion_changes(table: PartitionedTable, batch_id: BatchId) -> DataFrame:
    """Return each stored zone-hour with its merge outcome for ``batch_id``, which must be the latest batch."""
    is_unchanged = F.col("last_batch") != str(batch_id)
    is_new = F.col("risk_before").isNull()
    return table.read().select(
        "c_qu",
        "hour_start",
        "n",
        "k",
        "risk",
        F.when(is_unchanged, F.col("risk"))
        .otherwise(F.col("risk_before"))
        .alias("risk_before"),
        F.when(is_unchanged, "kept")
        .when(is_new, "inserted")
        .otherwise("updated")
        .alias("outcome"),
    )


def zone_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the zone dimension table."""
    columns = ", ".join(f"{name} string" for name in ZONE_COLUMNS)
    return VersionedTable(spark, path, f"{columns}, zone_ord bigint")


def apply_edition(zones: DataFrame, edition: DataFrame) -> DataFrame:
    """Return the zones with an edition applied, each with its ``outcome``. No zones are deleted.

    Existing zones keep their ``zone_ord``. New zones have a ``file_order`` but no ``zone_ord`` yet.
    """
    attributes = F.struct(*ZONE_ATTRIBUTES)
    existing = empty_strings_to_null(zones).select(
        "c_qu", "zone_ord", attributes.alias("old")
    )
    incoming = edition.select("c_qu", "file_order", attributes.alias("new"))
    outcome = _merge_outcome(is_new="old IS NULL", is_same="old <=> new")
    return existing.join(incoming, "c_qu", "full").select(
        "c_qu",
        *(F.coalesce("new", "old")[name].alias(name) for name in ZONE_ATTRIBUTES),
        "zone_ord",
        "file_order",
        F.when(F.col("new").isNull(), "kept").otherwise(outcome).alias("outcome"),
    )


def merge_edition(edition: DataFrame, table: VersionedTable) -> DataFrame:
    """Upsert an edition into the zone table, ordering new zones last; return all zones with their ``outcome``."""
    merged = checkpoint(apply_edition(table.read(), edition))
    max_zone_ord = merged.agg(F.max("zone_ord")).first()[0] or 0
    new_zones = with_row_number(
        merged.filter("outcome = 'inserted'"), "zone_ord", ["file_order"]
    )
    zones = merged.filter("outcome != 'inserted'").unionByName(
        new_zones.withColumn("zone_ord", F.col("zone_ord") + max_zone_ord)
    )
    table.write(zones)
    return merged.select(*ZONE_COLUMNS, "outcome")


def find_rezoned_positions(
    readings: DataFrame, zones: DataFrame, edition: DataFrame
) -> DataFrame:
    """Return the sensor positions whose zone an edition would change, including to or from no zone."""
    zone_sort_key = F.expr("struct(zone_ord IS NULL AS is_new, zone_ord, file_order)")
    merged = apply_edition(zones, edition).withColumn("zone_ord", zone_sort_key)
    current_lookup = locate_positions(get_sensor_positions(readings), zones).selectExpr(
        *POSITION_KEY, "c_qu AS c_qu_before"
    )
    return (
        locate_positions(current_lookup, merged)
        .selectExpr(*current_lookup.columns, "c_qu AS c_qu_after")
        .filter("NOT c_qu_before <=> c_qu_after")
    )


def _merge_outcome(is_new: str, is_same: str) -> Column:
    return F.expr(
        f"CASE WHEN {is_new} THEN 'inserted' WHEN {is_same} THEN 'unchanged' ELSE 'updated' END"
    )
