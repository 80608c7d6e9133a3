"""Assign sensor readings to zones and aggregate them by area.

The *lookup* has one row per distinct sensor and position, with the zone of that position, so the
spatial join runs once per position and not once per reading. A reading is counted once for each
lookup row of its sensor that has a zone: all readings of a moved sensor count at both positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtide.functions.levels import congestion_class, mean_level
from roadtide.functions.text import quoted
from roadtide.operators.columns import empty_strings_to_null
from roadtide.operators.joins import Dimension, estimate_partitions_and_hot_keys
from roadtide.operators.readings import get_hourly_measures
from roadtide.operators.zoning import ZONE_COLUMNS, join_first_zone, locate_positions

POSITION_KEY = ("iu_ac", "geo_point_2d")

# Join fan-out per reading above which it is cheaper to pre-aggregate the readings.
MAX_FAN_OUT = 8


def get_sensor_positions(readings: DataFrame) -> DataFrame:
    """Return distinct (sensor, position) pairs, compared as strings. Pairs with nulls are kept."""
    return empty_strings_to_null(readings, *POSITION_KEY).distinct()


def build_sensor_lookup(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the sensor-to-zone lookup: ``iu_ac``, ``geo_point_2d`` and a nullable ``c_qu``."""
    return locate_positions(get_sensor_positions(readings), zones)


def build_placements(
    readings: DataFrame, zones: DataFrame, area_columns: Sequence[str] = ("c_qu",)
) -> Dimension:
    """Map each sensor to its areas, with ``weight`` as the number of times a reading counts in each.

    ``area_columns`` come from ``zones``; positions where the first one is null are dropped. The
    ``most_areas`` metric is the maximum number of areas per sensor.
    """
    positions = readings.filter("iu_ac != ''").select(*POSITION_KEY).distinct()
    lookup = join_first_zone(positions, zones, area_columns).filter(
        f"{area_columns[0]} IS NOT NULL"
    )
    weights = lookup.groupBy("iu_ac", *area_columns).agg(F.expr("count(*) AS weight"))
    placements = Dimension(
        weights.selectExpr("*", "count(*) OVER (PARTITION BY iu_ac) AS n_areas"),
        most_areas=F.expr("coalesce(max(n_areas), 0)"),
    )
    placements.rows = placements.rows.drop("n_areas")
    return placements


def weighted_total_aggs() -> list[Column]:
    """Return the ``n``, ``total`` and ``peak`` aggregates for measures joined to their placements."""
    return [
        F.expr("sum(weight) AS n"),
        # Nearly all weights are 1, and multiplying decimals is slow.
        F.expr("sum(IF(weight = 1, measure, measure * weight)) AS total"),
        F.expr("max(measure) AS peak"),
    ]


def aggregate_area_totals(
    measures: DataFrame, placements: Dimension, *group_columns: str
) -> DataFrame:
    """Aggregate measures into ``n``, ``total`` and ``peak`` by area and the readings' ``group_columns``.

    With placements small enough to broadcast, only per-area sums are shuffled. Otherwise, or if a
    sensor would fan out to many areas, the readings are pre-aggregated per sensor, which
    removes hot keys from the join.
    """
    keys = [*_get_area_columns(placements), *group_columns]
    if _can_broadcast_join(placements):
        return (
            placements.join_to(measures, ["iu_ac"])
            .groupBy(*keys)
            .agg(*weighted_total_aggs())
        )
    per_sensor = _sum_totals(
        _as_totals(measures, group_columns), "iu_ac", *group_columns
    )
    return _sum_totals(
        _apply_weights(per_sensor.join(placements.hinted(), "iu_ac")), *keys
    )


def aggregate_hourly_area_totals(
    measures: DataFrame, placements: Dimension, hour_column: str
) -> DataFrame:
    """Compute :func:`aggregate_area_totals` per hour, scaling the partition count with the input size.

    Most sensors report once an hour, so aggregating them before a shuffle would hold all of a task's rows in
    memory without reducing the row count. Only hot-key sensors are pre-aggregated.
    """
    if _can_broadcast_join(placements):
        return aggregate_area_totals(measures, placements, hour_column)
    n_partitions, is_hot_key = estimate_partitions_and_hot_keys(measures, ["iu_ac"])
    row_totals = _as_totals(measures, [hour_column])
    keys = [*_get_area_columns(placements), hour_column]
    hot_key_totals = _sum_totals(row_totals.filter(is_hot_key), "iu_ac", hour_column)
    per_sensor = (
        row_totals.filter(~is_hot_key)
        .unionByName(hot_key_totals)
        .repartition(n_partitions, "iu_ac")
    )
    if placements.figures["most_areas"] > MAX_FAN_OUT:
        per_sensor = _sum_totals(per_sensor, "iu_ac", hour_column)
    return _sum_totals(
        _apply_weights(per_sensor.join(placements.hinted(), "iu_ac")).repartition(
            n_partitions, *keys
        ),
        *keys,
    )


def with_congestion_level(totals: DataFrame) -> DataFrame:
    """Add the mean ``k`` and its congestion class ``risk`` to rows with ``total`` and ``n``."""
    return totals.withColumns({"k": mean_level(), "risk": congestion_class()})


def zone_hours(
    readings: DataFrame, zones: DataFrame, area_columns: Sequence[str] = ("c_qu",)
) -> DataFrame:
    """Return ``n``, ``total``, ``k`` and ``risk`` for each zone and ``hour`` with at least one measure."""
    placements = build_placements(readings, zones, area_columns)
    return with_congestion_level(
        aggregate_hourly_area_totals(
            get_hourly_measures(readings), placements, "hour"
        ).drop("peak")
    )


def add_zone(
    readings: DataFrame, lookup: DataFrame, join_keys: Sequence[str] = ("iu_ac",)
) -> DataFrame:
    """Left join the lookup to add ``c_qu`` from each matching row; unmatched readings get null.

    Joining on ``POSITION_KEY`` instead of the sensor alone avoids duplicating readings of moved sensors.
    """
    return Dimension(lookup.select(*join_keys, "c_qu")).join_to(
        empty_strings_to_null(readings), join_keys, "left"
    )


class SensorZones:
    """The sensor lookup joined to its zone attributes, materialized and sized once.

    Pre-joining them lets readings be enriched in a single shuffle, with no zone geometry on the shuffled readings.
    """

    def __init__(self, lookup: DataFrame, zones: DataFrame) -> None:
        sensors = empty_strings_to_null(lookup, "iu_ac", "c_qu").filter(
            "iu_ac IS NOT NULL"
        )
        attributes = empty_strings_to_null(zones, *ZONE_COLUMNS)
        self._sensors = Dimension(
            sensors.withColumnRenamed("iu_ac", "_sensor").join(
                attributes, "c_qu", "left"
            )
        )

    def add_to(
        self,
        readings: DataFrame,
        condition: Column | None = None,
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Add the zone and its attributes from each of the sensor's lookup rows, keeping unmatched readings.

        Readings that don't satisfy ``condition`` appear once, without a zone. Each task's rows are sorted by
        ``within`` and then by sensor, so repeated geometries are adjacent in files partitioned by ``within``.
        """
        join_key = (
            F.col("iu_ac") if condition is None else F.when(condition, F.col("iu_ac"))
        )
        enriched = self._sensors.join_in_runs(
            readings.withColumn("_sensor", join_key), "_sensor", within
        )
        return enriched.select(*map(quoted, readings.columns), *ZONE_COLUMNS)


def enrich_readings(
    readings: DataFrame, lookup: DataFrame, zones: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Convert empty strings to null and add zone columns as in :meth:`SensorZones.add_to`."""
    return SensorZones(lookup, zones).add_to(
        empty_strings_to_null(readings), within=within
    )


def _get_area_columns(placements: Dimension) -> list[str]:
    return [name for name in placements.rows.columns if name not in ("iu_ac", "weight")]


def _can_broadcast_join(placements: Dimension) -> bool:
    return placements.fits_broadcast and placements.figures["most_areas"] <= MAX_FAN_OUT


def _as_totals(measures: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    return measures.selectExpr(
        "iu_ac", *group_columns, "1L AS n", "measure AS total", "measure AS peak"
    )


def _apply_weights(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            "n": F.expr("n * weight"),
            "total": F.expr("IF(weight = 1, total, total * weight)"),
        }
    )


def _sum_totals(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.groupBy(*keys).agg(
        F.expr("sum(n) AS n"),
        F.expr("sum(total) AS total"),
        F.expr("max(peak) AS peak"),
    )
