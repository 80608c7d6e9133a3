"""Congestion levels aggregated over time by zone, district and map tile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtide.functions import globe, times
from roadtide.functions.levels import CLASS_COLOURS, exact_mean_sort_key, mean_level
from roadtide.functions.text import blank_to_null
from roadtide.operators.columns import (
    empty_strings_to_null,
    with_columns_evaluated_once,
)
from roadtide.operators.joins import sort_for_join
from roadtide.operators.ordering import top_n_per_key
from roadtide.operators.placement import (
    aggregate_area_totals,
    aggregate_hourly_area_totals,
    build_placements,
    with_congestion_level,
)
from roadtide.operators.quantiles import exact_quantiles
from roadtide.operators.readings import (
    get_hourly_measures,
    filter_numeric_measures,
    with_point,
)
from roadtide.operators.zoning import locate_rows, with_coordinates
from roadtide.sources.downloads import (
    DownloadBatch,
    get_run_date_readings,
    build_zone_edition,
)


def compute_hourly_zone_means(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Return ``n``, ``total``, ``k`` and ``risk`` per zone and hour, using the ``t_1h`` string as the hour key."""
    placements = build_placements(readings, zones, ["c_qu", "c_ar"])
    return with_congestion_level(
        aggregate_hourly_area_totals(
            filter_numeric_measures(readings.filter("t_1h != ''")), placements, "t_1h"
        )
    )


def hourly_congestion(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the mean level and congestion class per zone and hour, with the zone's district and geometry.

    Geometries are joined after the aggregation to avoid shuffling them with the readings.
    """
    means = sort_for_join(
        compute_hourly_zone_means(readings, zones).drop("n", "total", "peak"), "c_qu"
    )
    return means.join(zones.select("c_qu", "geom"), "c_qu").select(
        "t_1h", "c_qu", "c_ar", "geom", "k", "risk"
    )


def compute_hourly_means_with_coordinates(
    readings: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return the mean level per zone and hour, with the zone's coordinates in ``geom_custom``."""
    means = _join_geometries(
        compute_hourly_zone_means(readings, zones),
        with_coordinates(zones).select("c_qu", "geom_custom"),
    )
    return means.select("t_1h", "c_qu", "c_ar", "k", "geom_custom")


def compute_congestion_from_downloads(
    readings: DownloadBatch, zones: DownloadBatch
) -> DataFrame:
    """Compute hourly zone congestion directly from downloads. Overlapping zones are resolved by file order."""
    edition = build_zone_edition(zones).withColumnRenamed("file_order", "zone_ord")
    means = compute_hourly_zone_means(get_run_date_readings(readings), edition)
    return means.select("t_1h", "c_qu", "c_ar", "k", "risk")


def compute_hourly_district_means(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the mean level and congestion class per district and hour, averaging readings, not zone means."""
    district_totals = (
        compute_hourly_zone_means(readings, zones)
        .filter("c_ar IS NOT NULL")
        .groupBy("t_1h", "c_ar")
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("n_zones"),
            F.sum("total").alias("total"),
        )
    )
    return with_congestion_level(district_totals).drop("total")


def compute_congestion_by_position(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute hourly zone congestion, counting each reading once in the zone that contains its position."""
    located = locate_rows(readings, zones).filter("c_qu IS NOT NULL")
    totals = (
        get_hourly_measures(located)
        .groupBy("c_qu", times.hour_start().alias("hour_start"))
        .agg(
            F.count("*").alias("n"),
            F.count_distinct(blank_to_null("iu_ac")).alias("n_sensors"),
            F.sum("measure").alias("total"),
        )
    )
    return with_congestion_level(totals).drop("total")


def district_hour_profile(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the mean, exact median and congestion class per district, weekend flag and hour of day."""
    measures = get_hourly_measures(readings).withColumns(
        {"weekend": times.is_weekend(), "hour_of_day": times.hour_of_day()}
    )
    value_counts = aggregate_area_totals(
        measures,
        build_placements(readings, zones, ["c_ar"]),
        "weekend",
        "hour_of_day",
        "measure",
    )
    keys = ["c_ar", "weekend", "hour_of_day"]
    profile = with_congestion_level(
        exact_quantiles(value_counts, keys, {"middle": 0.5})
    )
    return profile.selectExpr(
        *keys, "n", "k", "double(middle.low + middle.high) / 2 AS median_k", "risk"
    )


def compute_rollup(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the count, mean and maximum at city, district and zone grain, per day and overall."""
    measures = get_hourly_measures(readings).withColumn(
        "reading_date", times.date_of_hour()
    )
    daily_zone_totals = aggregate_area_totals(
        measures, build_placements(readings, zones, ["c_qu", "c_ar"]), "reading_date"
    )
    grains = [["c_ar", "c_qu"], ["c_ar"], []]
    grouping_sets = [*grains, *([*grain, "reading_date"] for grain in grains)]
    grain_sql = "CASE WHEN grouping(c_qu) = 0 THEN 'zone' WHEN grouping(c_ar) = 0 THEN 'district'"
    return (
        daily_zone_totals.groupingSets(grouping_sets, "c_ar", "c_qu", "reading_date")
        .agg(
            F.expr(f"{grain_sql} ELSE 'city' END AS grain"),
            F.sum("n").alias("n"),
            mean_level(F.sum("total"), F.sum("n")).alias("k"),
            F.max("peak").cast("double").alias("max_k"),
        )
        .select("grain", "c_ar", "c_qu", "reading_date", "n", "k", "max_k")
    )


def compute_class_distribution(zone_hours: DataFrame, zones: DataFrame) -> DataFrame:
    """For each hour with data, count the zones in each colour class and the zones without data."""
    colour_counts = (
        F.count_if(F.col("risk") == risk).alias(f"n_{colour}")
        for risk, colour in enumerate(CLASS_COLOURS)
    )
    return zone_hours.groupBy(times.hour_start().alias("hour_start")).agg(
        *colour_counts, (zones.count() - F.count("*")).alias("n_blank")
    )


def get_top_zones(
    zone_hours: DataFrame, zones: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most congested zones per hour, breaking ties by zone code."""
    ranked = top_n_per_key(
        zone_hours.withColumn("exact", exact_mean_sort_key()),
        ["hour"],
        [F.desc("exact"), "c_qu"],
        top_n,
    )
    return ranked.join(empty_strings_to_null(zones, "c_qu", "l_qu"), "c_qu").select(
        times.hour_start().alias("hour_start"), "rank_no", "c_qu", "l_qu", "k", "risk"
    )


def compute_tile_congestion(
    readings: DataFrame, zooms: Sequence[int] = (10, 12, 14)
) -> DataFrame:
    """Compute hourly congestion per web map tile. Lower zoom levels are rolled up from the highest one."""
    max_zoom = max(zooms)
    points = with_point(get_hourly_measures(readings))
    max_zoom_totals = (
        with_columns_evaluated_once(points, tile=globe.map_tile("point", max_zoom))
        .filter("tile IS NOT NULL")
        .groupBy("tile.x", "tile.y", "hour")
        .agg(F.count("*").alias("n"), F.sum("measure").alias("total"))
    )
    tile_totals = (
        max_zoom_totals.withColumn("zoom", F.explode(F.lit(list(zooms))))
        .groupBy(
            "zoom",
            F.expr(f"shiftright(x, {max_zoom} - zoom) AS tile_x"),
            F.expr(f"shiftright(y, {max_zoom} - zoom) AS tile_y"),
            times.hour_start().alias("hour_start"),
        )
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )
    return with_congestion_level(tile_totals).drop("total")


def _join_geometries(means: DataFrame, geometries: DataFrame) -> DataFrame:
    """Add geometries with a sort-merge join, which keeps a zone's rows adjacent so repeated values compress well."""
    return means.join(geometries.hint("merge"), "c_qu")
