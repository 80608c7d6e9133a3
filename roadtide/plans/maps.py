"""GeoJSON layers for congestion maps: hourly zone choropleths and zone labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtide.functions import geojson
from roadtide.functions.levels import class_colour
from roadtide.functions.text import ColumnOrName, parse_point
from roadtide.operators.columns import (
    empty_strings_to_null,
    with_columns_evaluated_once,
)
from roadtide.operators.ordering import with_row_number
from roadtide.operators.placement import build_sensor_lookup
from roadtide.operators.readings import in_time_range, filter_numeric_measures
from roadtide.periods import DateLike, TimeRange
from roadtide.plans.congestion import compute_hourly_zone_means
from roadtide.sources.geojson_files import write_layers

# Default prefix for map titles.
TITLE_PREFIX = "Paris : "


def hour_title(t_1h: ColumnOrName = "t_1h", prefix: str = TITLE_PREFIX) -> Column:
    """Build a map title from the hour string, replacing ``T`` with a space and stripping any ``+`` offset."""
    return F.concat(
        F.lit(prefix), F.translate(F.substring_index(t_1h, "+", 1), "T", " ")
    )


def publish_hourly_layers(
    readings: DataFrame,
    zones: DataFrame,
    as_of: DateLike,
    path: str,
    title_prefix: str = TITLE_PREFIX,
) -> DataFrame:
    """Write a GeoJSON layer for each of the 24 hours up to ``as_of``; return the features as rows."""
    recent_readings = in_time_range(readings, TimeRange.trailing_day(as_of))
    means = compute_hourly_zone_means(recent_readings, zones).select(
        "t_1h", "c_qu", "k", "risk"
    )
    features = with_row_number(means, "draw_order", ["c_qu"], within=["t_1h"]).select(
        "t_1h",
        hour_title(prefix=title_prefix).alias("title"),
        "c_qu",
        F.col("draw_order").cast("int"),
        "k",
        "risk",
        class_colour().alias("colour"),
    )
    zones_with_data = zones.join(features.select("c_qu").distinct(), "c_qu", "semi")
    geometries = with_columns_evaluated_once(
        zones_with_data, parsed=geojson.parse_object("geom")
    ).select("c_qu", geojson.to_valid_polygon("parsed").alias("geometry"))
    properties = ["c_qu", "k", "risk", "colour"]
    layer_features = features.join(geometries, "c_qu").withColumn("hour", F.col("t_1h"))
    write_layers(
        layer_features, path, properties, layer="t_1h", members=["title", "hour"]
    )
    return features.join(zones.select("c_qu", "geom"), "c_qu").select(
        *features.columns, "geom"
    )


def get_zones_with_data(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the zones that appear on at least one hourly map, without computing their means."""
    reporting_sensors = (
        filter_numeric_measures(readings.filter("t_1h != ''"))
        .select("iu_ac")
        .distinct()
    )
    lookup = build_sensor_lookup(readings, zones).filter("c_qu IS NOT NULL")
    sensor_zones = (
        lookup.select("iu_ac", "c_qu")
        .distinct()
        .join(reporting_sensors, "iu_ac", "semi")
    )
    return empty_strings_to_null(zones).join(
        sensor_zones.select("c_qu").distinct(), "c_qu", "semi"
    )


def publish_labels(readings: DataFrame, zones: DataFrame, path: str) -> DataFrame:
    """Write a GeoJSON point for each zone with data and a label position; return them as rows."""
    points = with_columns_evaluated_once(
        get_zones_with_data(readings, zones), point=parse_point("geom_x_y")
    )
    labels = points.filter("point IS NOT NULL").select("c_qu", "point.lat", "point.lon")
    features = with_row_number(labels, "draw_order", ["c_qu"])
    geometry = F.expr("struct('Point' AS type, array(lon, lat) AS coordinates)")
    write_layers(
        features.withColumns({"geometry": geometry, "layer": F.lit("labels")}),
        path,
        ["c_qu"],
        "layer",
    )
    return features.select(*labels.columns)
