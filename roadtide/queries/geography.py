"""Geospatial queries on zone outlines, road segments and sensor positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadtide.plans import coverage, outlines
from roadtide.sources.tables import read_table, read_readings_and_zones


def spatial_join_first_match(spark: SparkSession, tables: str) -> DataFrame:
    """Join each road segment to the first zone that contains it."""
    segments = read_table(spark, tables, "road_segments")
    return coverage.assign_segment_zones(segments, read_table(spark, tables, "zones"))


def polygon_centroid(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the centroid and area of each zone."""
    return outlines.compute_centroids(read_table(spark, tables, "zones"))


def zone_geometry_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Identify zones that can never match a sensor or would be rendered or labelled incorrectly."""
    return outlines.audit_outlines(read_table(spark, tables, "zones"))


def zone_adjacency(spark: SparkSession, tables: str) -> DataFrame:
    """Find pairs of adjacent zones and the length of their shared border."""
    return outlines.compute_adjacency(read_table(spark, tables, "zones"))


def zone_overlaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find pairs of overlapping zones and their intersection area."""
    return outlines.find_overlaps(read_table(spark, tables, "zones"))


def district_outlines(spark: SparkSession, tables: str) -> DataFrame:
    """Dissolve each district's zones into a single outline."""
    return outlines.dissolve_districts(read_table(spark, tables, "zones"))


def simplify_zone_outlines(spark: SparkSession, tables: str) -> DataFrame:
    """Simplify zone outlines with a tolerance of about one map pixel."""
    return outlines.simplify_outlines(read_table(spark, tables, "zones"))


def nearest_zone_for_unmatched(spark: SparkSession, tables: str) -> DataFrame:
    """Find the nearest zone within 500 metres for each sensor outside all zones."""
    return coverage.find_nearest_zones(*read_readings_and_zones(spark, tables))


def zone_sensor_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the share of each zone's road segments covered by sensors."""
    segments = read_table(spark, tables, "road_segments")
    return coverage.compute_zone_coverage(
        segments, *read_readings_and_zones(spark, tables)
    )


def segment_traffic_estimate(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each road segment's typical traffic level from the three nearest sensors within 1 km."""
    segments = read_table(spark, tables, "road_segments")
    return coverage.estimate_segment_levels(
        segments, read_table(spark, tables, "readings")
    )


def sensor_hotspots(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster nearby high-traffic sensors into hotspots."""
    return coverage.find_hotspots(read_table(spark, tables, "readings"))
