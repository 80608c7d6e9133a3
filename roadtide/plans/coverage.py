"""Sensor coverage: road segments, sensors outside all zones, interpolated levels and hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtide.functions import planar
from roadtide.functions.levels import BUSY_LEVEL, mean_level
from roadtide.operators.columns import (
    empty_strings_to_null,
    with_columns_evaluated_once,
)
from roadtide.operators.grid import BoxIndex
from roadtide.operators.joins import Dimension
from roadtide.operators.placement import (
    POSITION_KEY,
    build_sensor_lookup,
    get_sensor_positions,
)
from roadtide.operators.proximity import find_nearest_sites, with_cluster_id
from roadtide.operators.readings import filter_numeric_measures, with_point
from roadtide.operators.zoning import locate_rows, get_zone_rings
from roadtide.session import checkpoint

_SITE_KEY = list(POSITION_KEY)


def assign_segment_zones(segments: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each road segment row with its zone, its district and the number of zones that contain it."""
    located = locate_rows(
        empty_strings_to_null(segments, *_SITE_KEY), zones, ["c_qu", "c_ar"]
    )
    return located.select(*_SITE_KEY, "c_qu", "c_ar", "n_matches")


def compute_zone_coverage(
    segments: DataFrame, readings: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return each zone's road segment count and the share of segments with at least one numeric measure."""
    zoned_segments = build_sensor_lookup(segments.filter("iu_ac != ''"), zones).filter(
        "c_qu IS NOT NULL"
    )
    reporting_sensors = (
        filter_numeric_measures(readings)
        .select("iu_ac", F.lit(1).alias("delivers"))
        .distinct()
    )
    counts = (
        zoned_segments.select("iu_ac", "c_qu")
        .distinct()
        .join(reporting_sensors, "iu_ac", "left")
        .groupBy("c_qu")
        .agg(F.count("*").alias("n_segments"), F.count("delivers").alias("n_measured"))
        .withColumn("share", F.col("n_measured") / F.col("n_segments"))
    )
    return (
        zones.select("c_qu")
        .join(counts, "c_qu", "left")
        .fillna(0, ["n_segments", "n_measured"])
    )


def find_nearest_zones(
    readings: DataFrame, zones: DataFrame, max_distance_m: int = 500
) -> DataFrame:
    """Return the sensor positions outside all zones, each with its nearest zone within ``max_distance_m``, if any.

    Rings are indexed as runs of consecutive edges. The distance to the nearest first edge of a run is an upper
    bound for each sensor, so edge distances are only computed for runs whose bounding box is within that bound.
    """
    lookup = build_sensor_lookup(readings.filter("iu_ac != ''"), zones)
    unmatched = checkpoint(with_point(lookup.filter("c_qu IS NULL").select(*_SITE_KEY)))

    spatial_index = BoxIndex(_split_rings_into_runs(zones, max_distance_m + 1))
    first_edge_distance = planar.distance_to_segment_metres("run[0]", "run[1]", "point")
    upper_bounds = (
        spatial_index.around_points(unmatched)
        .groupBy(*_SITE_KEY, "point")
        .agg(F.min(first_edge_distance).alias("bound_m"))
    )
    nearest_zones = (
        spatial_index.around_points(upper_bounds)
        .filter(
            planar.distance_to_bbox_metres("tight", "point") <= F.col("bound_m") + 1
        )
        .withColumn("edge", F.explode(F.expr("sequence(1, size(run) - 1)")))
        .withColumn(
            "gap_m",
            F.floor(
                planar.distance_to_segment_metres("run[edge - 1]", "run[edge]", "point")
                + 0.5
            ),
        )
        .groupBy(*_SITE_KEY)
        .agg(F.min(F.struct("gap_m", "zone_ord", "c_qu")).alias("nearest"))
        .filter(F.col("nearest.gap_m") <= max_distance_m)
    )
    return unmatched.join(nearest_zones, _SITE_KEY, "left").selectExpr(
        *_SITE_KEY, "nearest.c_qu", "int(nearest.gap_m) AS gap_m"
    )


def _split_rings_into_runs(zones: DataFrame, buffer_m: int) -> DataFrame:
    """Split each n-edge ring into runs of about sqrt(n) edges, with exact (``tight``) and buffered (``box``) bounds."""
    run_length_sql = "greatest(int(sqrt(size(ring))), 8)"
    split_sql = f"transform(sequence(1, size(ring), {run_length_sql}), first -> slice(closed, first, {run_length_sql} + 1))"
    rings = with_columns_evaluated_once(
        get_zone_rings(zones, "c_qu", "zone_ord"),
        closed=F.expr("array_append(ring, ring[0])"),
    )
    runs = with_columns_evaluated_once(
        rings.selectExpr("c_qu", "zone_ord", f"explode({split_sql}) AS run"),
        tight=planar.ring_bbox("run"),
    )
    # The buffer spans more degrees of longitude closer to the poles.
    d_lat = f"{buffer_m / planar.METRES_PER_DEGREE}D"
    d_lon = f"{d_lat} / cos(radians(least(greatest(-tight.south, tight.north) + {d_lat}, 90)))"
    buffered_bbox_sql = f"""struct(tight.west - {d_lon} AS west, tight.south - {d_lat} AS south,
                         tight.east + {d_lon} AS east, tight.north + {d_lat} AS north)"""
    return runs.withColumn("box", F.expr(buffered_bbox_sql))


def aggregate_sensor_sites(readings: DataFrame) -> DataFrame:
    """Return ``point``, ``n``, ``total`` and the mean ``k`` per sensor position."""
    totals = (
        filter_numeric_measures(readings.filter("iu_ac != ''"))
        .groupBy(*_SITE_KEY)
        .agg(F.count("*").alias("n"), F.sum("measure").alias("total"))
    )
    return with_point(totals).withColumn("k", mean_level())


def estimate_segment_levels(
    segments: DataFrame,
    readings: DataFrame,
    n_neighbours: int = 3,
    radius_m: float = 1000.0,
) -> DataFrame:
    """Estimate each road segment's mean level from its nearest sites, weighted by inverse squared distance."""
    segment_positions = checkpoint(
        with_point(get_sensor_positions(segments.filter("iu_ac != ''")))
    )
    sites = checkpoint(
        aggregate_sensor_sites(readings).select(
            F.struct(*_SITE_KEY, "k").alias("site"), "point"
        )
    )
    estimates = (
        find_nearest_sites(segment_positions, _SITE_KEY, sites, n_neighbours, radius_m)
        .withColumn("weight", F.expr("pow(greatest(distance, 1), -2)"))
        .groupBy(*_SITE_KEY)
        .agg(
            F.count("*").cast("int").alias("n_sites"),
            F.min_by("site.iu_ac", "rank_no").alias("nearest_iu_ac"),
            F.expr("sum(weight * site.k) / sum(weight) AS k"),
        )
    )
    return (
        segment_positions.select(*_SITE_KEY)
        .join(estimates, _SITE_KEY, "left")
        .fillna(0, ["n_sites"])
    )


def find_hotspots(
    readings: DataFrame,
    min_level: int = BUSY_LEVEL,
    radius_m: float = 500.0,
    min_sites: int = 3,
) -> DataFrame:
    """Cluster congested sites with DBSCAN, identifying each hotspot by its smallest core site key.

    Only the ``min_sites`` nearest neighbours of each site are needed. A core site has at least that many
    within the radius. Any other site has fewer, so they include every core site it could be assigned to.
    """
    congested_sites = aggregate_sensor_sites(readings).filter(
        F.col("total") >= F.col("n") * min_level
    )
    sites = checkpoint(
        congested_sites.select(
            *_SITE_KEY, "k", "point", F.struct(*_SITE_KEY).alias("site")
        )
    )
    neighbours = checkpoint(
        find_nearest_sites(sites, _SITE_KEY, sites, min_sites, radius_m)
    )

    core_sites = neighbours.filter(F.col("rank_no") == min_sites).select(*_SITE_KEY)
    clusters = with_cluster_id(with_point(core_sites), radius_m).select(
        F.struct(*_SITE_KEY).alias("site"), "chain"
    )
    cluster_labels = Dimension(
        clusters.groupBy("chain").agg(F.min("site").alias("hotspot"))
    )
    core_labels = Dimension(
        cluster_labels.join_to(clusters, ["chain"]).select("site", "hotspot")
    )
    border_sites = (
        core_labels.join_to(neighbours.join(core_sites, _SITE_KEY, "anti"), ["site"])
        .groupBy(*_SITE_KEY)
        .agg(F.min_by("hotspot", "site").alias("hotspot"), F.lit(False).alias("core"))
    )
    members = border_sites.unionByName(
        core_labels.rows.selectExpr("site.*", "hotspot", "true AS core")
    )
    return sites.join(members, _SITE_KEY, "left").selectExpr(
        *_SITE_KEY,
        "k",
        "coalesce(core, false) AS core",
        "hotspot.iu_ac AS hotspot_iu_ac",
        "hotspot.geo_point_2d AS hotspot_position",
    )
