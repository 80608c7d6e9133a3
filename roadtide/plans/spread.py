"""Traffic propagation between neighbouring zones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtide.functions import times
from roadtide.functions.levels import mean_level
from roadtide.operators.borders import copies, neighbours
from roadtide.operators.components import with_component_id
from roadtide.operators.diffusion import ZONES_PER_TILE, interpolate_by_diffusion
from roadtide.operators.joins import Dimension
from roadtide.operators.placement import aggregate_area_totals, build_placements
from roadtide.operators.readings import get_hourly_measures
from roadtide.operators.zoning import get_zone_rings
from roadtide.plans.trends import filter_congested
from roadtide.session import checkpoint, checkpoint_with


def compute_lag_correlations(
    zone_hours: DataFrame,
    zones: DataFrame,
    lags: Sequence[int] = (0, 1, 2),
    min_samples: int = 24,
) -> DataFrame:
    """Correlate each zone's level with each neighbour's later level, at each of ``lags`` (in hours).

    The shifted levels are first pivoted into one column per lag, so all lags share one join.
    """
    hourly_levels = checkpoint(zone_hours.select("c_qu", "hour", "k"))
    shifted_levels = (
        hourly_levels.withColumn("lag", F.explode(F.lit(list(lags))))
        .groupBy(F.col("c_qu").alias("neighbour"), F.expr("hour - lag AS hour"))
        .agg(*(F.expr(f"max(IF(lag = {lag}, k, NULL)) AS after_{lag}") for lag in lags))
    )
    return (
        hourly_levels.join(checkpoint(neighbours(zones)), "c_qu")
        .join(shifted_levels, ["neighbour", "hour"])
        .groupBy("c_qu", "neighbour")
        .agg(F.array(*map(_correlation_at, lags)).alias("by_lag"))
        .select("c_qu", "neighbour", F.inline("by_lag"))
        .filter(F.col("n") >= min_samples)
    )


def events(zone_hours: DataFrame, zones: DataFrame) -> DataFrame:
    """Group congested zone-hours that are adjacent in time or space into events (connected components).

    Each zone's consecutive hours are first collapsed into one episode, which greatly shrinks the graph.
    """
    zone_window = Window.partitionBy("c_qu").orderBy("hour")
    is_consecutive = F.lag("hour").over(zone_window).eqNullSafe(F.col("hour") - 1)
    congested_hours = checkpoint(
        filter_congested(zone_hours)
        .select("c_qu", "hour", "k", is_consecutive.alias("continues"))
        .withColumn(
            "spell", F.when(~F.col("continues"), F.monotonically_increasing_id())
        )
        .withColumn("spell", F.last("spell", ignorenulls=True).over(zone_window))
    )
    edges = (
        congested_hours.selectExpr("c_qu", "hour", "spell AS a")
        .join(neighbours(zones).filter("c_qu < neighbour"), "c_qu")
        .join(
            congested_hours.selectExpr("c_qu AS neighbour", "hour", "spell AS b"),
            ["neighbour", "hour"],
        )
    )
    episodes = congested_hours.groupBy("c_qu", F.col("spell").alias("event")).agg(
        F.min("hour").alias("start"),
        F.max("hour").alias("end"),
        F.count("*").alias("n_hours"),
        F.max("k").alias("peak_k"),
    )
    return (
        with_component_id(episodes, "event", edges)
        .groupBy("event")
        .agg(
            times.hour_start(F.min("start")).alias("first_hour"),
            F.min(F.struct("start", "c_qu"))["c_qu"].alias("first_c_qu"),
            times.hour_start(F.max("end")).alias("last_hour"),
            F.count_distinct("c_qu").alias("n_zones"),
            F.sum("n_hours").alias("n_zone_hours"),
            F.max("peak_k").alias("peak_k"),
        )
        .drop("event")
    )


def fill_empty_zones(
    readings: DataFrame, zones: DataFrame, zones_per_tile: int = ZONES_PER_TILE
) -> DataFrame:
    """Return every zone's mean level for each day with data, interpolating missing values from neighbours."""
    measures = get_hourly_measures(readings).withColumn(
        "reading_date", times.date_of_hour()
    )
    totals = aggregate_area_totals(
        measures, build_placements(readings, zones), "reading_date"
    )
    observed, metrics = checkpoint_with(
        totals.select("c_qu", "reading_date", mean_level().alias("observed_k")),
        days=F.collect_set(F.col("reading_date").cast("string")),
    )
    days = F.lit(sorted(metrics["days"])).cast("array<date>")
    zone_days = zones.select("c_qu", F.explode(days).alias("reading_date"))
    anchor_points = get_zone_rings(zones, "c_qu").selectExpr(
        "c_qu", "ring[0].x AS x", "ring[0].y AS y"
    )
    interpolated = interpolate_by_diffusion(
        zone_days.join(observed, ["c_qu", "reading_date"], "left"),
        neighbours(zones),
        anchor_points,
        zones_per_tile,
    )
    return _propagate_to_duplicates(interpolated, zones).select(
        "c_qu", "reading_date", "observed_k", "hops", "k"
    )


def _propagate_to_duplicates(zone_days: DataFrame, zones: DataFrame) -> DataFrame:
    """Copy each representative zone's values to the shadowed zones with the same geometry."""
    duplicates = copies(zones)
    if duplicates.is_empty:
        return zone_days
    shadowed_zones = duplicates.rows.filter("copy.c_qu != original").select(
        "copy.c_qu", "last_copy"
    )
    representatives = zone_days.withColumnRenamed("c_qu", "last_copy").join(
        shadowed_zones.select("last_copy").distinct(), "last_copy"
    )
    propagated = (
        Dimension(representatives)
        .join_to(shadowed_zones, ["last_copy"])
        .drop("last_copy")
    )
    return zone_days.join(shadowed_zones, "c_qu", "anti").unionByName(propagated)


def _correlation_at(lag: int) -> Column:
    zone_k = f"IF(after_{lag} IS NULL, NULL, k)"
    neighbour_k = f"after_{lag}"
    has_variance_sql = (
        f"min({zone_k}) < max({zone_k}) AND min({neighbour_k}) < max({neighbour_k})"
    )
    pearson_sql = f"try_divide(covar_pop(k, {neighbour_k}), stddev_pop({zone_k}) * stddev_pop({neighbour_k}))"
    return F.expr(f"""struct({lag} AS lag_hours, count({neighbour_k}) AS n,
                   IF({has_variance_sql}, {pearson_sql}, NULL) AS correlation)""")
