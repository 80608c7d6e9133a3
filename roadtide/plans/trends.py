"""Time series analysis of traffic per zone.

All functions take *zone-hours* (:func:`roadtide.operators.placement.zone_hours`). A zone has one
row per hour regardless of its reading count, so hot zones cannot skew the window partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtide.functions import times
from roadtide.functions.levels import ORANGE, exact_mean_sort_key
from roadtide.operators.ordering import aggregate_consecutive_hours
from roadtide.periods import DateLike, to_hour_number

# Three standard deviations expressed in median absolute deviations (MADs), assuming a normal distribution.
OUTLIER_THRESHOLD_MADS = 4.4478
MIN_DIFFERENCE = 1e-6


def filter_congested(zone_hours: DataFrame) -> DataFrame:
    """Return the zone-hours classified as orange or red."""
    return zone_hours.filter(F.col("risk") >= ORANGE)


def compute_daily_summary(zone_hours: DataFrame) -> DataFrame:
    """Compute the mean hourly level, earliest peak hour and congested hour count per zone and day."""
    hourly_levels = zone_hours.withColumn("reading_date", times.date_of_hour())
    peak_window = Window.partitionBy("c_qu", "reading_date").orderBy(
        exact_mean_sort_key().desc(), "hour"
    )
    return (
        hourly_levels.withColumn("is_peak", F.row_number().over(peak_window) == 1)
        .groupBy("c_qu", "reading_date")
        .agg(
            F.count("*").cast("int").alias("n_hours"),
            F.avg("k").alias("mean_k"),
            F.max("k").alias("peak_k"),
            F.max(F.when(F.col("is_peak"), times.hour_of_day())).alias("peak_hour"),
            F.count_if(F.col("risk") >= ORANGE).cast("int").alias("n_congested"),
        )
    )


def build_hourly_grid(
    zone_hours: DataFrame, zones: DataFrame, start_date: DateLike, end_date: DateLike
) -> DataFrame:
    """Return one row per zone and hour in the inclusive date range, forward-filling the last known level.

    Each observed hour is exploded up to the zone's next one, which avoids building and joining a grid.
    A null sentinel row one hour before the range starts each zone's series.
    """
    start_hour = to_hour_number(start_date)
    end_hour = to_hour_number(end_date) + times.DAY_HOURS
    observed = zone_hours.filter(
        F.col("hour").between(start_hour, end_hour - 1)
    ).select("c_qu", "hour", "k")
    sentinel_rows = zones.select(
        "c_qu", F.lit(start_hour - 1).cast("bigint").alias("hour")
    )
    next_observed_hour = F.lead("hour", default=end_hour).over(
        Window.partitionBy("c_qu").orderBy("hour")
    )
    return (
        observed.unionByName(sentinel_rows, allowMissingColumns=True)
        .withColumn("span", (next_observed_hour - F.col("hour")).cast("int"))
        .withColumn("age", F.explode(F.expr("sequence(0, span - 1)")))
        .filter(f"hour + age >= {start_hour}")
        .select(
            "c_qu",
            times.hour_start(F.expr("hour + age")).alias("hour_start"),
            F.expr("IF(age = 0, k, NULL) AS k"),
            F.col("k").alias("last_k"),
            F.expr("IF(k IS NULL, NULL, age) AS age_hours"),
        )
    )


def find_congestion_episodes(zone_hours: DataFrame, min_hours: int = 3) -> DataFrame:
    """Find runs of consecutive congested hours per zone. An hour without data ends the run."""
    return aggregate_consecutive_hours(
        filter_congested(zone_hours), "c_qu", min_hours, F.max("k").alias("peak_k")
    )


def class_transitions(
    zone_hours: DataFrame, n_partitions: int | None = None
) -> DataFrame:
    """Compute hour-to-hour transition frequencies between congestion classes per district (``c_ar``).

    ``n_partitions`` sets the parallelism of the per-zone sort and defaults to the session's shuffle partitions.
    """
    classes = zone_hours.filter("c_ar IS NOT NULL").select(
        "c_qu", "c_ar", "hour", "risk"
    )
    partitioned = classes.repartition(n_partitions, "c_qu") if n_partitions else classes
    zone_window = Window.partitionBy("c_qu").orderBy("hour")
    has_next_hour = F.lead("hour").over(zone_window) == F.col("hour") + 1
    source_class_window = Window.partitionBy("c_ar", "risk_from")
    return (
        partitioned.withColumn(
            "risk_to", F.when(has_next_hour, F.lead("risk").over(zone_window))
        )
        .filter("risk_to IS NOT NULL")
        .groupBy("c_ar", F.col("risk").alias("risk_from"), "risk_to")
        .agg(F.count("*").alias("n"))
        .withColumn("share", F.col("n") / F.sum("n").over(source_class_window))
    )


def compute_rolling_24h_stats(zone_hours: DataFrame) -> DataFrame:
    """Compute the rolling mean and maximum over the 24 clock hours ending with each zone-hour."""
    rolling_window = (
        Window.partitionBy("c_qu").orderBy("hour").rangeBetween(1 - times.DAY_HOURS, 0)
    )
    return zone_hours.select(
        "c_qu",
        times.hour_start().alias("hour_start"),
        "k",
        F.count("*").over(rolling_window).cast("int").alias("n_hours"),
        F.avg("k").over(rolling_window).alias("mean_24h"),
        F.max("k").over(rolling_window).alias("max_24h"),
    )


def compare_week_over_week(zone_hours: DataFrame) -> DataFrame:
    """Compare each zone's daily mean with the same day a week earlier, using only hours present in both."""
    hour_of_week_window = Window.partitionBy(
        "c_qu", F.pmod("hour", F.lit(times.WEEK_HOURS))
    ).orderBy("hour")
    has_previous_week = (
        F.lag("hour").over(hour_of_week_window) == F.col("hour") - times.WEEK_HOURS
    )
    # Use a relative tolerance: positive and negative levels that cancel leave floating-point error, not zero.
    is_positive = F.avg("earlier") > 1e-14 * F.avg(F.abs("earlier"))
    return (
        zone_hours.withColumn(
            "earlier", F.when(has_previous_week, F.lag("k").over(hour_of_week_window))
        )
        .filter("earlier IS NOT NULL")
        .groupBy("c_qu", times.date_of_hour().alias("reading_date"))
        .agg(
            F.count("*").cast("int").alias("n_hours"),
            F.avg("k").alias("k_now"),
            F.avg("earlier").alias("k_week_before"),
            F.when(is_positive, F.avg("k") / F.avg("earlier")).alias("ratio"),
        )
    )


def find_outlier_hours(
    zone_hours: DataFrame,
    threshold_mads: float = OUTLIER_THRESHOLD_MADS,
    min_peers: int = 5,
) -> DataFrame:
    """Find zone-hours far from their peer group's median (same zone, hour of day and weekend flag).

    Dispersion is measured by the median absolute deviation (MAD), which is robust to outliers.
    """
    peer_window = Window.partitionBy("c_qu", "hour_of_day", "weekend")
    deviation = F.abs(F.col("k") - F.col("usual_k"))
    return (
        zone_hours.withColumns(
            {"hour_of_day": times.hour_of_day(), "weekend": times.is_weekend()}
        )
        .withColumns(
            {
                "n_peers": F.count("*").over(peer_window),
                "usual_k": F.median("k").over(peer_window),
            }
        )
        .filter(F.col("n_peers") >= min_peers)
        .withColumn("spread", F.median(deviation).over(peer_window))
        .filter(deviation > threshold_mads * F.col("spread") + MIN_DIFFERENCE)
        .select("c_qu", times.hour_start().alias("hour_start"), "k", "usual_k")
    )
