"""Approximate aggregations using fixed-size sketches that can be merged across partitions and days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtide.functions import times
from roadtide.operators.joins import is_frequent
from roadtide.operators.placement import aggregate_area_totals, build_placements
from roadtide.operators.quantiles import exact_quantiles
from roadtide.operators.readings import get_hourly_measures
from roadtide.periods import DateLike, to_date
from roadtide.sources.stored import overwrite_partitions

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A theta sketch retains the 2^14 smallest hashes: at most 128 KiB, with a standard error of 0.8%.
SKETCH_BITS = 14

DAILY_SKETCHES_SCHEMA = "n bigint, sensors binary, reading_date date"


def estimate_district_percentiles(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the median, 90th and 99th percentiles of the measure per district and day.

    A reading counts once per placement, but Spark's percentile sketch does not support weights.
    A weighted histogram is used instead, which also gives exact values.
    """
    measures = get_hourly_measures(readings).withColumn(
        "reading_date", times.date_of_hour()
    )
    histogram = aggregate_area_totals(
        measures, build_placements(readings, zones, ["c_ar"]), "reading_date", "measure"
    )
    group_keys = ["c_ar", "reading_date"]
    quantiles = exact_quantiles(histogram, group_keys, PERCENTILES)
    return quantiles.selectExpr(
        *group_keys, "n", *(f"double({name}.low) AS {name}" for name in PERCENTILES)
    )


def store_daily_sketches(readings: DataFrame, path: str) -> None:
    """Write a daily sketch of the sensors with a valid measure, overwriting the affected date partitions.

    Theta sketches depend only on the set of IDs, so duplicates and row order do not affect estimates.
    """
    sketches = (
        get_hourly_measures(readings.filter("iu_ac != ''"))
        .groupBy(times.date_of_hour().alias("reading_date"))
        .agg(
            F.count("*").alias("n"),
            F.theta_sketch_agg("iu_ac", SKETCH_BITS).alias("sensors"),
        )
    )
    overwrite_partitions(sketches.write.format("parquet"), path, ["reading_date"])


def read_daily_sketches(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored sketches, one row per day."""
    return spark.read.schema(DAILY_SKETCHES_SCHEMA).parquet(path)


def estimate_sensors_between(
    sketches: DataFrame, start_date: DateLike, end_date: DateLike
) -> DataFrame:
    """Return one row with the approximate distinct sensor count for an inclusive date range."""
    sketches_in_range = sketches.filter(
        F.col("reading_date").between(to_date(start_date), to_date(end_date))
    )
    merged_sketch = F.theta_union_agg("sensors", SKETCH_BITS)
    return sketches_in_range.agg(
        F.theta_sketch_estimate(merged_sketch).alias("n_sensors")
    )


def estimate_active_sensors(sketches: DataFrame) -> DataFrame:
    """Estimate the daily and trailing 7-day distinct sensor counts for each day with a sketch."""
    is_current_day = F.col("age") == 0
    return (
        sketches.withColumn("age", F.explode(F.expr("sequence(0, 6)")))
        .groupBy(F.date_add("reading_date", "age").alias("reading_date"))
        .agg(
            F.max(F.when(is_current_day, F.col("n"))).alias("n"),
            F.max(F.when(is_current_day, F.theta_sketch_estimate("sensors"))).alias(
                "sensors_day"
            ),
            F.theta_sketch_estimate(F.theta_union_agg("sensors", SKETCH_BITS)).alias(
                "sensors_week"
            ),
        )
        .filter("n IS NOT NULL")
    )


def find_heavy_hitter_sensors(readings: DataFrame, share: float = 0.0075) -> DataFrame:
    """Find the sensors that account for at least ``share`` of all readings with a sensor ID.

    A fixed-size frequency sketch yields a few hundred candidates with no false negatives. Only
    candidates are counted individually, so the shuffle doesn't grow with the number of sensors.
    """
    sensor_ids = readings.filter("iu_ac != ''").select("iu_ac")
    candidate_id = F.when(is_frequent(sensor_ids, ["iu_ac"], share / 2), F.col("iu_ac"))
    counts = sensor_ids.groupBy(candidate_id.alias("iu_ac")).agg(
        F.count("*").alias("n_estimate")
    )
    return (
        counts.agg(
            F.collect_list(F.struct("iu_ac", "n_estimate")).alias("suspects"),
            F.sum("n_estimate").alias("n_total"),
        )
        .select(F.inline("suspects"), "n_total")
        .filter(
            F.col("iu_ac").isNotNull()
            & (F.col("n_estimate") >= share * F.col("n_total"))
        )
    )
