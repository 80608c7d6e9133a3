"""Multi-day forecasts of each zone's hourly level, based on its weekly seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtide.functions import times
from roadtide.functions.levels import congestion_class
from roadtide.models.rhythm import (
    baseline,
    error_report,
    clamp,
    with_time_slot,
    with_clipped_level,
    write_report,
)
from roadtide.operators.joins import estimate_partitions_and_hot_keys
from roadtide.periods import DateLike, to_hour_number
from roadtide.session import checkpoint

MODEL_SCHEMA = (
    "c_qu string, hour_of_day int, weekend boolean, baseline double, usual double"
)

# Weight of the prior derived from the other time slots, as an equivalent number of observations.
PRIOR_WEIGHT = 10


def train(zone_hours: DataFrame, path: str) -> None:
    """Fit each zone's expected level in all 48 time slots, observed or not, and save it under a new ``path``."""
    all_slots = (
        zone_hours.select("c_qu")
        .distinct()
        .withColumn("hour_of_day", F.expr("explode(sequence(0, 23))"))
        .withColumn("weekend", F.expr("explode(array(false, true))"))
    )
    observations = with_time_slot(zone_hours).select(*all_slots.columns, "k")
    n_partitions, _ = estimate_partitions_and_hot_keys(zone_hours, ["c_qu"])
    model = _with_seasonality(
        observations.unionByName(all_slots, allowMissingColumns=True).repartition(
            n_partitions, "c_qu"
        )
    )
    model.filter("k IS NULL").drop("k").write.parquet(f"{path}/model")


def forecast(
    spark: SparkSession, path: str, start: DateLike, horizon_hours: int
) -> DataFrame:
    """Use the saved model to predict ``k_forecast`` and the congestion class per zone and hour from ``start``."""
    start_hour = to_hour_number(start)
    first_slot_hour_sql = (
        f"{start_hour}L + pmod(hour_of_day - {start_hour}, {times.DAY_HOURS})"
    )
    return (
        spark.read.schema(MODEL_SCHEMA)
        .parquet(f"{path}/model")
        .withColumn(
            "day", F.expr(f"explode(sequence(0, {horizon_hours // times.DAY_HOURS}))")
        )
        .withColumn("hour", F.expr(f"{first_slot_hour_sql} + day * {times.DAY_HOURS}"))
        .filter(
            (F.col("hour") < start_hour + horizon_hours)
            & (F.col("weekend") == times.is_weekend())
        )
        .select(
            "c_qu",
            "hour",
            "baseline",
            F.col("usual").alias("k_forecast"),
            congestion_class("usual", None).alias("risk_forecast"),
        )
    )


def backtest(
    zone_hours: DataFrame, cutoff: DateLike, path: str, horizon_hours: int = 72
) -> DataFrame:
    """Train on data before ``cutoff``, forecast from ``cutoff``, and report the errors against the actual ``k``."""
    levels = checkpoint(zone_hours.select("c_qu", "hour", "k"))
    is_train = F.col("hour") < to_hour_number(cutoff)
    train(levels.filter(is_train), path)
    predictions = forecast(zone_hours.sparkSession, path, cutoff, horizon_hours)
    scored_df = checkpoint(
        predictions.join(levels.filter(~is_train), ["c_qu", "hour"], "left")
    )
    write_report(error_report(scored_df, "k_forecast"), path)
    hour_start = times.hour_start().alias("hour_start")
    return scored_df.select("c_qu", hour_start, "k", "k_forecast", "risk_forecast")


def _with_seasonality(slots: DataFrame) -> DataFrame:
    """Add the ``baseline`` and the expected level (``usual``) of each row's time slot, fitted on non-null ``k``.

    The prior is the zone's daily profile scaled to the day type (weekday or weekend). It is blended
    with the slot's own median, weighted by the slot's observation count.
    """
    day_type_window = Window.partitionBy("c_qu", "weekend")
    slot_window = Window.partitionBy("c_qu", "weekend", "hour_of_day")
    ratio = F.try_divide(
        F.sum("tamed").over(day_type_window),
        F.sum(F.expr("IF(k IS NULL, 0, curve)")).over(day_type_window),
    )
    prior = F.col("curve") * F.coalesce(clamp(ratio, 0.25, 2.0), F.lit(1))
    n = F.count("k").over(slot_window)
    median = F.coalesce(F.median("tamed").over(slot_window), F.lit(0))
    expected_level = (n * median + PRIOR_WEIGHT * prior) / (n + PRIOR_WEIGHT)
    return (
        with_clipped_level(slots, "c_qu", "k")
        .withColumns(
            {"baseline": baseline("c_qu", "k"), "curve": baseline("c_qu", "tamed")}
        )
        .select(*slots.columns, "baseline", expected_level.alias("usual"))
    )
