"""Imputation of ``k`` for hours in which a sensor reported but had no usable value.

Such readings usually still include a vehicle count. The estimate starts from the sensor's seasonal
profile and is adjusted by the count's deviation from its typical value, using a slope fitted per sensor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtide.functions import times
from roadtide.functions.text import parse_measure
from roadtide.models.rhythm import (
    baseline,
    error_report,
    clamp,
    with_time_slot,
    with_clipped_level,
    write_report,
)
from roadtide.operators.readings import sensor_hours
from roadtide.periods import DateLike, to_date
from roadtide.session import checkpoint

# Number of training hours at which a sensor's fitted slope is shrunk by half.
SLOPE_PRIOR_HOURS = 24


def impute(readings: DataFrame, holdout_days: Sequence[DateLike] = ()) -> DataFrame:
    """Return ``k_estimate`` for each sensor-hour that has no measurement or falls on a holdout day.

    Measurements from holdout days never affect an estimate. Sensors with no other measurements are excluded.
    """
    flow = parse_measure("flow") if "flow" in readings.columns else F.lit(None)
    is_holdout = times.date_of_hour().isin([to_date(day) for day in holdout_days])
    hourly_df = with_time_slot(
        sensor_hours(readings, F.avg(flow.cast("double")).alias("flow"))
    ).select(
        "iu_ac",
        "hour",
        "hour_of_day",
        "k",
        "flow",
        F.when(~is_holdout, F.col("k")).alias("known"),
    )
    deviations = (
        with_clipped_level(hourly_df, "iu_ac", "known")
        .withColumn("known_flow", F.expr("IF(known IS NULL, NULL, flow)"))
        .withColumns(
            {
                "baseline": baseline("iu_ac", "known"),
                "usual": baseline("iu_ac", "tamed"),
                "extra_flow": F.col("flow") - baseline("iu_ac", "known_flow"),
            }
        )
        .withColumn("extra_k", F.col("tamed") - F.col("usual"))
    )
    sensor_window = Window.partitionBy("iu_ac")
    n = F.regr_count("extra_k", "extra_flow").over(sensor_window)
    slope = (
        F.regr_slope("extra_k", "extra_flow").over(sensor_window)
        * n
        / (n + SLOPE_PRIOR_HOURS)
    )
    estimate = F.col("usual") + F.coalesce(slope * F.col("extra_flow"), F.lit(0))
    clipped_estimate = clamp(
        estimate, F.least("low", "usual"), F.greatest("high", "usual")
    )
    return (
        deviations.withColumn("k_estimate", clipped_estimate)
        .filter("known IS NULL AND baseline IS NOT NULL")
        .select(
            "iu_ac",
            times.hour_start().alias("hour_start"),
            "k",
            "k_estimate",
            "baseline",
        )
    )


def backtest(
    readings: DataFrame, holdout_days: Sequence[DateLike], path: str
) -> DataFrame:
    """Run the imputation and report the model and baseline errors on the holdout days."""
    scored_df = checkpoint(impute(readings, holdout_days))
    write_report(error_report(scored_df, "k_estimate"), path)
    return scored_df.drop("baseline")
