"""One-hour-ahead prediction of each zone's congestion class.

A linear model predicts the next level from the last two levels and the zone's averages for the same time
on previous days. Classes rarely change, so a change is only predicted when the predicted level falls
outside the current class by a margin, which is also tuned during training.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtide.functions import times
from roadtide.functions.levels import congestion_class
from roadtide.models.rhythm import with_time_slot, write_report
from roadtide.operators.joins import estimate_partitions_and_hot_keys
from roadtide.periods import DateLike, to_hour_number
from roadtide.session import checkpoint

FEATURES = ("level", "last_level", "usual_now", "usual_next")
MARGINS = (0.5, 1.0, 2.0, 4.0, 8.0)
MODEL_SCHEMA = "intercept double, weights array<double>, margin double"

# Levels are clipped to the sensors' range, so that a single outlier can't distort the fit.
MAX_LEVEL = 100
# Class changes are only predicted if they beat the persistence baseline by this many standard errors.
MIN_Z_SCORE = 2.0


def with_features(zone_hours: DataFrame) -> DataFrame:
    """Add the features, which use no future data, and the labels ``next_level`` and ``risk_next``."""
    zone_window = Window.partitionBy("c_qu").orderBy("hour")
    has_prev = F.lag("hour").over(zone_window) == F.col("hour") - 1
    has_next = F.lead("hour").over(zone_window) == F.col("hour") + 1

    def average_over_previous_days(value: Column) -> Column:
        means = (
            F.avg(value).over(
                Window.partitionBy("c_qu", *slot_keys)
                .orderBy("hour")
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            for slot_keys in (["hour_of_day", "weekend"], ["hour_of_day"])
        )
        return F.coalesce(*means, "level")

    return (
        with_time_slot(zone_hours)
        .withColumn("level", F.expr(f"least(greatest(k, 0), {MAX_LEVEL})"))
        .withColumns(
            {
                "last_level": F.when(
                    has_prev, F.lag("level").over(zone_window)
                ).otherwise(F.col("level")),
                "next_level": F.when(has_next, F.lead("level").over(zone_window)),
                "risk_next": F.when(has_next, F.lead("risk").over(zone_window)),
            }
        )
        .withColumns(
            {
                "usual_now": average_over_previous_days(
                    F.expr("IF(next_level IS NULL, NULL, level)")
                ),
                "usual_next": average_over_previous_days(F.col("next_level")),
            }
        )
        .select("c_qu", "hour", "risk", *FEATURES, "next_level", "risk_next")
    )


def train(examples: DataFrame, path: str) -> None:
    """Fit the weights and margin on the output of :func:`with_features`, and save them under a new ``path``."""
    examples = examples.filter("next_level IS NOT NULL")
    intercept = 0.0
    weights = [0.0] * len(FEATURES)
    margin = math.inf
    if not examples.isEmpty():
        train_df = examples.select(
            "next_level", array_to_vector(F.array(*FEATURES)).alias("features")
        )
        regression = LinearRegression(labelCol="next_level", solver="normal").fit(
            train_df
        )
        # Round for reproducibility: the last digits depend on floating-point summation order.
        intercept, *weights = (
            round(float(w), 6) for w in (regression.intercept, *regression.coefficients)
        )
        margin = _select_best_margin(
            examples.withColumn("guess", _linear_prediction(intercept, weights))
        )
    model = examples.sparkSession.range(1).select(
        F.lit(intercept).alias("intercept"),
        F.lit(weights).alias("weights"),
        F.lit(margin).alias("margin"),
    )
    model.write.parquet(f"{path}/model")


def predict(examples: DataFrame, path: str) -> DataFrame:
    """Add ``risk_predicted`` to the output of :func:`with_features` using the saved model."""
    model = (
        examples.sparkSession.read.schema(MODEL_SCHEMA).parquet(f"{path}/model").first()
    )
    scored_df = examples.withColumn(
        "guess", _linear_prediction(model.intercept, model.weights)
    )
    return scored_df.withColumn(
        "risk_predicted", _predicted_class(F.lit(model.margin))
    ).drop("guess")


def backtest(zone_hours: DataFrame, cutoff: DateLike, path: str) -> DataFrame:
    """Train on data before ``cutoff``, predict from ``cutoff`` onwards, and write an accuracy report."""
    first_test_hour = to_hour_number(cutoff)
    levels = checkpoint(zone_hours.select("c_qu", "hour", "k", "risk"))
    n_partitions, _ = estimate_partitions_and_hot_keys(levels, ["c_qu"])
    examples = checkpoint(with_features(levels.repartition(n_partitions, "c_qu")))
    train(examples.filter(F.col("hour") + 1 < first_test_hour), path)
    predictions = predict(examples.filter(F.col("hour") >= first_test_hour), path)
    write_report(_accuracy_report(predictions), path)
    hour_start = times.hour_start().alias("hour_start")
    return predictions.select("c_qu", hour_start, "risk", "risk_next", "risk_predicted")


def _linear_prediction(intercept: float, weights: list[float]) -> Column:
    return sum(
        (F.col(name) * weight for name, weight in zip(FEATURES, weights)),
        F.lit(intercept),
    )


def _predicted_class(margin: Column) -> Column:
    """Return the class closest to the current one among those within ``margin`` of the predicted level (``guess``)."""
    min_class, max_class = (
        congestion_class(F.greatest(level, F.lit(0)), None)
        for level in (F.col("guess") - margin, F.col("guess") + margin)
    )
    return F.least(F.greatest("risk", min_class), max_class)


def _select_best_margin(scored_df: DataFrame) -> float:
    """Return the margin with the best z-score against the persistence baseline, or infinity if none is significant."""
    gain = F.expr("int(predicted = risk_next) - int(risk = risk_next)")
    best = (
        scored_df.withColumn("margin", F.explode(F.lit(list(MARGINS))))
        .withColumn("predicted", _predicted_class(F.col("margin")))
        .groupBy("margin")
        .agg((F.sum(gain) / F.sqrt(F.sum(F.abs(gain)) + 1)).alias("certainty"))
        .orderBy(F.desc("certainty"), "margin")
        .first()
    )
    return best.margin if best.certainty >= MIN_Z_SCORE else math.inf


def _accuracy_report(predictions: DataFrame) -> DataFrame:
    return (
        predictions.filter("risk_next IS NOT NULL")
        .groupBy("risk_next", "risk_predicted")
        .agg(
            F.count("*").alias("n"), F.expr("count_if(risk = risk_next) AS n_unchanged")
        )
        .selectExpr(
            "sum(IF(risk_predicted = risk_next, n, 0)) / sum(n) AS model_accuracy",
            "sum(n_unchanged) / sum(n) AS baseline_accuracy",
            "array_sort(collect_list(struct(risk_next, risk_predicted, n))) AS confusion",
        )
    )
