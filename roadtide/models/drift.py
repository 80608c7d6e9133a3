"""Detection of sensors that gradually drift relative to nearby sensors.

Each sensor-day is expressed as an *index*: the log ratio of the sensor's level to its own typical level.
Weather, holidays and road works shift the indices of nearby sensors together. The residual after
subtracting the peer index should be flat, so a sustained trend in it indicates drift.

The slope is a median of pairwise slopes between days (Theil, 1950), weighted by observed hours. The time span
and dispersion also use medians, so the result is robust to short faults and to days misdated by a clock reset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtide.functions import times
from roadtide.functions.levels import congestion_class
from roadtide.operators.columns import with_columns_evaluated_once
from roadtide.operators.joins import Dimension
from roadtide.operators.placement import build_placements
from roadtide.operators.readings import sensor_hours
from roadtide.session import checkpoint

# Cap on the absolute daily index, so that a temporarily stuck or dead sensor isn't mistaken for a trend.
INDEX_LIMIT = 1.0
# Prior weight of the enclosing area, as an equivalent number of peers in the zone or district.
WIDER_AREA_WEIGHT = 3

# Converts a median absolute deviation (MAD) to a standard deviation for normally distributed values.
_MAD_SCALE_FACTOR = 1.4826
_SENSOR_KEYS = ["iu_ac", "c_qu"]


def assess_drift(
    readings: DataFrame,
    zones: DataFrame,
    min_days: int = 10,
    min_factor: float = 1.5,
    min_score: float = 5.0,
) -> DataFrame:
    """Return one row per sensor and assigned zone, with its drift ``status``.

    ``drift_factor`` is the sensor's multiplicative change relative to its peers over the observed period, and
    ``score`` is that trend in standard errors; both require three days of data. The status is ``drifting`` if
    both reach their thresholds in either direction, ``steady`` if not, and ``too_little_data`` with fewer
    than ``min_days`` days. ``zone_k`` and ``zone_risk`` describe the zone on the sensor's last day;
    ``corrected_k`` and ``corrected_risk`` are the same values with this sensor's trend removed.
    """
    placements = build_placements(readings, zones, ["c_qu", "c_ar"])
    histories = (
        _with_peer_index(_aggregate_sensor_days(readings, placements))
        .groupBy(*_SENSOR_KEYS)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(day, index - peer_index AS residual, n_hours))) AS days"
            ),
            F.expr("max_by(zone_total / zone_n, day) AS zone_k"),
            F.expr("max_by(total / zone_n, day) AS own_part"),
        )
    )
    is_drifting = (
        F.greatest("drift_factor", 1 / F.col("drift_factor")) >= min_factor
    ) & (F.abs("score") >= min_score)
    has_too_few_days = F.col("n_days") < max(min_days, 3)
    status = (
        F.when(has_too_few_days, "too_little_data")
        .when(is_drifting, "drifting")
        .otherwise("steady")
    )
    return (
        placements.rows.join(_with_trend(histories), _SENSOR_KEYS, "left")
        .fillna(0, ["n_days"])
        .withColumns(
            {
                "status": status,
                "corrected_k": F.expr("zone_k - own_part * (1 - 1 / drift_factor)"),
            }
        )
        .select(
            *_SENSOR_KEYS,
            "n_days",
            "status",
            "drift_factor",
            "score",
            F.expr("status = 'drifting' AS drifting"),
            "zone_k",
            "corrected_k",
            *(
                F.when(
                    F.col(f"{prefix}_k").isNotNull(),
                    congestion_class(f"{prefix}_k", None),
                ).alias(f"{prefix}_risk")
                for prefix in ("zone", "corrected")
            ),
        )
    )


def _with_trend(histories: DataFrame) -> DataFrame:
    """Add ``n_days``, ``drift_factor`` and ``score``. Slopes are computed at three lags, not for all pairs of days."""
    slopes_sql = """flatten(transform(transform(array(1 / 3, 1 / 2, 2 / 3), part -> int(ceil(part * size(days)))),
        lag -> zip_with(slice(days, 1, size(days) - lag), slice(days, lag + 1, size(days)), (a, b) ->
            struct((b.residual - a.residual) / (b.day - a.day) AS slope, least(a.n_hours, b.n_hours) AS n_hours))))"""
    detrended_sql = "item.residual - slope * (item.day - middle)"
    df = with_columns_evaluated_once(
        histories,
        slope=_weighted_median(slopes_sql, "item.slope"),
        middle=_weighted_median("days", "item.day"),
    )
    df = with_columns_evaluated_once(
        df,
        span=4 * _weighted_median("days", "abs(item.day - middle)"),
        level=_weighted_median("days", detrended_sql),
    )
    df = with_columns_evaluated_once(
        df,
        scatter=_MAD_SCALE_FACTOR
        * _weighted_median("days", f"abs({detrended_sql} - level)"),
    )
    log_drift_sql = f"IF(size(days) < 3, NULL, least(greatest(slope * span, {-4 * INDEX_LIMIT}), {4 * INDEX_LIMIT}))"
    return df.selectExpr(
        *histories.columns,
        "size(days) AS n_days",
        f"exp({log_drift_sql}) AS drift_factor",
        f"{log_drift_sql} * sqrt((size(days) - 2) / 12) / greatest(scatter, 1e-6) AS score",
    )


def _weighted_median(array_sql: str, value_sql: str) -> Column:
    """Return the median of ``value_sql`` evaluated for each ``item`` of an array, weighted by ``item.n_hours``."""
    sorted_values_sql = f"sort_array(flatten(transform({array_sql}, item -> array_repeat({value_sql}, item.n_hours))))"
    median_sql = "(get(sorted, int((size(sorted) - 1) / 2)) + get(sorted, int(size(sorted) / 2))) / 2"
    return F.expr(f"transform(array({sorted_values_sql}), sorted -> {median_sql})[0]")


def _aggregate_sensor_days(readings: DataFrame, placements: Dimension) -> DataFrame:
    """Compute the daily ``index`` of each sensor assigned to a zone, with its ``n`` and ``total`` per zone.

    Negative hourly levels count as zero traffic in the index.
    """
    index_sql = f"least(greatest(ln((sum(level) + 1) / (sum(usual) + 1)), -{INDEX_LIMIT}), {INDEX_LIMIT})"
    sensor_days = (
        sensor_hours(readings)
        .filter("n > 0")
        .withColumns(
            {"hour_of_day": times.hour_of_day(), "level": F.greatest("k", F.lit(0.0))}
        )
        .repartition("iu_ac")
        .withColumn(
            "usual", F.avg("level").over(Window.partitionBy("iu_ac", "hour_of_day"))
        )
        .groupBy("iu_ac", F.unix_date(times.date_of_hour()).alias("day"))
        .agg(
            F.expr(index_sql).alias("index"),
            F.count("*").cast("int").alias("n_hours"),
            F.sum("n").alias("n"),
            F.expr("sum(k * n) AS total"),
        )
    )
    joined_df = sensor_days.join(placements.hinted(), "iu_ac")
    return checkpoint(
        joined_df.selectExpr(
            *_SENSOR_KEYS,
            "c_ar",
            "day",
            "index",
            "n_hours",
            "n * weight AS n",
            "total * weight AS total",
        )
    )


def _with_peer_index(sensor_days: DataFrame) -> DataFrame:
    """Add the hour-weighted mean index of the zone's other sensors, shrunk towards the district and global means."""
    df = sensor_days.withColumn("peer_index", F.lit(0.0))
    for area_keys, prior_weight in (
        ([], 1e-9),
        (["c_ar"], WIDER_AREA_WEIGHT),
        (["c_qu"], WIDER_AREA_WEIGHT),
    ):
        area_totals = sensor_days.groupBy("day", *area_keys).agg(
            F.struct(
                F.expr("sum(index * n_hours / 24) AS index"),
                F.expr("sum(n_hours / 24) AS sensors"),
                F.sum("n").alias("n"),
                F.sum("total").alias("total"),
            ).alias("area")
        )
        peer_mean_sql = f"(area.index - index * n_hours / 24 + {prior_weight} * peer_index) / (area.sensors - n_hours / 24 + {prior_weight})"
        df = Dimension(area_totals).join_to(
            df.drop("area"), ["day", *area_keys], "left", history=sensor_days
        )
        df = df.withColumn(
            "peer_index", F.expr(f"coalesce({peer_mean_sql}, peer_index)")
        )
    return df.withColumns(
        {"zone_n": F.col("area.n"), "zone_total": F.col("area.total")}
    )
