"""Tests that sketches stay within their error bounds and models beat their baselines on held-out days."""

import bisect
import math
import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadtide.functions.times import parse_instant
from roadtide.models import drift, forecast, imputation, next_hour, zone_types
from roadtide.operators.placement import zone_hours
from roadtide.periods import to_instant
from roadtide.plans import sketches
from roadtide.queries import estimates
from roadtide.sources.tables import read_readings_and_zones
from tests.comparing import assert_same_rows, select, collect_sorted_tuples
from tests.made_up import box, make_df, reading, zone


@pytest.fixture(params=["odd_tables", "sample_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def perturb_measures(readings, start, end):
    """Change every digit of the measures timestamped in ``[start, end)``, skipping values that contain ``e``."""
    ts = parse_instant("t_1h")
    should_perturb = (
        (ts >= to_instant(start)) & (ts < to_instant(end)) & ~F.col("k").contains("e")
    )
    perturbed_k = F.translate("k", "0123456789", "5678901234")
    return readings.withColumn(
        "k", F.when(should_perturb, perturbed_k).otherwise(F.col("k"))
    )


def compute_mean_absolute_errors(training, scored):
    """Return the MAE of the scored ``(key, hour, k, estimate)`` rows and of an hour-of-day mean baseline."""
    history = defaultdict(list)
    for key, hour, k in training:
        history[key, hour.hour].append(k)
        history[key].append(k)
    labelled = (row[:4] for row in scored if row[2] is not None)
    rows = [
        (k, estimate, np.mean(history[key, hour.hour] or history[key]))
        for key, hour, k, estimate in labelled
    ]
    k, model_pred, baseline_pred = np.array(rows).T
    return np.abs(model_pred - k).mean(), np.abs(baseline_pred - k).mean()


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, tables):
    groups = select(
        """SELECT c_ar, reading_date, list(measure::DOUBLE ORDER BY measure) FROM placed
           WHERE ts IS NOT NULL AND c_ar IS NOT NULL GROUP BY ALL ORDER BY 1, 2""",
        tables,
    )
    actual = collect_sorted_tuples(estimates.approx_district_percentiles(spark, tables))
    assert [row[:3] for row in actual] == [
        (c_ar, day, len(values)) for c_ar, day, values in groups
    ]
    for (_, _, n, *percentiles), (_, _, values) in zip(actual, groups):
        for q, value in zip((0.5, 0.9, 0.99), percentiles):
            assert value in values
            assert bisect.bisect_left(values, value) <= (q + 0.005) * n + 1
            assert bisect.bisect_right(values, value) >= (q - 0.005) * n - 1


def test_active_sensor_counts_are_exact_at_low_cardinality(spark, tables):
    days = select(
        """SELECT reading_date, count(*), list(DISTINCT iu_ac) FROM typed
           WHERE iu_ac IS NOT NULL AND ts IS NOT NULL AND measure IS NOT NULL GROUP BY 1 ORDER BY 1""",
        tables,
    )

    def count_trailing_week_sensors(end_date):
        return len(
            {
                i
                for day, _, ids in days
                if end_date - timedelta(6) <= day <= end_date
                for i in ids
            }
        )

    expected = [
        (day, n, len(ids), count_trailing_week_sensors(day)) for day, n, ids in days
    ]
    assert (
        collect_sorted_tuples(estimates.approx_active_sensors(spark, tables))
        == expected
    )


def test_high_cardinality_sketch_stays_small_and_ignores_duplicates(spark, tmp_path):
    readings = spark.range(200_000).selectExpr(
        "string(id % 150000) AS iu_ac",
        "IF(id < 100000, '2024-01-01', '2024-01-02') AS t_1h",
        "'1' AS k",
    )
    approx_counts = []
    for df in (readings, readings.union(readings).repartition(3)):
        sketches.store_daily_sketches(df, str(tmp_path))
        sketches_df = sketches.read_daily_sketches(spark, str(tmp_path))
        assert sketches_df.agg(F.max(F.length("sensors"))).first()[0] < 140_000
        approx_counts.append(
            sketches.estimate_sensors_between(
                sketches_df, "2024-01-01", "2024-01-09"
            ).first()[0]
        )
    assert approx_counts[0] == approx_counts[1] == pytest.approx(150_000, rel=0.05)


def test_heavy_hitter_sensors_are_detected_at_high_cardinality(spark):
    sensor_case = "CASE WHEN id < 1000 THEN 'early' WHEN id % 3 = 0 THEN 'hot' WHEN id % 200 = 1 THEN 'brisk'"
    readings = spark.range(0, 100_000, 1, 5).selectExpr(
        f"{sensor_case} ELSE string(id) END AS iu_ac"
    )
    missing_id_df = spark.range(50_000).selectExpr("IF(id % 2 = 0, '', NULL) AS iu_ac")
    actual = collect_sorted_tuples(
        sketches.find_heavy_hitter_sensors(readings.union(missing_id_df))
    )
    assert actual == [("early", 1000, 100_000), ("hot", 33_000, 100_000)]


def test_forecast_beats_hour_of_day_mean_baseline(spark, tables, tmp_path):
    hourly_rows = select(
        "SELECT c_qu, hour_start, k FROM zone_hours ORDER BY ALL", tables
    )
    training = [row for row in hourly_rows if row[1].date() < date(2024, 1, 15)]
    scored = collect_sorted_tuples(
        estimates.forecast_zone_congestion(spark, tables, path=str(tmp_path))
    )

    assert (
        len(scored)
        == len({row[:2] for row in scored})
        == 72 * len({row[0] for row in training})
    )
    assert {row[:3] for row in scored if row[2] is not None} <= set(hourly_rows) - set(
        training
    )
    assert all(
        risk == (3 if k < 0 else bisect.bisect([15, 30, 50], k))
        for *_, k, risk in scored
    )
    model_mae, baseline_mae = compute_mean_absolute_errors(training, scored)
    assert model_mae < baseline_mae
    report = spark.read.json(f"{tmp_path}/report").first()
    assert (report.model_error, report.baseline_error) == pytest.approx(
        (model_mae, baseline_mae)
    )


def test_future_measures_do_not_leak_into_forecast(spark, sample_tables, tmp_path):
    readings, zones = read_readings_and_zones(spark, sample_tables)
    original_df, perturbed_df = (
        forecast.backtest(
            zone_hours(df, zones), "2024-01-15", f"{tmp_path}/{index}"
        ).drop("k")
        for index, df in enumerate(
            [readings, perturb_measures(readings, "2024-01-15", "2025-01-01")]
        )
    )
    assert_same_rows(original_df, perturbed_df)


def test_next_hour_classifier_beats_persistence_baseline(spark, tables, tmp_path):
    predictions = collect_sorted_tuples(
        estimates.predict_next_hour_class(spark, tables, path=str(tmp_path))
    )
    assert [row[:4] for row in predictions] == select(
        """SELECT a.c_qu, a.hour_start, a.risk, b.risk AS risk_next FROM zone_hours a
           LEFT JOIN zone_hours b ON a.c_qu = b.c_qu AND b.hour_start = a.hour_start + INTERVAL 1 HOUR
           WHERE a.hour_start >= '2024-01-15' ORDER BY ALL""",
        tables,
    )
    assert {row[4] for row in predictions} <= {0, 1, 2, 3}
    risk, actual, predicted = np.array(
        [row[2:] for row in predictions if row[3] is not None]
    ).T
    report = spark.read.json(f"{tmp_path}/report").first()
    assert (
        report.model_accuracy
        == (predicted == actual).mean()
        > (risk == actual).mean()
        == report.baseline_accuracy
    )
    assert sum(cell.n for cell in report.confusion) == len(actual)


def test_future_measures_do_not_leak_into_next_hour_predictions(
    spark, sample_tables, tmp_path
):
    readings, zones = read_readings_and_zones(spark, sample_tables)
    cutoff = "2024-01-16T08:00:00"
    original_df, perturbed_df = (
        next_hour.backtest(zone_hours(df, zones), "2024-01-15", f"{tmp_path}/{index}")
        .filter(F.col("hour_start") < to_instant(cutoff))
        .drop("risk_next")
        for index, df in enumerate(
            [readings, perturb_measures(readings, cutoff, "2025-01-01").repartition(5)]
        )
    )
    assert_same_rows(original_df, perturbed_df)


def test_zones_are_assigned_to_the_nearest_centroid(spark, city_tables, tmp_path):
    clustered_df = estimates.cluster_zone_profiles(
        spark, city_tables, str(tmp_path / "first")
    )
    codes, profiles, labels = map(np.array, zip(*sorted(clustered_df.collect())))
    curves = select(
        """SELECT c_qu, list(k ORDER BY hour) FROM
           (SELECT c_qu, hour(hour_start) AS hour, avg(k) AS k FROM zone_hours GROUP BY ALL)
           GROUP BY 1 HAVING count(*) = 24 AND avg(k) > 0 ORDER BY 1""",
        city_tables,
    )
    assert list(codes) == [code for code, _ in curves]
    np.testing.assert_allclose(
        profiles, [np.divide(curve, np.mean(curve)) for _, curve in curves], rtol=1e-10
    )

    centroids = np.array(
        [profiles[labels == cluster_id].mean(0) for cluster_id in range(4)]
    )
    assert (
        np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(1) == labels
    ).all()
    stored_centroids = sorted(spark.read.parquet(f"{tmp_path}/first/centres").collect())
    np.testing.assert_allclose([row.centre for row in stored_centroids], centroids)
    assert [row.n_zones for row in stored_centroids] == list(np.bincount(labels))
    rerun_df = zone_types.cluster_profiles(
        clustered_df.drop("cluster_id").repartition(7), str(tmp_path / "again")
    )
    assert sorted(rerun_df.collect()) == sorted(clustered_df.collect())


@pytest.mark.parametrize("distinct", [0, 1, 4])
def test_cluster_count_matches_distinct_profile_count(spark, tmp_path, distinct):
    rows = [
        (f"{i} {copy}", [1 + 10.0**-i] + [1.0] * 23)
        for i in range(distinct)
        for copy in range(1 + 30 * (i == 0))
    ]
    profiles = spark.createDataFrame(rows, "c_qu string, profile array<double>")
    assert (
        zone_types.cluster_profiles(profiles, str(tmp_path))
        .select("cluster_id")
        .distinct()
        .count()
        == distinct
    )


def test_imputation_beats_hour_of_day_mean_baseline(spark, tables, tmp_path):
    hourly_rows = select("SELECT * FROM sensor_hours ORDER BY ALL", tables)
    held_out_dates = {date(2024, 1, 10), date(2024, 1, 13)}
    training = {
        row
        for row in hourly_rows
        if row[2] is not None and row[1].date() not in held_out_dates
    }
    trained_ids = {row[0] for row in training}
    scored = collect_sorted_tuples(
        estimates.impute_missing_measures(spark, tables, path=str(tmp_path))
    )

    assert [row[:3] for row in scored] == [
        row for row in hourly_rows if row not in training and row[0] in trained_ids
    ]
    assert all(math.isfinite(row[3]) for row in scored)
    model_mae, baseline_mae = compute_mean_absolute_errors(training, scored)
    assert model_mae < baseline_mae
    report = spark.read.json(f"{tmp_path}/report").first()
    assert (report.model_error, report.baseline_error) == pytest.approx(
        (model_mae, baseline_mae)
    )


def test_held_out_measures_do_not_leak_into_imputation(spark, odd_tables):
    readings, _ = read_readings_and_zones(spark, odd_tables)
    perturbed_df = perturb_measures(readings, "2024-01-10", "2024-01-11")
    assert_same_rows(
        *(
            imputation.impute(df, ["2024-01-10"]).drop("k")
            for df in (readings, perturbed_df)
        )
    )


def test_drift_is_distinguished_from_shared_trends_outlier_days_and_clock_resets(spark):
    rng = random.Random(10)
    sensor_gains = {
        "rises": lambda day: 1 + day / 15,
        "sinks": lambda day: 1 - day / 35,
        "dies at the end": lambda day: day < 19,
        **{f"steady {index}": lambda day: 1 for index in range(9)},
    }
    readings = [
        reading("rises", "junk", 1),
        reading(None, 0, 1),
        reading("brief", 0, 1),
        reading("rises", 3, -99),
    ]
    readings += [
        reading("mute", 0, None),
        *(reading("rises", f"2000-01-01T0{hour}:00:00Z", 70) for hour in range(8)),
    ]
    for index, (sensor, gain) in enumerate(sensor_gains.items()):
        for hour in range(21 * 24):
            shared_signal = (1 + hour / 400) * (8 + 5 * math.sin(hour * math.pi / 12))
            measure = shared_signal * gain(hour / 24) * rng.lognormvariate(0, 0.3)
            readings.append(
                reading(sensor, hour, round(measure, 2), f"0.5, {index % 3 + 0.5}")
            )
    zones = [zone(str(x), x, box(x, 0), [None, "1", "1"][x]) for x in range(3)]
    results = drift.assess_drift(
        make_df(spark, "readings", readings), make_df(spark, "zones", zones)
    ).collect()

    assert sorted(row.iu_ac for row in results) == sorted(
        [*sensor_gains, "brief", "mute"]
    )
    assert {
        row.iu_ac: row.n_days for row in results if row.status == "too_little_data"
    } == {"brief": 1, "mute": 0}
    upward, downward = sorted(row for row in results if row.drifting)
    assert (upward.iu_ac, downward.iu_ac) == ("rises", "sinks")
    assert (
        upward.drift_factor == pytest.approx(2.3, rel=0.25)
        and upward.corrected_k < upward.zone_k
    )
    assert (
        downward.drift_factor == pytest.approx(0.43, rel=0.25)
        and downward.corrected_k > downward.zone_k
    )
