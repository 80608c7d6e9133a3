"""Small test cases with expected results calculated by hand, independently of the queries' SQL."""

from datetime import date, datetime

import pytest

from roadtide.operators.placement import build_placements, zone_hours
from roadtide.plans import coverage, outlines, sensors, trends
from roadtide.queries import steps
from roadtide.session import checkpoint
from tests import brute_force
from tests.comparing import collect_sorted_tuples
from tests.made_up import (
    HOUR,
    START,
    box,
    make_df,
    reading,
    make_wavy_circle,
    write_tables,
    zone,
)

MONDAY = date(2024, 1, 1)
TWO_ZONES = [zone("2", 1, box(0, 0), "north"), zone("10", 2, box(1, 0), "north")]
POINT_IN_SECOND_ZONE = "0.5, 1.5"


def collect_with_hour_offsets(df):
    """Collect sorted rows, converting each timestamp to hours since ``START``."""

    def to_hour_offset(value):
        return (
            (value - START.replace(tzinfo=None)) // HOUR
            if isinstance(value, datetime)
            else value
        )

    return [tuple(map(to_hour_offset, row)) for row in collect_sorted_tuples(df)]


def make_zone_hours(spark, levels):
    readings_df = make_df(
        spark, "readings", [reading("a", hour, k) for hour, k in levels]
    )
    return checkpoint(
        zone_hours(readings_df, make_df(spark, "zones", TWO_ZONES), ["c_qu", "c_ar"])
    )


@pytest.fixture(scope="module")
def morning(spark):
    """Hourly levels for one zone with risk classes green, orange, red and orange, then a missing hour, then red."""
    return make_zone_hours(spark, [(0, 5), (0, 15), (1, 30), (2, 60), (3, 40), (5, 60)])


def test_daily_summary_breaks_peak_ties_by_earliest_hour(morning):
    assert collect_sorted_tuples(trends.compute_daily_summary(morning)) == [
        ("2", MONDAY, 5, 40.0, 60.0, 2, 4)
    ]


def test_missing_hour_ends_episode_and_produces_no_transition(morning):
    assert collect_with_hour_offsets(trends.find_congestion_episodes(morning)) == [
        ("2", 1, 3, 3, 60.0)
    ]
    assert [
        row[1:] for row in collect_sorted_tuples(trends.class_transitions(morning))
    ] == [(0, 2, 1, 1), (2, 3, 1, 1), (3, 2, 1, 1)]


def test_hourly_grid_forward_fills_gaps(spark, morning):
    grid = collect_with_hour_offsets(
        trends.build_hourly_grid(
            morning, make_df(spark, "zones", TWO_ZONES), MONDAY, MONDAY
        )
    )
    assert grid[:24] == [("10", hour, None, None, None) for hour in range(24)]
    assert grid[27:30] == [
        ("2", 3, 40.0, 40.0, 0),
        ("2", 4, None, 40.0, 1),
        ("2", 5, 60.0, 60.0, 0),
    ]
    assert grid[47:] == [("2", 23, None, 60.0, 18)]


def test_rolling_and_weekly_stats_use_time_offsets_not_row_offsets(spark):
    hourly_df = make_zone_hours(
        spark, [(0, 40), (23, 10), (24, 20), (168, 10), (170, 99), (191, 15)]
    )
    assert collect_with_hour_offsets(trends.compute_rolling_24h_stats(hourly_df))[
        1:3
    ] == [("2", 23, 10.0, 2, 25.0, 40.0), ("2", 24, 20.0, 2, 15.0, 20.0)]
    assert collect_sorted_tuples(trends.compare_week_over_week(hourly_df)) == [
        ("2", date(2024, 1, 8), 2, 12.5, 25.0, 0.5)
    ]


def test_outlier_detection_compares_weekdays_only_with_weekdays(spark):
    hourly_df = make_zone_hours(
        spark, [(24 * day + 8, k) for day, k in enumerate([10, 11, 12, 13, 30, 90])]
    )
    assert collect_with_hour_offsets(trends.find_outlier_hours(hourly_df)) == [
        ("2", 104, 30.0, 12.0)
    ]


def test_outages_gap_interpolation_and_stuck_periods(spark):
    levels = [(0, 10), (1, ""), (4, 30), *((hour, 7) for hour in range(9, 15))]
    readings_df = make_df(
        spark, "readings", [reading("a", hour, k) for hour, k in levels]
    )
    assert collect_with_hour_offsets(sensors.find_outages(readings_df)) == [
        ("a", 1, 3, 3, 1),
        ("a", 5, 8, 4, 0),
    ]
    interpolated_df = (
        sensors.interpolate_gaps(readings_df).filter("filled").select("hour_start", "k")
    )
    assert collect_with_hour_offsets(interpolated_df) == [
        (1, 15.0),
        (2, 20.0),
        (3, 25.0),
    ]
    assert collect_with_hour_offsets(sensors.find_stuck_periods(readings_df)) == [
        ("a", 9, 14, 6, 7.0)
    ]


def test_sensor_moving_to_another_zone_and_back(spark):
    rows = [
        reading("a", 0, 30),
        reading("a", 2, 50, POINT_IN_SECOND_ZONE),
        reading("a", 30, 29),
        reading("b", 1, 80),
    ]
    inputs = make_df(spark, "readings", rows), make_df(spark, "zones", TWO_ZONES)
    history_df = sensors.build_position_history(*inputs).drop("geo_point_2d")
    assert collect_with_hour_offsets(history_df) == [
        ("a", 0, 2, "2"),
        ("a", 2, 30, "10"),
        ("a", 30, None, "2"),
        ("b", 1, None, "2"),
    ]
    assert collect_sorted_tuples(sensors.get_most_congested_per_district(*inputs)) == [
        ("north", 1, "a", 3, 2),
        ("north", 2, "b", 1, 1),
    ]
    assert build_placements(*inputs).figures["most_areas"] == 2


def test_maps_are_sorted_by_hour_then_lexicographically_by_zone_code(spark, tmp_path):
    rows = [
        row
        for hour in (1, 0)
        for row in (reading("a", hour, 1), reading("b", hour, 1, POINT_IN_SECOND_ZONE))
    ]
    sorted_rows = steps.sort_by_group_keys(
        spark, write_tables(tmp_path, readings=rows, zones=TWO_ZONES)
    ).collect()
    assert [(row.t_1h[11:13], row.c_qu) for row in sorted_rows] == [
        ("00", "10"),
        ("00", "2"),
        ("01", "10"),
        ("01", "2"),
    ]


def test_centroids_and_audit_of_simple_shapes(spark):
    l_shape = zone(
        "ell",
        1,
        [[0, 0], [2, 0], [2, 1], [1, 1], [1, 2], [0, 2], [0, 0]],
        geom_x_y="1.5, 1.5",
    )
    bowtie = zone("bow", 2, [[0, 0], [2, 2], [2, 0], [0, 2]], geom_x_y="1, 0.5")
    zones_df = make_df(
        spark,
        "zones",
        [l_shape, bowtie, zone("none", 3, None), zone("cut", 4, '{"type": ')],
    )
    centroids = {
        code: values
        for code, *values in collect_sorted_tuples(outlines.compute_centroids(zones_df))
    }
    assert centroids.pop("ell") == pytest.approx([5 / 6, 5 / 6, 3])
    assert list(centroids.values()) == [[None] * 3] * 3
    assert collect_sorted_tuples(outlines.audit_outlines(zones_df)) == [
        ("bow", "ok", 4, 0, False, True, True),
        ("cut", "not_json", *[None] * 5),
        ("ell", "ok", 7, 0, True, False, False),
        ("none", "missing", *[None] * 5),
    ]


def test_nearest_zone_distance_to_edge_corner_and_many_vertex_polygon(spark):
    # At the equator, 0.001 degrees is 111.195 m in both latitude and longitude.
    points = {
        "side": (-0.002, 0.005),
        "corner": (-0.0003, -0.0004),
        "between": (0.011, 0.005),
        "far": (-0.005, 0.005),
    }
    expected = [
        ("between", "east", 111),
        ("corner", "west", 56),
        ("far", None, None),
        ("side", "west", 222),
    ]
    ring = make_wavy_circle(1, 0, 0.01, 900)
    for index, point in enumerate(make_wavy_circle(1, 0, 0.0125, 20)):
        points[f"w{index:02}"] = point
        distance = min(
            brute_force.distance_to_edge(point, a, b)
            for a, b in zip(ring, [*ring[1:], ring[0]])
        )
        expected.append((f"w{index:02}", "wavy", round(distance * 111_195)))
    zones = [
        zone("west", 2, box(0, 0, 0.01)),
        zone("east", 1, box(0.012, 0, 0.01)),
        zone("wavy", 3, ring),
    ]
    readings = [
        reading(sensor_id, 0, 1, f"{y}, {x}") for sensor_id, (x, y) in points.items()
    ]
    nearest_df = coverage.find_nearest_zones(
        make_df(spark, "readings", readings), make_df(spark, "zones", zones)
    )
    assert collect_sorted_tuples(nearest_df.drop("geo_point_2d")) == expected
