"""Compare congestion events, hotspots and zone interpolation with pure-Python reference implementations."""

import itertools
from collections import defaultdict
from datetime import timedelta

import pytest

from roadtide.operators.diffusion import _with_coarse_levels
from roadtide.plans import spread
from roadtide.queries import geography, trends
from tests import brute_force
from tests.comparing import select, collect_sorted_tuples
from tests.made_up import box, make_df, read_rows, reading, zone


@pytest.fixture(params=["odd_tables", "city_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_events_are_connected_components_of_congested_zone_hours(spark, tables):
    congested_hours = select(
        "SELECT hour_start, c_qu, k FROM zone_hours WHERE risk >= 2", tables
    )
    levels = {(hour, code): k for hour, code, k in congested_hours}
    neighbours = brute_force.zone_neighbours(read_rows(tables, "zones"))

    def get_adjacent_nodes(node):
        hour, code = node
        temporal_neighbours = [
            (hour + timedelta(hours=offset), code) for offset in (-1, 1)
        ]
        return temporal_neighbours + [(hour, other) for other in neighbours[code]]

    expected = [
        (
            *min(event),
            max(event)[0],
            len({code for _, code in event}),
            len(event),
            max(map(levels.get, event)),
        )
        for event in brute_force.find_connected_components(levels, get_adjacent_nodes)
    ]
    assert collect_sorted_tuples(trends.congestion_events(spark, tables)) == sorted(
        expected
    )


def test_hotspots_match_brute_force_dbscan(spark, tables):
    rows = select(
        "SELECT iu_ac, geo_point_2d, lat, lon FROM sites WHERE k >= 15", tables
    )
    points = {row[:2]: row[2:] for row in sorted(rows)}
    neighbours = {
        a: [
            b
            for b in points
            if brute_force.distance_metres(points[a], points[b]) <= 500
        ]
        for a in points
    }
    core_sites = [site for site in points if len(neighbours[site]) >= 3]
    labels = {
        site: min(cluster)
        for cluster in brute_force.find_connected_components(core_sites, neighbours.get)
        for site in cluster
    }
    expected = [
        (
            *site,
            site in labels,
            *next(
                (labels[other] for other in neighbours[site] if other in labels),
                (None, None),
            ),
        )
        for site in points
    ]
    assert (
        core_sites
        and collect_sorted_tuples(geography.sensor_hotspots(spark, tables).drop("k"))
        == expected
    )


def assert_is_filled(rows, zones):
    neighbours = brute_force.zone_neighbours(zones)
    rows_by_date = defaultdict(dict)
    for row in rows:
        rows_by_date[row.reading_date][row.c_qu] = row
    assert len(rows) == len(rows_by_date) * len(zones)
    for rows_by_zone in rows_by_date.values():
        observed = {
            code: row.observed_k
            for code, row in rows_by_zone.items()
            if row.observed_k is not None
        }
        hops, queue = dict.fromkeys(observed, 0), list(observed)
        for code in queue:
            unvisited = [other for other in neighbours[code] if other not in hops]
            hops |= dict.fromkeys(unvisited, hops[code] + 1)
            queue += unvisited
        for code, row in rows_by_zone.items():
            assert row.hops == hops.get(code)
            if row.hops:
                neighbour_levels = [rows_by_zone[other].k for other in neighbours[code]]
                assert row.k == pytest.approx(
                    sum(neighbour_levels) / len(neighbour_levels), abs=0.01
                )
                assert min(observed.values()) <= row.k <= max(observed.values())
            else:
                assert row.k == row.observed_k


def test_empty_zones_are_filled_with_neighbour_mean(spark, tables):
    rows = trends.fill_empty_zones(spark, tables).collect()
    assert_is_filled(rows, read_rows(tables, "zones"))
    means = select(
        "SELECT c_qu, reading_date, avg(measure) FROM placed WHERE ts IS NOT NULL GROUP BY ALL",
        tables,
    )
    observed = {row[:2]: row.observed_k for row in rows if row.observed_k is not None}
    assert observed == pytest.approx({row[:2]: row[2] for row in means})


def test_levels_propagate_across_tiles(spark):
    corners = [*itertools.product(range(7), repeat=2), (20, 20), (21, 20)]
    zones = [zone(f"{x} {y}", i, box(x, y)) for i, (x, y) in enumerate(corners)]
    readings = [
        reading("a", 0, 10, "0.5, 0.5"),
        reading("b", 0, 12, "6.5, 3.5"),
        reading("b", 24, 7, "6.5, 3.5"),
    ]
    disconnected_zone_reading = reading("c", 48, 9, "20.5, 20.5")
    inputs = make_df(
        spark, "readings", [*readings, disconnected_zone_reading]
    ), make_df(spark, "zones", zones)
    filled_df = spread.fill_empty_zones(*inputs, zones_per_tile=30)
    assert_is_filled(filled_df.collect(), zones)


def test_coarse_levels_approximate_gradient_between_observed_boundaries(spark):
    def get_neighbours(x, y):
        adjacent = [(x - 1, y), (x + 1, y), (x, y - 1), (x, y + 1)]
        return [
            (100 * (b + 1) + a, 1, None if 0 <= a < 24 else float(a))
            for a, b in adjacent
            if 0 <= b < 24
        ]

    cells_df = spark.createDataFrame(
        [
            (100 * (y + 1) + x, f"{x} {y}", x, 24 * y + x + 1, get_neighbours(x, y))
            for x in range(24)
            for y in range(24)
        ],
        "cell long, c_qu string, x int, northwards long, around array<struct<other long, weight int, border_k double>>",
    )
    estimates = _with_coarse_levels(
        cells_df.selectExpr("*", "0L AS void", "576L AS size"), patches_per_side=6
    ).collect()
    assert len(estimates) == 576 and all(abs(row.k - row.x) < 3 for row in estimates)
