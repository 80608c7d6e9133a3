"""Compare polygon containment, overlap, dissolve and simplification with brute-force results."""

import itertools
import json
import math
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadtide.functions import crossing, sweep, thinning
from roadtide.operators.overlay import compute_union_boundary
from roadtide.operators.rings import trace_closed_walks
from roadtide.operators.zoning import join_containing_zones, get_zone_rings
from roadtide.plans import outlines
from roadtide.queries import geography
from tests import brute_force, made_up, plain_outlines

# Draw vertices from a coarse grid so that shared edges, touching corners and crossings are common.
grid_rings = st.lists(
    st.tuples(st.integers(0, 5), st.integers(0, 5)), min_size=3, max_size=7
)


def on_the_map(ring):
    return [(round(2.3 + x * 0.007, 8), round(48.8 + y * 0.003, 8)) for x, y in ring]


def make_tangled_zones():
    rng = random.Random(8)
    rings = [
        on_the_map(
            [
                (x + rng.randint(0, 4), y + rng.randint(0, 4))
                for _ in range(rng.randint(3, 7))
            ]
        )
        for x, y in itertools.product(range(0, 15, 3), repeat=2)
    ]
    return [
        made_up.zone(f"t{i}", 200 - i, ring, f"tangle {i % 3}")
        for i, ring in enumerate(rings)
    ]


def assert_is_union(polygons, rings):
    """Assert that the polygons have the area of the rings' union, which lies only to the left of each edge."""
    area = sum(
        brute_force.signed_area(ring) for polygon in polygons for ring in polygon
    )
    assert area == pytest.approx(
        brute_force.compute_combined_area(rings, any), rel=1e-9, abs=1e-14
    )
    for shell, *holes in polygons:
        assert brute_force.signed_area(shell) > 0
        assert all(brute_force.signed_area(hole) < 0 for hole in holes)
        for ring in (shell, *holes):
            assert (
                ring[0] == ring[-1] and len(set(map(tuple, ring))) == len(ring) - 1 >= 3
            )
            for (x1, y1), (x2, y2) in itertools.pairwise(ring):
                length = math.hypot(x2 - x1, y2 - y1)
                x, y = x1 + 0.4321 * (x2 - x1), y1 + 0.4321 * (y2 - y1)
                dx, dy = 1e-10 * (y1 - y2) / length, 1e-10 * (x2 - x1) / length
                assert any(brute_force.contains(r, x + dx, y + dy) for r in rings)
                assert not any(brute_force.contains(r, x - dx, y - dy) for r in rings)
                assert brute_force.contains(shell, x + dx, y + dy)
                assert not any(
                    brute_force.contains(hole, x + dx, y + dy) for hole in holes
                )


def traced_union(rings):
    edges = [
        (i, sorted(edge, key=lambda v: v[1]))
        for i, ring in enumerate(rings)
        for edge in brute_force.edges(ring)
    ]
    rows = np.array(
        [[i, *a, *b, a[1], b[1], 1] for i, (a, b) in edges if a[1] < b[1]]
    ).reshape(-1, 8)
    _, segments = sweep.trace(rows[:, 0], rows[:, 1:], lambda depth: depth % 2 == 1)
    return plain_outlines.build_polygons(
        sweep.trace(np.zeros(len(segments)), segments, lambda depth: depth > 0)[1]
    )


@settings(max_examples=400, deadline=None, derandomize=True)
@given(st.lists(grid_rings.map(on_the_map), min_size=1, max_size=4))
def test_sweep_computes_union_of_arbitrary_rings(rings):
    assert_is_union(traced_union(rings), rings)


def test_sweep_result_is_independent_of_batch_size(monkeypatch):
    rings = [
        brute_force.parse_outer_ring(zone["geom"]) for zone in make_tangled_zones()
    ]
    expected = traced_union(rings)
    monkeypatch.setattr(sweep, "CROSSINGS_AT_ONCE", 20)
    assert traced_union(rings) == expected


@pytest.mark.parametrize("pieces_per_strip", [5, 5000])
def test_districts_are_the_union_of_their_zones(spark, pieces_per_strip):
    perimeter_boxes = [
        made_up.box(x, y) for x in range(3) for y in range(3) if (x, y) != (1, 1)
    ]
    zones = [
        *made_up.make_edge_case_dataset()["zones"],
        *make_tangled_zones(),
        *(
            made_up.zone(f"c{i}", 300 + i, ring, "courtyard")
            for i, ring in enumerate(perimeter_boxes)
        ),
        made_up.zone("island", 400, made_up.box(1.25, 1.25, 0.5), "courtyard"),
        made_up.zone("flat", 401, [[0, 0], [1, 1], [2, 2]], "flat"),
    ]
    rings = defaultdict(list)
    for zone in zones:
        if zone["c_ar"] and (ring := brute_force.parse_outer_ring(zone["geom"])):
            rings[zone["c_ar"]].append(ring)
    dissolved_df = outlines.dissolve_districts(
        made_up.make_df(spark, "zones", zones), pieces_per_strip
    )
    districts = {row.c_ar: row for row in dissolved_df.collect()}

    assert {name: row.n_zones for name, row in districts.items()} == {
        name: len(r) for name, r in rings.items()
    }
    assert districts.pop("flat")[2:] == (None, None)
    for name, row in districts.items():
        assert row.area == pytest.approx(
            brute_force.compute_combined_area(rings[name], any), rel=1e-9
        )
        assert_is_union(json.loads(row.geom)["coordinates"], rings[name])
    polygons = json.loads(districts["courtyard"].geom)["coordinates"]
    assert [[len(ring) for ring in polygon] for polygon in polygons] == [[5], [5, 5]]


def test_multipart_district_is_traced_as_separate_rings(spark):
    squares = [made_up.box(x, y) for x in range(8) for y in range(8) if (x + y) % 2]
    zones_df = made_up.make_df(
        spark,
        "zones",
        [made_up.zone(f"s{i}", i, ring) for i, ring in enumerate(squares)],
    )
    walks = trace_closed_walks(
        compute_union_boundary(get_zone_rings(zones_df, "c_ar"), "c_ar"), "c_ar"
    ).collect()
    assert [len(walk.turns) for walk in walks] == [4] * len(squares)


def test_dissolve_districts_computes_union_of_random_rings(spark):
    rng = random.Random(3)
    rings = [
        on_the_map(
            [(rng.randint(0, 5), rng.randint(0, 5)) for _ in range(rng.randint(4, 7))]
        )
        for _ in range(450)
    ]
    zones = [
        made_up.zone(f"z{i}", i, ring, str(i % 150)) for i, ring in enumerate(rings)
    ]
    districts = outlines.dissolve_districts(
        made_up.make_df(spark, "zones", zones)
    ).collect()
    assert len(districts) == 150
    for row in districts:
        assert_is_union(
            json.loads(row.geom)["coordinates"], rings[int(row.c_ar) :: 150]
        )


def test_find_overlaps_returns_zone_pairs_and_areas(spark):
    zones = sorted(
        made_up.make_edge_case_dataset()["zones"] + make_tangled_zones(),
        key=lambda zone: zone["zone_ord"],
    )
    rings = {
        zone["c_qu"]: ring
        for zone in zones
        if (ring := brute_force.parse_outer_ring(zone["geom"]))
    }
    areas = {
        (a, b): brute_force.compute_combined_area([rings[a], rings[b]], all)
        for a, b in itertools.combinations(rings, 2)
    }
    actual = outlines.find_overlaps(made_up.make_df(spark, "zones", zones)).collect()
    expected = {pair: area for pair, area in areas.items() if area > 1e-9}
    assert len(actual) == len(expected)
    assert {row[:2]: row.overlap_area for row in actual} == pytest.approx(
        expected, rel=1e-8
    )


def test_point_in_polygon_is_exact_on_slanted_edges_and_vertices(spark):
    zones = [
        *make_tangled_zones(),
        made_up.zone("coast", 1, made_up.make_wavy_circle(2.35, 48.82, 0.02, 200)),
    ]
    points = on_the_map(itertools.product([i / 2 for i in range(24)], repeat=2))
    positions_df = spark.createDataFrame(
        [(f"{y}, {x}",) for x, y in points], "geo_point_2d string"
    )
    result_df = join_containing_zones(
        positions_df, made_up.make_df(spark, "zones", zones), ["c_qu"]
    )
    rings = {
        zone["c_qu"]: brute_force.to_exact_ring(
            brute_force.parse_outer_ring(zone["geom"])
        )
        for zone in zones
    }
    expected = [
        (f"{y}, {x}", code)
        for (x, y), code in itertools.product(points, rings)
        if brute_force.contains(rings[code], Fraction(str(x)), Fraction(str(y)))
    ]
    assert sorted(result_df.select("geo_point_2d", "zone.c_qu").collect()) == sorted(
        expected
    )


def assert_is_optimal_simplification(ring, kept_indices, tolerance):
    assert kept_indices[0] == 0 and kept_indices == sorted(set(kept_indices))
    assert len(kept_indices) == brute_force.min_vertex_count(ring, tolerance)
    path = [*ring, ring[0]]
    for start, end in itertools.pairwise([*kept_indices, len(ring)]):
        assert all(
            brute_force.distance_to_edge(p, path[start], path[end]) <= tolerance
            for p in path[start:end]
        )


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(grid_rings, min_size=1, max_size=3), st.sampled_from([0.317, 1.093, 2.371])
)
def test_simplification_is_optimal_for_self_overlapping_rings(parts, tolerance):
    ring = sum(parts, [])
    assert_is_optimal_simplification(
        ring,
        thinning.select_vertex_indices(np.array(ring, float), tolerance),
        tolerance,
    )


def test_simplified_zones_keep_the_fewest_vertices(spark, odd_tables):
    zones = made_up.read_rows(odd_tables, "zones")
    rings = {
        zone["c_qu"]: ring
        for zone in zones
        if (ring := brute_force.parse_outer_ring(zone["geom"]))
    }
    simplified = geography.simplify_zone_outlines(spark, odd_tables).collect()
    assert sorted(row.c_qu for row in simplified) == sorted(rings)
    for row in simplified:
        ring = rings[row.c_qu]
        ring = ring[:-1] if ring[0] == ring[-1] else ring
        *kept_vertices, closing_vertex = brute_force.parse_outer_ring(row.geom)
        assert (row.n_before, row.n_after, closing_vertex) == (
            len(ring),
            len(kept_vertices),
            ring[0],
        )
        assert_is_optimal_simplification(
            ring,
            [ring.index(vertex) for vertex in kept_vertices],
            outlines.PIXEL_DEGREES,
        )


@pytest.mark.parametrize("jitter", [0, 0.004, 0.02])
def test_simplification_is_near_optimal_when_ring_exceeds_beam_width(
    monkeypatch, jitter
):
    ring = np.array(made_up.make_wavy_circle(0, 0, 1, 1500)) + np.random.default_rng(
        0
    ).uniform(0, jitter, (1500, 2))
    kept_indices = thinning.select_vertex_indices(ring, 0.02)
    path = [*ring.tolist(), ring[0].tolist()]
    for start, end in itertools.pairwise([*kept_indices, len(ring)]):
        assert all(
            brute_force.distance_to_edge(p, path[start], path[end]) <= 0.02
            for p in path[start:end]
        )
    monkeypatch.setattr(thinning, "BEAM", len(ring))
    assert len(kept_indices) <= 1.1 * len(thinning.select_vertex_indices(ring, 0.02))


def any_two_edges_cross(ring):
    def orient(a, b, point):
        return (b[0] - a[0]) * (point[1] - a[1]) - (b[1] - a[1]) * (point[0] - a[0])

    pairs = itertools.combinations(itertools.pairwise([*ring, ring[0]]), 2)
    return any(
        orient(a, b, c) * orient(a, b, d) < 0 > orient(c, d, a) * orient(c, d, b)
        for (a, b), (c, d) in pairs
    )


def test_self_intersection_sweep_matches_pairwise_edge_check():
    rng, ring, outcomes = random.Random(3), [], set()
    # Keep growing each ring while it has no crossings, so it accumulates edges that touch and overlap.
    for _ in range(3000):
        ring = ring if 2 < len(ring) < 18 else [(0, 0), (3, 1), (2, 4)]
        insert_index = rng.randrange(len(ring))
        candidate = [
            *ring[:insert_index],
            (rng.randrange(5), rng.randrange(5)),
            *ring[insert_index:],
        ]
        has_crossing = any_two_edges_cross(candidate)
        assert (
            crossing.ring_self_intersects(np.array(on_the_map(candidate)))
            == has_crossing
        ), candidate
        ring = ring if has_crossing else candidate
        outcomes.add(has_crossing)
    assert outcomes == {True, False}
