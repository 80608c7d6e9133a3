"""Compare the generic operators with brute-force results, using low thresholds to exercise large-data code paths."""

import itertools
import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from roadtide.operators.components import with_component_id
from roadtide.operators.grid import BoxIndex
from roadtide.operators.joins import Dimension
from roadtide.operators.ordering import with_row_number
from roadtide.operators.proximity import find_nearest_sites, with_cluster_id
from roadtide.operators.quantiles import exact_quantiles
from tests import brute_force
from tests.comparing import assert_same_rows


@pytest.fixture
def no_coalescing(spark):
    """Disable AQE coalescing so that small shuffles span multiple partitions, as large ones would."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


def group_by_label(pairs):
    members_by_label = defaultdict(list)
    for member, label in pairs:
        members_by_label[label].append(member)
    return sorted(map(sorted, members_by_label.values()))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, no_broadcast, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    fact_df = spark.range(0, 6000, 1, 8).selectExpr("id", key_expr)
    dim_df = spark.range(4000).selectExpr("int(id div 2) AS key", "id AS value")
    assert_same_rows(
        Dimension(dim_df).join_to(fact_df, ["key"], how),
        fact_df.join(dim_df, "key", how),
    )


def test_salting_spreads_hot_key_across_partitions(spark, no_broadcast, no_coalescing):
    fact_df = spark.range(0, 8000, 1, 16).selectExpr("IF(id % 10 = 0, id, 7) AS key")
    joined_df = Dimension(spark.range(8000).toDF("key")).join_to(fact_df, ["key"])
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id()).collect()
    )
    assert (
        sum(partition_sizes.values()) == 8000 and max(partition_sizes.values()) < 6000
    )


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    assert Dimension(spark.range(1000)).fits_broadcast
    assert not Dimension(
        spark.range(40).selectExpr("array(repeat('x', 1000000)) AS texts")
    ).fits_broadcast


def test_row_numbers_are_consecutive_across_partitions(spark, no_coalescing):
    df = spark.range(500).selectExpr(
        "CASE WHEN id < 400 THEN 'hot' WHEN id < 490 THEN 'b' END AS g", "-id AS v"
    )
    numbered_rows = with_row_number(df, "place", ["v"], within=["g"]).collect()
    end_ids = {"hot": 400, "b": 490, None: 500}
    assert len(numbered_rows) == 500 and all(
        row.place == end_ids[row.g] + row.v for row in numbered_rows
    )


def test_medians_are_exact_across_bins(spark):
    rng = random.Random(1)
    groups = {
        g: [Decimal(rng.randint(-12, 12)) / 4 for _ in range(1 + g % 14)]
        for g in range(60)
    }
    rows = [
        (g, *value_count)
        for g, values in groups.items()
        for value_count in Counter(values).items()
    ]
    value_counts_df = spark.createDataFrame(
        rows, "g int, measure decimal(18,6), n bigint"
    )
    assert sorted(
        exact_quantiles(value_counts_df, ["g"], {"middle": 0.5}).collect()
    ) == [
        (
            g,
            len(values),
            sum(values),
            (statistics.median_low(values), statistics.median_high(values)),
        )
        for g, values in groups.items()
    ]


def test_intersecting_boxes_of_any_size_are_paired_exactly_once(spark):
    rng = random.Random(2)
    boxes = [
        (0.0, 0.0, 0.0, 0.0),
        (-1e308, -1e308, 1e308, 1e308),
        (0.0, 0.0, 1.0, 1.0),
        (1.0, 1.0, 2.0, 2.0),
    ]
    for _ in range(200):
        x = rng.uniform(-3, 3)
        y = rng.uniform(-3, 3)
        size = 10 ** rng.uniform(-3, 1)
        boxes.append((x, y, x + size * rng.random(), y + size * rng.random()))
    schema = (
        "id int, box struct<west: double, south: double, east: double, north: double>"
    )
    pairs_df = BoxIndex(
        spark.createDataFrame(list(enumerate(boxes)), schema)
    ).meeting_pairs(["id"])
    expected = [
        [i, j]
        for (i, a), (j, b) in itertools.combinations(enumerate(boxes), 2)
        if a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]
    ]
    assert (
        sorted(sorted(row) for row in pairs_df.select("a.id", "b.id").collect())
        == expected
    )


@pytest.mark.parametrize("links_per_task", [100, 10_000])
def test_connected_components_of_path_star_and_sparse_graphs(spark, links_per_task):
    rng = random.Random(3)
    path_nodes = rng.sample(range(500), 500)
    edges = [*itertools.pairwise(path_nodes), *((500, n) for n in range(500, 700))]
    edges += [(rng.randrange(700, 1000), rng.randrange(700, 1000)) for _ in range(150)]
    adjacency = defaultdict(list)
    for a, b in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    nodes_df = spark.range(1000).selectExpr("id", "id AS node")
    result_df = with_component_id(
        nodes_df, "node", spark.createDataFrame(edges, "a long, b long"), links_per_task
    )
    assert group_by_label(result_df.collect()) == sorted(
        map(
            sorted,
            brute_force.find_connected_components(range(1000), adjacency.__getitem__),
        )
    )


def scattered_points(seed, count):
    """Generate sparse points, dense clusters, duplicates, antimeridian and polar points, and a final invalid point."""
    rng = random.Random(seed)

    def sample_near(lat, lon, spread):
        return [
            (lat + rng.uniform(-spread, spread), lon + rng.uniform(-spread, spread))
            for _ in range(count)
        ]

    antimeridian_points = [
        (lat, lon - 360 * (lon > 180)) for lat, lon in sample_near(10, 180, 0.02)
    ]
    polar_points = [
        (90 - rng.uniform(0, 0.02), rng.uniform(-180, 180)) for _ in range(count)
    ]
    clusters = (
        sample_near(48, 2, 0.0002)
        + sample_near(30, 5, 0.0002)
        + sample_near(30.00485, 5, 0.0002)
    )
    return (
        sample_near(48, 2, 0.03)
        + clusters
        + [(48.01, 2.01)] * 9
        + antimeridian_points
        + polar_points
        + [(95.0, 2.0)]
    )


@pytest.mark.parametrize("sites_per_cube", [8, 1000])
def test_nearest_sites_match_brute_force_at_any_density(spark, sites_per_cube):
    points = scattered_points(4, 40)
    sites = scattered_points(5, 80)
    schema = "id int, point struct<lat: double, lon: double>"
    sites_df = spark.createDataFrame(list(enumerate(sites)), schema).selectExpr(
        "struct(id) AS site", "point"
    )
    points_df = spark.createDataFrame(list(enumerate(points)), schema)
    result_df = find_nearest_sites(
        points_df, ["id"], sites_df, 3, 600.0, sites_per_cube
    )
    expected = []
    for point_id, point in enumerate(points):
        nearest = sorted(
            (brute_force.distance_metres(point, site), i)
            for i, site in enumerate(sites)
        )[:3]
        expected += [
            (point_id, rank, i)
            for rank, (distance, i) in enumerate(nearest, 1)
            if distance <= 600
        ]
    assert (
        sorted(map(tuple, result_df.select("id", "rank_no", "site.id").collect()))
        == expected
    )


@pytest.mark.parametrize("pairs_per_cube_pair", [4, 100_000])
def test_clusters_match_brute_force_at_any_density(spark, pairs_per_cube_pair):
    points = scattered_points(6, 70)[:-1]
    points_df = spark.createDataFrame(
        list(enumerate(points)), "id int, point struct<lat: double, lon: double>"
    )
    result_df = with_cluster_id(points_df, 500.0, pairs_per_cube_pair).select(
        "id", "chain"
    )
    expected = brute_force.find_connected_components(
        range(len(points)),
        lambda i: (
            j
            for j, p in enumerate(points)
            if brute_force.distance_metres(points[i], p) <= 500
        ),
    )
    assert group_by_label(result_df.collect()) == sorted(map(sorted, expected))
