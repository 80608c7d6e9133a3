"""Tests for the hourly congestion analysis: a worked example, the physical plan, and the map outputs."""

import gzip
import json

from roadtide.operators.placement import POSITION_KEY, add_zone, build_sensor_lookup
from roadtide.operators.readings import in_time_range
from roadtide.periods import TimeRange
from roadtide.plans import congestion
from roadtide.queries import congestion as queries
from roadtide.queries.sql import load_statements
from roadtide.sources.geojson_files import write_layers
from roadtide.sources.tables import read_table
from tests import brute_force
from tests.comparing import assert_same_rows, get_physical_plan, run_sql
from tests.made_up import box, make_df, make_polygon_geojson, read_rows, reading, zone

ZONES = [
    zone("2", 1, make_polygon_geojson(box(2, 48), box(2.1, 48.1, 0.2))),
    zone("1", 2, box(2.8, 48, 1.2, 1)),
    zone("10", 3, [[5, 48], [7, 48], [7, 49], [6, 49], [6, 50], [5, 50], [5, 48]]),
    zone("4", 4, json.dumps({"type": "MultiPolygon", "coordinates": [[box(8, 48)]]})),
]
READINGS = [
    reading("inside", 8, 10, "48.5, 2.5"),
    reading("in a hole", 8, 20, "48.2, 2.2"),
    reading("in two zones", 8, "", "48.5, 2.9"),
    reading("in two zones", 9, 30, "48.5, 2.9"),
    reading("below a limit", 8, 14.99, "48.5, 3.5"),
    reading("below a limit", 9, -1, "48.5, 3.5"),
    reading("on a limit", 8, 50, "49.5, 5.5"),
    reading("on a limit", 9, 0, "49.5, 5.5"),
    reading("in the notch", 8, 99, "49.5, 6.5"),
    reading("in a multipolygon", 8, 99, "48.5, 8.5"),
    reading("no position", 8, 99, ""),
    reading("no space", 8, 99, "48.5,2.5"),
    reading("axes swapped", 8, 99, "2.5, 48.5"),
    reading("moved", 10, 40, "48.5, 2.5"),
    reading("moved", 11, 60, "48.5, 3.5"),
]


def test_hourly_congestion_matches_worked_example(spark):
    result_df = congestion.hourly_congestion(
        make_df(spark, "readings", READINGS), make_df(spark, "zones", ZONES)
    )
    assert sorted(
        (int(row.t_1h[11:13]), row.c_qu, row.k, row.risk) for row in result_df.collect()
    ) == [
        (8, "1", 14.99, 0),
        (8, "10", 50.0, 3),
        (8, "2", 15.0, 1),
        (9, "1", -1.0, 3),
        (9, "10", 0.0, 0),
        (9, "2", 30.0, 2),
        (10, "1", 40.0, 2),
        (10, "2", 40.0, 2),
        (11, "1", 60.0, 3),
        (11, "2", 60.0, 3),
    ]


def test_mean_equal_to_threshold_gets_higher_risk_class(spark):
    levels = [9.7, 22.4, 12.9]
    assert (levels[0] + levels[1] + levels[2]) / 3 < 15
    readings_df = make_df(spark, "readings", [reading("a", 0, k) for k in levels])
    result_df = congestion.hourly_congestion(
        readings_df, make_df(spark, "zones", [zone("z", 1, box(0, 0))])
    )
    assert result_df.select("k", "risk").first() == (15.0, 1)


def test_moved_sensor_duplicates_rows_unless_join_key_includes_position(spark):
    readings_df = make_df(spark, "readings", READINGS)
    lookup = build_sensor_lookup(readings_df, make_df(spark, "zones", ZONES))
    assert add_zone(readings_df, lookup).count() == len(READINGS) + 2
    assert add_zone(readings_df, lookup, POSITION_KEY).count() == len(READINGS)


def test_hourly_congestion_avoids_python_udfs_and_prunes_columns(spark, sample_tables):
    plan = get_physical_plan(queries.hourly_congestion(spark, sample_tables))
    assert "Python" not in plan and "Arrow" not in plan
    assert "ReadSchema: struct<iu_ac:string,t_1h:string,k:string>" in plan
    assert plan.count("hashpartitioning") == 1 and "partial_sum" in plan


def test_time_range_filter_is_pushed_down_to_scan(spark, sample_tables):
    day_df = in_time_range(
        read_table(spark, sample_tables, "readings"),
        TimeRange.between("2024-01-10", "2024-01-11"),
    )
    assert (
        "GreaterThanOrEqual(t_1h,2024-01-09), LessThan(t_1h,2024-01-12)"
        in get_physical_plan(day_df)
    )


def test_writes_one_geojson_layer_per_hour(spark, odd_tables, tmp_path):
    rows = (
        queries.hourly_map_layers(spark, odd_tables, folder=str(tmp_path))
        .orderBy("draw_order")
        .collect()
    )
    layers = [json.loads(file.read_text()) for file in tmp_path.glob("t_1h=*/*.json")]
    assert len(layers) == len({row.t_1h for row in rows})
    for layer in layers:
        assert layer["type"] == "FeatureCollection"
        assert [feature["properties"] for feature in layer["features"]] == [
            {"c_qu": row.c_qu, "k": row.k, "risk": row.risk, "colour": row.colour}
            for row in rows
            if row.t_1h == layer["hour"] and row.title == layer["title"]
        ]
        for feature in layer["features"]:
            shell = feature["geometry"]["coordinates"][0]
            assert (feature["type"], feature["geometry"]["type"]) == (
                "Feature",
                "Polygon",
            )
            assert shell[0] == shell[-1] and brute_force.signed_area(shell) > 0


def test_large_layer_is_paginated(spark, tmp_path):
    point_expr = "struct('Point' AS type, array(0, 0) AS coordinates) AS geometry"
    features_df = spark.range(1, 8).selectExpr(
        "id AS draw_order", "0 AS layer", point_expr
    )
    write_layers(
        features_df, str(tmp_path), ["draw_order"], "layer", features_per_page=3
    )
    pages = [json.loads(file.read_text()) for file in tmp_path.glob("*/*.json")]
    draw_order_by_page = {
        page["page"]: [f["properties"]["draw_order"] for f in page["features"]]
        for page in pages
    }
    assert draw_order_by_page == {1: [1, 2, 3], 2: [4, 5, 6], 3: [7]}


def test_labels_are_points_with_longitude_first(spark, odd_tables, tmp_path):
    labels = queries.zone_label_layer(spark, odd_tables, str(tmp_path)).collect()
    (page_file,) = tmp_path.glob("*/*.json")
    geometry_by_zone = {
        f["properties"]["c_qu"]: f["geometry"]
        for f in json.loads(page_file.read_text())["features"]
    }
    assert geometry_by_zone == {
        row.c_qu: {"type": "Point", "coordinates": [row.lon, row.lat]} for row in labels
    }


def test_exported_means_include_zone_coordinates(spark, odd_tables, tmp_path):
    export_df = queries.join_geometry_after_agg(spark, odd_tables, f"{tmp_path}/export")
    expected_means = run_sql(
        load_statements()["hourly_zone_mean"], odd_tables
    ).drop_columns("n")
    assert_same_rows(export_df.drop("geom_custom"), expected_means)
    geometry_by_zone = {
        row["c_qu"]: row["geom"] for row in read_rows(odd_tables, "zones")
    }
    for code, coordinates in (
        export_df.select("c_qu", "geom_custom").distinct().collect()
    ):
        assert (
            json.loads(coordinates) == json.loads(geometry_by_zone[code])["coordinates"]
        )
    csv_text = gzip.decompress(
        next(tmp_path.glob("export/*.csv.gz")).read_bytes()
    ).decode()
    assert csv_text.startswith("t_1h,c_qu,c_ar,k,geom_custom\n")
