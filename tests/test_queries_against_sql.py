"""Check that every query with a SQL equivalent returns the same rows as its reference statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from roadtide.queries.catalogue import discover_queries
from roadtide.queries.sql import load_statements
from tests.comparing import assert_same_rows, get_physical_plan, run_sql

QUERIES = discover_queries()
STATEMENTS = load_statements()


def check(spark, name, tables):
    result_df = QUERIES[name](spark, tables)
    expected = run_sql(STATEMENTS[name], tables)
    assert_same_rows(result_df, expected)
    plan = get_physical_plan(result_df)
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    return expected.num_rows, plan


@pytest.fixture(scope="module", params=["odd_tables", "sample_tables"])
def checks(request, spark):
    """Run the selected checks concurrently, since query planning dominates the runtime on tables this small."""
    tables = request.getfixturevalue(request.param)
    tests = (
        test
        for test in request.session.items
        if test.originalname == "test_matches_its_sql"
    )
    query_names = sorted({test.callspec.params["name"] for test in tests})
    with ThreadPoolExecutor(6) as pool:
        return request.param, {
            name: pool.submit(check, spark, name, tables) for name in query_names
        }


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_its_sql(checks, name):
    fixture_name, futures = checks
    n_rows, _ = futures[name].result()
    if fixture_name == "odd_tables":
        assert n_rows > 0, "the odd rows should give every query something to find"


@pytest.mark.parametrize(
    "name",
    [
        "hourly_congestion",
        "district_hour_profile",
        "spatial_join_first_match",
        "join_zone_attributes",
        "zone_geometry_audit",
        "stream_hourly_congestion",
    ],
)
def test_matches_sql_without_broadcast_joins(spark, no_broadcast, odd_tables, name):
    _, plan = check(spark, name, odd_tables)
    assert "Broadcast" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "daily_run",
        "clean_daily",
        "land_raw_downloads",
        "export_from_downloads",
        "latest_n_readings",
        "hourly_map_layers",
        "table_shape",
        "refresh_late_partitions",
        "update_hourly_congestion",
        "stream_land_downloads",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_tables, name):
    check(spark, name, empty_tables)
