"""Scalability tests for the shuffles, sorts and output sizes that limit how much input a job can handle."""

import re
from itertools import groupby
from pathlib import Path

import pytest

from roadtide.models import forecast, next_hour
from roadtide.operators import joins
from roadtide.operators.placement import build_sensor_lookup, zone_hours
from roadtide.periods import ONE_DAY, date_range, to_date
from roadtide.plans import compaction, daily, merges, quality
from roadtide.queries import congestion, steps, streams
from roadtide.queries.catalogue import discover_queries
from roadtide.queries.daily import daily_run
from roadtide.queries.sql import load_statements
from roadtide.sources import csv_files
from roadtide.sources.csv_files import write_csv
from roadtide.sources.tables import read_table, read_readings_and_zones
from roadtide.sources.warehouse import Warehouse
from roadtide.streaming.ingest import RawFileIngest
from roadtide.streaming.running import run_available_now
from tests.comparing import assert_same_rows, get_physical_plan, run_sql
from tests.made_up import box, make_df, reading, make_wavy_circle, write_tables, zone

SENSORS, HOURS = 40, 48


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    """Write test tables of hourly readings, with each sensor in its own zone with a large polygon geometry."""
    zones = [
        zone(f"z{i}", i, make_wavy_circle(3 * i, 0, 1, 150)) for i in range(SENSORS)
    ]
    readings = [
        reading(f"s{i}", hour, i + hour, f"0.1, {3 * i}")
        for hour in range(HOURS)
        for i in range(SENSORS)
    ]
    return write_tables(tmp_path_factory.mktemp("town"), readings=readings, zones=zones)


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the row thresholds so that a few hundred rows fill a task."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(joins, "FEW_ROWS", 50)


def get_write_plan_nodes(spark, path):
    """Return the executed plan's node names for the latest write under ``path``, from the writer down to the scans."""
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(i).physicalPlanDescription()
        for i in reversed(range(executions.size()))
    )
    plan = next(plan for plan in plans if f"Arguments: file:{path}" in plan)
    return re.findall(
        r"(\w+)[\w ]* \(\d+\)", re.split("== Initial Plan ==|\n\n", plan)[0]
    )


def stored_bytes(df):
    return sum(
        Path(file.removeprefix("file:")).stat().st_size for file in df.inputFiles()
    )


def text_bytes(df, column):
    return df.selectExpr(f"sum(length({column}))").first()[0]


def test_export_compresses_repeated_geometry(spark, town):
    export_df = steps.csv_export_sink(spark, town)
    assert export_df.count() == SENSORS * HOURS
    assert stored_bytes(export_df) < text_bytes(export_df, "geom") / 20


def test_ingest_does_not_shuffle_or_sort_after_geometry_join(
    spark, no_broadcast, town, tmp_path
):
    readings, zones = read_readings_and_zones(spark, town)
    write_csv(readings, f"{tmp_path}/in")
    ingest = RawFileIngest(
        f"{tmp_path}/in",
        readings.columns,
        build_sensor_lookup(readings, zones),
        zones,
        f"{tmp_path}/out",
    )
    run_available_now(ingest.writer())
    nodes = get_write_plan_nodes(spark, tmp_path / "out")
    assert not {"Exchange", "Sort"} & set(nodes[: nodes.index("ShuffledHashJoin")])
    assert ingest.read_enriched().filter("geom IS NOT NULL").count() == SENSORS * HOURS


def test_validation_writes_both_outputs_without_a_sort(spark, town, tmp_path):
    assert (
        quality.validate_and_quarantine(
            read_table(spark, town, "readings"), f"{tmp_path}/out"
        ).count()
        == SENSORS * HOURS
    )
    nodes = get_write_plan_nodes(spark, tmp_path)
    assert "WriteFiles" in nodes and "Sort" not in nodes
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_compaction_uses_one_task_per_output_file_without_a_shuffle(
    spark, town, tmp_path, monkeypatch
):
    monkeypatch.setattr(compaction, "FILES_PER_JOB", 2)
    warehouse = Warehouse(spark, str(tmp_path))
    for batch in range(2):
        daily.add_late_readings(read_table(spark, town, "readings"), warehouse, batch)
    part_file = next(tmp_path.rglob("part-*"))
    part_file.rename(part_file.with_name("a b+c%20.parquet"))
    rows_before = warehouse.read_clean().toArrow()
    days = compaction.compact(spark, warehouse.clean, rows_per_file=700)
    assert not {"Exchange", "Sort"} & set(get_write_plan_nodes(spark, tmp_path))
    task_ids = [
        {
            file.name.split("-")[1]
            for file in Path(warehouse.clean, day).glob("*.parquet")
        }
        for day in days
    ]
    assert list(map(len, task_ids)) == [3, 3]
    assert_same_rows(warehouse.read_clean(), rows_before)


def test_exported_means_are_compressed_unless_compression_is_disabled(spark, town):
    compressed_df = congestion.join_geometry_after_agg(spark, town)
    assert stored_bytes(compressed_df) < text_bytes(compressed_df, "geom_custom") / 20
    uncompressed_df = congestion.join_geometry_after_agg(
        spark, town, compression="none"
    )
    assert all(file.endswith(".csv") for file in uncompressed_df.inputFiles())
    assert_same_rows(compressed_df, uncompressed_df)


def test_upsert_deduplicates_and_partitions_in_one_shuffle(
    spark, small_tasks, town, tmp_path
):
    table = merges.latest_readings_table(spark, str(tmp_path))
    merges.upsert_readings(read_table(spark, town, "readings"), table, 1)
    nodes = get_write_plan_nodes(spark, tmp_path)
    assert (
        nodes.count("Exchange") == 1 and "Sort" not in nodes[nodes.index("Exchange") :]
    )
    merges.upsert_readings(
        make_df(spark, "readings", [reading("s0", 0, k) for k in range(900)]), table, 2
    )
    assert table.read().selectExpr("count(*)", "max(k)").first() == (
        SENSORS * HOURS,
        899,
    )


def test_raw_readings_land_compressed_without_a_shuffle_or_sort(spark, town, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    days = date_range("2024-01-02", "2024-01-03")
    daily.land_raw(
        daily.table_source(read_table(spark, town, "readings")), warehouse, days
    )
    assert not {"Exchange", "Sort"} & set(get_write_plan_nodes(spark, tmp_path))
    raw_df = warehouse.read_raw(days)
    assert raw_df.count() == SENSORS * HOURS and stored_bytes(raw_df) < text_bytes(
        raw_df, "t_1h"
    )


def test_upsert_skips_key_lookup_for_new_partitions(spark, town, tmp_path, monkeypatch):
    table = merges.latest_readings_table(spark, str(tmp_path))
    key_counts = []
    join_to = joins.Dimension.join_to

    def spy_join_to(dimension, *args):
        key_counts.append(dimension.rows.count())
        return join_to(dimension, *args)

    merges.upsert_readings(make_df(spark, "readings", [reading("s0", 0, 1)]), table, 1)
    monkeypatch.setattr(joins.Dimension, "join_to", spy_join_to)
    merges.upsert_readings(read_table(spark, town, "readings"), table, 2)
    assert max(key_counts) == SENSORS * 24 and table.read().count() == SENSORS * HOURS


def test_daily_export_shuffles_readings_once_before_geometry_join(
    spark, no_broadcast, town, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    days = date_range("2024-01-02", "2024-01-03")
    readings, zones = read_readings_and_zones(spark, town)
    daily.publish_lookup(readings, zones, warehouse)
    daily.backfill(daily.table_source(readings), warehouse, *days)
    daily.export_run_dates(warehouse, days)
    nodes = get_write_plan_nodes(spark, warehouse.export)
    assert not {"Exchange", "Sort"} & set(nodes[: nodes.index("ShuffledHashJoin")])
    assert nodes[: nodes.index("Scan")].count("Exchange") == 1
    assert (
        warehouse.read_export(*days).filter("geom IS NOT NULL").count()
        == SENSORS * HOURS
    )


def test_hourly_rows_are_contiguous_per_zone(spark, town):
    codes = [row.c_qu for row in congestion.hourly_congestion(spark, town).collect()]
    assert [len(list(group)) for _, group in groupby(codes)] == [HOURS] * SENSORS


@pytest.mark.parametrize(("last", "is_shuffled"), [(1, False), (40, True)])
def test_backfill_shuffles_only_when_dates_exceed_the_open_writer_limit(
    spark, tmp_path, last, is_shuffled
):
    readings = make_df(
        spark, "readings", [reading("a", 24 * day, day) for day in range(last + 1)]
    )
    warehouse = Warehouse(spark, str(tmp_path))
    start_date = to_date("2024-01-02")
    daily.backfill(
        daily.table_source(readings), warehouse, start_date, start_date + last * ONE_DAY
    )
    assert ("Exchange" in get_write_plan_nodes(spark, tmp_path)) == is_shuffled
    assert (
        warehouse.read_clean().count()
        == len(list(tmp_path.rglob("*.zstd.parquet")))
        == last + 1
    )


def test_aggregation_and_training_parallelism_scales_with_zone_hours(
    spark, no_broadcast, small_tasks, town, tmp_path
):
    zone_hours_df = zone_hours(*read_readings_and_zones(spark, town))
    assert zone_hours_df.rdd.getNumPartitions() == 10
    forecast.train(zone_hours_df, str(tmp_path))
    assert len(list(tmp_path.glob("model/*.parquet"))) > 4


def test_export_rows_per_file_accounts_for_geometry_size(
    spark, town, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "BYTES_PER_FILE", 200_000)
    assert daily_run(spark, town, "2024-01-02", str(tmp_path)).count() == SENSORS * 24
    assert (
        max(file.stat().st_size for file in tmp_path.glob("export/*/*.csv")) < 250_000
    )


@pytest.mark.parametrize("n_zones", [2, 12])
def test_zone_means_handle_skewed_and_moving_sensors(
    spark, no_broadcast, small_tasks, tmp_path, n_zones
):
    hot_key_rows = [reading("flood", i % 3, i) for i in range(600)]
    moving_sensor_rows = [
        reading("van", i % 5, i, f"0.5, {i % n_zones}.{1 + i % 5}") for i in range(40)
    ]
    zones = [zone(f"z{i}", i, box(i, 0)) for i in range(n_zones)]
    tables = write_tables(
        tmp_path, readings=hot_key_rows + moving_sensor_rows, zones=zones
    )
    assert_same_rows(
        steps.hourly_zone_mean(spark, tables),
        run_sql(load_statements()["hourly_zone_mean"], tables),
    )


@pytest.mark.parametrize(
    "name",
    [
        "distinct_hours",
        "hour_title",
        "class_transitions",
        "feed_quality_by_day",
        "congestion_colour",
    ],
)
def test_pre_aggregation_partition_count_scales_with_row_count(
    spark, no_broadcast, small_tasks, town, name
):
    result = discover_queries()[name](spark, town)
    assert re.search(r"hashpartitioning\(iu_ac#\d+, 10\)", get_physical_plan(result))
    assert_same_rows(result, run_sql(load_statements()[name], town))


def test_sort_parallelism_scales_with_zone_hours(spark, small_tasks, town):
    transitions = discover_queries()["class_transitions"](spark, town)
    assert re.search(
        r"hashpartitioning\(c_qu#\d+, 10\)", get_physical_plan(transitions)
    )
    assert_same_rows(transitions, run_sql(load_statements()["class_transitions"], town))


def test_micro_batch_is_repartitioned_before_aggregation(
    spark, no_broadcast, small_tasks, town, tmp_path
):
    means = streams.stream_trailing_day_mean(spark, town, str(tmp_path))
    nodes = get_write_plan_nodes(spark, tmp_path)
    assert [
        name
        for name in nodes[: nodes.index("Scan")]
        if name in ("Exchange", "HashAggregate")
    ][-1] == "Exchange"
    assert_same_rows(
        means, run_sql(load_statements()["stream_trailing_day_mean"], town)
    )


def test_catch_up_does_not_shuffle_readings(spark, town, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    days = date_range("2024-01-02", "2024-01-03")
    assert (
        daily.catch_up(
            daily.table_source(read_table(spark, town, "readings")), warehouse, *days
        )
        == days
    )
    assert "Exchange" not in get_write_plan_nodes(
        spark, warehouse.raw
    ) + get_write_plan_nodes(spark, warehouse.clean)


def test_feature_engineering_parallelism_scales_with_zone_hours(
    spark, small_tasks, town, tmp_path
):
    predictions = next_hour.backtest(
        zone_hours(*read_readings_and_zones(spark, town)), "2024-01-02", str(tmp_path)
    )
    assert (
        predictions.rdd.getNumPartitions() == 10 and predictions.count() == SENSORS * 24
    )


@pytest.mark.parametrize("is_scattered", [False, True])
def test_append_shuffles_only_to_avoid_small_files(spark, town, tmp_path, is_scattered):
    readings = read_table(spark, town, "readings")
    warehouse = Warehouse(spark, str(tmp_path))
    daily.add_late_readings(
        readings.repartition(4) if is_scattered else readings, warehouse, 1
    )
    assert ("Exchange" in get_write_plan_nodes(spark, tmp_path)) == is_scattered
    assert (
        len(warehouse.read_clean().inputFiles()) == 2
        and warehouse.read_clean().count() == SENSORS * HOURS
    )
