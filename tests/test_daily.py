"""Tests for the daily load: reruns, failure handling, recovery and output files."""

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from roadtide.plans import daily, quality
from roadtide.queries import daily as queries
from roadtide.queries import steps
from roadtide.sources import csv_files
from roadtide.sources.portal import DownloadSource
from roadtide.sources.warehouse import Warehouse
from tests.comparing import get_physical_plan, collect_sorted_tuples
from tests.made_up import (
    EDGE_CASE_TEXTS,
    START,
    box,
    make_download,
    make_df,
    read_rows,
    reading,
    write_tables,
    zone,
)

SECOND, THIRD, FOURTH = (date(2024, 1, day) for day in (2, 3, 4))
TWO_DAYS = [
    reading("a", 0, 1),
    reading("a", 23, 2),
    reading("a", 24, 3),
    reading("b", 30, ""),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def zones(spark):
    return make_df(spark, "zones", [zone("z", 1, box(0, 0), l_qu='The "Z"; old')])


def source(spark, rows):
    return daily.table_source(make_df(spark, "readings", rows))


def files_in(folder):
    return sorted(Path(folder).rglob("part-*"))


def read_stored_readings(warehouse):
    return sorted((row.day, row.k or "") for row in warehouse.read_clean().collect())


def test_rerun_overwrites_only_its_own_partition(spark, warehouse, zones):
    daily.publish_lookup(make_df(spark, "readings", TWO_DAYS), zones, warehouse)
    daily.backfill(source(spark, TWO_DAYS), warehouse, SECOND, THIRD)
    other_partition_files = files_in(warehouse.clean_folder(THIRD))
    for _ in range(2):
        daily.run_day(
            source(spark, [reading("a", 5, 9)]), warehouse, "2024-01-02T06:45:10Z"
        )
    assert read_stored_readings(warehouse) == [("02", "9"), ("03", ""), ("03", "3")]
    assert files_in(warehouse.clean_folder(THIRD)) == other_partition_files
    assert warehouse.read_export(SECOND).select("k", "l_qu").collect() == [
        ("9", 'The "Z"; old')
    ]


def test_single_file_export_preserves_edge_case_text_and_extra_columns(
    spark, warehouse, zones
):
    notes = [*EDGE_CASE_TEXTS, "\r", 'nul\0"', "x" * 20_000]
    received_at = START.replace(microsecond=123456)
    readings = make_df(
        spark,
        "readings",
        [reading("a", 0, 1, note=note, received_at=received_at) for note in notes],
    )
    readings = readings.withColumn("lanes.open", F.col("note"))
    daily.publish_lookup(readings, zones, warehouse)
    daily.run_day(daily.table_source(readings), warehouse, SECOND, single_file=True)
    (export_file,) = files_in(warehouse.export_folder(SECOND))
    with export_file.open(newline="", encoding="utf-8") as csv_file:
        rows = list(csv.DictReader(csv_file))
    assert sorted(row["note"] for row in rows) == sorted(note or "" for note in notes)
    assert all(row["lanes.open"] == row["note"] for row in rows)
    assert {row["received_at"] for row in rows} == {"2024-01-01T00:00:00.123456Z"}


def test_failed_read_preserves_existing_raw_files(spark, warehouse):
    daily.land_raw(source(spark, TWO_DAYS), warehouse, [SECOND])
    files_before = files_in(warehouse.raw)
    failing_df = make_df(spark, "readings", TWO_DAYS).withColumn(
        "k", F.raise_error("feed broke").cast("string")
    )
    with pytest.raises(Exception, match="feed broke"):
        daily.land_raw(daily.table_source(failing_df), warehouse, [SECOND])
    assert files_in(warehouse.raw) == files_before


@pytest.mark.parametrize("failures", [1, 2])
def test_failed_step_is_retried_once_before_the_run_aborts(
    spark, warehouse, zones, failures
):
    requested_periods = []

    def flaky_source(period):
        requested_periods.append(period)
        if len(requested_periods) <= failures:
            raise ConnectionError
        return source(spark, TWO_DAYS)(period)

    daily.publish_lookup(make_df(spark, "readings", TWO_DAYS), zones, warehouse)
    if failures == 1:
        daily.run_day(flaky_source, warehouse, SECOND, retry_delay=0)
        assert warehouse.read_export(SECOND).count() == 2
    else:
        with pytest.raises(ConnectionError):
            daily.run_day(flaky_source, warehouse, SECOND, retry_delay=0)
        assert not Path(warehouse.clean).exists()
    assert [period.run_dates() for period in requested_periods] == [[SECOND], [SECOND]]


def test_invalid_arguments_and_missing_columns_are_rejected(spark, warehouse, zones):
    readings = make_df(spark, "readings", TWO_DAYS)
    with pytest.raises(ValueError, match="geo_point_2d"):
        daily.land_raw(
            lambda period: readings.drop("geo_point_2d"), warehouse, [SECOND]
        )
    with pytest.raises(ValueError, match="geom"):
        daily.publish_lookup(readings, zones.drop("geom"), warehouse)
    with pytest.raises(ValueError, match="ISO"):
        daily.land_raw(source(spark, TWO_DAYS), warehouse, ["yesterday"])
    with pytest.raises(ValueError, match="reversed"):
        daily.backfill(source(spark, TWO_DAYS), warehouse, THIRD, SECOND)


def test_export_requires_all_three_inputs_and_accepts_an_index_column(spark, warehouse):
    input_writers = [
        lambda: Path(warehouse.lookup).write_text(
            ";c_qu;iu_ac;geo_point_2d\n0;z;a;0.5, 0.5\n"
        ),
        lambda: Path(warehouse.zones).write_text(
            ';c_qu;l_qu;c_ar;geom;geom_x_y\n0;z;Z;1;"{""a"": 1}";\n'
        ),
        lambda: daily.backfill(source(spark, TWO_DAYS), warehouse, THIRD, THIRD),
    ]
    for write_input in input_writers:
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            daily.export_enriched(warehouse, THIRD)
        write_input()
    daily.export_enriched(warehouse, THIRD)
    assert sorted(warehouse.read_export(THIRD).select("iu_ac", "geom").collect()) == [
        ("a", '{"a": 1}'),
        ("b", None),
    ]


def test_backfill_clears_partitions_that_no_longer_have_readings(spark, warehouse):
    daily.backfill(
        source(spark, [*TWO_DAYS, reading("a", 50, 4)]), warehouse, SECOND, FOURTH
    )
    daily.backfill(source(spark, [reading("a", 24, 7)]), warehouse, SECOND, THIRD)
    assert read_stored_readings(warehouse) == [("03", "7"), ("04", "4")]


def test_catch_up_reprocesses_only_incomplete_dates(spark, warehouse):
    readings_source = source(spark, TWO_DAYS)
    assert daily.catch_up(readings_source, warehouse, THIRD, THIRD) == [THIRD]
    completed_files = files_in(warehouse.raw_folder(THIRD)) + files_in(
        warehouse.clean_folder(THIRD)
    )
    daily.land_raw(readings_source, warehouse, [SECOND])
    partial_file = Path(warehouse.clean_folder(SECOND), "part-0.parquet")
    partial_file.parent.mkdir(parents=True)
    # Simulate a truncated file left by an interrupted write.
    partial_file.write_bytes(b"PAR1")

    assert daily.catch_up(readings_source, warehouse, SECOND, FOURTH) == [
        SECOND,
        FOURTH,
    ]
    assert daily.catch_up(readings_source, warehouse, SECOND, FOURTH) == []
    counts = daily.count_stored_rows(warehouse, [SECOND, THIRD, FOURTH]).collect()
    assert sorted(counts) == [(SECOND, 2, 2, 1), (THIRD, 2, 2, 2), (FOURTH, 0, 0, 0)]
    assert all(file.exists() for file in completed_files)


def test_late_readings_are_appended_idempotently_to_their_own_partitions(
    spark, warehouse
):
    daily.backfill(source(spark, TWO_DAYS), warehouse, SECOND, THIRD)
    other_partition_files = files_in(warehouse.clean_folder(THIRD))
    late_df = make_df(spark, "readings", [TWO_DAYS[0], reading("a", "never", 5)])
    assert daily.add_late_readings(late_df, warehouse, "late/1") == ["2024-01-02"]
    assert daily.add_late_readings(late_df, warehouse, "late/1") == []
    assert read_stored_readings(warehouse) == [
        ("02", "1"),
        ("02", "1"),
        ("02", "2"),
        ("03", ""),
        ("03", "3"),
    ]
    assert files_in(warehouse.clean_folder(THIRD)) == other_partition_files


def test_extra_columns_are_exported_and_invalid_downloads_are_reported(
    spark, warehouse, zones
):
    header = "k;lanes;;iu_ac;t_1h;geo_point_2d\n"
    first_batch = [
        make_download(1, header + "1;2;0;a;;"),
        make_download(2, header + "5;;0;a;;", run_date="2024-01-03"),
    ]
    second_batch = [
        make_download(3, header + "7;4;0;a;;"),
        make_download(4, "iu_ac;t_1h\na;b", feed=2),
    ]
    assert daily.store_downloads(
        make_df(spark, "reading_exports", first_batch), warehouse
    ) == [SECOND, THIRD]
    assert daily.store_downloads(
        make_df(spark, "reading_exports", second_batch), warehouse
    ) == [SECOND]
    rows = warehouse.read_clean().select("day", "k", "lanes").orderBy("day").collect()
    assert rows == [("02", "7", "4"), ("03", "5", None)]
    assert warehouse.rejected.read().select("fetch_id", "reason").collect() == [
        (4, "bad_header")
    ]

    daily.publish_lookup(make_df(spark, "readings", TWO_DAYS), zones, warehouse)
    daily.export_enriched(warehouse, SECOND)
    assert warehouse.read_export(SECOND).select("k", "lanes", "c_qu").collect() == [
        ("7", "4", "z")
    ]


def test_landed_download_is_replaced_only_by_a_higher_ranked_one_from_the_same_feed(
    spark, warehouse
):
    # Synthetic response bodies: two valid CSVs, an error page, and invalid UTF-8.
    old, new = (
        f"\ufeffiu_ac;t_1h;k;geo_point_2d\r\n\r\na;;{k}".encode() for k in (1, 2)
    )
    error_page = b"<html>Sorry"
    invalid_utf8 = b"\xff\x00"

    def land_and_collect(*downloads):
        daily.land_raw(
            DownloadSource.of_archive(make_df(spark, "reading_exports", downloads)),
            warehouse,
            [SECOND],
        )
        return collect_sorted_tuples(
            warehouse.downloads.read().select("feed_id", "body")
        )

    initial = [
        make_download(1, old, minute=5),
        make_download(2, invalid_utf8, feed=2),
        make_download(3, new, run_date="soon"),
    ]
    assert land_and_collect(*initial) == [(1, old), (2, invalid_utf8)]
    lower_ranked = [
        make_download(4, error_page, minute=9),
        make_download(5, new, minute=1),
        make_download(6, new, minute=9, status=500),
    ]
    assert land_and_collect(*initial, *lower_ranked) == [(1, old), (2, invalid_utf8)]
    assert land_and_collect(make_download(7, new, minute=5)) == [
        (1, new),
        (2, invalid_utf8),
    ]
    expected_reasons = [
        (2, "bad_encoding"),
        (3, "no_run_date"),
        (4, "bad_header"),
        (6, "http_error"),
    ]
    assert (
        collect_sorted_tuples(warehouse.rejected.read().select("fetch_id", "reason"))
        == expected_reasons
    )


def test_extra_columns_support_arbitrary_names(spark, tmp_path):
    names = ["K", "year", "c_qu", "_salt", "a b.`c`,d", "x", "X", "x~2", "received_at"]
    body = f"iu_ac;t_1h;k;geo_point_2d;{';'.join(names)}\na;;1;;{';'.join(map(str, range(len(names))))}"
    (row,) = queries.export_from_downloads(
        spark, write_tables(tmp_path, reading_exports=[make_download(1, body)])
    ).collect()
    assert (row.k, row.year, row.c_qu) == ("1", "2024", None)
    assert row.other_fields == sorted(
        f"{name}={index}" for index, name in enumerate(names)
    )


def test_catch_up_reprocesses_a_date_relanded_but_not_stored(spark, warehouse):
    assert daily.catch_up(source(spark, TWO_DAYS[:1]), warehouse, SECOND, SECOND) == [
        SECOND
    ]
    daily.land_raw(source(spark, TWO_DAYS), warehouse, [SECOND])
    assert daily.catch_up(source(spark, TWO_DAYS), warehouse, SECOND, SECOND) == [
        SECOND
    ]
    assert daily.count_stored_rows(warehouse, [SECOND]).collect() == [(SECOND, 2, 2, 1)]


def test_failed_publish_preserves_lookup_zone_and_export_files(
    spark, warehouse, zones, monkeypatch
):
    readings = make_df(spark, "readings", TWO_DAYS)
    daily.publish_lookup(readings, zones, warehouse)
    daily.run_day(daily.table_source(readings), warehouse, SECOND)
    folders = (warehouse.lookup, warehouse.zones, warehouse.export_folder(SECOND))
    files_before = list(map(files_in, folders))
    original_writer = csv_files.csv_writer

    error_col = F.raise_error("made-up failure").cast("string")
    monkeypatch.setattr(
        csv_files,
        "csv_writer",
        lambda df, sep: original_writer(df.withColumn("c_qu", error_col), sep),
    )
    for publish in (
        lambda: daily.publish_lookup(readings, zones, warehouse),
        lambda: daily.publish_zones(zones, warehouse),
        lambda: daily.export_enriched(warehouse, SECOND),
    ):
        with pytest.raises(Exception, match="made-up failure"):
            publish()
    assert all(files_before) and list(map(files_in, folders)) == files_before


def test_every_reading_gets_partition_columns_and_is_exported(spark, tmp_path):
    rows = [
        reading("a", 23, 1, note="kept"),
        reading("a", "never", 2),
        reading(None, 24, 3),
    ]
    tables = write_tables(tmp_path, readings=rows, zones=[zone("z", 1, box(0, 0))])
    dated_df = steps.add_partition_columns(spark, tables).select(
        "k", "note", "year", "month", "day"
    )
    assert collect_sorted_tuples(dated_df) == [
        ("1", "kept", "2024", "01", "02"),
        ("2", *[None] * 4),
        ("3", None, "2024", "01", "03"),
    ]
    export_df = steps.csv_export_sink(spark, tables, single_file=True)
    assert len(export_df.inputFiles()) == 1
    assert collect_sorted_tuples(export_df.select("k", "geo_point_2d", "c_qu")) == [
        ("1", "0.5, 0.5", "z"),
        ("2", "0.5, 0.5", "z"),
        ("3", "0.5, 0.5", None),
    ]


def test_published_zone_table_round_trips(spark, odd_tables, sample_tables, tmp_path):
    queries.publish_zone_table(spark, sample_tables, str(tmp_path))
    published = queries.publish_zone_table(spark, odd_tables, str(tmp_path)).collect()
    coordinates = dict(steps.geojson_coordinates(spark, odd_tables).collect())
    input_zones = {
        row["c_qu"]: tuple(None if v == "" else v for v in row.values())
        for row in read_rows(odd_tables, "zones")
    }
    assert sorted(published) == sorted(
        (*values, coordinates[code], coordinates[code] is not None)
        for code, values in input_zones.items()
    )


def test_single_run_date_scan_uses_partition_pruning(spark, sample_tables):
    plan = get_physical_plan(steps.parquet_scan(spark, sample_tables))
    assert (
        "PartitionFilters: [" in plan
        and "2024-01-15" in plan.split("PartitionFilters")[1].splitlines()[0]
    )


def test_each_reading_is_either_typed_or_quarantined(spark, tmp_path):
    readings = make_df(
        spark,
        "readings",
        [reading("a", 0, -1), reading("a", 0, "12,5"), reading("", 0, 1)],
    )
    path = f"{tmp_path}/validated"
    quality.validate_and_quarantine(readings, path)
    assert spark.read.parquet(f"{path}/output=typed").select(
        "measure", "lat"
    ).collect() == [(-1.0, 0.5)]
    quarantine_df = spark.read.parquet(f"{path}/output=quarantine").select(
        "k", "verdict"
    )
    assert sorted(quarantine_df.collect()) == [
        ("1", "no_sensor"),
        ("12,5", "bad_measure"),
    ]
    with pytest.raises(ValueError, match="t_1h"):
        quality.validate_and_quarantine(readings.drop("t_1h"), str(tmp_path))
