"""Streaming queries match the batch results regardless of micro-batch boundaries and restarts."""

import gzip
import inspect
import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from roadtide.operators.placement import enrich_readings, build_sensor_lookup
from roadtide.plans.daily import with_run_date
from roadtide.queries import streams
from roadtide.queries.sql import load_statements
from roadtide.sources.csv_files import write_csv
from roadtide.sources.files import Files
from roadtide.sources.tables import read_readings_and_zones
from roadtide.sources.warehouse import with_date_parts
from roadtide.streaming import alerts
from roadtide.streaming.ingest import RawFileIngest
from roadtide.streaming.running import run_available_now
from tests import made_up
from tests.comparing import assert_same_rows, run_sql, collect_sorted_tuples
from tests.made_up import box, make_download, make_df, reading, zone


def append_input_file(tables_dir, table_name, rows):
    """Append the rows to a table as a new Parquet file."""
    table_path = Path(tables_dir, f"{table_name}.parquet")
    table_path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        made_up.table(table_name, rows),
        table_path / f"{len(list(table_path.iterdir()))}.parquet",
    )


def stop_before_the_receipt(*_):
    raise OSError("made-up failure")


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_hourly_congestion,
        streams.stream_trailing_day_mean,
        streams.stream_sensor_status,
        streams.stream_dedup_readings,
        streams.stream_congestion_alerts,
        streams.stream_land_downloads,
    ],
)
def test_matches_batch_result_with_out_of_order_input_restarts_and_failure(
    spark, odd_tables, tmp_path, monkeypatch, query
):
    tables_dir = str(tmp_path / "tables")
    output_dir = str(tmp_path / "out")
    dataset = made_up.make_edge_case_dataset()
    source_table = (
        "reading_exports" if query is streams.stream_land_downloads else "readings"
    )
    rows = random.Random(9).sample(dataset[source_table], len(dataset[source_table]))
    for static_table in dataset.keys() - {source_table}:
        append_input_file(tables_dir, static_table, dataset[static_table])
    lookup_kwargs = (
        {"lookup_from": odd_tables}
        if "lookup_from" in inspect.signature(query).parameters
        else {}
    )
    run_stream = partial(query, spark, tables_dir, output_dir, **lookup_kwargs)

    append_input_file(tables_dir, source_table, rows[0::3])
    run_stream()
    append_input_file(tables_dir, source_table, rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(Files, "touch", stop_before_the_receipt)
        run_stream()
    append_input_file(tables_dir, source_table, rows[2::3])

    assert_same_rows(
        run_stream(), run_sql(load_statements()[query.__name__], tables_dir)
    )


def test_late_readings_extend_and_merge_alerts_across_midnight(spark, tmp_path):
    def ingest_and_get_alerts(*hours):
        append_input_file(
            tmp_path, "readings", [reading("a", hour, 50 + hour) for hour in hours]
        )
        alert_rows = collect_sorted_tuples(
            streams.stream_congestion_alerts(spark, str(tmp_path), f"{tmp_path}/out")
        )
        return [(start.hour, end.hour, peak) for _, start, end, peak in alert_rows]

    assert ingest_and_get_alerts(21, 22, 25, 26, 27) == [(1, 3, 77.0)]
    assert ingest_and_get_alerts(23, 28.001) == [(21, 23, 73.0), (1, 3, 77.0)]
    assert ingest_and_get_alerts(24) == [(21, 3, 77.0)]


def test_corrected_file_replaces_only_its_feed_and_day(spark, tmp_path):
    header = "iu_ac;t_1h;k;geo_point_2d\n"

    def land_downloads(*downloads):
        append_input_file(tmp_path, "reading_exports", downloads)
        return collect_sorted_tuples(
            streams.stream_land_downloads(spark, str(tmp_path), f"{tmp_path}/out").drop(
                "run_date"
            )
        )

    other_feed_row = (2, 2, 1, 8.0)
    initial_downloads = [
        make_download(1, header + "a;;1;\na;;2;\nbroken", minute=5),
        make_download(2, header + "b;;8;", feed=2),
    ]
    assert land_downloads(*initial_downloads) == [(1, 1, 2, 1.5), other_feed_row]
    stale_and_invalid = [
        make_download(3, header + "a;;9;", minute=1),
        make_download(4, "Oops", minute=9),
    ]
    assert land_downloads(*stale_and_invalid) == [(1, 1, 2, 1.5), other_feed_row]
    assert land_downloads(make_download(5, header, minute=5)) == [
        (1, 5, 0, None),
        other_feed_row,
    ]
    rejects_df = spark.read.parquet(f"{tmp_path}/out/rejects").select(
        "fetch_id", "reason"
    )
    assert collect_sorted_tuples(rejects_df) == [
        (1, "broken_record"),
        (4, "bad_header"),
    ]


def test_very_late_reading_is_counted_without_state_store(spark, tmp_path):
    tables_dir = str(tmp_path)
    output_dir = f"{tmp_path}/out"
    append_input_file(tables_dir, "zones", [zone("z", 1, box(0, 0))])
    for rows in (
        [reading("a", "2000-01-01", 10), reading("a", 100, 5)],
        [reading("a", "2000-01-01", 30)],
    ):
        append_input_file(tables_dir, "readings", rows)
        hourly_df = streams.stream_hourly_congestion(spark, tables_dir, output_dir)
    assert collect_sorted_tuples(hourly_df.select("n", "k")) == [(1, 5.0), (2, 20.0)]
    assert (
        Path(output_dir, "_checkpoint/offsets").exists()
        and not Path(output_dir, "_checkpoint/state").exists()
    )


def test_congested_reading_from_reset_clock_does_not_recompute_other_alerts(
    spark, tmp_path, monkeypatch
):
    run_stream = partial(
        streams.stream_congestion_alerts, spark, str(tmp_path), f"{tmp_path}/out"
    )
    append_input_file(
        tmp_path,
        "readings",
        [reading(sensor, hour, 60) for sensor in "ab" for hour in (1, 2, 3)],
    )
    run_stream()
    files = list(tmp_path.glob("out/end_date=*/part-*"))
    original_chain = alerts._chain
    seen_spans = []
    monkeypatch.setattr(
        alerts,
        "_chain",
        lambda spans: seen_spans.extend(collect_sorted_tuples(spans))
        or original_chain(spans),
    )
    append_input_file(tmp_path, "readings", [reading("a", "2000-01-01", 90)])
    assert run_stream().count() == 2
    assert [(sensor, start.year) for sensor, start, *_ in seen_spans] == [("a", 2000)]
    assert files and all(file.exists() for file in files)


def test_ingest_uses_per_file_headers_and_quarantines_invalid_files(
    spark, no_broadcast, tmp_path
):
    zones_df = make_df(spark, "zones", [zone("z", 1, box(0, 0))])
    lookup_df = spark.createDataFrame(
        [("a", "z"), ("a", None)], "iu_ac string, c_qu string"
    )
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    ingest = RawFileIngest(
        str(landing_dir),
        ["iu_ac", "t_1h", "k", "geo_point_2d"],
        lookup_df,
        zones_df,
        f"{tmp_path}/out",
    )

    reordered_csv = (
        "\ufeffk;lanes;;geo_point_2d;t_1h;iu_ac\n1;2;x;;2024-01-01;a\n2;;;;never;a\n"
    )
    (landing_dir / "moved [1].csv").write_text(reordered_csv, encoding="utf-8")
    (landing_dir / "without k.csv").write_text(
        "iu_ac;t_1h;geo_point_2d\na;2024-01-01;\n"
    )
    run_available_now(ingest.writer())
    (landing_dir / "later.csv.gz").write_bytes(
        gzip.compress(b"iu_ac;t_1h;k;geo_point_2d\nb;2024-01-02;3;\n")
    )
    run_available_now(ingest.writer())

    enriched_df = ingest.read_enriched().select("iu_ac", "k", "lanes", "day", "c_qu")
    assert collect_sorted_tuples(enriched_df) == [
        ("a", "1", "2", "02", "z"),
        ("a", "1", "2", "02", None),
        ("b", "3", None, "03", None),
    ]
    assert collect_sorted_tuples(
        ingest.read_undated().select("iu_ac", "t_1h", "k")
    ) == [("a", "never", "2")]
    assert [
        Path(path).name for path, _ in collect_sorted_tuples(ingest.unusable.read())
    ] == ["without k.csv"]


def test_raw_files_are_ingested_exactly_once(spark, odd_tables, tmp_path):
    readings_df, zones_df = read_readings_and_zones(spark, odd_tables)
    lookup_df = build_sensor_lookup(readings_df, zones_df)
    landing_dir = f"{tmp_path}/landing"
    for i, predicate in enumerate(["k < '3'", "k >= '3' OR k IS NULL", "false"]):
        write_csv(readings_df.filter(predicate), f"{landing_dir}/{i}")
        ingest = RawFileIngest(
            landing_dir, readings_df.columns, lookup_df, zones_df, f"{tmp_path}/out"
        )
        run_available_now(ingest.writer())

    dated_df = with_run_date(readings_df)
    assert_same_rows(
        ingest.read_enriched(),
        enrich_readings(with_date_parts(dated_df), lookup_df, zones_df),
    )
    assert ingest.read_undated().count() == readings_df.count() - dated_df.count() > 0
