"""End-to-end CLI tests, from building the sensor lookup to writing the maps."""

from datetime import UTC, date, datetime
from urllib.parse import parse_qs, urlsplit

import pytest

from roadtide.cli import main
from roadtide.sources.csv_files import read_csv
from roadtide.sources.warehouse import Warehouse
from tests.comparing import collect_sorted_tuples
from tests.made_up import (
    HOUR,
    box,
    make_download,
    make_polygon_geojson,
    reading,
    write_tables,
)


def test_daily_pipeline_end_to_end(spark, sample_tables, tmp_path):
    args = ["--tables", sample_tables, "--root", str(tmp_path)]
    main(["lookup", *args, "--as-of", "2024-01-15T00:00:00Z"], spark)
    main(["daily-run", *args, "--date", "2024-01-15", "--single-file"], spark)
    main(["catch-up", *args, "--first", "2024-01-14", "--last", "2024-01-15"], spark)
    main(
        ["maps", *args, "--as-of", "2024-01-15T00:00:00Z", "--title-prefix", "Town: "],
        spark,
    )

    assert Warehouse(spark, str(tmp_path)).is_finished(date(2024, 1, 14))
    assert len(list(tmp_path.glob("export/2024-01-15/*.csv"))) == 1
    assert (
        '"title":"Town: 2024-01-1' in next(tmp_path.glob("maps/*/*.json")).read_text()
    )
    assert list(tmp_path.glob("labels/*/*.json"))


def test_export_preserves_all_portal_records_and_columns(spark, tmp_path):
    # The fake portal's export has reordered columns, an unknown column, and records with too few and too many fields.
    readings = b"k;lanes;iu_ac;geo_point_2d;t_1h\r\n1;2;a;0.5, 0.5;2024-01-14T08:00:00Z\r\n2;3;a\r\n3;4;b;;;surplus\r\n"
    zones = f"c_qu;l_qu;c_ar;geom;geom_x_y\nz;Zed;1;{make_polygon_geojson(box(0, 0))};".encode()

    def fake_transport(url):
        params = parse_qs(urlsplit(url).query)
        if "zones" in url:
            return 200, zones
        params_match = (params["sort"], params["facet"]) == (
            ["-t_1h"],
            ["iu_ac", "t_1h"],
        ) and "limit" not in params
        return (200, readings) if params_match else (400, b"")

    feeds = tmp_path / "feeds.csv"
    feeds.write_text(
        "feed_id,readings_url,zones_url\n1,https://portal.invalid/counts,https://portal.invalid/zones\n"
    )
    args = [
        "--feeds",
        str(feeds),
        "--root",
        str(tmp_path),
        "--sort=-t_1h",
        "--facet",
        "iu_ac",
        "--facet",
        "t_1h",
    ]
    main(["lookup", *args, "--as-of", "2024-01-14T12:00:00Z"], spark, fake_transport)
    main(["daily-run", *args, "--date", "2024-01-15"], spark, fake_transport)

    warehouse = Warehouse(spark, str(tmp_path))
    run_date = date(2024, 1, 15)
    assert collect_sorted_tuples(
        warehouse.read_downloads([run_date]).select("body")
    ) == [(readings,)]
    assert collect_sorted_tuples(
        warehouse.read_export(run_date).select("k", "lanes", "broken", "l_qu")
    ) == [
        ("1", "2", "false", "Zed"),
        ("2", "3", "true", "Zed"),
        ("3", "4", "true", None),
    ]
    assert warehouse.is_finished(run_date)
    main(["ingest", *args, "--date", "2024-01-15"], spark, fake_transport)
    assert not warehouse.is_finished(run_date)


def test_archive_reload_overwrites_only_requested_run_dates(spark, tmp_path):
    header = "iu_ac;t_1h;k;geo_point_2d"
    reading_exports = [
        make_download(day, f"{header}\na;;{day};0.5, 0.5", run_date=f"2024-01-0{day}")
        for day in (2, 3)
    ]
    zone_exports = [
        make_download(
            1, f"c_qu;l_qu;c_ar;geom;geom_x_y\nz;;;{make_polygon_geojson(box(0, 0))};"
        )
    ]
    archive = write_tables(
        tmp_path / "in", reading_exports=reading_exports, zone_exports=zone_exports
    )
    load_args = [
        "load",
        "--archive",
        archive,
        "--root",
        str(tmp_path),
        "--last",
        "2024-01-04",
        "--first",
    ]
    main([*load_args, "2024-01-02"], spark)
    untouched_files = list(tmp_path.glob("export/2024-01-02/*.csv"))
    main([*load_args, "2024-01-03"], spark)

    export_df = Warehouse(spark, str(tmp_path)).read_export(
        *(date(2024, 1, day) for day in (2, 3, 4))
    )
    assert collect_sorted_tuples(export_df.select("day", "k", "c_qu")) == [
        ("02", "2", "z"),
        ("03", "3", "z"),
    ]
    assert untouched_files and all(file.exists() for file in untouched_files)


def test_lookup_as_of_defaults_to_now(spark, tmp_path):
    age_hours = {"recent": 2, "stale": 30}
    rows = [
        reading(sensor, (datetime.now(UTC) - hours * HOUR).isoformat(), 1)
        for sensor, hours in age_hours.items()
    ]
    main(
        [
            "lookup",
            "--tables",
            write_tables(tmp_path / "in", readings=rows),
            "--root",
            str(tmp_path),
        ],
        spark,
    )
    assert collect_sorted_tuples(
        read_csv(spark, f"{tmp_path}/lookup").select("iu_ac")
    ) == [("recent",)]


def test_query_accepts_query_specific_options(spark, sample_tables, tmp_path):
    date_args = ["--first", "2024-01-03", "--last", "2024-01-04"]
    main(
        [
            "query",
            "daily_request_manifest",
            "--tables",
            sample_tables,
            "--output",
            f"{tmp_path}/out",
            *date_args,
        ],
        spark,
    )
    assert {
        row.run_date.day for row in spark.read.parquet(f"{tmp_path}/out").collect()
    } == {3, 4}


def test_query_prints_result_to_stdout(spark, sample_tables, capsys):
    main(["query", "table_shape", "--tables", sample_tables], spark)
    assert "geo_point_2d" in capsys.readouterr().out


def test_invalid_date_exits_with_error(capsys):
    with pytest.raises(SystemExit):
        main(["ingest", "--tables", "in", "--root", "out", "--date", "15/01/2024"])
    assert "15/01/2024" in capsys.readouterr().err
