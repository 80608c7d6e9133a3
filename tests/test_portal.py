"""Test fetching from portals using offline transports. All URLs are fictitious."""

from datetime import date
from urllib.parse import parse_qs, urlsplit

import pytest

from roadtide.periods import TimeRange
from roadtide.plans import daily
from roadtide.queries import feeds as queries
from roadtide.sources import portal
from roadtide.sources.transport import get_over_http
from roadtide.sources.warehouse import Warehouse


@pytest.fixture
def feeds(spark):
    rows = [
        (1, "https://up.invalid/export?lang=fr"),
        (2, "https://down.invalid/export"),
    ]
    return spark.createDataFrame(rows, "feed_id bigint, url string")


def make_echo_transport():
    """Build a fake transport that returns a reading at each requested midnight, with the URL in its `note` column."""

    def transport(url):
        if "down" in url:
            return 503, b"Paused"
        start, end = (
            parse_qs(urlsplit(url).query)["q"][0]
            .removeprefix("t_1h: [")[:-1]
            .split(" TO ")
        )
        return (
            200,
            f"t_1h;iu_ac;k;geo_point_2d;note\n{start};a;1;;{url}\n{end};a;1;;{url}".encode(),
        )

    return transport


def test_fetches_only_days_in_range_without_midnight_duplicates(feeds):
    fetch = portal.http_fetcher({"sort": "-t_1h"}, make_echo_transport())
    period = TimeRange.between("2024-01-01", "2024-01-03")
    readings_df, failed_df = portal.fetch_readings(
        feeds, period, fetch, portal.FEED_COLUMNS
    )
    first, second = readings_df.orderBy("ts").collect()
    assert (first.t_1h, second.t_1h) == (
        "2024-01-01T00:00:00+00:00",
        "2024-01-02T00:00:00+00:00",
    )
    assert parse_qs(urlsplit(first.note).query) == {
        "lang": ["fr"],
        "sort": ["-t_1h"],
        "q": ["t_1h: [2024-01-01T00:00:00+00:00 TO 2024-01-02T00:00:00+00:00]"],
    }
    assert sorted(failed_df.select("feed_id", "run_date").collect()) == [
        (2, date(2024, 1, 2)),
        (2, date(2024, 1, 3)),
    ]


def test_fetch_period_raises_for_unavailable_feed(feeds):
    fetch = portal.http_fetcher(transport=make_echo_transport())
    day = TimeRange.between("2024-01-01", "2024-01-02")
    assert portal.fetch_period(feeds.filter("feed_id = 1"), day, fetch).count() == 1
    with pytest.raises(OSError, match="feed 2 gave no good answer for 2024-01-02"):
        portal.fetch_period(feeds, day, fetch)


def test_land_raw_keeps_successful_downloads_and_raises_for_unavailable_feed(
    spark, feeds, tmp_path
):
    source = portal.DownloadSource.of_portals(
        feeds, portal.http_fetcher(transport=make_echo_transport(), connections=2)
    )
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(OSError, match="feed 2 gave no good answer for 2024-01-02"):
        daily.land_raw(source, warehouse, ["2024-01-02"])
    assert warehouse.downloads.read().select("feed_id").collect() == [(1,)]


def test_zones_are_fetched_in_file_order(spark, tmp_path):
    export_path = tmp_path / "zones.csv"
    export_path.write_text(
        "c_qu;l_qu;c_ar;geom;geom_x_y\n9;;;;\n1;;;;\n9;again;;;\n5;;;;\n"
    )
    feeds_df = spark.createDataFrame(
        [(1, export_path.as_uri())], "feed_id bigint, url string"
    )
    zones_df = portal.fetch_zones(feeds_df, portal.http_fetcher(connections=1))
    assert sorted(zones_df.select("zone_ord", "c_qu").collect()) == [
        (1, "9"),
        (2, "1"),
        (3, "5"),
    ]
    assert get_over_http((tmp_path / "absent.csv").as_uri()) == (None, None)


def test_invalid_zone_downloads_are_quarantined(spark, odd_tables, tmp_path, caplog):
    queries.zones_export_source(spark, odd_tables, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/unanswered").collect() == [(3,)]
    rejects = spark.read.parquet(f"{tmp_path}/rejects").orderBy("fetch_id").collect()
    assert [(r.fetch_id, r.reason) for r in rejects] == [
        (1, "broken_record"),
        (4, "bad_header"),
        (5, "http_error"),
    ]
    assert rejects[0].content == b'cut;"off'
    assert "3 bad downloads and broken records" in caplog.text
