"""Fetch CSV exports from open-data portals.

A *fetcher* maps a table of requests to a table of downloads. :func:`http_fetcher` queries the
portals from the executors; :func:`archive_fetcher` replays archived downloads offline.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtide.functions import times
from roadtide.operators.joins import Dimension
from roadtide.operators.ordering import with_row_number
from roadtide.operators.readings import READING_COLUMNS, in_time_range
from roadtide.periods import TimeRange
from roadtide.session import checkpoint, new_workspace
from roadtide.sources.downloads import (
    DAILY_FILE_KEY,
    DownloadBatch,
    get_run_date_readings,
    build_zone_edition,
)
from roadtide.sources.transport import (
    Parameters,
    Transport,
    get_over_http,
    fetch_responses,
)

Fetcher = Callable[[DataFrame], DataFrame]

FEED_COLUMNS = ("iu_ac", "road_name", "t_1h", "flow", "k", "geo_point_2d", "note")

# Templates for the portals' range filter on the reading hour and for each run date's file name.
RANGE_QUERY_TEMPLATE = "t_1h: [%s TO %s]"
FILE_NAME_TEMPLATE = "daily_data_%s.csv"


def build_daily_requests(feeds: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Build one request per row of ``feeds`` and run date, with its ``range_query`` and ``file_name``."""
    dates = F.lit([run_date.isoformat() for run_date in run_dates]).cast("array<date>")
    midnight = times.day_start("run_date")
    bounds = map(times.format_instant, (times.add_hours(midnight, -24), midnight))
    return feeds.withColumn("run_date", F.explode(dates)).withColumns(
        {
            "range_query": F.format_string(RANGE_QUERY_TEMPLATE, *bounds),
            "file_name": F.format_string(
                FILE_NAME_TEMPLATE, F.col("run_date").cast("string")
            ),
        }
    )


def archive_fetcher(downloads: DataFrame) -> Fetcher:
    """Create a fetcher that returns the archived download attempts for each request."""

    def fetch(requests: DataFrame) -> DataFrame:
        if "run_date" not in requests.columns:
            return downloads.join(requests, "feed_id", "semi")
        request_keys = Dimension(
            requests.select(*DAILY_FILE_KEY),
            first=F.expr("string(min(run_date))"),
            beyond=F.expr("string(max(run_date) + 1)"),
        )
        # A plain string comparison allows predicate pushdown, so the scan may skip other dates' bodies.
        in_range = F.col("execution_date").between(
            request_keys.figures["first"], request_keys.figures["beyond"]
        )
        dated_downloads = downloads.filter(in_range).withColumn(
            "run_date", times.parse_local_date("execution_date")
        )
        return dated_downloads.join(
            request_keys.hinted(), list(DAILY_FILE_KEY), "semi"
        ).drop("run_date")

    return fetch


def http_fetcher(
    query_params: Parameters | None = None,
    transport: Transport = get_over_http,
    connections: int = 16,
) -> Fetcher:
    """Create a fetcher that downloads each request's ``url``, with concurrency capped at ``connections``.

    A request's ``range_query`` is sent as ``q``. Extra ``query_params``, such as ``sort``, ``facet``
    or ``limit``, are passed through, with lists sent as repeated parameters. Responses are
    checkpointed because repeating a request may return different data.
    """

    def fetch(requests: DataFrame) -> DataFrame:
        is_daily = "run_date" in requests.columns
        query = F.col("range_query") if is_daily else F.lit(None).cast("string")
        date_columns = (
            [F.col("run_date").cast("string").alias("execution_date")]
            if is_daily
            else []
        )
        responses = requests.repartition(connections).select(
            "feed_id",
            *date_columns,
            fetch_responses(F.col("url"), query, query_params or {}, transport),
        )
        return checkpoint(
            responses.select(
                F.monotonically_increasing_id().alias("fetch_id"), "*", "response.*"
            )
            .drop("response")
            .withColumn("fetched_at", F.current_timestamp())
        )

    return fetch


def fetch_readings(
    feeds: DataFrame,
    period: TimeRange,
    fetch: Fetcher,
    columns: Sequence[str] = READING_COLUMNS,
) -> tuple[DataFrame, DataFrame]:
    """Return the readings for ``period`` from all feeds, and the requests with no valid response.

    Only the days that overlap the period are requested.
    """
    requests = build_daily_requests(feeds, period.run_dates())
    batch = DownloadBatch.of_readings(fetch(requests), columns)
    readings = in_time_range(get_run_date_readings(batch), period)
    return readings.select("feed_id", "ts", *columns), batch.unanswered(requests)


@dataclass(frozen=True)
class DownloadSource:
    """Source of raw responses by run date for the daily jobs. If ``feeds`` is set, every feed is required."""

    fetch: Callable[[Sequence[date]], DataFrame]
    feeds: DataFrame | None = None

    @classmethod
    def of_portals(cls, feeds: DataFrame, fetch: Fetcher) -> DownloadSource:
        """Create a source that fetches every feed for every run date."""
        return cls(
            lambda run_dates: fetch(build_daily_requests(feeds, run_dates)), feeds
        )

    @classmethod
    def of_archive(cls, downloads: DataFrame) -> DownloadSource:
        """Create a source that returns the archived downloads whose run date is either requested or null."""
        run_date = times.parse_local_date("execution_date")
        return cls(
            lambda run_dates: downloads.filter(
                run_date.isNull() | run_date.isin(*run_dates)
            )
        )


def fetch_period(feeds: DataFrame, period: TimeRange, fetch: Fetcher) -> DataFrame:
    """Fetch a period's readings for an analysis that doesn't persist them. Fail if any feed is missing a day.

    Malformed records are unreliable, so they are quarantined in the shared directory with a warning.
    """
    requests = build_daily_requests(feeds, period.run_dates())
    batch = DownloadBatch.of_readings(fetch(requests)).set_aside(
        new_workspace(feeds.sparkSession, "rejects")
    )
    require_responses(batch.unanswered(requests))
    return in_time_range(get_run_date_readings(batch), period).select(*READING_COLUMNS)


def fetch_zones(feeds: DataFrame, fetch: Fetcher) -> DataFrame:
    """Fetch zones from all feeds, deduplicated by code. Handle failures and rejects like :func:`fetch_period`."""
    batch = DownloadBatch.of_zones(fetch(feeds)).set_aside(
        new_workspace(feeds.sparkSession, "rejects")
    )
    require_responses(batch.unanswered(feeds))
    return with_row_number(build_zone_edition(batch), "zone_ord", ["file_order"]).drop(
        "file_order"
    )


def require_responses(failed_requests: DataFrame) -> None:
    """Raise ``OSError`` if there are any failed requests."""
    if request := failed_requests.head():
        resource = request.asDict().get("run_date", "its zones")
        raise OSError(f"feed {request.feed_id} gave no good answer for {resource}")
