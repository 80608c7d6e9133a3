"""Land raw portal responses and parse them into stored records.

Each feed's daily response body is stored unmodified, so it can be reprocessed after a parser fix.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtide.functions.text import quoted
from roadtide.operators.columns import deduplicate_column_names
from roadtide.operators.ordering import first_per_key
from roadtide.sources import downloads
from roadtide.sources.downloads import DAILY_FILE_KEY
from roadtide.sources.portal import (
    FEED_COLUMNS,
    DownloadSource,
    build_daily_requests,
    require_responses,
)
from roadtide.sources.warehouse import ADDED_COLUMNS, Warehouse

_ATTEMPT_KEY = ["fetch_id", "feed_id", "fetched_at"]


def fetch_and_land(
    source: DownloadSource, warehouse: Warehouse, run_dates: Sequence[date]
) -> None:
    """Fetch and land the responses for the run dates, then fail if a required feed was not delivered."""
    validation_results = land(source.fetch(run_dates), warehouse)
    if source.feeds is not None:
        require_responses(
            downloads.unanswered(
                build_daily_requests(source.feeds, run_dates), validation_results
            )
        )


def land(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert one unmodified response body per feed and run date, and return the validation results.

    Any non-empty body with HTTP status 200 is a candidate, as is the previously landed copy. Candidates are
    ranked by validity, then recency, so an error page never overwrites a valid copy and landing is idempotent
    and order-independent. Invalid and undated downloads are also written to the rejected table, once each.
    """
    validation_results = downloads.materialize_verdicts(
        downloads.inspect_readings(responses)
    )
    candidates = validation_results.filter(
        "run_date IS NOT NULL AND (verdict = 'good' OR http_status = 200 AND length(body) > 0)"
    ).selectExpr(
        *_ATTEMPT_KEY,
        "verdict = 'good' AS good",
        "header",
        "run_date",
        "true AS is_new",
    )

    table = warehouse.downloads
    batch_id = uuid.uuid4().hex
    table.recover()
    existing = (
        table.matching(candidates.select(*DAILY_FILE_KEY))
        .drop("body")
        .withColumn("is_new", F.lit(False))
    )
    top_ranked = first_per_key(
        candidates.unionByName(existing),
        DAILY_FILE_KEY,
        [F.desc("good"), *downloads.newest_first(), "is_new"],
    )
    upserts = top_ranked.filter("is_new").drop("is_new")
    table.replace(
        upserts.select(*DAILY_FILE_KEY),
        downloads.with_bodies(upserts, responses),
        batch_id,
    )

    rejected = validation_results.filter(
        "verdict != 'good' OR run_date IS NULL"
    ).selectExpr(
        *_ATTEMPT_KEY,
        "execution_date",
        "IF(verdict = 'good', 'no_run_date', verdict) AS reason",
    )
    warehouse.rejected.insert_new(downloads.with_bodies(rejected, responses), batch_id)
    return validation_results


def store_records(warehouse: Warehouse, run_dates: Sequence[date]) -> None:
    """Parse the valid landed bodies and write all records, including malformed ones, to their run date partitions.

    Every named column of a feed is stored as a string column.
    """
    bodies = warehouse.read_downloads(run_dates).filter("good")
    header_names = (
        bodies.select(F.explode("header").alias("name"))
        .agg(F.collect_set("name"))
        .first()[0]
    )
    extra_columns = deduplicate_column_names(
        set(header_names) - set(FEED_COLUMNS), [*FEED_COLUMNS, *ADDED_COLUMNS]
    )
    records = downloads.records(bodies, [*FEED_COLUMNS, *extra_columns], extra_columns)
    columns = [
        "feed_id",
        "record_no",
        "broken",
        *FEED_COLUMNS,
        *extra_columns.values(),
        "run_date",
    ]
    warehouse.write_clean(records.select(*map(quoted, columns)), run_dates)
    warehouse.mark_stored(run_dates)
