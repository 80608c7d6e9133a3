"""Parse tables of raw CSV downloads, one row per attempt, into records.

Portals may return error pages, truncated bodies or reordered columns, so each download is
validated first, and valid downloads are parsed using their own header.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from roadtide.functions import delimited, times
from roadtide.functions.text import quoted
from roadtide.operators.columns import with_columns_evaluated_once
from roadtide.operators.joins import Dimension
from roadtide.operators.ordering import first_per_key
from roadtide.operators.readings import READING_COLUMNS, filter_valid_timestamps
from roadtide.operators.zoning import ZONE_COLUMNS
from roadtide.session import checkpoint, is_small, over_all_cores, stage_to_parquet

log = logging.getLogger(__name__)

DAILY_FILE_KEY = ("feed_id", "run_date")
FILE_ORDER = ("feed_id", "record_no")

LINES_PER_BLOCK = 2_000


def inspect_downloads(
    downloads: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """Validate each download, adding its ``header`` and ``verdict``.

    The verdict is the first match among ``http_error``, ``bad_encoding`` (not UTF-8), ``empty``,
    ``bad_header`` (a missing required column or a duplicate column name) and ``good``.
    """
    text = F.col("body").cast("string")
    is_http_ok = F.col("http_status").eqNullSafe(200)
    df = with_columns_evaluated_once(downloads, _readable=F.is_valid_utf8(text))
    df = with_columns_evaluated_once(
        df, _line=F.when(F.col("_readable"), delimited.first_line(text))
    )
    df = with_columns_evaluated_once(
        df, header=F.transform(delimited.raw_fields("_line"), delimited.unquote)
    )
    header_names = F.array_compact("header")
    has_missing_columns = (
        F.size(F.array_except(F.lit(list(required_columns)), header_names)) > 0
    )
    has_duplicate_columns = F.size(F.array_distinct(header_names)) < F.size(
        header_names
    )
    verdict = (
        F.when(~is_http_ok, "http_error")
        .when(~F.col("_readable"), "bad_encoding")
        .when(F.col("_line").isNull(), "empty")
        .when(has_missing_columns | has_duplicate_columns, "bad_header")
        .otherwise("good")
    )
    return df.withColumn("verdict", verdict).drop("_readable", "_line")


def inspect_readings(downloads: DataFrame) -> DataFrame:
    """Add ``header``, ``verdict`` and ``run_date`` to downloads of readings."""
    dated_downloads = downloads.withColumn(
        "run_date", times.parse_local_date("execution_date")
    )
    return inspect_downloads(dated_downloads, READING_COLUMNS)


def good(inspected_downloads: DataFrame) -> DataFrame:
    """Return the downloads that passed validation."""
    return inspected_downloads.filter("verdict = 'good'")


def newest_first() -> list[Column]:
    """Return the sort order that ranks the latest download first."""
    return [F.desc("fetched_at"), F.desc("fetch_id")]


def materialize_verdicts(inspected_downloads: DataFrame) -> DataFrame:
    """Checkpoint the inspected downloads, with ``body`` set to null for the valid ones.

    Selecting and reporting downloads from this lightweight table avoids shuffling their bodies.
    """
    return checkpoint(
        inspected_downloads.withColumn(
            "body", F.expr("IF(verdict = 'good', NULL, body)")
        )
    )


def get_latest_valid_downloads(
    verdicts: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the latest valid download per key, dropping rows with a null in any key column."""
    return first_per_key(
        good(verdicts).dropna(subset=list(key_columns)), key_columns, newest_first()
    )


def with_bodies(verdicts: DataFrame, downloads: DataFrame) -> DataFrame:
    """Join the download bodies back onto the given verdicts without revalidating them."""
    return downloads.select("fetch_id", "body").join(
        Dimension(verdicts.drop("body")).hinted(), "fetch_id"
    )


def unanswered(requests: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the requests with no valid download, matching on feed and, if present, run date."""
    join_keys = [name for name in DAILY_FILE_KEY if name in requests.columns]
    return requests.join(
        good(verdicts).select(*join_keys).distinct(), join_keys, "anti"
    )


def records(
    downloads: DataFrame,
    columns: Sequence[str],
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse inspected, valid downloads into one row per CSV record.

    Each row has the download's ID columns, a 1-based ``record_no``, the requested fields as untrimmed
    strings, and a ``broken`` flag for an unclosed quote or a field count that differs from the header's.
    Malformed records keep their raw text in ``broken_line``. ``aliases`` maps fields to output column names.
    """
    id_columns = [
        c
        for c in ("fetch_id", "feed_id", "run_date", "fetched_at")
        if c in downloads.columns
    ]
    df = _extract_record_lines(downloads, id_columns, columns)
    df = with_columns_evaluated_once(df, fields=delimited.raw_fields("line"))
    unquoted_fields = F.transform("fields", delimited.unquote)
    df = with_columns_evaluated_once(
        df,
        values=F.when(F.col("line").contains('"'), unquoted_fields).otherwise(
            F.col("fields")
        ),
        broken=_is_malformed(F.col("fields")),
    )
    field_exprs = [
        F.expr(
            f"nullif(get(values, places[{index}] - 1), '') AS {quoted((aliases or {}).get(name, name))}"
        )
        for index, name in enumerate(columns)
    ]
    broken_line = F.expr("IF(broken, line, NULL) AS broken_line")
    return df.select(*id_columns, "record_no", *field_exprs, "broken", broken_line)


def with_record_counts(inspected_downloads: DataFrame) -> DataFrame:
    """Add ``n_records`` and ``n_broken``, which are null for invalid downloads."""
    lines = delimited.split_lines(F.col("body").cast("string"))
    malformed_flags = F.transform(
        F.transform(lines, delimited.raw_fields), _is_malformed
    )
    df = with_columns_evaluated_once(
        inspected_downloads, _broken=F.when(F.col("verdict") == "good", malformed_flags)
    )
    return df.selectExpr(
        "* EXCEPT (_broken)",
        "array_size(_broken) - 1L AS n_records",
        "bigint(array_size(filter(_broken, (broken, line) -> broken AND line > 0))) AS n_broken",
    )


def _extract_record_lines(
    downloads: DataFrame, id_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each record's ``line``, ``record_no``, ``header`` and column positions (``places``).

    Large tables keep their existing partitioning. Small tables can be skewed by a single download,
    so they are first repartitioned across all cores in blocks of lines.
    """
    blocks_sql = f"transform(sequence(1, size(lines), {LINES_PER_BLOCK}), i -> slice(lines, i, {LINES_PER_BLOCK}))"
    blocks = with_columns_evaluated_once(
        downloads, lines=delimited.split_lines(F.col("body").cast("string"))
    ).selectExpr(*id_columns, "header", f"posexplode({blocks_sql}) AS (block, lines)")
    if is_small(downloads):
        blocks = over_all_cores(blocks, "fetch_id", "block")
    column_positions = F.array(
        *(F.array_position("header", name) for name in columns)
    ).cast("array<int>")
    return (
        blocks.withColumn("places", column_positions)
        .selectExpr("* EXCEPT (lines)", "posexplode(lines) AS (offset, line)")
        .withColumn("record_no", F.expr(f"block * {LINES_PER_BLOCK} + offset"))
        .filter("record_no > 0")
    )


def _is_malformed(fields: Column) -> Column:
    return (F.size(fields) != F.size("header")) | delimited.has_unclosed_quote(fields)


@dataclass(frozen=True)
class DownloadBatch:
    """Validation ``verdicts`` for a batch of downloads, and the ``records`` parsed from the selected ones."""

    verdicts: DataFrame
    records: DataFrame

    @classmethod
    def of_readings(
        cls,
        downloads: DataFrame,
        columns: Sequence[str] = READING_COLUMNS,
        superseded: bool = False,
    ) -> DownloadBatch:
        """Parse the latest valid download per feed and run date, or all valid ones if ``superseded`` is set."""
        verdicts = materialize_verdicts(inspect_readings(downloads))
        selected = (
            good(verdicts)
            if superseded
            else get_latest_valid_downloads(verdicts, DAILY_FILE_KEY)
        )
        return cls(
            verdicts,
            stage_to_parquet(
                records(with_bodies(selected, downloads), columns), "records"
            ),
        )

    @classmethod
    def of_zones(cls, downloads: DataFrame) -> DownloadBatch:
        """Parse the latest valid zone download per feed."""
        verdicts = materialize_verdicts(inspect_downloads(downloads, ZONE_COLUMNS))
        selected = with_bodies(
            get_latest_valid_downloads(verdicts, ["feed_id"]), downloads
        )
        return cls(verdicts, checkpoint(records(selected, ZONE_COLUMNS)))

    def unbroken(self) -> DataFrame:
        """Return the well-formed records."""
        return self.records.filter("NOT broken").drop("broken", "broken_line")

    def rejects(self) -> DataFrame:
        """The bad downloads and broken records, each with its ``reason`` and ``content``."""
        malformed_records = self.records.filter("broken").selectExpr(
            "fetch_id",
            "feed_id",
            "'broken_record' AS reason",
            "binary(broken_line) AS content",
            "record_no",
        )
        return get_invalid_downloads(self.verdicts).unionByName(
            malformed_records, allowMissingColumns=True
        )

    def set_aside(self, path: str) -> DownloadBatch:
        """Quarantine the rejects in the new directory ``path`` for manual review."""
        report_problems(self.rejects(), path, "bad downloads and broken records")
        return self

    def unanswered(self, requests: DataFrame) -> DataFrame:
        """Return the requests with no valid download, matching on feed and, if present, run date."""
        return unanswered(requests, self.verdicts)


def report_problems(problems: DataFrame, path: str, description: str) -> None:
    """Write rows that need review to the new directory ``path``, and log a warning if there are any."""
    observation = Observation()
    problems.observe(observation, F.count("*").alias("n")).write.parquet(path)
    if observation.get["n"]:
        log.warning("%d %s are listed in %s", observation.get["n"], description, path)


def get_invalid_downloads(inspected_downloads: DataFrame) -> DataFrame:
    """Return the downloads that failed validation, with the verdict as ``reason``."""
    invalid_downloads = inspected_downloads.filter("verdict != 'good'")
    return invalid_downloads.selectExpr(
        "fetch_id", "feed_id", "verdict AS reason", "body AS content"
    )


def get_run_date_readings(batch: DownloadBatch) -> DataFrame:
    """Return the well-formed readings, with ``ts``, that belong to their download's run date.

    An export includes both midnight boundaries; this filter assigns each midnight to only one export.
    """
    return filter_valid_timestamps(batch.unbroken()).filter(
        times.run_date_of("ts") == F.col("run_date")
    )


def build_zone_edition(batch: DownloadBatch) -> DataFrame:
    """Return the first well-formed record per zone code, with its source position as ``file_order``."""
    zones = batch.unbroken().filter("c_qu IS NOT NULL")
    return first_per_key(zones, ["c_qu"], FILE_ORDER).select(
        *ZONE_COLUMNS, F.struct(*FILE_ORDER).alias("file_order")
    )
