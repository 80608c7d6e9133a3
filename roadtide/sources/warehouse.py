"""Storage layout and I/O for the daily jobs, under a single storage root.

::

    downloads/run_date=2024-01-15/       unmodified response bytes of each feed, in Parquet
    raw/run_date=2024-01-15/             raw readings from table sources, gzipped ``;`` CSV
    clean/year=2024/month=01/day=15/     landed records as Parquet
    lookup/, zones/                      sensor lookup and zone table, ``;`` CSV
    export/2024-01-15/                   readings enriched with zones, comma CSV
    rejected/reason=bad_header/          rejected downloads
    _stored/                             lineage markers linking each partition to its landed files
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from roadtide.functions.times import date_from_parts, date_parts
from roadtide.operators.zoning import ZONE_COLUMNS
from roadtide.session import MAX_OPEN_FILES, parallelism, concurrent_partition_writers
from roadtide.sources.csv_files import csv_writer, read_csv, cast_received_at
from roadtide.sources.files import SUCCESS_MARKER, Files
from roadtide.sources.stored import (
    PARQUET_CODEC,
    BatchId,
    PartitionedTable,
    resolve_read_paths,
    overwrite_partitions,
)

DATE_PARTS = ("year", "month", "day")

# Columns that the jobs add to a feed's source columns between download and export.
ADDED_COLUMNS = (
    *(
        "fetch_id",
        "feed_id",
        "fetched_at",
        "received_at",
        "record_no",
        "broken",
        "broken_line",
    ),
    *("ts", "run_date", "output", *DATE_PARTS, *ZONE_COLUMNS),
)

_SHARES_PER_TASK = 4
_MIN_ROWS_PER_FILE = 10_000


class Warehouse:
    """Reads and writes the datasets under ``root``, one or more run dates at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.raw = f"{root}/raw"
        self.clean = f"{root}/clean"
        self.lookup = f"{root}/lookup"
        self.zones = f"{root}/zones"
        self.export = f"{root}/export"
        fetch_schema = "fetch_id bigint, feed_id bigint, fetched_at timestamp"
        self.downloads = PartitionedTable(
            spark,
            f"{root}/downloads",
            f"{fetch_schema}, good boolean, header array<string>, body binary, run_date date",
            ["run_date"],
        )
        self.rejected = PartitionedTable(
            spark,
            f"{root}/rejected",
            f"{fetch_schema}, execution_date string, body binary, reason string",
            ["reason"],
        )
        self._root = root
        self._files = Files(spark, self.raw)

    def raw_folder(self, run_date: date) -> str:
        """Return the raw directory for a run date."""
        return f"{self.raw}/run_date={run_date}"

    def clean_folder(self, run_date: date) -> str:
        """Return the clean partition directory for a run date."""
        return f"{self.clean}/year={run_date.year:04}/month={run_date:%m}/day={run_date:%d}"

    def export_folder(self, run_date: date) -> str:
        """Return the export directory for a run date."""
        return f"{self.export}/{run_date}"

    def write_raw(self, readings: DataFrame, run_dates: Sequence[date]) -> None:
        """Overwrite the raw files for the given run dates. ``readings`` must have a ``run_date`` column."""
        folders = [self.raw_folder(run_date) for run_date in run_dates]
        self._replace(readings, _raw_writer, self.raw, ["run_date"], folders)

    def write_clean(self, readings: DataFrame, run_dates: Sequence[date]) -> None:
        """Overwrite the clean partitions for the given run dates. ``readings`` must have a ``run_date`` column."""
        rows = with_date_parts(readings)
        folders = [self.clean_folder(run_date) for run_date in run_dates]
        # Recover first: completing an interrupted append or compaction later would restore overwritten rows.
        PartitionedTable(self.spark, self.clean, rows.schema, DATE_PARTS).recover()
        self._replace(rows, _parquet_writer, self.clean, DATE_PARTS, folders)

    def append_clean(self, readings: DataFrame, batch_id: BatchId) -> list[str]:
        """Idempotently append a batch to the clean partitions and return the ISO dates written.

        The batch is shuffled only if its tasks would otherwise write many small files.
        """
        rows = with_date_parts(readings)
        table = PartitionedTable(self.spark, self.clean, rows.schema, DATE_PARTS)
        if table.is_pending(batch_id) and _avoids_small_files(readings):
            with concurrent_partition_writers(rows.sparkSession):
                folders = table.append(rows, batch_id, is_arranged=True)
        else:
            folders = table.append(rows, batch_id)
        return [
            "-".join(part.split("=")[1] for part in folder.split("/"))
            for folder in folders
        ]

    def read_raw(self, run_dates: Sequence[date]) -> DataFrame:
        """Read the raw files for the given run dates, including the ``run_date`` column."""
        folders = [self.raw_folder(run_date) for run_date in run_dates]
        rows = cast_received_at(read_csv(self.spark, folders, basePath=self.raw))
        return rows.withColumn("run_date", F.col("run_date").cast("date"))

    def read_clean(self, run_dates: Sequence[date] | None = None) -> DataFrame:
        """Read the clean partitions for the given run dates (default: all) without listing other partitions."""
        folders = (
            [self.clean] if run_dates is None else map(self.clean_folder, run_dates)
        )
        return read_by_date_parts(self.spark, self.clean, list(folders))

    def read_downloads(self, run_dates: Sequence[date]) -> DataFrame:
        """Read the landed responses for the given run dates."""
        return self.downloads.read([f"run_date={run_date}" for run_date in run_dates])

    def read_export(self, *run_dates: date) -> DataFrame:
        """Read the exports for one or more run dates, which must have the same columns."""
        return cast_received_at(
            read_csv(self.spark, list(map(self.export_folder, run_dates)), ",")
        )

    def has_clean_rows(self) -> bool:
        """Return whether any run date has been written to the clean table."""
        return bool(self._files.names(self.clean))

    def mark_stored(self, run_dates: Sequence[date]) -> None:
        """Write lineage markers recording that these partitions were built from the current landed files."""
        for run_date in run_dates:
            self._files.touch(self._receipt(run_date))

    def is_finished(self, run_date: date) -> bool:
        """Return whether a run date's partition is complete and was built from the current landed files."""
        marker = f"{self.clean_folder(run_date)}/{SUCCESS_MARKER}"
        return self._files.exists(marker) and self._files.exists(
            self._receipt(run_date)
        )

    def _receipt(self, run_date: date) -> str:
        """Return the lineage marker path for a run date.

        Every write generates new file names, so their hash identifies the version of the landed data.
        """
        folders = (
            self.raw_folder(run_date),
            f"{self._root}/downloads/run_date={run_date}",
        )
        file_names = "/".join(
            name for folder in folders for name in self._files.names(folder)
        )
        return f"{self._root}/_stored/{run_date}-{hashlib.sha256(file_names.encode()).hexdigest()}"

    def _replace(
        self,
        rows: DataFrame,
        build_writer: Callable[[DataFrame], DataFrameWriter],
        path: str,
        partition_by: Sequence[str],
        folders: Sequence[str],
    ) -> None:
        previous_files = {folder: self._files.names(folder) for folder in folders}
        if len(folders) < MAX_OPEN_FILES:
            with concurrent_partition_writers(rows.sparkSession):
                overwrite_partitions(build_writer(rows), path, partition_by)
        else:
            overwrite_partitions(
                build_writer(_rebalance_by_date(rows, partition_by, len(folders))),
                path,
                partition_by,
            )
        for folder in folders:
            received_no_rows = self._files.names(folder) == previous_files[folder]
            if received_no_rows:
                build_writer(rows.drop(*partition_by).limit(0)).save(
                    folder, mode="overwrite"
                )
            self._files.touch(f"{folder}/{SUCCESS_MARKER}")


def with_date_parts(readings: DataFrame) -> DataFrame:
    """Replace ``run_date`` with the year, month and day partition columns."""
    return readings.withColumns(date_parts("run_date")).drop("run_date")


def read_by_date_parts(
    spark: SparkSession, table_path: str, folders: Sequence[str]
) -> DataFrame:
    """Read the given directories of a Parquet table partitioned by year, month and day, merging schemas."""
    dfs = (
        spark.read.options(basePath=base_path, mergeSchema=True).parquet(*paths)
        for base_path, paths in resolve_read_paths(
            spark, table_path, folders, len(DATE_PARTS)
        ).items()
    )
    rows = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    # Restore zero padding: partition type inference reads month=01 as the integer 1.
    return rows.withColumns(date_parts(date_from_parts()))


def _avoids_small_files(readings: DataFrame) -> bool:
    """Return whether writing without a shuffle gives large files on average, or just one file per run date."""
    rows_per_file = (
        readings.select("run_date", F.spark_partition_id().alias("task"))
        .groupBy("run_date", "task")
        .count()
    )
    return rows_per_file.selectExpr(
        f"avg(count) >= {_MIN_ROWS_PER_FILE} OR count(*) = count(DISTINCT run_date)"
    ).first()[0]


def _rebalance_by_date(
    rows: DataFrame, partition_by: Sequence[str], n_dates: int
) -> DataFrame:
    # With fewer dates, salt each one across more tasks. Rebalancing then coalesces small shuffle
    # partitions into few files and splits any that are still too large. The salt also hashes
    # hour and measure, so a high-volume sensor does not cause skew.
    n_salt_buckets = math.ceil(
        _SHARES_PER_TASK * parallelism(rows.sparkSession) / n_dates
    )
    salted = rows.withColumn(
        "_share", F.expr(f"pmod(hash(iu_ac, t_1h, k), {n_salt_buckets})")
    )
    return salted.hint("rebalance", *partition_by, "_share").drop("_share")


def _raw_writer(rows: DataFrame) -> DataFrameWriter:
    return csv_writer(rows).option("compression", "gzip")


def _parquet_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.format("parquet").option("compression", PARQUET_CODEC)
