"""Streaming ingestion: enrich raw files, deduplicate readings and land downloads."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roadtide.functions import times
from roadtide.functions.levels import mean_level
from roadtide.functions.text import parse_measure, quoted
from roadtide.operators.columns import deduplicate_column_names, require_columns
from roadtide.operators.ordering import first_per_key
from roadtide.operators.placement import SensorZones
from roadtide.operators.readings import (
    READING_COLUMNS,
    filter_valid_timestamps,
    with_timestamp,
)
from roadtide.operators.zoning import ZONE_COLUMNS
from roadtide.session import checkpoint, concurrent_partition_writers
from roadtide.sources import downloads
from roadtide.sources.csv_files import (
    group_by_header,
    read_with_header,
    cast_received_at,
    stream_paths,
)
from roadtide.sources.files import Files
from roadtide.sources.portal import FEED_COLUMNS
from roadtide.sources.stored import BatchId, PartitionedTable, empty_dataframe
from roadtide.sources.warehouse import ADDED_COLUMNS, DATE_PARTS, read_by_date_parts
from roadtide.streaming.running import build_foreach_batch_writer

log = logging.getLogger(__name__)

_OUTPUT_PARTITION_COLUMNS = ("output", *DATE_PARTS)


class RawFileIngest:
    """Cleans and enriches each raw ``;`` CSV file under ``landing_path`` exactly once.

    Each file is parsed with its own header. The output schema is ``columns`` plus any extra named
    columns in the files. Readings are written to ``path/readings/output=enriched``, partitioned by run
    date, or to ``output=undated`` if they have no valid timestamp. A file with a missing required column
    or a duplicate column name is left in place and recorded in ``unusable`` without failing the stream.
    """

    def __init__(
        self,
        landing_path: str,
        columns: Sequence[str],
        lookup: DataFrame,
        zones: DataFrame,
        path: str,
    ) -> None:
        self._spark = lookup.sparkSession
        self._landing = landing_path
        self._path = path
        schema = ", ".join(f"{quoted(name)} string" for name in columns)
        self._nothing = require_columns(
            empty_dataframe(self._spark, schema), READING_COLUMNS, "readings"
        )
        self._zones = SensorZones(lookup, zones)
        self._readings = PartitionedTable(
            self._spark, f"{path}/readings", schema, _OUTPUT_PARTITION_COLUMNS
        )
        self.unusable = PartitionedTable(
            self._spark, f"{path}/unusable", "path string, reason string", ["reason"]
        )

    def writer(self) -> DataStreamWriter:
        """Build a writer that ingests files as they arrive."""
        return build_foreach_batch_writer(
            stream_paths(self._spark, self._landing), self._path, self._ingest
        )

    def read_enriched(self) -> DataFrame:
        """Read the enriched readings, including their date partition and zone columns."""
        folder = f"{self._path}/readings/output=enriched"
        if Files(self._spark, folder).exists(folder):
            rows = read_by_date_parts(self._spark, folder, [folder])
            return rows.select(
                *map(quoted, rows.drop(*ZONE_COLUMNS).columns), *ZONE_COLUMNS
            )
        return self._zones.add_to(_with_output_partitions(self._nothing)).drop("output")

    def read_undated(self) -> DataFrame:
        """Read the readings quarantined for having no valid timestamp."""
        folder = f"{self._path}/readings/output=undated"
        if Files(self._spark, folder).exists(folder):
            return self._spark.read.parquet(
                folder, mergeSchema=True, recursiveFileLookup=True
            ).drop(*ZONE_COLUMNS)
        return cast_received_at(self._nothing)

    def _ingest(self, files: DataFrame, batch_id: BatchId) -> None:
        readings = self._nothing
        known_columns = self._nothing.columns
        rejected_files = []
        for header, paths in group_by_header(
            self._spark, [file.path for file in files.collect()]
        ).items():
            column_names = list(filter(None, header))
            if set(READING_COLUMNS) <= set(column_names) and len(
                set(column_names)
            ) == len(column_names):
                extra_columns = deduplicate_column_names(
                    set(column_names) - set(known_columns),
                    [*known_columns, *ADDED_COLUMNS],
                )
                file_readings = read_with_header(
                    self._spark, paths, header, extra_columns
                )
                readings = readings.unionByName(file_readings, allowMissingColumns=True)
            else:
                rejected_files += [(path, "bad_header") for path in paths]
        if rejected_files:
            log.warning(
                "%d files can't be read, and are listed in %s/unusable",
                len(rejected_files),
                self._path,
            )
            self.unusable.append(
                self._spark.createDataFrame(
                    rejected_files, "path string, reason string"
                ),
                batch_id,
            )

        enriched = self._zones.add_to(
            _with_output_partitions(readings),
            F.expr("output = 'enriched'"),
            _OUTPUT_PARTITION_COLUMNS,
        )
        with concurrent_partition_writers(enriched.sparkSession):
            self._readings.append(enriched, batch_id, is_arranged=True)


def _with_output_partitions(raw_readings: DataFrame) -> DataFrame:
    """Add the ``output``, year, month and day partition columns."""
    output = F.expr("IF(ts IS NULL, 'undated', 'enriched')")
    date_columns = times.date_parts(times.run_date_of("ts"))
    return (
        with_timestamp(cast_received_at(raw_readings))
        .withColumns({"output": output, **date_columns})
        .drop("ts")
    )


def distinct_readings_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the target table of :func:`build_distinct_readings_writer`."""
    schema = (
        "iu_ac string, ts timestamp, k string, geo_point_2d string, reading_date date"
    )
    return PartitionedTable(spark, path, schema, ["reading_date"])


def build_distinct_readings_writer(stream: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer that appends deduplicated readings to a table, however late the duplicates arrive.

    Each batch is deduplicated against the table's matching date partitions. Streaming
    ``dropDuplicates`` would keep every reading in state indefinitely and shuffle all duplicates of a
    reading to one task, whereas a batch ``distinct`` partially aggregates them before the shuffle.
    """
    table = distinct_readings_table(stream.sparkSession, path)
    readings = filter_valid_timestamps(stream.filter("iu_ac != ''")).select(
        "iu_ac", "ts", "k", "geo_point_2d", times.utc_date("ts").alias("reading_date")
    )
    return build_foreach_batch_writer(
        readings,
        path,
        lambda batch, batch_id: table.insert_new(batch.distinct(), batch_id),
    )


class DownloadLanding:
    """Stores only the records of the latest valid download for each feed and run date.

    Under ``path``, ``winners`` identifies that download, ``records`` holds its well-formed records,
    and ``rejects`` collects invalid downloads and malformed records.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        id_schema = "fetch_id bigint, feed_id bigint"
        feed_schema = ", ".join(f"{name} string" for name in FEED_COLUMNS)
        self.winners = PartitionedTable(
            spark,
            f"{path}/winners",
            f"{id_schema}, fetched_at timestamp, run_date date",
            ["run_date"],
        )
        self.records = PartitionedTable(
            spark,
            f"{path}/records",
            f"{id_schema}, record_no int, {feed_schema}, run_date date",
            ["run_date"],
        )
        self.rejects = PartitionedTable(
            spark,
            f"{path}/rejects",
            f"{id_schema}, content binary, record_no int, reason string",
            ["reason"],
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build a writer that lands a stream of downloads."""
        return build_foreach_batch_writer(stream, self._path, self.land)

    def land(self, batch: DataFrame, batch_id: BatchId) -> None:
        """Land one batch. Each table write is idempotent, so a failure between writes is safe to retry."""
        validation_results = downloads.materialize_verdicts(
            downloads.inspect_readings(batch)
        )
        latest_downloads = checkpoint(
            self._settle_winners(validation_results, batch_id)
        )
        records = checkpoint(
            downloads.records(
                downloads.with_bodies(latest_downloads, batch), FEED_COLUMNS
            )
        )
        download_batch = downloads.DownloadBatch(validation_results, records)
        self.records.replace(
            latest_downloads.select(*downloads.DAILY_FILE_KEY),
            download_batch.unbroken().drop("fetched_at"),
            batch_id,
        )
        self.rejects.append(download_batch.rejects(), batch_id)

    def _settle_winners(
        self, validation_results: DataFrame, batch_id: BatchId
    ) -> DataFrame:
        """Upsert the latest valid download per feed and run date, and return those that came from this batch."""
        candidates = (
            downloads.good(validation_results)
            .select("fetch_id", "feed_id", "fetched_at", "run_date")
            .dropna()
        )

        def get_latest_downloads(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return first_per_key(
                existing.unionByName(updates),
                downloads.DAILY_FILE_KEY,
                downloads.newest_first(),
            )

        self.winners.merge(candidates, ["feed_id"], get_latest_downloads, batch_id)
        return validation_results.join(
            self.winners.matching(candidates.select("run_date", "fetch_id")),
            "fetch_id",
            "semi",
        )

    def summary(self) -> DataFrame:
        """Return the latest valid download, its record count and its mean measure per feed and run date."""
        record_stats = (
            self.records.read()
            .withColumn("measure", parse_measure("k"))
            .groupBy(*downloads.DAILY_FILE_KEY)
            .agg(
                F.count("*").alias("n_records"),
                F.count("measure").alias("n"),
                F.sum("measure").alias("total"),
            )
        )
        return (
            self.winners.read()
            .join(record_stats, list(downloads.DAILY_FILE_KEY), "left")
            .select(
                *downloads.DAILY_FILE_KEY,
                "fetch_id",
                F.coalesce("n_records", F.lit(0)).alias("n_records"),
                F.when(F.col("n") > 0, mean_level()).alias("k"),
            )
        )
