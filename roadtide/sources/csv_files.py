"""CSV readers and writers that round-trip values exactly, including quotes, whitespace and line breaks."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from roadtide.functions.delimited import BYTE_ORDER_MARK
from roadtide.functions.text import quoted
from roadtide.functions.times import format_instant
from roadtide.sources.files import (
    UNLIMITED_FILE_AGE_OPTIONS,
    SUCCESS_MARKER,
    STAGED,
    Files,
    literal,
)

# Escape quotes by doubling them, as other tools expect. By default, backslash and NUL act as escapes.
_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
_WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}
# With enforceSchema off, a file whose header differs from the others fails the job instead of
# being read by position.
_READ_OPTIONS = {**_DIALECT, "multiLine": True, "enforceSchema": False}
_UNNAMED_INDEX_COLUMN = "_c0"

# Multiline CSV files are not splittable, so file size determines the size of a read task.
ROWS_PER_FILE = 1_000_000
BYTES_PER_FILE = 64 * 2**20

_MAX_CONCURRENT_HEADER_READS = 16


def csv_writer(rows: DataFrame, separator: str = ";") -> DataFrameWriter:
    """Return a CSV writer that includes a header and formats timestamps as full-precision ISO 8601."""
    timestamp_columns = {
        name: format_instant(F.col(quoted(name)), "Z")
        for name, dtype in rows.dtypes
        if dtype == "timestamp"
    }
    return (
        rows.withColumns(timestamp_columns)
        .write.format("csv")
        .options(sep=separator, maxRecordsPerFile=ROWS_PER_FILE, **_WRITE_OPTIONS)
    )


def write_csv(
    rows: DataFrame,
    path: str,
    separator: str = ";",
    single_file: bool = False,
    compression: str = "none",
) -> None:
    """Write CSV files to a staging folder, replacing ``path`` only once the write completes.

    ``single_file`` sends all rows through one task, so use it only for small exports.
    """
    fs = Files(rows.sparkSession, path)
    with fs.scratch_folder(f"{fs.parent(path)}/{STAGED}") as staging_dir:
        writer = csv_writer(
            rows.repartition(1) if single_file else rows, separator
        ).option("compression", compression)
        writer.save(
            f"{staging_dir}/rows", maxRecordsPerFile=0 if single_file else ROWS_PER_FILE
        )
        fs.swap_in(f"{staging_dir}/rows", path)


def write_partitioned_csv(
    rows: DataFrame,
    column: str,
    values: Sequence[str],
    path: str,
    separator: str = ";",
    single_file: bool = False,
    bytes_per_row: int = 1,
) -> None:
    """Write CSV partitioned by ``column`` in one job, to ``path/value`` for each of ``values``.

    Output is staged as in :func:`write_csv`. The ``bytes_per_row`` estimate is used to cap each
    file at about ``BYTES_PER_FILE``.
    """
    rows_per_file = min(ROWS_PER_FILE, max(BYTES_PER_FILE // bytes_per_row, 1))
    fs = Files(rows.sparkSession, path)
    with fs.scratch_folder(f"{path}/{STAGED}") as staging_dir:
        writer = csv_writer(
            rows.repartition(column) if single_file else rows, separator
        ).partitionBy(column)
        writer.save(
            f"{staging_dir}/rows", maxRecordsPerFile=0 if single_file else rows_per_file
        )
        for value in values:
            partition_dir = f"{staging_dir}/rows/{column}={value}"
            if not fs.exists(partition_dir):
                csv_writer(rows.drop(column).limit(0), separator).save(partition_dir)
            fs.touch(f"{partition_dir}/{SUCCESS_MARKER}")
            fs.swap_in(partition_dir, f"{path}/{value}")


def read_csv(
    spark: SparkSession, paths: str | list[str], separator: str = ";", **options: str
) -> DataFrame:
    """Read CSV with a header as string columns, dropping any unnamed leading index column."""
    reader = spark.read.options(sep=separator, **_READ_OPTIONS, **options)
    rows = reader.csv(paths)
    if _UNNAMED_INDEX_COLUMN in rows.columns:
        # Skip header validation because Spark's generated column name does not appear in any file.
        return (
            reader.schema(rows.schema)
            .csv(paths, enforceSchema=True)
            .drop(_UNNAMED_INDEX_COLUMN)
        )
    return rows


def stream_paths(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the ``path`` of each file that appears under ``folder``, without reading its content."""
    return (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            **UNLIMITED_FILE_AGE_OPTIONS,
        )
        .load(folder)
        .select("path")
    )


def group_by_header(
    spark: SparkSession, paths: Sequence[str]
) -> dict[tuple[str, ...], list[str]]:
    """Group ``;``-delimited CSV files by header. All paths must be on the same file system."""
    paths_by_header = defaultdict(list)
    if paths:
        with ThreadPoolExecutor(_MAX_CONCURRENT_HEADER_READS) as pool:
            for path, line in zip(
                paths, pool.map(Files(spark, paths[0]).first_line, paths)
            ):
                paths_by_header[_parse_header(line)].append(path)
    return paths_by_header


def read_with_header(
    spark: SparkSession,
    paths: Sequence[str],
    header: Sequence[str],
    renamed: Mapping[str, str],
) -> DataFrame:
    """Read ``;``-delimited CSV files that share ``header`` as strings, dropping unnamed columns."""
    columns = [
        renamed.get(name, name) or f"_c{index}" for index, name in enumerate(header)
    ]
    schema = StructType([StructField(name, StringType()) for name in columns])
    rows = (
        spark.read.schema(schema)
        .options(sep=";", **_READ_OPTIONS)
        .csv(list(map(literal, paths)), enforceSchema=True)
    )
    return rows.drop(*(column for column, name in zip(columns, header) if not name))


def cast_received_at(rows: DataFrame) -> DataFrame:
    """Cast ``received_at``, the readings' only non-string column, back to a timestamp if present."""
    if "received_at" not in rows.columns:
        return rows
    return rows.withColumn("received_at", F.col("received_at").try_cast("timestamp"))


def _parse_header(line: str) -> tuple[str, ...]:
    try:
        return tuple(
            next(csv.reader([line.removeprefix(BYTE_ORDER_MARK)], delimiter=";"))
        )
    except csv.Error:
        return ()
