"""Read the input tables, each stored as a Parquet file or directory under a common input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadtide.operators.columns import require_columns
from roadtide.operators.readings import READING_COLUMNS
from roadtide.operators.zoning import ZONE_COLUMNS
from roadtide.sources.files import UNLIMITED_FILE_AGE_OPTIONS, literal

_DOWNLOAD_COLUMNS = ("fetch_id", "feed_id", "fetched_at", "http_status", "body")

REQUIRED_COLUMNS = {
    "readings": READING_COLUMNS,
    "zones": (*ZONE_COLUMNS, "zone_ord"),
    "road_segments": ("iu_ac", "geo_point_2d"),
    "reading_exports": (*_DOWNLOAD_COLUMNS, "execution_date"),
    "zone_exports": _DOWNLOAD_COLUMNS,
}

BYTES_PER_BATCH = 64 * 2**30


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read an input table unchanged, failing if a required column is missing."""
    df = spark.read.parquet(f"{input_dir}/{table_name}.parquet")
    return require_columns(df, REQUIRED_COLUMNS[table_name], table_name)


def read_readings_and_zones(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the ``readings`` and ``zones`` tables, the inputs to most analyses."""
    return read_table(spark, input_dir, "readings"), read_table(
        spark, input_dir, "zones"
    )


def stream_table(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream, oldest files first, in micro-batches of bounded size."""
    # A file stream requires a directory or a glob; using a glob also supports single-file tables.
    return (
        spark.readStream.schema(read_table(spark, input_dir, table_name).schema)
        .options(maxBytesPerTrigger=bytes_per_batch, **UNLIMITED_FILE_AGE_OPTIONS)
        .parquet(f"{literal(input_dir)}/{{{table_name}.parquet}}")
    )
