"""Compact the small files that daily appends and late-arriving rows leave in a readings table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtide.session import overridden, concurrent_partition_writers
from roadtide.sources.files import Files, literal
from roadtide.sources.stored import PartitionedTable
from roadtide.sources.warehouse import DATE_PARTS, read_by_date_parts

ROWS_PER_FILE = 1_000_000

# Each output file adds a branch to the query plan, so a job stops adding partitions at this many files.
FILES_PER_JOB = 64


def compact(
    spark: SparkSession, table: str, rows_per_file: int = ROWS_PER_FILE
) -> list[str]:
    """Compact each date partition into the fewest files of at most ``rows_per_file`` rows; return those rewritten.

    Partitions that are already compact are skipped. A partition's old files move to ``_replaced`` only after
    all its new files are written. After an interruption at any point, :func:`read_by_date_parts` reads every row
    exactly once, and the next writer completes the recovery. Concurrent writes to the table are not allowed.

    Each task copies the rows for one output file directly from the input files, with no shuffle or sort.
    """
    if rows_per_file < 1:
        raise ValueError("a file must hold at least one row")
    fs = Files(spark, table)
    partitioned_table = PartitionedTable(
        spark, table, ", ".join(f"{part} string" for part in DATE_PARTS), DATE_PARTS
    )
    partitioned_table.recover()
    file_counts = count_files_per_partition(spark, table)
    if not any(file_counts.values()):
        return []

    table_df = read_by_date_parts(spark, table, [table])
    row_counts = defaultdict(dict)
    for partition, file_name, n_rows in sorted(
        _located(table_df).groupBy("_folder", "_file").count().collect()
    ):
        row_counts[partition][file_name] = n_rows
    file_plans = {
        partition: _plan_output_files(counts, rows_per_file)
        for partition, counts in row_counts.items()
    }
    partitions_to_compact = [
        partition
        for partition in row_counts
        if file_counts[partition] > len(file_plans[partition])
        or max(row_counts[partition].values()) > rows_per_file
    ]

    def read_row_ranges(partition: str, file_plan: Mapping[str, range]) -> DataFrame:
        reader = spark.read.schema(table_df.schema).option("basePath", table)
        rows = _located(
            reader.parquet(
                *(
                    literal(f"{table}/{partition}/{file_name}")
                    for file_name in file_plan
                )
            )
        )
        for file_name, row_range in file_plan.items():
            if len(row_range) < row_counts[partition][file_name]:
                rows = rows.filter(
                    (F.col("_file") != file_name)
                    | F.col("_place").between(row_range[0], row_range[-1])
                )
        return rows.drop("_folder", "_file", "_place").coalesce(1)

    files_to_replace, output_dfs = [], []
    for partition in partitions_to_compact:
        files_to_replace += [
            f"{partition}/{file_name}" for file_name in fs.names(f"{table}/{partition}")
        ]
        output_dfs += [
            read_row_ranges(partition, file_plan) for file_plan in file_plans[partition]
        ]
        if len(output_dfs) >= FILES_PER_JOB or partition == partitions_to_compact[-1]:
            # Spark would otherwise run a union of single partitions as a single task.
            with concurrent_partition_writers(spark), overridden(
                spark, "spark.sql.unionOutputPartitioning", "false"
            ):
                partitioned_table.exchange(
                    files_to_replace, _union_all(output_dfs), rows_per_file
                )
            files_to_replace, output_dfs = [], []
    return partitions_to_compact


def count_files_per_partition(spark: SparkSession, table: str) -> dict[str, int]:
    """Count the data files in each partition directory."""
    fs = Files(spark, table)
    return {
        partition: len(fs.names(f"{table}/{partition}"))
        for partition in fs.nested_names(table, len(DATE_PARTS))
    }


def _plan_output_files(
    row_counts: Mapping[str, int], rows_per_file: int
) -> list[dict[str, range]]:
    """Given the row count of each input file, return the input row ranges to copy into each output file."""
    file_plans, remaining_capacity = [], 0
    for file_name, n_rows in row_counts.items():
        remaining_rows = range(n_rows)
        while remaining_rows:
            if not remaining_capacity:
                file_plans.append({})
                remaining_capacity = rows_per_file
            file_plans[-1][file_name], remaining_rows = (
                remaining_rows[:remaining_capacity],
                remaining_rows[remaining_capacity:],
            )
            remaining_capacity -= len(file_plans[-1][file_name])
    return file_plans


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    mid = len(dfs) // 2
    return _union_all(dfs[:mid]).union(_union_all(dfs[mid:])) if mid else dfs[0]


def _located(rows: DataFrame) -> DataFrame:
    partition = F.format_string("year=%s/month=%s/day=%s", *DATE_PARTS)
    file_name = F.expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")
    return rows.withColumns(
        {
            "_folder": partition,
            "_file": file_name,
            "_place": F.col("_metadata.row_index"),
        }
    )
