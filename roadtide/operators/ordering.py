"""Rank, deduplicate and group ordered rows without collecting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtide.functions.text import ColumnOrName
from roadtide.functions.times import hour_start
from roadtide.operators.joins import Dimension, estimate_partitions_and_hot_keys
from roadtide.session import checkpoint


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_no``.

    Spark applies the limit within each input partition before the shuffle, so a hot key contributes
    at most ``n`` rows per partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1).drop("rank_no")


def sorted_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key, sorted by key across partitions of bounded size.

    One shuffle both deduplicates the rows and orders them for writing. Only hot keys are deduplicated before it.
    """
    n_partitions, is_hot = estimate_partitions_and_hot_keys(df, keys)
    pre_deduplicated = df.filter(~is_hot).unionByName(
        first_per_key(df.filter(is_hot), keys, order_by)
    )
    return first_per_key(
        pre_deduplicated.repartitionByRange(n_partitions, *keys), keys, order_by
    )


def with_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive row numbers starting at 1, globally or within groups of any size.

    The rows are range-partitioned and sorted in parallel. Only the per-partition counts pass through
    a window, to compute each partition's offset.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*within, *order_by)
        .sortWithinPartitions(*within, *order_by)
        .withColumns(
            {
                "_slice": F.struct(*within, F.spark_partition_id().alias("_number")),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    sizes = partitioned.groupBy("_slice").agg(
        F.count("*").alias("n"), F.max(output_col).alias("last_id")
    )
    cumulative_window = Window.partitionBy(
        *(f"_slice.{key}" for key in within)
    ).orderBy("_slice._number")
    offsets = sizes.select(
        "_slice",
        (F.sum("n").over(cumulative_window) - F.col("last_id")).alias("_shift"),
    )
    with_offsets = Dimension(offsets).join_to(partitioned, ["_slice"])
    return with_offsets.withColumn(
        output_col, F.col(output_col) + F.col("_shift")
    ).drop("_slice", "_shift")


def aggregate_consecutive_hours(
    df: DataFrame,
    key: str,
    min_hours: int,
    *aggregates: Column,
    same: Sequence[str] = (),
) -> DataFrame:
    """Return one row per run of at least ``min_hours`` consecutive hours, with its time range and ``aggregates``.

    A change in any of the ``same`` columns also starts a new run. The input must have one row per key
    and ``hour``, so the date range bounds the size of each window partition.
    """
    window = Window.partitionBy(key).orderBy("hour")
    starts_new_run = F.lag("hour").over(window) != F.col("hour") - 1
    for name in same:
        starts_new_run |= F.lag(name).over(window) != F.col(name)
    return (
        df.withColumn("_breaks", starts_new_run)
        .withColumn("_run", F.count_if("_breaks").over(window))
        .groupBy(key, "_run")
        .agg(
            hour_start(F.min("hour")).alias("first_hour"),
            hour_start(F.max("hour")).alias("last_hour"),
            F.count("*").cast("int").alias("n_hours"),
            *aggregates,
        )
        .filter(F.col("n_hours") >= min_hours)
        .drop("_run")
    )
