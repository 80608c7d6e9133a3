"""Shared DataFrame transformations for the corpus operators."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtide.functions.text import ColumnOrName
from roadtide.operators.joins import MAX_SALTS, Dimension
from roadtide.operators.ordering import with_row_number
from roadtide.session import (
    checkpoint_with,
    overridden,
    parallelism,
    get_setting_bytes,
    drop_size_estimates,
)

NULL_ID_SENTINEL = 2**63 - 1
IDENTITY_COLUMNS = ["id", "version"]
BATCH_BYTES = 2 * 2**20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_identity() -> list[Column]:
    """Return ``id`` and ``version`` columns that identify and order documents, even with duplicate or null ids."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL)).alias("id"),
        F.xxhash64(text_or_empty()).alias("version"),
    ]


def record() -> Column:
    """Wrap all input columns in a ``record`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("record")


def fingerprint(fields: Column) -> Column:
    """Hash a struct with fields of any type, including maps."""
    return F.xxhash64(F.to_json(fields, {"timeZone": "UTC"}))


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` is ``fold``. Null ids match no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each query built and run in this context finishes.

    Spark otherwise retains them until garbage collection, so a multi-step job would need disk space
    for all its shuffles at once. The previous session setting is restored on exit.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches of full rows sent to Python to about ``BATCH_BYTES`` within this context.

    Spark's default limit is 64 MB. Each batch is buffered several times off-heap, and executors
    retain much of that memory for all later jobs. The previous session setting is restored on exit.
    """
    return overridden(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df``, compute aggregate metrics in the same pass, and clean up upstream shuffle files.

    The planner's size estimate is dropped because it is unreliable after Python UDFs or ``explode``
    and must not trigger a broadcast join.
    """
    with releasing_shuffles(df.sparkSession):
        checkpointed_df, metric_values = checkpoint_with(df, **metrics)
    return drop_size_estimates(checkpointed_df), metric_values


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` with :func:`checkpoint_with_metrics` and return only the DataFrame."""
    return checkpoint_with_metrics(df, n=F.count("*"))[0]


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: ColumnOrName,
    **aggregates: tuple[Callable[[ColumnOrName], Column], ColumnOrName],
) -> DataFrame:
    """Add group-level aggregates to each row, like a window function but salted to avoid skew.

    Each aggregate pairs ``F.sum``, ``F.min`` or ``F.max`` with its input column. Groups are salted by a hash
    of ``salt_by``, and only one partial aggregate per salt enters the final window. Keys must not be null.
    """
    n_salts = min(parallelism(df.sparkSession), MAX_SALTS)
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(n_salts)))
    partial_df = salted_df.groupBy(*keys, "_salt").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregates.items())
    )
    window = Window.partitionBy(*keys)
    totals_df = partial_df.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregates.items()}
    )
    return salted_df.join(totals_df, [*keys, "_salt"]).drop("_salt")


def with_occurrence_number(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``occurrence``, a 1-based row number for rows with duplicate ``keys`` and null for all others.

    Rows are ordered by a hash of ``record``, so numbering is independent of partitioning. They are
    numbered in slices to support groups of any size. Keys must not be null.
    """

    def number_duplicates(duplicates_df: DataFrame) -> DataFrame:
        sort_columns = {
            "_content": fingerprint(F.col("record")),
            "_row": F.monotonically_increasing_id(),
        }
        with releasing_shuffles(df.sparkSession):
            return with_row_number(
                checkpoint_rows(duplicates_df.withColumns(sort_columns)),
                "occurrence",
                list(sort_columns),
                keys,
            ).drop(*sort_columns)

    return _transform_duplicate_rows(
        df.withColumn("occurrence", F.lit(None).cast("long")), keys, number_duplicates
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id`` and ``text``, adding the identity columns and the row count as ``copies``.

    Only rows with duplicate ids are shuffled, after map-side partial aggregation.
    """
    texts_df = docs.select(
        F.col("doc_id").cast("long"),
        *document_identity(),
        text_or_empty().alias("text"),
    )

    def merge_duplicates(duplicates_df: DataFrame) -> DataFrame:
        return duplicates_df.groupBy("doc_id", *IDENTITY_COLUMNS).agg(
            F.first("text").alias("text"), F.count("*").alias("copies")
        )

    return _transform_duplicate_rows(
        texts_df.withColumn("copies", F.lit(1).cast("long")), ["id"], merge_duplicates
    )


def estimate_num_partitions(spark: SparkSession, n_bytes: int) -> int:
    """Return a partition count that uses all cores and gives each task no more text than a file scan would.

    File splits are measured in compressed bytes, which expand to about twice as much text.
    """
    bytes_per_task = 2 * get_setting_bytes(spark, "spark.sql.files.maxPartitionBytes")
    return max(parallelism(spark), math.ceil(n_bytes / bytes_per_task))


def assign_blocks(df: DataFrame, n_bytes: int, block_bytes: int) -> DataFrame:
    """Hash-partition rows totalling ``n_bytes`` of ``text`` into blocks of about ``block_bytes``, keyed by ``block``.

    The non-text columns must uniquely identify each row. They alone determine the block, so assignment is
    deterministic across runs and retries. Each task receives the same number of blocks.
    """
    keys = [name for name in df.columns if name != "text"]
    n_partitions = estimate_num_partitions(df.sparkSession, n_bytes)
    n_blocks = n_partitions * (1 + n_bytes // (n_partitions * block_bytes))
    block_id = F.pmod(F.xxhash64(*keys), F.lit(n_blocks)).cast("int")
    return df.withColumn("block", block_id).repartitionById(n_partitions, "block")


def _transform_duplicate_rows(
    df: DataFrame, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` only to rows with duplicate ``keys``. Duplicate detection reads only the key columns."""
    with releasing_shuffles(df.sparkSession):
        duplicate_keys = Dimension(
            df.groupBy(*keys).count().filter("count > 1").select(*keys)
        )
    if duplicate_keys.is_empty:
        return df
    return duplicate_keys.join_to(df, keys, "anti").unionByName(
        transform(duplicate_keys.join_to(df, keys, "semi"))
    )
