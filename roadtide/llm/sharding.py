"""Shuffle a corpus into shards with a two-pass external shuffle.

The first pass uses a seeded hash to partition records into buckets that fit in a task's memory. The second
shuffles each bucket with Fisher-Yates and writes it. The concatenated buckets form a uniform permutation of
the corpus, which is split into contiguous shards whose row counts differ by at most one.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtide.functions.text import quoted
from roadtide.llm.arrays import run_offsets
from roadtide.llm.corpus import (
    IDENTITY_COLUMNS,
    fingerprint,
    document_identity,
    record,
    releasing_shuffles,
    estimate_num_partitions,
    text_or_empty,
    with_occurrence_number,
)
from roadtide.operators.joins import Dimension

BUCKET_BYTES = 32 * 2**20


def record_size() -> Column:
    """Return a document's size in bytes: the length of its UTF-8 text, plus eight for its id."""
    return F.octet_length(text_or_empty()).cast("long") + 8


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the shuffled corpus as Parquet to the new directory ``path``, and return the written data.

    Each shard is a ``shard=N`` partition directory. Reading its files in name order yields rows in ``slot`` order.
    """
    spark = docs.sparkSession
    with releasing_shuffles(spark):
        shuffled = shuffle_into_shards(docs, n_shards, seed, bucket_bytes)
        shuffled.write.partitionBy("shard").parquet(path, compression="zstd")
    return spark.read.schema(shuffled.schema).parquet(path)


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign every row a ``shard`` and a consecutive, zero-based ``slot`` within that shard.

    The order depends only on the rows and arguments, not on partitioning or the cluster. Duplicate rows, such
    as upsampled copies in a mix, are shuffled independently. With fewer rows than shards, some shards are empty.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    n_rows, n_bytes = docs.agg(F.count("*"), F.sum(record_size())).first()
    n_buckets = max(n_shards, math.ceil((n_bytes or 0) / bucket_bytes))
    rows = _with_shuffle_key(docs.drop("slot", "shard"), seed).withColumn(
        "bucket", F.pmod("draw", n_buckets).cast("int")
    )

    # This unpartitioned window only processes one row per bucket.
    bucket_offset = F.sum("count").over(Window.orderBy("bucket")) - F.col("count")
    bucket_ranges = Dimension(
        rows.groupBy("bucket").count().withColumn("before", bucket_offset)
    )

    # Each task processes a contiguous range of buckets in order, so output files stay ordered across tasks.
    n_tasks = min(n_buckets, estimate_num_partitions(docs.sparkSession, n_bytes or 0))
    task_id = F.expr(f"int(bucket * {n_tasks}L div {n_buckets})")
    partitioned = (
        bucket_ranges.join_to(rows, ["bucket"])
        .withColumn("task", task_id)
        .repartitionById(n_tasks, "task")
    )

    total_rows = max(n_rows, 1)
    return (
        partitioned.withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("task", "bucket").orderBy("draw"))
            - 1,
        )
        .withColumn("position", F.col("before") + _shuffled_position_in_bucket(seed))
        .withColumn("shard", F.expr(f"int(position * {n_shards} div {total_rows})"))
        .withColumn(
            "slot",
            F.expr(
                f"position - (shard * {total_rows}L + {n_shards - 1}) div {n_shards}"
            ),
        )
        .select("record.*", "slot", "shard")
        .sortWithinPartitions("shard", "slot")
    )


def fisher_yates(size: int, rng: np.random.Generator) -> np.ndarray:
    """Return a uniform random permutation by swapping each element in turn with itself or a later one."""
    permutation = list(range(size))
    for i, j in enumerate(rng.integers(np.arange(size), size).tolist()):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return np.array(permutation, np.int64)


def _with_shuffle_key(docs: DataFrame, seed: int) -> DataFrame:
    """Return each ``record`` with a seeded per-row hash in ``draw``.

    Duplicates that differ in a non-text column, such as their copy number in a mix, need no extra shuffle.
    """
    metadata_hash = fingerprint(
        F.struct(*map(quoted, docs.drop("text").columns))
    ).alias("details")
    rows = with_occurrence_number(
        docs.select(record(), *document_identity(), metadata_hash), ["id", "details"]
    )
    return rows.select(
        "record",
        F.xxhash64(F.lit(seed), *IDENTITY_COLUMNS, "details", "occurrence").alias(
            "draw"
        ),
    )


def _shuffled_position_in_bucket(seed: int) -> Column:
    """Map each row's ``rank`` to its shuffled position within its bucket. The records themselves stay in the JVM."""

    @F.arrow_udf("long")
    def permute_ranks(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_bucket, permutation = None, None
        for batch in batches:
            buckets, counts, ranks = (column.to_numpy() for column in batch)
            positions = np.empty(len(ranks), np.int64)
            for start, stop in pairwise(run_offsets(buckets)):
                if buckets[start] != current_bucket:
                    current_bucket = buckets[start]
                    permutation = fisher_yates(
                        counts[start],
                        np.random.default_rng([seed % 2**64, int(current_bucket)]),
                    )
                positions[start:stop] = permutation[ranks[start:stop]]
            yield pa.array(positions)

    return permute_ranks("bucket", "count", "rank")
