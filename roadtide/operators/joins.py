"""Skew-aware joins between a large fact table and a dimension table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from roadtide.functions.text import quoted
from roadtide.session import checkpoint_with, parallelism, get_setting_bytes

HOT_KEY_SHARE = 0.002
MAX_SALTS = 1024
MAX_HASHED_BYTES = 32 * 2**20

# The maximum rows a task should sort or aggregate, and the minimum that justifies its startup overhead.
ROWS_PER_TASK = 1_000_000
FEW_ROWS = 5_000


class Dimension:
    """The smaller side of a join, checkpointed and measured to choose a join strategy.

    Lookup and zone tables grow with the area covered, so they are broadcast only if their measured
    size is within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise both sides are shuffled, and
    hot keys of the large side are salted so that no task receives all rows of one key. A sort-merge
    join is used only if a partition of this table is too large for a hash table.

    Aggregates passed as ``metrics`` are evaluated in the same pass and stored in ``self.figures``.
    """

    def __init__(self, df: DataFrame, **metrics: Column) -> None:
        row_bytes = " + ".join(
            _byte_size_sql(quoted(f.name), f.dataType) for f in df.schema
        )
        self.rows, self.figures = checkpoint_with(
            df, n_bytes=F.expr(f"coalesce(sum(8L + {row_bytes}), 0)"), **metrics
        )
        n_bytes = self.figures["n_bytes"]
        spark = df.sparkSession
        self.is_empty = n_bytes == 0
        self.fits_broadcast = n_bytes <= get_setting_bytes(
            spark, "spark.sql.autoBroadcastJoinThreshold"
        )
        bytes_per_partition = n_bytes / int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        self._shuffled = (
            "shuffle_hash" if bytes_per_partition <= MAX_HASHED_BYTES else "merge"
        )

    def hinted(self) -> DataFrame:
        """Return this table with a size-based join hint. Use for fact tables without hot keys."""
        return self.rows.hint("broadcast" if self.fits_broadcast else self._shuffled)

    def join_to(
        self,
        facts: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        history: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``facts`` (left) to this table with an ``inner``, ``left``, ``semi`` or ``anti`` join.

        Hot keys are detected in ``facts``, or in an optional ``history`` with the same keys that is cheaper to scan.
        """
        history = facts if history is None else history
        if self.fits_broadcast:
            return facts.join(self.hinted(), list(on), how)

        # Equal keys must have the same hash on both sides, so both are cast to this table's types.
        dtypes = dict(self.rows.dtypes)
        is_hot = is_frequent(
            history,
            [f"try_cast({quoted(name)} AS {dtypes[name]})" for name in on],
            HOT_KEY_SHARE,
        )
        n_salts = min(parallelism(facts.sparkSession), MAX_SALTS)
        # Unlike a random salt, the input partition id is stable across task retries.
        salted = facts.withColumn(
            "_salt", F.when(is_hot, F.spark_partition_id() % n_salts).otherwise(0)
        )
        salt_values = F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
        replicated = self.rows.withColumn("_salt", F.explode(salt_values))
        return salted.join(replicated.hint(self._shuffled), [*on, "_salt"], how).drop(
            "_salt"
        )

    def join_in_runs(
        self, facts: DataFrame, key: str, within: Sequence[str] = ()
    ) -> DataFrame:
        """Left-join ``facts`` to this table, with each partition sorted by ``within`` and then by ``key``.

        Intended for wide dimensions: the facts are shuffled and sorted once, while they are still narrow, and
        repeated dimension rows are adjacent in the output, so they compress very well.
        """
        n_partitions, is_hot = estimate_partitions_and_hot_keys(facts, [key])
        # Spark would reshuffle a single partition for the join, losing the sort order.
        n_partitions = max(
            n_partitions, math.ceil(self.figures["n_bytes"] / MAX_HASHED_BYTES), 2
        )
        n_salts = min(n_partitions, MAX_SALTS)
        # Even without hot keys the salt must not be constant, or Spark drops it from the join keys and reshuffles.
        salted = facts.withColumn(
            "_salt", F.spark_partition_id() % F.when(is_hot, n_salts).otherwise(1)
        )
        sorted_facts = sort_for_join(
            salted.repartition(n_partitions, key, "_salt"), *within, key
        )
        if self.fits_broadcast:
            return sorted_facts.join(self.hinted(), key, "left").drop("_salt")
        replicated = self.rows.withColumn(
            "_salt",
            F.explode(F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))),
        )
        return sorted_facts.join(
            replicated.hint("shuffle_hash"), [key, "_salt"], "left"
        ).drop("_salt")


def sort_for_join(df: DataFrame, *order_by: str) -> DataFrame:
    """Sort within partitions before a hash join, which preserves that order."""
    # The optimizer eliminates a sort before a join unless a nondeterministic operation separates them.
    return df.sortWithinPartitions(*order_by).filter(F.spark_partition_id() >= 0)


def estimate_partitions_and_hot_keys(
    df: DataFrame, key: Sequence[str]
) -> tuple[int, Column]:
    """Return a partition count and a predicate for keys that would fill much of a partition. No rows are shuffled.

    Spark sizes partitions by compressed bytes, which are a poor estimate of in-memory size.
    """
    hash_sql = f"xxhash64({', '.join(f'string({quoted(name)})' for name in key)})"
    top_k_sql = f"approx_top_k({hash_sql}, {round(1 / HOT_KEY_SHARE)})"
    n_rows, top_hashes = df.selectExpr("count(*)", top_k_sql).first()
    min_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, n_rows // FEW_ROWS
    )
    n_partitions = max(math.ceil(n_rows / ROWS_PER_TASK), min_partitions, 1)
    hot_hashes = [
        f"{value}L"
        for value, n in top_hashes or []
        if n > max(FEW_ROWS, n_rows / n_partitions / 4)
    ]
    return n_partitions, (
        F.expr(f"{hash_sql} IN ({', '.join(hot_hashes)})")
        if hot_hashes
        else F.lit(False)
    )


def is_frequent(df: DataFrame, key: Sequence[str], share: float) -> Column:
    """Return a predicate matching every key in more than ``share`` of the rows, with few false positives.

    ``key`` holds SQL expressions. This takes one pass with ``1 / share`` counters (Misra-Gries) and
    shuffles no rows.
    """
    hash_sql = f"xxhash64({', '.join(key)})"
    hot_hashes = (
        df.selectExpr(f"{hash_sql} AS hash").freqItems(["hash"], share).first()[0]
    )
    return (
        F.expr(f"{hash_sql} IN ({', '.join(f'{value}L' for value in hot_hashes)})")
        if hot_hashes
        else F.lit(False)
    )


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the size of ``expr`` in a Spark row, in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        return f"16 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        field_sizes = (
            _byte_size_sql(f"{expr}.{quoted(f.name)}", f.dataType) for f in data_type
        )
        return " + ".join(["16", *field_sizes])
    if isinstance(data_type, ArrayType):
        item_size = _byte_size_sql("item", data_type.elementType)
        if "item" not in item_size:
            return f"24 + coalesce(array_size({expr}), 0L) * ({item_size})"
        return f"24 + coalesce(aggregate({expr}, 0L, (bytes, item) -> bytes + ({item_size})), 0)"
    if isinstance(data_type, MapType | VariantType):
        return _byte_size_sql(f"to_json({expr})", StringType())
    return "24" if isinstance(data_type, DecimalType) else "8"
