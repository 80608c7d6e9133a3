"""Spark session configuration and shared storage for intermediate results."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # A reading compresses to under ten bytes, so a default 4 MB split takes one core seconds to parse.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Checkpoints are serialized row by row, which Kryo does about a third faster than the default.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryo.classesToRegister": "org.apache.spark.sql.catalyst.expressions.UnsafeRow",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_OPEN_FILES = 32

_BYTES_PER_TASK = 128 * 2**20

# Maps (session, config key) to (original value, reference count of active overrides).
_active_overrides: dict[tuple[SparkSession, str], tuple[str, int]] = {}
_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The library also works with any other session."""
    builder = SparkSession.builder.appName("roadtide")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="roadtide-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and collect aggregate ``metrics`` in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return checkpoint(observed), observation.get


def stage_to_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared folder so each consumer can prune columns."""
    path = new_workspace(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to use all of the session's cores."""
    cores = spark.sparkContext.defaultParallelism
    if _is_local_mode(spark):
        return cores
    # A cluster may scale up, so its current core count is only a lower bound.
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def get_setting_bytes(spark: SparkSession, name: str) -> int:
    """Return the value of a size setting, such as ``"128m"``, in bytes."""
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


@contextmanager
def overridden(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting.

    The original value is restored when the setting's last active override, across all threads, exits.
    """
    with _overrides_lock:
        original_value, ref_count = _active_overrides.get(
            (spark, name), (spark.conf.get(name), 0)
        )
        spark.conf.set(name, value)
        _active_overrides[spark, name] = original_value, ref_count + 1
    try:
        yield
    finally:
        with _overrides_lock:
            original_value, ref_count = _active_overrides.pop((spark, name))
            if ref_count > 1:
                _active_overrides[spark, name] = original_value, ref_count - 1
            else:
                spark.conf.set(name, original_value)


def concurrent_partition_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent writers so each task keeps a file open per partition instead of sorting.

    A task that reaches ``MAX_OPEN_FILES`` partitions falls back to sorting its remaining rows.
    """
    return overridden(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(MAX_OPEN_FILES)
    )


def over_all_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores before CPU-intensive work, such as geometry operations.

    Spark sizes partitions by bytes and would process a few megabytes of outlines on a single core.
    """
    return rows.repartition(parallelism(rows.sparkSession), *keys)


def is_small(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is too small for Spark to create a task per core."""
    estimated_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes < parallelism(rows.sparkSession) * _BYTES_PER_TASK


def drop_size_estimates(rows: DataFrame) -> DataFrame:
    """Return ``rows`` without the planner's size estimates, for use in iterative algorithms.

    Checkpoints retain their plan's size estimate and joins multiply estimates, so the number of
    digits would double on every iteration until planning takes longer than execution.
    """
    spark = rows.sparkSession
    jdf = spark._jsparkSession.createDataFrame(rows._jdf.javaRDD(), rows._jdf.schema())
    return DataFrame(jdf, spark)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
