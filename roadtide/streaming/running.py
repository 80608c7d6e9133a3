"""Helpers for building and running streaming queries.

Each job returns an unstarted writer. Set a trigger and call ``start()`` to run it continuously, or
pass it to :func:`run_available_now` from a scheduler. Either way it resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def build_foreach_batch_writer(
    stream: DataFrame, path: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` on each micro-batch.

    The checkpoint is stored inside the output directory: tables track committed batches by batch ID,
    so a table and its checkpoint are only valid together.
    """
    writer = stream.writeStream.foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{path}/_checkpoint")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
