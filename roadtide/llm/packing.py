"""Sequence packing with the best-two-fit bin packing algorithm (Friesen and Langston, 1991).

A sequence is filled greedily, longest piece first. Its smallest piece is then replaced by the
best-fitting pair of unpacked pieces, if that leaves less unused capacity.

Pieces of equal length are interchangeable, so packing is planned on the length histogram, whose size
depends only on the capacity. Spark ranks the pieces within each length and joins them to the planned
placements. The corpus is therefore packed globally, with no space wasted at partition boundaries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtide.llm.corpus import record, checkpoint_rows
from roadtide.operators.ordering import with_row_number

_PLACEMENT_COLUMNS = [
    "length",
    "first_rank",
    "last_rank",
    "first_sequence",
    "sequences",
    "first_offset",
]


def pack_sequences(pieces: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Every row, including duplicates, is placed exactly once. Pieces of equal length are ordered by a
    seeded hash. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    rows = checkpoint_rows(
        pieces.drop("sequence_id", "offset").select(
            record(),
            F.col("length").cast("long").alias("length"),
            F.xxhash64(F.lit(seed), "doc_id", "piece").alias("draw"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    counts = np.zeros(capacity + 1, np.int64)
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    for length, count in rows.groupBy(length_or_zero).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have no length between 1 and {capacity}")

    placements = pieces.sparkSession.createDataFrame(_plan_placements(counts))
    ranked = with_row_number(rows, "rank", ["draw", "row"], within=["length"])
    # Assign ranks to sequences round-robin to keep copies of a document apart.
    return (
        ranked.join(F.broadcast(placements), "length")
        .filter("rank BETWEEN first_rank AND last_rank")
        .selectExpr(
            "record.*",
            "first_sequence + (rank - first_rank) % sequences AS sequence_id",
            "first_offset + (rank - first_rank) div sequences * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def best_two_fit(counts: np.ndarray) -> Iterator[tuple[dict[int, int], int]]:
    """Pack ``counts[n]`` pieces of each length ``n`` into sequences of capacity ``len(counts) - 1``.

    Yields each pattern (a mapping of length to piece count) with the number of consecutive sequences using it.
    A pattern repeats until too few pieces of some length remain, so the number of patterns doesn't grow with the counts.
    """
    remaining = counts.copy()
    while remaining.any():
        selected = np.zeros_like(remaining)
        free_space = len(counts) - 1
        while (
            candidate_lengths := np.flatnonzero(
                remaining[: free_space + 1] > selected[: free_space + 1]
            )
        ).size:
            min_length = candidate_lengths[-1]
            selected[min_length] = min(remaining[min_length], free_space // min_length)
            free_space -= selected[min_length] * min_length

        available = remaining - selected
        if (
            free_space
            and sum(pair := _best_pair(available, free_space + min_length)) > min_length
        ):
            selected[min_length] -= 1
            np.add.at(selected, pair, 1)
            np.subtract.at(available, pair, 1)

        used_lengths = np.flatnonzero(selected)[::-1]
        n_sequences = 1 + int((available[used_lengths] // selected[used_lengths]).min())
        remaining -= n_sequences * selected
        yield dict(
            zip(used_lengths.tolist(), selected[used_lengths].tolist())
        ), n_sequences


def _best_pair(available: np.ndarray, free_space: int) -> list[int]:
    """Return the two available lengths that best fill ``free_space``, or an empty list if no pair fits.

    Ties go to the most balanced pair, which saves small pieces for later.
    """
    lengths = np.flatnonzero(available[:free_space])
    shorter = lengths[2 * lengths <= free_space]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
    totals = np.where(
        (longer > shorter) | (available[shorter] > 1), shorter + longer, 0
    )
    if not totals.any():
        return []
    best_idx = np.flatnonzero(totals == totals.max())[-1]
    return [shorter[best_idx], longer[best_idx]]


def _plan_placements(counts: np.ndarray) -> pa.Table:
    """Return one row per pattern and length, mapping a range of piece ranks to sequences and offsets."""
    rows = []
    placed_counts = [0] * len(counts)
    first_sequence = 0
    for pattern, n_sequences in best_two_fit(counts):
        offset = 0
        for length, n_pieces in pattern.items():
            first_rank = placed_counts[length] + 1
            placed_counts[length] += n_pieces * n_sequences
            rows.append(
                (
                    length,
                    first_rank,
                    placed_counts[length],
                    first_sequence,
                    n_sequences,
                    offset,
                )
            )
            offset += n_pieces * length
        first_sequence += n_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        _PLACEMENT_COLUMNS,
    )
