"""Approximate nearest neighbour search with multiprobe p-stable locality-sensitive hashing (LSH).

Every vector is assigned to one bucket per hash table. A query probes its own buckets and the likeliest
perturbed ones, and the candidates from all tables are merged and reranked by exact distance.

Buckets are hash-partitioned into cells of bounded size, and a query is sent once to each cell it probes.
Cells that are oversized due to bucket skew are salted into slices, with their queries replicated to each.
Tables are searched a few at a time to avoid keeping one copy of the vectors per table on disk.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtide.llm.arrays import chunk_by_size, run_offsets, iter_sorted_groups
from roadtide.llm.corpus import checkpoint_rows, checkpoint_with_metrics
from roadtide.llm.reranking import Cell, vectors_to_matrix
from roadtide.llm.stable_hashing import StableHashes
from roadtide.operators.joins import Dimension
from roadtide.operators.ordering import top_n_per_key

CELL_BYTES = 8 * 2**20
SAMPLE_ROWS = 256

_WIDTH_IN_DISTANCES = 3.0
_MAX_HASHES = 40
_ROWS_PER_CHUNK = 256


@dataclass(frozen=True)
class VectorIndex:
    """An LSH index for ``k``-nearest-neighbour search, with rows of ``id``, ``vector`` and ``buckets``.

    ``sample_recall`` is the fraction of the sample's exact neighbours found by its probes. Each entry in
    ``passes`` is a range of hash tables whose buckets share ``n_cells`` cells.
    """

    rows: DataFrame
    k: int
    dimensions: int
    hashes: StableHashes
    sample_recall: float
    passes: list[range]
    n_cells: int
    rows_per_cell: int


def build_index(
    vectors: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    tables: int = 8,
    probes: int = 256,
    sample_rows: int = SAMPLE_ROWS,
    cell_bytes: int = CELL_BYTES,
    tables_per_pass: int = 2,
    seed: int = 0,
) -> VectorIndex:
    """Index ``vec_id`` and ``embedding`` using ``tables`` hash tables and ``probes`` probes per table.

    The exact neighbours of at most ``sample_rows`` rows are found by brute force over all rows. They
    determine the bucket width and the largest number of hashes per key that still meets ``recall``.
    ``tables_per_pass`` trades a search's shuffle space against its number of jobs without affecting results.

    Rows with a null id are dropped, as are vectors that are null or zero, contain null or non-finite
    components, or do not have the most common length. Duplicate rows are removed. For identical vectors,
    only the ``k + 1`` smallest ids are kept, since the rest can never be in a query's top ``k``.
    """
    rows = _filter_valid_vectors(vectors)
    most_common = (
        rows.groupBy(F.size("vector").alias("size"))
        .count()
        .orderBy(F.desc("count"), "size")
        .first()
    )
    dimensions = most_common["size"] if most_common else 1
    rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    rows = (
        rows.filter(F.size("vector") == dimensions)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= k + 1)
    )
    rows, metrics = checkpoint_with_metrics(
        rows.drop("rank").distinct(), n=F.count("*")
    )

    sample = (
        rows.orderBy(F.xxhash64(F.lit(seed), "id", "vector"))
        .limit(sample_rows)
        .toArrow()
    )
    sample_vectors, sample_idx, neighbours = _find_exact_neighbours(
        rows, sample, dimensions, k
    )
    distances = np.linalg.norm(sample_vectors[sample_idx] - neighbours, axis=1)
    width = _WIDTH_IN_DISTANCES * (
        np.median(distances[distances > 0]) if distances.any() else 1.0
    )

    best = None
    for n_hashes in range(1, _MAX_HASHES + 1 if len(sample_idx) else 2):
        trial_hashes = StableHashes(dimensions, tables, n_hashes, width, probes, seed)
        hits = (
            trial_hashes.probes(sample_vectors)[sample_idx]
            == trial_hashes.buckets(neighbours)[..., None]
        ).any(axis=(1, 2))
        if best and hits.mean() < recall:
            break
        best = trial_hashes, float(hits.mean()) if len(sample_idx) else 1.0
    hashes, sample_recall = best

    @F.arrow_udf("array<long>")
    def compute_buckets(vector: pa.Array) -> pa.Array:
        bucket_ids = hashes.buckets(vectors_to_matrix(vector, dimensions))
        return pa.ListArray.from_arrays(
            np.arange(len(bucket_ids) + 1, dtype=np.int32) * tables, bucket_ids.ravel()
        )

    rows_per_cell = max(1, cell_bytes // (8 * dimensions))
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    passes = [
        range(tables)[start : start + tables_per_pass]
        for start in range(0, tables, tables_per_pass)
    ]
    n_cells = max(n_cores, math.ceil(metrics["n"] * len(passes[0]) / rows_per_cell))
    rows = rows.withColumn("buckets", compute_buckets("vector"))
    return VectorIndex(
        rows, k, dimensions, hashes, sample_recall, passes, n_cells, rows_per_cell
    )


def search(index: VectorIndex, queries: DataFrame) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The query's own id is excluded. The score is the Euclidean distance in double precision, and ties are
    broken by the smaller id. Queries with fewer than ``k`` matches fall back to exhaustive search. Invalid
    queries return no rows, and an id with several vectors is scored by its minimum distance.
    """
    queries = checkpoint_rows(
        _filter_valid_vectors(queries)
        .filter(F.size("vector") == index.dimensions)
        .distinct()
    )
    slice_counts = _count_slices_per_cell(index)
    top_k = None
    for tables in index.passes:
        candidates = _search_cells(
            index, tables, slice_counts, _build_probes(index, tables, queries)
        )
        top_k = checkpoint_rows(
            _merge_top_k(
                candidates if top_k is None else candidates.union(top_k.drop("rank")),
                index.k,
            )
        )

    complete_ids = top_k.filter(F.col("rank") == index.k).select(
        F.col("query_id").alias("id")
    )
    incomplete_queries, metrics = checkpoint_with_metrics(
        queries.join(complete_ids, "id", "anti"), n=F.count("*")
    )
    if not metrics["n"]:
        return top_k
    full_scan_probes = incomplete_queries.withColumn(
        "cell", F.explode(F.sequence(F.lit(0), F.lit(index.n_cells - 1)))
    )
    full_scan_probes = full_scan_probes.withColumn(
        "probes", F.lit(None).cast("array<long>")
    )
    exact_top_k = _merge_top_k(
        _search_cells(index, range(1), slice_counts, full_scan_probes), index.k
    )
    return top_k.join(
        incomplete_queries, F.col("query_id") == F.col("id"), "anti"
    ).union(exact_top_k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``id`` and ``vector`` for valid rows. Float vectors are not upcast until they are used in calculations."""
    vector_type = (
        "array<float>"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("embedding").cast(vector_type).alias("vector"),
    )
    is_finite = F.forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return rows.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _find_exact_neighbours(
    rows: DataFrame, sample: pa.Table, dimensions: int, k: int
) -> tuple[np.ndarray, ...]:
    """Return the sample vectors, plus the sample row index and vector for each of their ``k`` nearest neighbours."""
    sample_vectors = vectors_to_matrix(sample["vector"], dimensions)
    sample_ids = sample["id"].to_numpy()

    def find_batch_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = vectors_to_matrix(batch["vector"], dimensions)
            # Squared distance minus the sample vector's squared norm, which does not affect the ranking.
            partial_distances = (vectors**2).sum(
                axis=1
            ) - 2 * sample_vectors @ vectors.T
            partial_distances[sample_ids[:, None] == batch["id"].to_numpy()] = np.inf
            row_idx = np.argpartition(
                partial_distances, min(k, len(batch)) - 1, axis=1
            )[:, :k]
            sample_idx = np.repeat(np.arange(len(sample_vectors)), row_idx.shape[1])
            row_idx = row_idx.ravel()
            yield pa.record_batch(
                {
                    "centre": sample_idx,
                    "remoteness": partial_distances[sample_idx, row_idx],
                    "vector": batch["vector"].take(row_idx),
                }
            )

    candidates = rows.mapInArrow(
        find_batch_top_k,
        f"centre long, remoteness double, vector {dict(rows.dtypes)['vector']}",
    )
    neighbours = top_n_per_key(
        candidates.filter(F.col("remoteness") < math.inf), ["centre"], ["remoteness"], k
    ).toArrow()
    return (
        sample_vectors,
        neighbours["centre"].to_numpy(),
        vectors_to_matrix(neighbours["vector"], dimensions),
    )


def _build_probes(index: VectorIndex, tables: range, queries: DataFrame) -> DataFrame:
    """Return one row per query and probed ``cell`` in ``tables``, listing the buckets to search in ``probes``."""
    hashes = index.hashes
    dimensions = index.dimensions
    n_cells = index.n_cells

    def group_probes_by_cell(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[chunk_slice]
                for chunk_slice in chunk_by_size(
                    np.ones(len(batch), np.int64), _ROWS_PER_CHUNK
                )
            ):
                buckets = hashes.probes(vectors_to_matrix(chunk["vector"], dimensions))[
                    :, tables
                ].reshape(len(chunk), -1)
                query_cell_keys = (
                    np.arange(len(chunk))[:, None] * n_cells + buckets % n_cells
                ).ravel()
                order = np.argsort(query_cell_keys, kind="stable")
                offsets = run_offsets(query_cell_keys[order])
                row_idx, cell_ids = np.divmod(
                    query_cell_keys[order[offsets[:-1]]], n_cells
                )
                cell_ids += tables.start * n_cells
                probes = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), buckets.ravel()[order]
                )
                yield chunk.take(row_idx).append_column("cell", cell_ids).append_column(
                    "probes", probes
                )

    return queries.mapInArrow(
        group_probes_by_cell, f"{queries.schema.toDDL()}, cell long, probes array<long>"
    )


def _bucket_assignments(index: VectorIndex, tables: range) -> list[Column]:
    """Return a struct of a row's ``bucket`` and ``cell`` for each table in one pass."""
    first_cell = F.lit(tables.start * index.n_cells)
    buckets = (F.col("buckets")[table] for table in tables)
    return [
        F.struct(
            bucket.alias("bucket"),
            (first_cell + F.pmod(bucket, F.lit(index.n_cells))).alias("cell"),
        )
        for bucket in buckets
    ]


def _count_slices_per_cell(index: VectorIndex) -> Dimension:
    """Compute the number of ``slices`` for each non-empty ``cell``."""
    assignments = F.array(
        *(
            assignment
            for tables in index.passes
            for assignment in _bucket_assignments(index, tables)
        )
    )
    n_slices = F.ceil(F.count("*") / (2 * index.rows_per_cell))
    return Dimension(
        index.rows.select(F.inline(assignments))
        .groupBy("cell")
        .agg(n_slices.alias("slices"))
    )


def _search_cells(
    index: VectorIndex, tables: range, slice_counts: Dimension, probes: DataFrame
) -> DataFrame:
    """Co-partition probes with vectors and find the nearest neighbours per cell. Null ``probes`` scan the whole cell."""
    k, dimensions = index.k, index.dimensions

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_key = None
        for (*slice_key, is_query), group_batches in iter_sorted_groups(
            batches, "cell", "slice", "is_query"
        ):
            if not is_query:
                loaded_key = slice_key
                cell = Cell(pa.Table.from_batches(group_batches), dimensions)
            elif slice_key == loaded_key:
                for queries in group_batches:
                    yield from cell.nearest(queries, k)

    entries = index.rows.select(
        "id", "vector", F.inline(F.array(*_bucket_assignments(index, tables)))
    )
    entries = slice_counts.join_to(entries, ["cell"]).withColumn(
        "slice", F.pmod(F.xxhash64("id"), "slices")
    )
    probes = slice_counts.join_to(probes, ["cell"]).withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    return (
        entries.unionByName(probes, allowMissingColumns=True)
        .withColumn("is_query", F.col("bucket").isNull())
        .repartitionById(index.n_cells, (F.col("cell") + F.col("slice")).cast("int"))
        .sortWithinPartitions("cell", "slice", "is_query", "bucket")
        .mapInArrow(rerank, "query_id long, vec_id long, score double")
    )


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Deduplicate candidates across cells and tables and keep the ``k`` nearest per query."""
    merged = candidates.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    ranked = top_n_per_key(merged, ["query_id"], ["score", "vec_id"], k)
    return ranked.select("query_id", F.col("rank_no").alias("rank"), "vec_id", "score")
