"""Test nearest-neighbour search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadtide.llm import queries
from roadtide.llm.neighbours import build_index, search
from roadtide.llm.reranking import Cell
from roadtide.llm.stable_hashing import StableHashes, likeliest_perturbations


def embeddings(spark, rows):
    schema = "vec_id long, embedding array<double>, id int, rank int"
    return spark.createDataFrame([(*row, 0, 0) for row in rows], schema)


def check_and_compute_recall(results, vectors, query_ids, k=10):
    """Assert that results have exact distances and are ranked in order, then return recall@k."""
    hits, results = 0, results.orderBy("rank").collect()
    for query_id in query_ids:
        distances = np.sqrt(((vectors - vectors[query_id]) ** 2).sum(axis=1))
        ground_truth = [
            n for n in np.argsort(distances, kind="stable") if n != query_id
        ][:k]
        query_results = [row for row in results if row.query_id == query_id]
        assert [row.rank for row in query_results] == list(range(1, k + 1))
        assert [row.score for row in query_results] == pytest.approx(
            [distances[row.vec_id] for row in query_results], rel=1e-12
        )
        assert query_results == sorted(
            query_results, key=lambda row: (row.score, row.vec_id)
        )
        hits += len({row.vec_id for row in query_results} & set(ground_truth))
    return hits / (k * len(query_ids))


def test_perturbations_are_valid_and_start_with_nearest_boundaries():
    perturbations = likeliest_perturbations(3, 1000)
    assert perturbations[:3].tolist() == [
        [0, 0, 0, 0, 0, 0],
        [1, 0, 0, 0, 0, 0],
        [0, 1, 0, 0, 0, 0],
    ]
    assert len(np.unique(perturbations, axis=0)) == len(perturbations) == 3**3
    assert not (perturbations & perturbations[:, ::-1]).any()


def test_earlier_probes_find_more_neighbours():
    rng = np.random.default_rng(1)
    vectors = 10 * rng.standard_normal((3000, 16))
    lsh = StableHashes(16, tables=2, hashes=10, width=3, probes=64)
    neighbour_buckets = lsh.buckets(vectors + rng.standard_normal(vectors.shape) / 4)
    hits = (
        (lsh.probes(vectors) == neighbour_buckets[..., None])
        .sum(axis=(0, 1))
        .reshape(4, 16)
        .sum(axis=1)
    )
    assert (np.diff(hits) < 0).all()


def test_recall_with_dense_cluster_duplicates_and_outlier(spark, no_broadcast):
    rng = np.random.default_rng(0)
    vectors = 5 * rng.standard_normal((30, 12))[
        np.arange(1500) % 30
    ] + rng.standard_normal((1500, 12))
    vectors[1::3] = vectors[1] + rng.standard_normal((500, 12)) / 1000
    vectors[2::15] = vectors[2]
    vectors[0] = 1e6
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings_df, cell_bytes=30_000)
    assert index.sample_recall >= 0.98
    assert (
        check_and_compute_recall(
            search(index, embeddings_df.filter("vec_id % 7 = 0")),
            vectors,
            range(0, 1500, 7),
        )
        >= 0.93
    )


@pytest.mark.parametrize(
    ("scale", "shift"), [(1, 0), (0.1, 1e9), (1e-162, 0), (1e200, 0)]
)
def test_cell_ranking_is_exact_despite_ties_and_rounding(scale, shift):
    rng = np.random.default_rng(2)
    vectors = (
        rng.integers(-2, 3, (600, 4)) * float(scale)
        + shift * (np.arange(600) % 2)[:, None]
    )
    ids = rng.permutation(600) // 2
    buckets = np.repeat([1, 2, 3, 4], [350, 5, 240, 5])
    probes = [[1, 2], [3, 9, 1], [4], [9], None] * 8
    cell = Cell(pa.table({"id": ids, "vector": vectors.tolist(), "bucket": buckets}), 4)
    query_batch = pa.record_batch(
        {"id": np.arange(40), "vector": vectors[:40].tolist(), "probes": probes}
    )

    expected = []
    with np.errstate(all="ignore"):
        actual = pa.Table.from_batches(
            cell.nearest(query_batch, 10, candidates_at_once=2000)
        )
        for query_id, probed_buckets in enumerate(probes):
            distances, nearest = (
                np.sqrt(((vectors - vectors[query_id]) ** 2).sum(axis=1)),
                {},
            )
            for idx in np.lexsort((ids, distances)):
                if ids[idx] != query_id and (
                    probed_buckets is None or buckets[idx] in probed_buckets
                ):
                    nearest.setdefault(ids[idx], distances[idx])
            expected += [(query_id, *pair) for pair in nearest.items()][:10]
    assert sorted(zip(*actual.to_pydict().values())) == sorted(expected)


def test_results_are_independent_of_pass_count(spark):
    embeddings_df = embeddings(
        spark, enumerate(np.random.default_rng(3).standard_normal((600, 16)).tolist())
    )
    indexes = (
        build_index(embeddings_df, recall=0.7, tables=3, tables_per_pass=count)
        for count in (2, 3)
    )
    two_pass_rows, one_pass_rows = (
        sorted(search(index, embeddings_df.filter("vec_id < 50")).collect())
        for index in indexes
    )
    assert two_pass_rows == one_pass_rows and len(one_pass_rows) == 500


def test_edge_case_rows_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (4, [4.0, 4.0]),
        (4, [9.0, 9.0]),
    ]
    embeddings_df = embeddings(
        spark, [*valid_rows, (None, [1.0, 0.1]), *enumerate(invalid_vectors, 10)]
    )
    result_df = search(
        build_index(embeddings_df), embeddings_df.filter("vec_id = 1 OR vec_id >= 10")
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, 5.0),
    ]


def test_empty_table(spark):
    empty_df = embeddings(spark, [])
    assert search(build_index(empty_df), empty_df).count() == 0


def test_query_on_sample_data(spark, city_tables):
    table = pq.read_table(f"{city_tables}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    assert (
        check_and_compute_recall(
            queries.nearest_embeddings(spark, city_tables),
            vectors,
            range(0, len(vectors), 100),
        )
        >= 0.9
    )
