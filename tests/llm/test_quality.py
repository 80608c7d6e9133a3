"""Test the quality classifier's solver against known optima, and its accuracy on held-out texts."""

import gc

import numpy as np
import pyarrow as pa
import pytest

from roadtide.llm import quality, queries
from roadtide.llm.quality import (
    dual_coordinate_descent,
    extract_features,
    fit_quality_model,
    quality_score,
)
from tests.llm.made_up import documents, make_edge_case_rows, generate_text


def make_low_quality_text(seed):
    """Generate synthetic low-quality text that is all caps, repetitive or pipe-delimited."""
    words = generate_text(seed, 40).split()
    return [
        "!! ".join(words).upper(),
        " ".join(sorted(words[:4] * 10)),
        " | ".join(words),
    ][seed % 3]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_solver_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((60, 3))
    labels = np.sign(points[:, 0] + 0.5 + rng.standard_normal(60) / 2)
    weights = dual_coordinate_descent(
        [(np.arange(3), point) for point in points], labels, 3, 0.5, 1e-8, 5000
    )

    def objective(w):
        return (
            w @ w / 2 + 0.5 * np.maximum(1 - labels * (points @ w[:3] + w[3]), 0).sum()
        )

    assert all(
        objective(weights) <= objective(weights + step)
        for step in rng.standard_normal((500, 4)) / 100
    )


def test_features_are_binary_and_do_not_cross_document_boundaries():
    texts = ["a b", "", "b b b b b", "b b b b b b b b b", "B"]
    batch_features = extract_features(pa.array(texts)).to_pylist()
    assert batch_features == [
        extract_features(pa.array([text]))[0].as_py() for text in texts
    ]
    assert batch_features[1] == [] and batch_features[2] == batch_features[3]


def test_detects_low_quality_text_with_unseen_words(spark):
    rows = [
        (n, make_low_quality_text(n) if n % 4 == 0 else generate_text(n, 40))
        for n in range(300)
    ]
    train_labels = [(n, int(n % 4 > 0)) for n in range(200)]
    labels_df = make_labels_df(
        spark,
        [
            *train_labels,
            *train_labels[:9],
            (1, 0),
            (None, 1),
            (2, None),
            (9000, 0),
            (9004, 1),
            (777, 0),
        ],
    )
    docs_df = documents(spark, [*rows, *make_edge_case_rows()])
    model = fit_quality_model(
        docs_df, labels_df, sample_rows=180, features_per_part=8000
    )
    scores = docs_df.select("doc_id", quality_score(model)).collect()
    assert len(scores) == len(rows) + len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert all(
        (score >= 0.5) == (n % 4 > 0) for n, score in scores if n in range(200, 300)
    )


def test_partitioned_training_matches_single_partition_optimum(spark):
    rows = [
        (n, make_low_quality_text(n) if n % 4 == 0 else generate_text(n, 40))
        for n in range(120)
    ]
    # Flip every ninth label so that independently solved partitions disagree.
    labels_df = make_labels_df(
        spark, [(n, int((n % 4 > 0) != (n % 9 == 0))) for n, _ in rows]
    )
    features = extract_features(pa.array([text for _, text in rows]))
    baseline_model, partitioned_model = (
        fit_quality_model(
            documents(spark, rows),
            labels_df,
            features_per_part=len(features.flatten()) // n_partitions,
        )
        for n_partitions in (1, 3)
    )
    assert partitioned_model.margins(features) == pytest.approx(
        baseline_model.margins(features), abs=0.03
    )


def test_solver_does_not_retain_copy_of_features(spark, monkeypatch):
    def solve_with_memory_check(rows, *args, **kwargs):
        gc.collect()
        allocated_bytes = pa.total_allocated_bytes()
        input_bytes = sum(features.nbytes for features, _ in rows)
        if allocated_bytes > input_bytes / 2:
            raise ValueError(
                f"{allocated_bytes} bytes allocated for {input_bytes} received"
            )
        return dual_coordinate_descent(rows, *args, **kwargs)

    monkeypatch.setattr(quality, "dual_coordinate_descent", solve_with_memory_check)
    rows = [
        (n, make_low_quality_text(n) if n % 4 == 0 else generate_text(n, 1000))
        for n in range(120)
    ]
    model = fit_quality_model(
        documents(spark, rows),
        make_labels_df(spark, [(n, int(n % 4 > 0)) for n, _ in rows]),
    )
    margins = model.margins(extract_features(pa.array([text for _, text in rows])))
    assert (margins > 0).tolist() == [n % 4 > 0 for n, _ in rows]


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0), (2, 0)], 0.25)],
)
def test_fewer_than_two_classes(spark, labels, expected):
    docs_df = documents(spark, [(1, "a b"), (2, "a c"), (3, None)])
    model = fit_quality_model(docs_df, make_labels_df(spark, labels))
    assert [
        score for (score,) in docs_df.select(quality_score(model)).collect()
    ] == pytest.approx([expected] * 3)


def test_accuracy_on_held_out_documents(spark, city_tables):
    scores_df = queries.quality_scores(spark, city_tables).where("held_out")
    labeled_pdf = scores_df.join(
        queries.read_corpus_table(spark, city_tables, "labels"), "doc_id"
    ).toPandas()
    assert (labeled_pdf.predicted == labeled_pdf.quality).groupby(
        labeled_pdf.quality
    ).mean().min() >= 0.9
