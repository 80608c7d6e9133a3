"""Test the lattice against brute-force segmentation, and language identification accuracy on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest

from roadtide.llm import queries
from roadtide.llm.language import fit_language_model, identify_language
from roadtide.llm.lattice import Lattice, Vocabulary
from tests.llm.made_up import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
)

VOCABULARY = Vocabulary([b"ab", b"ba", b"aba", b"abab", b"bbbb", b" a"])


def segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


def test_lattice_sums_over_all_segmentations():
    words = [b"ababab", b"b", b" abbbbba", b"\xff\x00"]
    counts = np.array([2, 1, 5, 1])
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY.pieces)))
    likelihoods = []
    expected_counts = np.zeros(len(probabilities))
    for word, count in zip(words, counts):
        likelihoods.append(
            sum(probabilities[piece_ids].prod() for piece_ids in segmentations(word))
        )
        for piece_ids in segmentations(word):
            np.add.at(
                expected_counts,
                piece_ids,
                count * probabilities[piece_ids].prod() / likelihoods[-1],
            )
    lattice = Lattice(pa.array(words), VOCABULARY)
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_counts(np.log(probabilities), counts) == pytest.approx(
        expected_counts
    )


def test_distinguishes_languages_that_differ_only_in_subwords(spark):
    syllables = {"ab": ["ab"], "ba": ["ba"]}
    train_rows = [
        (n, generate_text(n, 20, syllables[lang]), lang)
        for n, lang in enumerate(["ab", "ba"] * 10)
    ]
    model = fit_language_model(
        documents(spark, [*train_rows, (50, None, "xx"), *make_edge_case_rows()]),
        VOCABULARY,
        4,
        2,
    )
    assert model.languages == ["ab", "ba"]

    texts = ["ABAB, abab!", "baba bababa", "12 + 34", "baba " * 50 + "abab " * 3000]
    predictions = identify_language(
        documents(spark, [*enumerate(texts), *make_edge_case_rows()]), model
    ).collect()
    lang_by_id = {row.doc_id: row.lang_pred for row in predictions}
    assert [lang_by_id[n] for n in (0, 1, 2, 3, 9000, 9001, 9002)] == [
        "ab",
        "ba",
        "und",
        "ab",
        "und",
        "und",
        "und",
    ]
    assert len(predictions) == len(texts) + len(make_edge_case_rows())
    assert all(0 <= row.score <= 1 and row.found == "extra" for row in predictions)


def test_empty_training_set_predicts_undetermined(spark, no_documents):
    model = fit_language_model(no_documents, VOCABULARY)
    assert identify_language(no_documents, model).count() == 0
    assert list(
        collect_multiset(
            identify_language(documents(spark, [(1, "ab")]), model),
            "lang_pred",
            "score",
        )
    ) == [("und", 0.0)]


def test_accuracy_on_held_out_documents(spark, city_tables):
    predictions_df = queries.predicted_languages(spark, city_tables).where("held_out")
    labeled_pdf = predictions_df.join(
        queries.read_corpus_table(spark, city_tables), "doc_id"
    ).toPandas()
    assert (
        len(labeled_pdf) > 100
        and (labeled_pdf.lang == labeled_pdf.lang_pred).mean() >= 0.97
    )
