"""Test the probabilistic suffix tree against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from roadtide.llm import queries
from roadtide.llm.lm_scoring import fit_suffix_tree, score_texts
from roadtide.session import get_shared_folder
from tests.llm.made_up import documents, make_edge_case_rows, tokenize

DEPTH, MIN_COUNT, MIN_DIVERGENCE = 3, 4, 0.02


class ReferenceContextTree:
    """Reference suffix tree. Contexts are token tuples, most recent first; None marks a document boundary."""

    def __init__(self, texts):
        self.counts = defaultdict(Counter)
        for context, token in (event for text in texts for event in self.events(text)):
            for depth in range(len(context) + 1):
                self.counts[context[:depth]][token] += 1
        frequent = [
            context
            for context, counts in self.counts.items()
            if context and counts.total() >= MIN_COUNT
        ]
        count_of_counts = Counter(
            (len(context), n)
            for context in frequent
            for n in self.counts[context].values()
        )
        self.discounts = [
            (count_of_counts[d, 1] + 1)
            / (count_of_counts[d, 1] + 2 * count_of_counts[d, 2] + 2)
            for d in range(DEPTH + 1)
        ]
        self.totals = {
            context: self.counts[context].total() for context in [(), *frequent]
        }
        diverging = [
            context
            for context in frequent
            if self.divergence(context) >= MIN_DIVERGENCE
        ]
        self.retained = {
            (),
            *(context[:depth] for context in diverging for depth in range(DEPTH + 1)),
        }
        self.n_pruned = len(set(frequent) - self.retained)

    @staticmethod
    def events(text):
        tokens = [None, *tokenize(text), None]
        return [
            (tuple(reversed(tokens[max(0, n - DEPTH) : n])), tokens[n])
            for n in range(1, len(tokens))
        ]

    def probability(self, context, token, leave_one_out=0):
        counts = self.counts[context]
        total = self.totals[context] - leave_one_out
        if not context:
            return (counts[token] - leave_one_out + 1) / (total + len(counts) + 1)
        discount = self.discounts[len(context)]
        n_successors = len(counts) - (leave_one_out and counts[token] == 1)
        backoff_prob = self.probability(context[:-1], token, leave_one_out)
        return (
            max(counts[token] - leave_one_out - discount, 0)
            + discount * n_successors * backoff_prob
        ) / total

    def divergence(self, context):
        return (
            sum(
                n
                * math.log(
                    self.probability(context, token, 1)
                    / self.probability(context[:-1], token, 1)
                )
                for token, n in self.counts[context].items()
            )
            / self.totals[context]
        )

    def scores(self, text):
        events = self.events(text)
        states = [
            max((c[:d] for d in range(DEPTH + 1) if c[:d] in self.retained), key=len)
            for c, _ in events
        ]
        return (
            len(events),
            sum(token in self.counts[()] for _, token in events),
            sum(math.log10(self.probability((), token)) for _, token in events),
            sum(
                math.log10(self.probability(state, token))
                for state, (_, token) in zip(states, events)
            ),
        )


def babble(seed):
    """Generate synthetic text that mixes a few fixed phrases with independently sampled words."""
    rng = random.Random(seed)
    phrases = [
        "the",
        "The",
        "of",
        "red wine glass",
        "white wine cellar",
        "old red wine stain",
    ]
    return " ".join(
        rng.choice(phrases) if rng.random() < 0.5 else f"w{int(rng.paretovariate(0.4))}"
        for _ in range(60)
    )


def test_scores_match_reference_tree(spark):
    train_rows = [*((n, babble(n)) for n in range(150)), *make_edge_case_rows(2000)]
    rows = [*train_rows, *((n, babble(n)) for n in range(200, 230))]
    reference = ReferenceContextTree(text for _, text in train_rows)
    model = fit_suffix_tree(
        documents(spark, train_rows), DEPTH, MIN_COUNT, MIN_DIVERGENCE, block_bytes=9000
    )
    assert model.n_tokens == reference.totals[()]
    assert model.n_retained == len(reference.retained)
    assert reference.n_pruned > 0 and (b"wine", b"red", b"old") in reference.retained

    def sort_rows(scored_rows):
        return sorted(scored_rows, key=lambda row: (str(row[0]), row[1], row[3]))

    actual = sort_rows(
        map(
            tuple,
            score_texts(documents(spark, rows), model, block_bytes=9000).collect(),
        )
    )
    expected = sort_rows((doc_id, *reference.scores(text)) for doc_id, text in rows)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-12
    )
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=1e-6
    )


def test_retains_rare_context_in_large_corpus(spark):
    # Synthetic corpus with a phrase that occurs eight times among 400,000 other tokens.
    train_rows = [
        *((n, "a b " * 2000) for n in range(100)),
        *((n, "quince jelly") for n in range(100, 108)),
    ]
    model = fit_suffix_tree(documents(spark, train_rows))
    # Both texts have the same words after an out-of-vocabulary token, so only the rare contexts distinguish them.
    rows = [(1, "new quince jelly"), (2, "new jelly quince")]
    seen, swapped = (
        score_texts(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert seen.base_score == pytest.approx(swapped.base_score)
    assert seen.score > swapped.score + 8


def test_scoring_corpus_larger_than_training_set_leaves_no_intermediate_files(spark):
    train_rows = [(n, babble(n)) for n in range(40)]
    rows = [(n, babble(n)) for n in range(120)]
    reference = ReferenceContextTree(text for _, text in train_rows)
    model = fit_suffix_tree(
        documents(spark, train_rows), DEPTH, MIN_COUNT, MIN_DIVERGENCE
    )
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    files_before = set(shared_dir.rglob("*.parquet"))
    scores = (
        score_texts(documents(spark, rows), model, block_bytes=2000)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in scores] == pytest.approx(
        [reference.scores(text)[3] for _, text in rows], rel=1e-12
    )
    assert set(shared_dir.rglob("*.parquet")) == files_before


def test_probabilities_sum_to_one_for_each_state():
    reference = ReferenceContextTree(map(babble, range(60)))
    for state in reference.retained:
        assert sum(
            reference.probability(state, token)
            for token in [*reference.counts[()], "unknown"]
        ) == pytest.approx(1)


def test_empty_tables(spark, no_documents):
    model = fit_suffix_tree(no_documents)
    assert score_texts(no_documents, model).count() == 0
    assert tuple(score_texts(documents(spark, [(1, "a b")]), model).first()) == (
        1,
        3,
        0,
        0.0,
        0.0,
    )


def test_context_model_outperforms_unigrams_on_held_out_documents(spark, city_tables):
    scores_pdf = queries.language_model_scores(spark, city_tables).toPandas()
    held_out_pdf = scores_pdf[scores_pdf.held_out]
    train_pdf = scores_pdf[~scores_pdf.held_out]
    assert set(scores_pdf.train_tokens) == {train_pdf.n_tokens.sum()}
    assert (train_pdf.n_known == train_pdf.n_tokens).all()
    assert held_out_pdf.base_score.sum() < held_out_pdf.score.sum() < 0
