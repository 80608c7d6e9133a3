"""Test source mixing with Poisson resampling."""

import math
from collections import Counter

import numpy as np
import pytest

from roadtide.llm.mixing import mix_sources, repetition_rates
from tests.llm.made_up import collect_multiset, documents, make_edge_case_rows

ROWS = [
    (n, "123456789", None, "web" if n % 10 else "books" if n % 20 else None)
    for n in range(20_000)
]


def test_repetition_rates_match_target_shares(spark):
    docs_df = documents(spark, ROWS)
    rates = repetition_rates(
        docs_df, {"web": 3, None: 1, "absent": 7}, epochs=2
    ).collect()
    assert {row.source: row.rate for row in rates} == pytest.approx(
        {"web": 30 / 18, None: 10, "books": 0}
    )
    tempered_shares = {
        row.source: row.target_share
        for row in repetition_rates(docs_df, temperature=2).collect()
    }
    assert tempered_shares["web"] / tempered_shares["books"] == pytest.approx(
        math.sqrt(18)
    )


def test_copies_are_poisson_distributed_and_shuffled(spark, no_broadcast):
    rates_df = spark.createDataFrame(
        [("web", 0.5), (None, 6.0), ("books", 0.0)], "source string, rate double"
    )
    mixed_pdf = (
        mix_sources(documents(spark, ROWS), rates_df)
        .select("doc_id", "source", "copy", "id")
        .toPandas()
    )
    assert set(mixed_pdf.source) == {"web", None} and set(mixed_pdf.id) == {"extra"}
    assert not mixed_pdf.duplicated(["doc_id", "copy"]).any()
    for rate, n_documents, source_pdf in (
        (0.5, 18_000, mixed_pdf[mixed_pdf.source == "web"]),
        (6, 1000, mixed_pdf[mixed_pdf.source.isna()]),
    ):
        histogram = Counter(source_pdf.doc_id.value_counts())
        for n_copies in range(1, 12):
            expected = (
                n_documents
                * math.exp(-rate)
                * rate**n_copies
                / math.factorial(n_copies)
            )
            assert abs(histogram[n_copies] - expected) <= 4 * math.sqrt(expected) + 1
    assert abs(np.corrcoef(mixed_pdf.doc_id, mixed_pdf.index)[0, 1]) < 0.04
    assert (mixed_pdf.doc_id.diff() == 0).mean() < 0.002


def test_duplicate_rows_are_sampled_and_shuffled_independently(spark):
    docs_df = documents(
        spark, [(n if n % 3 else -1, "same", None, "web") for n in range(9000)]
    )
    rates_df = spark.createDataFrame([("web", 0.5)], "source string, rate double")
    mixed_pdf = (
        mix_sources(docs_df, rates_df).select("doc_id", "shuffle_key").toPandas()
    )
    assert (
        abs((mixed_pdf.doc_id == -1).sum() - 1500) < 160
        and mixed_pdf.shuffle_key.is_unique
    )
    assert all(
        abs(chunk.mean() - 1 / 3) < 0.1
        for chunk in np.array_split(mixed_pdf.doc_id.to_numpy() == -1, 10)
    )


def test_handles_underflow_of_first_poisson_term(spark):
    rates_df = spark.createDataFrame([("rare", 10_000.0)], "source string, rate double")
    copies = sorted(
        copy
        for (copy,) in collect_multiset(
            mix_sources(documents(spark, [(1, "a", None, "rare")]), rates_df), "copy"
        )
    )
    assert copies == list(range(len(copies))) and abs(len(copies) - 10_000) < 400


def test_mix_depends_on_seed_but_not_partitioning(spark):
    def collect_mix(partitions, seed):
        docs_df = documents(spark, make_edge_case_rows(), partitions)
        return (
            mix_sources(docs_df, repetition_rates(docs_df, epochs=3), seed)
            .select("doc_id", "copy")
            .collect()
        )

    assert collect_mix(1, seed=0) == collect_mix(5, seed=0) != collect_mix(5, seed=1)


def test_empty_table(no_documents):
    assert mix_sources(no_documents, repetition_rates(no_documents)).count() == 0
