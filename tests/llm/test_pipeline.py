"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from roadtide.llm import quality
from roadtide.llm.queries import read_corpus_table
from tests.llm.made_up import (
    collect_multiset,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)


def test_each_stage_processes_previous_stage_output(spark, city_tables, tmp_path):
    corpus_pdf = pq.read_table(f"{city_tables}/documents.parquet").to_pandas()
    corpus_pdf = corpus_pdf.merge(
        pq.read_table(f"{city_tables}/labels.parquet").to_pandas()
    )
    high_quality_text = corpus_pdf[
        (corpus_pdf.quality == 1) & (corpus_pdf.n_chars > 3000)
    ].text.iloc[0]
    duplicate_rows = [
        (5000, high_quality_text),
        (5001, high_quality_text),
        (5002, replace_random_words(high_quality_text, 0, 2)),
    ]
    docs_df = documents(
        spark,
        [
            *corpus_pdf[["doc_id", "text", "lang", "source"]].values.tolist(),
            *duplicate_rows,
            *make_edge_case_rows(),
        ],
    )

    columns, ids_by_stage = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, city_tables).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage.append(
            Counter(
                doc_id for (doc_id,) in collect_multiset(docs_df, "doc_id").elements()
            )
        )

    filtered, exact_deduped, near_deduped, mixed, _ = ids_by_stage
    assert (
        (corpus_pdf.quality == 1) == corpus_pdf.doc_id.isin(list(filtered))
    ).mean() > 0.98
    assert [
        [id_counts[n] for n in (5000, 5001, 5002)]
        for id_counts in (filtered, exact_deduped)
    ] == [[1, 1, 1], [0, 1, 1]]
    assert 5002 not in near_deduped and len(near_deduped) > 0.9 * len(exact_deduped)
    assert (
        set(mixed) < set(near_deduped) < set(exact_deduped) < set(filtered)
        and max(mixed.values()) > 1
    )
    assert (
        Counter(
            doc_id
            for (doc_id,) in collect_multiset(
                docs_df.where("piece = 0"), "doc_id"
            ).elements()
        )
        == mixed
    )


@pytest.mark.parametrize(
    "name", ["quality_classifier", "minhash_near_dedup", "best_fit_packing"]
)
def test_stage_limits_arrow_batch_size(spark, tmp_path, monkeypatch, name):
    docs_df = documents(
        spark, [(n, f"{generate_text(n, 50)} " * 200) for n in range(80)], partitions=1
    )
    labels_df = spark.range(80).selectExpr("id AS doc_id", "1 AS quality")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    map_in_arrow = type(docs_df).mapInArrow
    text_portions = quality.text_portions

    def check_batch_size(batch):
        if batch.nbytes > 3 * 2**20:
            raise ValueError(f"a batch of {batch.nbytes} bytes")
        return batch

    def map_with_size_check(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(docs_df), "mapInArrow", map_with_size_check)
    monkeypatch.setattr(
        quality, "text_portions", lambda texts: text_portions(check_batch_size(texts))
    )
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path))
    assert spark.conf.get(conf_key) == original_value
    assert set(collect_multiset(result_df, "doc_id")) == {(n,) for n in range(80)}


def test_empty_tables(spark, sample_tables, tmp_path):
    for name in ("documents", "labels"):
        read_corpus_table(spark, sample_tables, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.count() == 0 and "sequence_id" in packed_df.columns
