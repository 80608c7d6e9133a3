"""Tests for the shared corpus helpers, on skewed data where one duplicated row is a third of the table."""

from collections import Counter

from roadtide.llm.corpus import (
    distinct_documents,
    document_identity,
    record,
    with_occurrence_number,
)
from tests.llm.made_up import collect_multiset, documents, make_edge_case_rows

ROWS = [*make_edge_case_rows(), *((n if n % 3 else -1, "same") for n in range(900))]


def test_duplicate_rows_are_merged_and_counted(spark):
    expected = Counter((doc_id, text or "") for doc_id, text in ROWS)
    actual = collect_multiset(
        distinct_documents(documents(spark, ROWS)), "doc_id", "text", "copies"
    )
    assert actual == Counter((*row, count) for row, count in expected.items())


def test_unique_ids_avoid_shuffling_text(spark):
    docs = spark.range(100).selectExpr("id AS doc_id", "'same' AS text")
    for df in (
        distinct_documents(docs),
        with_occurrence_number(docs.select(record(), *document_identity()), ["id"]),
    ):
        assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()


def test_occurrence_numbers_distinguish_duplicates_regardless_of_partitioning(spark):
    def collect_occurrences(rows, partitions):
        docs = documents(spark, rows, partitions).select(record(), *document_identity())
        return collect_multiset(
            with_occurrence_number(docs, ["id"]),
            "record.doc_id",
            "record.text",
            "occurrence",
        )

    actual = collect_occurrences(ROWS, 2)
    assert len(actual) == len(ROWS) and actual == collect_occurrences(ROWS[::-1], 5)
    assert {occurrence for doc_id, _, occurrence in actual if doc_id == -1} == set(
        range(1, 301)
    )
    assert (1, "same", None) in actual
