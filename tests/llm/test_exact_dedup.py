"""Tests for exact deduplication against pure Python and SQL reference implementations."""

from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pytest

from roadtide.llm import queries
from roadtide.llm.exact_dedup import (
    FILTER_WORDS,
    _flag_duplicate_candidates,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.made_up import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
)

PREFIX = generate_text("prefix", 40)
ROWS = [
    *make_edge_case_rows(),
    *((n, "Copied" if n % 2 else "cOPIED") for n in range(300)),
    (400, PREFIX + "a"),
    (401, PREFIX + "b"),
    (402, PREFIX + "B"),
    (403, "É"),
    (404, "é"),
]


def group_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    return [
        (ids, max((n for n in ids if n is not None), default=None))
        for ids in groups.values()
    ]


@pytest.mark.parametrize("filter_words", [FILTER_WORDS, 1])
def test_marks_duplicates_regardless_of_filter_size(spark, filter_words):
    marked = mark_exact_duplicates(documents(spark, ROWS), filter_words=filter_words)
    expected = Counter(
        (n, keep_id, len(ids), n == keep_id, "extra")
        for ids, keep_id in group_exact_duplicates(ROWS)
        for n in ids
    )
    assert (
        collect_multiset(marked, "doc_id", "keep_id", "group_size", "kept", "digest")
        == expected
    )


def test_keeps_one_row_per_distinct_text(spark):
    docs = documents(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_multiset(deduplicated, "doc_id") == Counter(
        (keep_id,) for _, keep_id in group_exact_duplicates(ROWS)
    )
    assert "Python" not in get_physical_plan(deduplicated)


def test_only_texts_that_share_length_and_prefix_are_hashed_in_full(spark):
    docs = documents(spark, [(1, "abcx"), (2, "ABCy"), (3, "abdx"), (4, "abcxy")])
    assert collect_multiset(
        _flag_duplicate_candidates(docs, 3, FILTER_WORDS).filter("suspect"),
        "record.doc_id",
    ) == Counter([(1,), (2,)])


def test_empty_table(no_documents):
    assert mark_exact_duplicates(no_documents).count() == 0


def test_query_matches_reference_sql(spark, city_tables):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{city_tables}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(queries.EXACT_COPIES_SQL).arrow())
    assert_same_rows(queries.exact_copies(spark, city_tables), expected)
