"""Test suffix arrays and substring deduplication against brute force."""

import hashlib
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadtide.llm import queries
from roadtide.llm.substring_dedup import remove_duplicate_substrings
from roadtide.llm.suffix_array import permuted_lcp_array, suffix_array
from tests.llm.made_up import (
    collect_multiset,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)


def check_suffix_array(data):
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    array = np.frombuffer(data, np.uint8)
    suffix_order = suffix_array(array)
    assert suffix_order.tolist() == expected
    expected_lcp = [
        len(commonprefix([data[a:], data[b:]]))
        for a, b in zip([len(data), *expected], expected)
    ]
    assert (
        permuted_lcp_array(array, suffix_order)[suffix_order].tolist() == expected_lcp
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\x00", b"a", b"b", b"ab", b"\xff", b"abaab" * 7]),
        max_size=60,
    )
)
def test_suffix_array_of_short_strings(parts):
    check_suffix_array(b"".join(parts))


@pytest.mark.parametrize(
    "text",
    [generate_text(1, 200) * 2, "a" * 700, ("b" + "a" * 300) * 3, "abc" * 300],
    ids=range(4),
)
def test_suffix_array_of_long_repeats(text):
    check_suffix_array(text.encode())


def brute_force_dedup(rows, min_length):
    """Return (doc_id, removed spans, remaining bytes) for each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"\x01" * min_length
            seen.add(data[start : start + min_length])
        spans = tuple(match.span() for match in re.finditer(b"\x01+", duplicate_mask))
        results[doc_id, text] = (
            doc_id,
            spans,
            bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
        )
    return [results[row] for row in rows]


def check_removal(spark, rows, min_length, **options):
    deduped_rows = remove_duplicate_substrings(
        documents(spark, rows), min_length, **options
    ).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in deduped_rows
    )
    assert actual == Counter(brute_force_dedup(rows, min_length))
    assert {row["id"] for row in deduped_rows} == {"extra"}


def test_duplicate_documents_shared_passages_and_edge_cases(spark):
    base_text = generate_text("base", 300)
    passage = generate_text("passage", 40)
    rows = [
        *make_edge_case_rows(long_words=50_000),
        *((n, replace_random_words(base_text, n, n % 7)) for n in range(20)),
        *(
            (
                100 + n,
                f"{n}{generate_text(n, 30)}<{passage[: 94 + n]}>{generate_text(-n - 1, 30)}",
            )
            for n in range(12)
        ),
        (200, "ab " * 34),
        (201, "abc" * 35),
        (202, base_text[:60]),
        (203, base_text[60:160]),
        (9100, generate_text("long", 50_000)[250_000:280_000]),
    ]
    check_removal(spark, rows, 100)


def test_skewed_anchors_exceeding_shard_size(spark, no_broadcast):
    boilerplate = generate_text("line", 4)[:14]
    passage = generate_text("passage", 10)
    rows = [
        (
            n,
            f"{generate_text(n % 150, 3)} {boilerplate} {generate_text(n % 70, 3)} {passage * (n % 2)}",
        )
        for n in range(400)
    ]
    check_removal(spark, rows, 20, shard_bytes=4096)


def test_empty_table(no_documents):
    assert remove_duplicate_substrings(no_documents).count() == 0


def test_query_on_sample_data(spark, sample_tables):
    table = pq.read_table(f"{sample_tables}/documents.parquet")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    expected = Counter(
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            rows, brute_force_dedup(rows, 100)
        )
    )
    assert (
        collect_multiset(queries.repeated_passages(spark, sample_tables), "*")
        == expected
    )
