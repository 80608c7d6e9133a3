"""Test tokenization and sequence packing against the underlying tokenizer, a naive packer and a round trip."""

import random
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadtide.llm.packing import assemble_sequences, best_two_fit, pack_sequences
from roadtide.llm.queries import PACKING_TOKENIZER
from roadtide.llm.tokens import _CachingWordEncoder, tokenize, tokenizer_file
from tests.llm.made_up import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))


def pack_naively(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    while remaining:
        sequence = []
        for length in list(remaining):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                remaining.remove(length)
        free_capacity = capacity - sum(sequence[:-1])
        if pairs := [
            pair
            for pair in combinations(remaining, 2)
            if sequence[-1] < sum(pair) <= free_capacity
        ]:
            pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            remaining = sorted(
                (Counter([*remaining, sequence.pop()]) - Counter(pair)).elements(),
                reverse=True,
            )
            sequence += pair
        yield dict(Counter(sequence))


def pack_from_histogram(lengths, capacity):
    counts = np.bincount(np.array(lengths, int), minlength=capacity + 1)
    return [
        pattern
        for pattern, n_sequences in best_two_fit(counts)
        for _ in range(n_sequences)
    ]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(1, 20), st.integers(1, 9)), max_size=10))
def test_histogram_packing_matches_naive_packing(counts):
    lengths = [length for length, count in counts for _ in range(count)]
    assert pack_from_histogram(lengths, 20) == list(pack_naively(lengths, 20))


def test_pair_swap_reduces_sequence_count():
    assert pack_from_histogram([5, 4, 3, 3, 3, 2], 10) == [
        {5: 1, 3: 1, 2: 1},
        {4: 1, 3: 2},
    ]


def test_number_of_patterns_is_bounded_for_large_counts():
    counts = np.append(0, np.random.default_rng(0).integers(10**9, size=256))
    assert len(list(best_two_fit(counts))) < 4 * 256


def test_per_word_encoding_matches_tokenizer_ids(tokenizer):
    rng = random.Random(0)
    fragments = [
        *"aAJzZ.,!?'1é\u030c\u0301Σİ漢🙂\u00a0\u2028\x85\x1c\x00 \t\n\x0b",
        "'s",
        "<|endoftext|>",
        " <|ENDOFTEXT|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(3000)]
    token_ids, offsets = _CachingWordEncoder(
        Path(tokenizer_file(PACKING_TOKENIZER)).read_text("utf-8")
    )(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


def test_per_word_encoding_rejects_whitespace_sensitive_tokenizer(no_documents):
    with pytest.raises(ValueError, match="independently"):
        tokenize(no_documents, tokenizer_file("byte_bpe_50k.json"), 1, 64, by_word=True)


@pytest.mark.parametrize("by_word", [True, False])
def test_packing_round_trip_preserves_all_documents(spark, tokenizer, by_word):
    rows = [
        *make_edge_case_rows(3000),
        (1, "a " * 63),
        (2, "a " * 64),
        *((10 + n, generate_text(n, n % 17)) for n in range(200)),
    ]
    chunks_df = tokenize(
        documents(spark, rows), tokenizer_file(PACKING_TOKENIZER), 1, 64, by_word
    )
    packed_df = pack_sequences(
        chunks_df.selectExpr("*", "'extra' AS rank", "'extra' AS offset"), 64
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }

    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, start // 64, start, *token_ids[start : start + 64])
            for start in range(0, len(token_ids), 64)
        )
    placements = collect_multiset(
        packed_df, "doc_id", "piece", "start", "sequence_id", "offset", "length"
    ).elements()
    assert (
        Counter(
            (*chunk_key, *sequences[seq_id][offset : offset + length])
            for *chunk_key, seq_id, offset, length in placements
        )
        == expected
    )
    seq_lengths = list(map(len, sequences.values()))
    assert (
        max(seq_lengths) == 64 and len(seq_lengths) <= 1.01 * sum(seq_lengths) / 64 + 1
    )


def test_rejects_chunk_exceeding_sequence_length(spark):
    with pytest.raises(ValueError, match="no length"):
        pack_sequences(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 65 AS length"), 64)
