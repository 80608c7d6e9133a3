"""Tokenization of documents into chunks of token ids using a public tokenizer."""

import os
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from roadtide.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    counts_to_offsets,
    concat_ranges,
    rebatch_by_text_size,
)
from roadtide.llm.corpus import text_or_empty

_SLICE_BYTES = 2 * 2**20
_WORDS_PER_CALL = 1024
_WORD_CACHE_SIZE = 500_000
_PROBE_TEXT = " Two  Words,\tthen more.\nIt's Done! Is it?"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_length: int,
    by_word: bool = False,
) -> DataFrame:
    """Encode each row's text, append ``eos_id``, and split the result into chunks of at most ``max_length`` tokens.

    Returns ``doc_id``, the zero-based chunk index ``piece``, ``start``, ``length``, and ``ids`` as little-endian
    unsigned 32-bit integers. An empty text yields one chunk with only ``eos_id``. Rows are not deduplicated.

    ``by_word`` encodes each distinct word only once per task, which is several times faster. It produces
    the same ids for tokenizers that lowercase, drop whitespace and split letters from punctuation,
    and raises ``ValueError`` for others.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    probe = pa.array([_PROBE_TEXT])
    if by_word and not np.array_equal(
        _CachingWordEncoder(tokenizer_json)(probe)[0],
        _encode_texts(_load_tokenizer(tokenizer_json), probe)[0],
    ):
        raise ValueError(
            "this tokenizer doesn't encode words independently of case and spacing"
        )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = (
            _CachingWordEncoder(tokenizer_json)
            if by_word
            else partial(_encode_texts, _load_tokenizer(tokenizer_json))
        )
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            ids, offsets = encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            chunk_counts = -(-np.diff(offsets) // max_length)
            row_idx = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_idx = concat_ranges(0, chunk_counts)
            chunk_offsets = np.append(
                offsets[row_idx] + chunk_idx * max_length, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * max_length,
                    "length": np.diff(chunk_offsets),
                    "ids": to_binary_array(ids, chunk_offsets),
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets that delimit each text."""
    encoded = [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        for text in texts.to_pylist()
    ]
    return np.concatenate(encoded), counts_to_offsets([len(ids) for ids in encoded])


class _CachingWordEncoder:
    """Encodes like :func:`_encode_texts`, but caches ids per word and only tokenizes cache misses."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = _load_tokenizer(tokenizer_json)
        self.known = {}
        # Words never contain a newline, so a newline token can delimit each word's ids.
        self.tokenizer.add_tokens([AddedToken("\n", normalized=False)])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(_normalise_texts(texts))
        words = word_lists.flatten().dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > _WORD_CACHE_SIZE:
            self.known.clear()
        cache_misses = [word for word in distinct_words if word not in self.known]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            self._learn(cache_misses[start : start + _WORDS_PER_CALL])
        encoded = pa.array(
            [self.known[word] for word in distinct_words], pa.large_binary()
        )
        data, offsets = to_byte_buffer(encoded.take(words.indices))
        return data.view("<u4"), offsets[word_lists.offsets.to_numpy()] // 4

    def _learn(self, words: list[str]) -> None:
        (encoding,) = self.tokenizer.encode_batch_fast(
            ["\n".join(["", *words, ""])], add_special_tokens=False
        )
        ids = np.array(encoding.ids, "<u4")
        delimiter_idx = np.flatnonzero(ids == self.tokenizer.token_to_id("\n"))
        data = np.delete(ids, delimiter_idx).tobytes()
        offsets = (4 * (delimiter_idx - np.arange(len(delimiter_idx)))).tolist()
        self.known.update(
            zip(
                words,
                [data[start:stop] for start, stop in pairwise(offsets)],
                strict=True,
            )
        )


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase word-initial ASCII letters and split ``.,!?`` from a preceding ASCII letter, as the tokenizer would.

    A letter followed by a non-ASCII byte is left unchanged: a combining accent may compose with only one of its cases.
    """
    data, offsets = to_byte_buffer(texts)
    prev_bytes = np.roll(data, 1)
    next_bytes = np.roll(data, -1)
    is_initial_upper = (
        (data - ord("A") < 26) & (prev_bytes <= ord(" ")) & (next_bytes < 128)
    )
    is_punctuation = (
        (data == ord("."))
        | (data == ord(","))
        | (data == ord("!"))
        | (data == ord("?"))
    )
    space_positions = np.flatnonzero(
        is_punctuation & ((prev_bytes | 32) - ord("a") < 26)
    )
    normalised = np.insert(
        data | is_initial_upper * np.uint8(32), space_positions, ord(" ")
    )
    return to_binary_array(
        normalised, offsets + np.searchsorted(space_positions, offsets)
    ).view(pa.string())
