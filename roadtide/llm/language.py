"""Language identification with unigram models that marginalise over segmentations.

Each language has its own probability distribution over the pieces of one fixed public vocabulary. A text's
likelihood is the sum over all its segmentations, computed with the forward algorithm. The
probabilities are learned by expectation-maximisation; the vocabulary itself is never changed.

Texts are lower-cased and split on non-letter ASCII characters. Each word is prefixed with a space and
no piece spans two words, so the likelihood is a product over words, and distinct words are scored once.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtide.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    columns_to_numpy,
    offsets_to_segment_ids,
    iter_sorted_groups,
    text_portions,
    rebatch_by_text_size,
)
from roadtide.llm.corpus import (
    document_identity,
    record,
    checkpoint_rows,
    text_or_empty,
)
from roadtide.llm.lattice import Lattice, Vocabulary
from roadtide.operators.ordering import first_per_key, top_n_per_key
from roadtide.session import over_all_cores

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 5_000
MAX_LANGUAGES = 500

_SLICE_BYTES = 8 * 2**20
_MAX_LATTICE_CELLS = 2**18


@dataclass(frozen=True)
class LanguageModel:
    """Unigram log probabilities (one row per piece, one column per language) and per-language log priors."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return the posterior probability of each language, with one row per text."""
        distinct_words, word_ids, text_ids = _dictionary_encode_words(texts)
        word_log_likelihoods = np.empty((len(distinct_words), len(self.languages)))
        for chunk in text_portions(
            distinct_words, _MAX_LATTICE_CELLS // len(self.languages)
        ):
            word_log_likelihoods[chunk] = Lattice(
                distinct_words[chunk], self.vocabulary
            ).log_likelihoods(self.log_probabilities)
        log_joint = (
            np.column_stack(
                [
                    np.bincount(text_ids, column[word_ids], len(texts))
                    for column in word_log_likelihoods.T
                ]
            )
            + self.log_priors
        )
        odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_language_model(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    iterations: int = 4,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of at most ``sample_per_language`` documents per language.

    The sample is selected by hash and deduplicated; the priors count all rows. Rows with no language
    label or no letters are ignored. ``smoothing`` is the probability mass distributed uniformly over
    all pieces. To bound the model's size, more than ``MAX_LANGUAGES`` labels raises ``ValueError``.
    """
    labelled_df = (
        docs.filter(F.col("lang").isNotNull() & _has_letter())
        .select(
            F.col("lang").cast("string").alias("lang"), *document_identity(), "text"
        )
        .select("lang", F.xxhash64("id", "version").alias("draw"), "text")
    )
    hashes_df = checkpoint_rows(labelled_df.select("lang", "draw"))
    sampled_hashes_df = top_n_per_key(
        hashes_df.distinct(), ["lang"], ["draw"], sample_per_language
    )
    cutoffs = (
        sampled_hashes_df.groupBy("lang")
        .agg(F.max("draw").alias("cutoff"))
        .join(hashes_df.groupBy("lang").count(), "lang")
    )
    cutoffs = cutoffs.orderBy("lang").limit(MAX_LANGUAGES + 1).toArrow()
    if len(cutoffs) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    n_pieces = len(vocabulary.pieces)
    doc_counts = cutoffs["count"].to_numpy()
    uniform = np.full((n_pieces, len(cutoffs)), -np.log(n_pieces))
    model = LanguageModel(
        vocabulary,
        cutoffs["lang"].to_pylist(),
        np.log(doc_counts / doc_counts.sum()),
        uniform,
    )
    if not model.languages:
        return model

    languages_df = docs.sparkSession.createDataFrame(
        cutoffs.append_column("language", [np.arange(len(cutoffs))])
    )
    sample_df = (
        labelled_df.join(F.broadcast(languages_df), "lang")
        .filter("draw <= cutoff")
        .select("language", "draw", "text")
    )
    word_counts_df = _word_counts(
        first_per_key(sample_df, ["language", "draw"], ["draw"])
    )
    for _ in range(iterations):
        counts = _expected_counts(word_counts_df, model)
        probabilities = (1 - smoothing) * counts / counts.sum(
            axis=0
        ) + smoothing / n_pieces
        model = replace(model, log_probabilities=np.log(probabilities))
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score`` to every row, based only on the full ``text``.

    Ties resolve to the language that sorts first. Texts that are null or have no letters get ``und`` and 0,
    as do all texts if the model has no languages.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        posteriors = np.vstack(
            [
                model.posteriors(texts[chunk])
                for chunk in text_portions(texts, _SLICE_BYTES)
            ]
        )
        labels = pa.array(model.languages).take(posteriors.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, pa.array(posteriors.max(axis=1))], ["lang_pred", "score"]
        )

    prediction = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if model.languages:
        prediction = F.when(
            _has_letter(), predict_language(F.make_valid_utf8(text_or_empty()))
        ).otherwise(prediction)
    return (
        docs.drop("lang_pred", "score")
        .select(record(), prediction.alias("found"))
        .select("record.*", "found.*")
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct space-prefixed words, and the word index and text index of each occurrence."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    data = np.where(
        (data >= 128) | ((data >= ord("a")) & (data <= ord("z"))),
        data,
        np.uint8(ord(" ")),
    )
    tokens = pc.ascii_split_whitespace(to_binary_array(data, offsets).view(pa.string()))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(is_word).dictionary_encode()
    prefixed_words = pc.binary_join_element_wise("", words.dictionary, " ")
    return (
        prefixed_words,
        words.indices.to_numpy(),
        offsets_to_segment_ids(tokens.offsets.to_numpy())[is_word],
    )


def _word_counts(sample_df: DataFrame) -> DataFrame:
    """Return word counts as ``language``, ``text`` (the word) and ``count``, sorted by language within partitions."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            distinct_words, word_ids, text_ids = _dictionary_encode_words(batch["text"])
            pairs, counts = np.unique(
                batch["language"].to_numpy()[text_ids] << 32 | word_ids,
                return_counts=True,
            )
            yield pa.record_batch(
                {
                    "language": pairs >> 32,
                    "text": distinct_words.take(pairs % 2**32),
                    "count": counts,
                }
            )

    texts_df = sample_df.select("language", F.make_valid_utf8("text").alias("text"))
    partial_df = over_all_cores(
        texts_df.mapInArrow(count_words, "language long, text string, count long"),
        "text",
    )
    totals_df = partial_df.groupBy("language", "text").agg(
        F.sum("count").alias("count")
    )
    return checkpoint_rows(totals_df.sortWithinPartitions("language"))


def _expected_counts(word_counts_df: DataFrame, model: LanguageModel) -> np.ndarray:
    """Run one E-step: compute each piece's expected count per language under the current model."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (language,), group in iter_sorted_groups(batches, "language"):
            log_probabilities = model.log_probabilities[:, language].copy()
            counts = sum(
                Lattice(batch["text"], model.vocabulary).expected_counts(
                    log_probabilities, batch["count"].to_numpy()
                )
                for batch in rebatch_by_text_size(group, _MAX_LATTICE_CELLS)
            )
            piece_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "cell": piece_ids * len(model.languages) + language,
                    "count": counts[piece_ids],
                }
            )

    totals_df = (
        word_counts_df.mapInArrow(compute_partial_counts, "cell long, count double")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
    )
    flat_indices, total_counts = columns_to_numpy(totals_df.toArrow(), "cell", "count")
    return np.bincount(
        flat_indices, total_counts, model.log_probabilities.size
    ).reshape(model.log_probabilities.shape)
