"""A quality classifier: a support vector machine on Naive Bayes features (Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams: one or two words, and one to three word shapes. Shape
features let the model detect all-caps text, markup and repetition even in unseen words. Each binary feature is
scaled by its log-count ratio between the classes, and the vector is L2-normalised. A linear hinge-loss
model is fitted by dual coordinate descent (Hsieh et al., 2008), and Platt scaling converts its margin to a
probability (Platt, 1999).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtide.llm.arrays import (
    to_byte_buffer,
    extend,
    mix64,
    columns_to_numpy,
    offsets_to_segment_ids,
    chunk_by_size,
    run_offsets,
    text_portions,
    rebatch_by_text_size,
    split_and_hash_words,
)
from roadtide.llm.corpus import (
    document_identity,
    releasing_shuffles,
    checkpoint_with_metrics,
    limit_arrow_batch_size,
    text_or_empty,
)
from roadtide.operators.ordering import first_per_key

SAMPLE_ROWS = 20_000
FEATURES_PER_PART = 4_000_000

_FEATURE_BITS = 20
_N_FEATURES = 2**_FEATURE_BITS
_WORD_ORDER, _SHAPE_ORDER = 2, 3
_MIN_DOCUMENTS = 2
_TOLERANCE = 0.01
_SCALING_CHUNK_SIZE = 2**18
_BYTE_CLASSES = np.frombuffer(
    bytes.maketrans(
        (ascii_lowercase + ascii_uppercase + digits).encode() + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
).astype(np.uint64)


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count ratios and weights (bias last), plus the Platt scaling parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, features: pa.ListArray) -> np.ndarray:
        """Return the decision value for each feature set."""
        dot_products = [
            np.bincount(
                offsets_to_segment_ids(offsets),
                values * self.weights[feature_ids],
                len(offsets) - 1,
            )
            for feature_ids, offsets, values in _iter_scaled_features(
                features, self.ratios
            )
        ]
        return np.concatenate(dot_products) + self.weights[-1]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    cost: float = 1.0,
    features_per_part: int = FEATURES_PER_PART,
) -> QualityModel:
    """Train on at most ``sample_rows`` documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    Documents are sampled by id hash, one text per id. Null ids, other label values and ids with conflicting
    labels are ignored. With only one class, every text scores the smoothed class prior; with none, 0.5.
    The weights are optimal for the whole sample; ``features_per_part`` only limits a task's working set size.
    """
    if cost <= 0:
        raise ValueError("cost must be positive")
    with limit_arrow_batch_size(docs.sparkSession):
        examples, metrics = checkpoint_with_metrics(
            _sample_labelled_documents(docs, labels, sample_rows).mapInArrow(
                _featurise, "id long, label int, features array<int>"
            ),
            n_rows=F.count("*"),
            n_good=F.sum("label"),
        )
    if not metrics["n_rows"]:
        return QualityModel(
            np.zeros(_N_FEATURES, np.float32), np.zeros(_N_FEATURES + 1, np.float32)
        )
    with releasing_shuffles(docs.sparkSession), limit_arrow_batch_size(
        docs.sparkSession
    ):
        ratios = _log_count_ratios(examples, metrics["n_good"], metrics["n_rows"])
        broadcast_ratios = docs.sparkSession.sparkContext.broadcast(ratios)
        weights, margins, sample_labels = _fit_weights(
            examples, broadcast_ratios, cost, features_per_part
        )
    return QualityModel(ratios, weights, *fit_sigmoid(margins, sample_labels))


def quality_score(model: QualityModel) -> Column:
    """Return the predicted probability of label 1, based only on the document's full ``text``.

    A null or empty text has no features, so its margin is just the bias.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        margins = np.concatenate(
            [
                model.margins(extract_features(texts[chunk]))
                for chunk in text_portions(texts)
            ]
        )
        return pa.array(_sigmoid(model.slope * margins + model.intercept))

    return score(text_or_empty())


def extract_features(texts: pa.Array) -> pa.ListArray:
    """Return the distinct hashed n-grams of each text.

    A word's shape encodes the character classes of its first, second and last bytes, and whether it
    repeats the previous word.
    """
    words, (text_bytes, _) = split_and_hash_words(texts), to_byte_buffer(texts)
    text_ids = offsets_to_segment_ids(words.offsets).view(np.uint64)
    shapes = np.zeros(len(text_ids), np.uint64)
    shapes[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    for byte_idx in (
        words.starts,
        np.minimum(words.starts + 1, words.ends - 1),
        words.ends - 1,
    ):
        shapes = shapes << 8 | _BYTE_CLASSES[text_bytes[byte_idx]]

    keys = []
    for unigrams, max_order in (
        (words.hashes, _WORD_ORDER),
        (mix64(shapes), _SHAPE_ORDER),
    ):
        ngrams = unigrams
        for shift in range(max_order):
            ngrams = extend(ngrams[:-1], unigrams[shift:]) if shift else unigrams
            start_text_ids = text_ids[: len(ngrams)]
            keys.append(
                (start_text_ids << _FEATURE_BITS | ngrams >> 64 - _FEATURE_BITS)[
                    start_text_ids == text_ids[shift:]
                ]
            )
    keys = np.sort(np.concatenate(keys)).view(np.int64)
    keys = keys[run_offsets(keys)[:-1]]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << _FEATURE_BITS)
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), (keys & _N_FEATURES - 1).astype(np.int32)
    )


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    n_features: int,
    cost: float,
    tolerance: float = _TOLERANCE,
    max_epochs: int = 100,
    start: tuple[np.ndarray, list[float]] | None = None,
) -> np.ndarray:
    """Return the weights (bias last) that minimise ``||w||^2 / 2 + cost * hinge loss`` on (features, values) rows.

    Each step solves the dual problem for one row's multiplier. Training converges when no step in an epoch
    has a projected gradient above ``tolerance``. ``start`` warm-starts from previous weights and these rows'
    multipliers; the multipliers are updated in place.
    """
    initial_weights, multipliers = start or (
        np.zeros(n_features + 1),
        [0.0] * len(rows),
    )
    weights = initial_weights[:-1].astype(np.float64)
    bias = float(initial_weights[-1])
    signs = signs.tolist()
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)).tolist():
            feature_ids, values = rows[i]
            gradient = signs[i] * (float(weights.take(feature_ids) @ values) + bias) - 1
            multiplier = min(
                max(multipliers[i] - gradient / hessian_diag[i], 0.0), cost
            )
            if step := (multiplier - multipliers[i]) * signs[i]:
                weights[feature_ids] += step * values
                bias += step
                multipliers[i], max_gradient = multiplier, max(
                    max_gradient, abs(gradient)
                )
        if max_gradient < tolerance:
            break
    return np.append(weights, bias)


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the sigmoid's slope and intercept by maximum likelihood, using label smoothing to keep both finite."""
    n_good = labels.sum()
    targets = np.where(
        labels == 1, (n_good + 1) / (n_good + 2), 1 / (len(labels) - n_good + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    # The sigmoid's derivative is at most 1/4, so these steps never overshoot.
    step = 4 * np.linalg.pinv(design_matrix)
    coefficients = np.zeros(2)
    for _ in range(1000):
        coefficients += step @ (targets - _sigmoid(design_matrix @ coefficients))
    return float(coefficients[0]), float(coefficients[1])


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, sample_rows: int
) -> DataFrame:
    """Return a sample with ``id``, ``label`` and ``text``. Ids are sampled first to avoid shuffling unused text."""
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("int").alias("label"),
            F.max("quality").alias("highest"),
        )
        .filter("label = highest")
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return first_per_key(
        texts.select(*document_identity(), "label", text_or_empty().alias("text")),
        ["id"],
        ["version"],
    )


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        yield batch.select(["id", "label"]).append_column(
            "features", extract_features(batch["text"])
        )


def _log_count_ratios(examples: DataFrame, n_good: int, n_rows: int) -> np.ndarray:
    """Return the log ratio of each feature's relative document frequency in good versus bad documents.

    Both frequencies use the same additive smoothing, so rare features are not biased towards the minority class.
    """
    ratios = np.zeros(_N_FEATURES, np.float32)
    if 0 < n_good < n_rows:
        counts = (
            examples.select("label", F.explode("features").alias("feature"))
            .groupBy("feature")
            .agg(F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad"))
            .filter(F.col("good") + F.col("bad") >= _MIN_DOCUMENTS)
        )
        feature_ids, good_counts, bad_counts = columns_to_numpy(
            counts.toArrow(), "feature", "good", "bad"
        )
        smoothing = 1 / min(n_good, n_rows - n_good)
        ratios[feature_ids] = np.log(
            (good_counts / n_good + smoothing)
            / (bad_counts / (n_rows - n_good) + smoothing)
        )
    return ratios


def _fit_weights(
    examples: DataFrame, ratios: Broadcast, cost: float, features_per_part: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Train until every example is within tolerance, and return the weights, margins and labels.

    Uses the decomposition method (Joachims, 1999): each iteration checks all examples for KKT violations,
    then optimises a working set of violators, padded with the closest non-violators, from a warm start.
    """
    metadata = (
        examples.select("id", "label", F.size("features").alias("size"))
        .toArrow()
        .sort_by("id")
    )
    ids, labels, sizes = columns_to_numpy(metadata, "id", "label", "size")
    weights = np.zeros(_N_FEATURES + 1, np.float32)
    multipliers = np.zeros(len(ids))
    margins = np.zeros(len(ids))
    rng = np.random.default_rng(0)
    while True:
        gradients = (2 * labels - 1) * margins - 1
        violations = np.select(
            [multipliers == 0, multipliers == cost],
            [-gradients, gradients],
            np.abs(gradients),
        )
        if violations.max() < _TOLERANCE:
            return weights, margins, labels
        # Pick violators in random order: the worst ones tend to share a class and would make the bias oscillate.
        order = np.lexsort((rng.random(len(ids)), -np.minimum(violations, _TOLERANCE)))
        selected = np.sort(order[next(chunk_by_size(sizes[order], features_per_part))])
        selected_ids = examples.sparkSession.createDataFrame(
            pa.table({"id": ids[selected]})
        )
        working_set = examples.join(F.broadcast(selected_ids), "id", "semi")
        weights, multipliers[selected] = _descend(
            working_set, ratios, cost, weights, multipliers[selected]
        )
        margins = _margins(examples, ratios, weights)


def _descend(
    part: DataFrame,
    ratios: Broadcast,
    cost: float,
    weights: np.ndarray,
    multipliers: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Optimise the working set ``part`` with all other multipliers fixed.

    Return the updated weights and the working set's multipliers, ordered by id.
    """

    def solve(part: pa.Table) -> pa.Table:
        rows = [
            (feature_ids[start:stop], values[start:stop])
            for features in part["features"].chunks
            for feature_ids, offsets, values in _iter_scaled_features(
                features, ratios.value
            )
            for start, stop in pairwise(offsets)
        ]
        # Sorting the table itself would copy all features into memory that the worker retains while idle.
        order = np.argsort(part["id"].to_numpy())
        rows = [rows[i] for i in order]
        signs = 2.0 * part["label"].to_numpy()[order] - 1
        alphas = multipliers.tolist()
        new_weights = dual_coordinate_descent(
            rows, signs, _N_FEATURES, cost, start=(weights, alphas)
        ).astype(np.float32)
        return pa.table(
            {
                "weights": [new_weights.tobytes()],
                "multipliers": [np.array(alphas, np.float64).tobytes()],
            }
        )

    single_group = part.withColumn("part", F.lit(0)).groupBy("part")
    (solution,) = single_group.applyInArrow(
        solve, "weights binary, multipliers binary"
    ).collect()
    return np.frombuffer(solution.weights, np.float32), np.frombuffer(
        solution.multipliers
    )


def _margins(examples: DataFrame, ratios: Broadcast, weights: np.ndarray) -> np.ndarray:
    """Return the examples' decision values, ordered by id."""

    @F.arrow_udf("double")
    def margin(features: pa.Array) -> pa.Array:
        return pa.array(
            QualityModel(ratios.value, weights).margins(features), pa.float64()
        )

    return (
        examples.select("id", margin("features").alias("margin"))
        .toArrow()
        .sort_by("id")["margin"]
        .to_numpy()
    )


def _iter_scaled_features(
    features: pa.ListArray, ratios: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the flattened feature ids, per-text offsets and L2-normalised ratios for each chunk of texts."""
    for batch in (
        features[chunk]
        for chunk in chunk_by_size(
            features.value_lengths().to_numpy(), _SCALING_CHUNK_SIZE
        )
    ):
        feature_ids = batch.flatten().to_numpy()
        offsets = batch.offsets.to_numpy()
        values = ratios[feature_ids].astype(np.float64)
        text_ids = offsets_to_segment_ids(offsets)
        norms = np.sqrt(np.bincount(text_ids, values**2, len(batch)))
        yield feature_ids, offsets - offsets[0], values / np.where(norms > 0, norms, 1)[
            text_ids
        ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
