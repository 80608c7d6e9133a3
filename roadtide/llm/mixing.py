"""Mixing sources to target weights by Poisson resampling.

A source's repetition rate is its target size divided by its actual size in bytes. Each document's
number of copies is sampled from a Poisson distribution with that mean, by evaluating the inverse CDF
at a seeded hash of the document. This makes the mix deterministic across runs and retries.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtide.llm.corpus import (
    IDENTITY_COLUMNS,
    document_identity,
    record,
    checkpoint_with_metrics,
    text_or_empty,
    with_occurrence_number,
)
from roadtide.operators.joins import Dimension

_COPIES_PER_ARRAY = 4096
_TAIL_DEVIATIONS = 9
_ROW_KEY_COLUMNS = [*IDENTITY_COLUMNS, "occurrence"]


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 1.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute ``n_bytes``, ``target_share`` and the required repetition ``rate`` for each ``source``.

    Shares are ``weights`` normalized over the sources present; a missing weight counts as zero. Without
    ``weights``, shares are proportional to size to the power ``1 / temperature``. The mix is ``epochs``
    times as large as the corpus. A document's size is its UTF-8 byte length plus one, and null is
    treated as a separate source.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(not weight >= 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "temperature must be positive, and epochs and weights must not be negative"
        )
    sizes = docs.groupBy("source").agg(
        F.sum(F.octet_length(text_or_empty()) + 1).alias("n_bytes")
    )
    weight = (
        F.pow("n_bytes", 1 / temperature)
        if weights is None
        else _source_weight(F.col("source"), weights)
    )
    sizes, totals = checkpoint_with_metrics(
        sizes.withColumn("weight", weight),
        n_bytes=F.sum("n_bytes"),
        weight=F.sum("weight"),
    )
    target_share = F.col("weight") / (totals["weight"] or 1.0)
    rate = target_share * float(epochs * (totals["n_bytes"] or 0)) / F.col("n_bytes")
    return sizes.select(
        "source", "n_bytes", target_share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate documents at the ``rate`` of their ``source`` and return the copies in pseudorandom order.

    The output has all input columns plus ``rate``, a zero-based ``copy`` index and ``shuffle_key``, the
    sort key. Documents sampled zero times, or whose source has no positive rate, are dropped.
    Duplicate rows are sampled and shuffled independently.
    """
    # Wrap the join key in a struct to make the join null-safe.
    source_key = F.struct("source").alias("source")
    keyed_docs = with_occurrence_number(
        docs.drop("rate", "copy", "shuffle_key").select(
            record(), source_key, *document_identity()
        ),
        ["id"],
    )
    cdf_tables = Dimension(
        _poisson_tables(rates.filter("rate > 0").select(source_key, "rate"))
    )
    sampled = cdf_tables.join_to(
        keyed_docs.withColumn("draw", _uniform(seed)), ["source"]
    ).withColumn(
        "copies",
        F.col("fewest")
        + F.size(
            F.filter("cumulative", lambda probability: probability <= F.col("draw"))
        ),
    )
    last_copy = F.col("copies") - 1
    return (
        sampled.filter("copies > 0")
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(0), last_copy, F.lit(_COPIES_PER_ARRAY))),
        )
        .withColumn(
            "copy",
            F.explode(
                F.sequence(
                    "first", F.least(F.col("first") + _COPIES_PER_ARRAY - 1, last_copy)
                )
            ),
        )
        .select(
            "record.*",
            "rate",
            "copy",
            F.xxhash64(F.lit(seed), "copy", *_ROW_KEY_COLUMNS).alias("shuffle_key"),
        )
        .orderBy("shuffle_key")
    )


def _poisson_tables(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF as the array ``cumulative``, starting at ``fewest`` copies.

    The truncated tails are too improbable for a 53-bit uniform sample to reach. Probabilities are computed
    from the ratios of consecutive terms and then normalized, since ``exp(-rate)`` underflows at high rates.
    """
    rate = F.col("rate")
    half_width = _TAIL_DEVIATIONS * (F.sqrt(rate) + 1)
    counts = F.sequence(
        F.greatest(F.floor(rate - half_width), F.lit(0)), F.ceil(rate + half_width)
    )
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy("count")
    return (
        rates.withColumn("count", F.explode(counts))
        .withColumn(
            "mass",
            F.exp(
                F.sum(F.log(rate / F.greatest("count", F.lit(1)))).over(
                    cumulative_window
                )
            ),
        )
        .withColumn(
            "mass",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(source_window),
        )
        .groupBy("source", "rate")
        .agg(
            F.min("count").alias("fewest"),
            F.sort_array(F.collect_list("mass")).alias("cumulative"),
        )
    )


def _uniform(seed: int) -> Column:
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *_ROW_KEY_COLUMNS), 11) / 2.0**53
    )


def _source_weight(source: Column, weights: Mapping[str | None, float]) -> Column:
    weight = F.when(source.isNull(), float(weights.get(None, 0)))
    for name in sorted(weights.keys() - {None}):
        weight = weight.when(source == name, float(weights[name]))
    return weight.otherwise(0.0)
