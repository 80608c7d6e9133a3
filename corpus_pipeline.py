"""Corpus preparation pipeline: converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve the input schema. See ``roadtide.llm`` for how the operators handle null ids and
texts, duplicate rows, empty tables and extra columns.
"""

from pyspark.sql import DataFrame, SparkSession

from roadtide.llm.corpus import record, releasing_shuffles, limit_arrow_batch_size
from roadtide.llm.exact_dedup import drop_exact_duplicates
from roadtide.llm.near_dedup import drop_near_duplicates
from roadtide.llm.queries import (
    MIN_QUALITY,
    fit_quality_scorer,
    packing_manifest,
    read_corpus_table,
    mix_with_temperature,
)
from roadtide.session import checkpoint, new_workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labels in ``sf_dir``. Keep all rows if no labels are usable."""
    # Checkpoint here, or lazy evaluation would run scoring after this block with the session's Arrow batch size.
    with limit_arrow_batch_size(spark):
        return checkpoint(docs.filter(fit_quality_scorer(docs, sf_dir) >= MIN_QUALITY))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate cluster (five-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to weight each source by the square root of its size. Upsampled copies share an id."""
    mixed_df = mix_with_temperature(docs.select(record(), "doc_id", "text", "source"))
    return mixed_df.select("record.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row, including copies, a position in a training sequence."""
    return packing_manifest(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("minhash_near_dedup", keep_one_near_copy),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in the shared workspace."""
    workspace = new_workspace(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        with releasing_shuffles(spark):
            stage(spark, docs, sf_dir).write.parquet(
                f"{workspace}/{name}", compression="zstd"
            )
        docs = spark.read.parquet(f"{workspace}/{name}")
    return docs
