"""Queries that run each corpus operator with production settings, given a Spark session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtide.llm.chosen_path import ChosenPathJoin
from roadtide.llm.corpus import in_fold, limit_arrow_batch_size, text_or_empty
from roadtide.llm.exact_dedup import mark_exact_duplicates, text_digest
from roadtide.llm.language import fit_language_model, identify_language
from roadtide.llm.lattice import Vocabulary
from roadtide.llm.lm_scoring import fit_suffix_tree, score_texts
from roadtide.llm.mixing import mix_sources, repetition_rates
from roadtide.llm.near_dedup import cluster_near_duplicates
from roadtide.llm.neighbours import build_index, search
from roadtide.llm.packing import pack_sequences
from roadtide.llm.quality import fit_quality_model, quality_score
from roadtide.llm.sharding import record_size, write_shards
from roadtide.llm.substring_dedup import remove_duplicate_substrings
from roadtide.llm.tokens import tokenize, tokenizer_file
from roadtide.session import checkpoint, new_workspace

MIN_QUALITY = 0.3
MIX_TEMPERATURE = 2.0
SHARDS = 24
SEQUENCE_LENGTH = 4096
END_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

EXACT_COPIES_SQL = """
WITH hashed AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
        AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, text_sha256
FROM hashed
WINDOW copies AS (PARTITION BY text_sha256)
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return substring deduplication statistics and a digest of the remaining text for each document.

    Substrings of 100 bytes or more that occur earlier in the corpus count as duplicates.
    """
    deduplicated = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), length=100
    )
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search(build_index(vectors, k=10), vectors.filter("vec_id % 100 = 0"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log10 probability, holding out a seventh of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(7, 2)
    model = fit_suffix_tree(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster, using three-word shingles and a similarity of 0.85 or more."""
    clusters = cluster_near_duplicates(
        read_corpus_table(spark, data_dir),
        ChosenPathJoin(shingle_words=3, threshold=0.85),
    )
    return clusters.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled mix the size of the corpus, weighting each source by the square root of its size."""
    return mix_with_temperature(read_corpus_table(spark, data_dir))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shuffled shards with equal row counts, and return a manifest of the written rows."""
    written = write_shards(
        read_corpus_table(spark, data_dir), new_workspace(spark, "shards"), SHARDS
    )
    return written.select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a fifth of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(5, 0)
    model = fit_language_model(
        docs.filter(~held_out),
        Vocabulary.from_rank_file(tokenizer_file(LANGUAGE_VOCABULARY)),
    )
    predictions = identify_language(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a fifth of the labels from training."""
    docs = read_corpus_table(spark, data_dir)
    scored = docs.select(
        "doc_id",
        in_fold(5, 0).alias("held_out"),
        fit_quality_scorer(docs, data_dir).alias("score"),
    )
    with limit_arrow_batch_size(spark):
        scored = checkpoint(scored)
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_manifest(read_corpus_table(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the id retained from its duplicate group and the digest of its normalised text."""
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", "text", text_digest(text_or_empty()).alias("text_sha256")
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def fit_quality_scorer(docs: DataFrame, data_dir: str) -> Column:
    """Train on ``docs`` and the labels in ``data_dir``, excluding the held-out fifth, and return the score column."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels").filter(
        ~in_fold(5, 0)
    )
    return quality_score(fit_quality_model(docs, labels))


def mix_with_temperature(docs: DataFrame) -> DataFrame:
    """Mix the sources of ``docs`` by temperature sampling, downsampling large sources and upsampling small ones."""
    return mix_sources(docs, repetition_rates(docs, temperature=MIX_TEMPERATURE))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with a checksum."""
    pieces = tokenize(
        docs, tokenizer_file(PACKING_TOKENIZER), END_ID, SEQUENCE_LENGTH, by_word=True
    )
    with limit_arrow_batch_size(docs.sparkSession):
        return pack_sequences(
            pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
        )
