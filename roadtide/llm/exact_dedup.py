"""Exact deduplication by progressive refinement, using only DataFrame functions.

Duplicate candidates are narrowed first by text length, then by a prefix hash. Only the remaining
candidates are normalised and hashed in full. Texts are duplicates if they are identical after
lower-casing A-Z.

Each stage passes its candidate keys to the next scan as a Bloom filter of bounded size, which avoids
shuffling text for the join. A false positive costs one extra hash and never changes the result.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtide.llm.corpus import record, text_or_empty, with_group_aggregates
from roadtide.operators.ordering import first_per_key
from roadtide.session import checkpoint

PREFIX_CHARS = 128
FILTER_WORDS = 2**21


def text_digest(text: Column) -> Column:
    """Return the SHA-256 hex digest of ``text`` after lower-casing A-Z."""
    return F.sha2(_lower_ascii(text), 256)


def mark_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """Annotate every row with ``keep_id``, ``group_size`` and ``kept``, and drop ``text``.

    Each duplicate group keeps its largest ``doc_id``; null and empty texts are equal. Repeated rows count
    separately, and are all ``kept`` if they have that id. ``keep_id`` is null only if all ids in the group are.
    """
    df = _flag_duplicate_candidates(
        docs.drop("keep_id", "group_size", "kept"), prefix_chars, filter_words
    )
    df = checkpoint(
        df.select(
            F.col("record").dropFields("text").alias("record"),
            F.when(F.col("suspect"), text_digest(F.col("text"))).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    doc_id = F.col("record.doc_id")
    one = F.lit(1).cast("long")
    unique_df = df.filter("digest IS NULL").withColumns(
        {"keep_id": doc_id, "group_size": one}
    )
    candidates_df = with_group_aggregates(
        df.filter("digest IS NOT NULL"),
        ["digest"],
        "row",
        keep_id=(F.max, doc_id),
        group_size=(F.sum, one),
    )
    is_kept = doc_id.eqNullSafe(F.col("keep_id"))
    return unique_df.unionByName(candidates_df).select(
        "record.*", "keep_id", "group_size", is_kept.alias("kept")
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest ``doc_id`` and preserving all columns.

    Only duplicate candidates are shuffled, and large duplicate groups shuffle only one row per input partition.
    """
    df = _flag_duplicate_candidates(docs, prefix_chars, filter_words)
    candidates_df = df.filter("suspect").select(
        "record", text_digest(F.col("text")).alias("digest")
    )
    deduplicated_df = first_per_key(
        candidates_df, ["digest"], [F.desc("record.doc_id"), F.xxhash64("record.text")]
    )
    return (
        df.filter("NOT suspect")
        .select("record.*")
        .union(deduplicated_df.select("record.*"))
    )


def _flag_duplicate_candidates(
    docs: DataFrame, prefix_chars: int, filter_words: int
) -> DataFrame:
    """Return ``record``, ``text`` and a ``suspect`` flag, set whenever another text has the same length and prefix."""
    df = docs.select(
        record(), text_or_empty().alias("text"), F.lit(True).alias("suspect")
    )
    length = F.octet_length("text")
    prefix = _lower_ascii(F.substring("text", 1, prefix_chars))
    for key in (F.xxhash64(length), F.xxhash64(length, prefix)):
        df = _refine_candidates(
            df.withColumn("key", F.when(F.col("suspect"), key)), filter_words
        )
    return df


def _refine_candidates(df: DataFrame, filter_words: int) -> DataFrame:
    """Unflag candidates with a unique ``key``, using a broadcast Bloom filter of at most ``filter_words`` rows."""
    word_index = F.pmod(F.shiftright("key", 18), F.lit(filter_words))
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    duplicate_keys_df = df.filter("suspect").groupBy("key").count().filter("count > 1")
    bloom_df = checkpoint(
        duplicate_keys_df.groupBy(word_index.alias("word")).agg(
            F.bit_or(bitmask).alias("bits")
        )
    )
    is_candidate = F.coalesce(
        F.col("bits").bitwiseAND(bitmask) == bitmask, F.lit(False)
    )
    joined_df = df.join(F.broadcast(bloom_df), word_index == F.col("word"), "left")
    return joined_df.select("record", "text", is_candidate.alias("suspect"))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
