"""Synthetic test documents; none of the text is real."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)

# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    "id version record row key digest suspect rank rank_no count copies bucket block member length draw word "
    "found _salt kept score rate copy slot shard removed a.b"
).split()


def generate_text(seed, n_words, alphabet="abcdefghiklmnoprstu"):
    """Generate a text of random words, so that different texts don't overlap by accident."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def make_edge_case_rows(long_words=30_000):
    """Return ``(doc_id, text)`` pairs covering edge cases."""
    text = generate_text("odd", 60)
    return [
        (9000, None),
        (9001, ""),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c"),
        (9003, "one"),
        (9004, text),
        (9004, text),
        (9004, generate_text("same id", 60)),
        (9005, text.upper()),
        (None, text),
        (None, generate_text("no id", 60)),
        (None, None),
        (-(2**63), "Éa ÉA éa\u00a0b 漢字 🙂 \x00 " * 9),
        (2**63 - 2, "éa éa éa\u00a0b 漢字 🙂 \x00 " * 9),
        (9006, generate_text("long", long_words)),
        (9007, "x" * 5000),
    ]


def documents(spark, rows, partitions=3):
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, adding columns to test name collisions."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    extra_columns = [F.lit("extra").alias(name) for name in CLASHING_COLUMNS]
    return (
        spark.createDataFrame(table).repartition(partitions).select("*", *extra_columns)
    )


def tokenize(text):
    """Split a text on ASCII whitespace into byte tokens, lowercasing only A-Z."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def collect_multiset(df, *columns):
    """Collect the given columns of a DataFrame as a multiset of tuples."""
    return Counter(
        zip(*(column.to_pylist() for column in df.select(*columns).toArrow().columns))
    )
