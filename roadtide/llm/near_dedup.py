"""Near-duplicate clustering: connected components of documents whose word shingles have high Jaccard similarity.

Words are split on ASCII whitespace, with A-Z lower-cased. Identical shingle sets are deduplicated
first, so that only distinct sets enter the chosen-path join.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtide.llm.arrays import to_binary_array, rebatch_by_text_size
from roadtide.llm.chosen_path import ChosenPathJoin
from roadtide.llm.corpus import (
    IDENTITY_COLUMNS,
    document_identity,
    record,
    releasing_shuffles,
    checkpoint_rows,
    limit_arrow_batch_size,
    text_or_empty,
    with_group_aggregates,
)
from roadtide.llm.shingles import SIGNATURE_TOKENS, shingle_sets, minhash_signatures
from roadtide.operators.components import with_component_id
from roadtide.operators.joins import Dimension
from roadtide.operators.ordering import first_per_key


def cluster_near_duplicates(
    docs: DataFrame, join: ChosenPathJoin = ChosenPathJoin()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in its cluster.

    A text without words forms a singleton cluster. Duplicate rows are preserved, and ``component_id`` is
    null only if every id in the cluster is null.
    """
    return _assign_clusters(docs, join).select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, join: ChosenPathJoin = ChosenPathJoin()
) -> DataFrame:
    """Keep exactly one row per cluster, choosing the smallest ``doc_id`` and preserving all columns."""
    is_representative = (F.col("id") == F.col("first.id")) & (
        F.col("version") == F.col("first.version")
    )
    representative_counts = (
        _assign_clusters(docs, join)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.count_if(is_representative).alias("n_staying"))
    )
    with releasing_shuffles(docs.sparkSession):
        duplicate_keys = Dimension(
            representative_counts.filter("n_staying != 1"),
            repeated=F.count_if(F.col("n_staying") > 1),
        )
    keyed_docs = docs.select(record(), *document_identity())
    deduplicated = keyed_docs.join(duplicate_keys.hinted(), IDENTITY_COLUMNS, "anti")
    if duplicate_keys.figures["repeated"]:
        tied_representatives = keyed_docs.join(
            duplicate_keys.hinted().filter("n_staying > 1"), IDENTITY_COLUMNS, "semi"
        )
        deduplicated = deduplicated.union(
            first_per_key(tied_representatives, IDENTITY_COLUMNS, ["id"])
        )
    return deduplicated.select("record.*")


def _assign_clusters(docs: DataFrame, join: ChosenPathJoin) -> DataFrame:
    """Return each row's identity columns, ``n_shingles`` and ``first``, the identity of its cluster's representative."""

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingles, offsets = shingle_sets(batch["text"], join.shingle_words)
            digests = [
                hashlib.sha256(shingles[start:stop]).digest()[:16]
                for start, stop in pairwise(offsets)
            ]
            signatures = to_binary_array(
                minhash_signatures(shingles, offsets, join.seed),
                np.arange(len(offsets)) * SIGNATURE_TOKENS,
            )
            yield pa.record_batch(
                [*batch.columns[:3], np.diff(offsets), pa.array(digests), signatures],
                ["doc_id", *IDENTITY_COLUMNS, "n_shingles", "digest", "signature"],
            )

    texts = docs.select(
        F.col("doc_id").cast("long"),
        *document_identity(),
        text_or_empty().alias("text")
    )
    schema = "doc_id long, id long, version long, n_shingles long, digest binary, signature binary"
    with limit_arrow_batch_size(docs.sparkSession):
        sketches = checkpoint_rows(
            texts.mapInArrow(compute_sketches, schema)
            .withColumn("row", F.monotonically_increasing_id())
            .withColumn(
                "alone", F.when(F.col("n_shingles") == 0, F.col("row")).otherwise(-1)
            )
        )
    sketches = checkpoint_rows(
        with_group_aggregates(
            sketches, ["digest", "alone"], "row", member=(F.min, "row")
        ).drop("digest")
    )
    with releasing_shuffles(docs.sparkSession), limit_arrow_batch_size(
        docs.sparkSession
    ):
        edges = join.links(sketches.filter("row = member AND n_shingles > 0"), texts)
        clusters = with_component_id(sketches.drop("signature"), "member", edges)
    return with_group_aggregates(
        clusters,
        ["member"],
        "row",
        first=(F.min, F.struct(*IDENTITY_COLUMNS, "doc_id")),
    )
