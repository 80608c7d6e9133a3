"""Test the external shuffle that distributes rows across shards."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from roadtide.llm import queries
from roadtide.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.made_up import collect_multiset, documents, make_edge_case_rows

ROWS = [
    *make_edge_case_rows(),
    *((n, "same" if n % 3 else f"text {n}") for n in range(1000)),
]


def test_every_permutation_is_equally_likely():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(tuple(fisher_yates(3, rng)) for _ in range(6000))
    assert len(permutation_counts) == 6 and all(
        abs(count - 1000) < 120 for count in permutation_counts.values()
    )


def test_writes_each_row_once_in_slot_order(spark, tmp_path):
    written_df = write_shards(
        documents(spark, ROWS), str(tmp_path / "shards"), 7, bucket_bytes=20_000
    )
    shards = [
        [
            row
            for file in sorted(shard_dir.glob("*.parquet"))
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        for shard_dir in sorted((tmp_path / "shards").glob("shard=*"))
    ]
    assert len(shards) == 7 and max(map(len, shards)) - min(map(len, shards)) <= 1
    assert all(
        [row["slot"] for row in shard] == list(range(len(shard))) for shard in shards
    )
    rows = [row for shard in shards for row in shard]
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(ROWS)
    doc_ids = [row["doc_id"] for row in rows if row["doc_id"] in range(1000)]
    assert abs(np.corrcoef(doc_ids, range(1000))[0, 1]) < 0.12

    rerun_df = shuffle_into_shards(
        documents(spark, ROWS[::-1], partitions=5), 7, bucket_bytes=20_000
    )
    assert collect_multiset(
        rerun_df, "doc_id", "shard", "slot", "bucket"
    ) == collect_multiset(written_df, "doc_id", "shard", "slot", "bucket")


@pytest.mark.parametrize(
    "tag", ["map('copy', id)", "map('copy', 0)"], ids=["numbered", "identical"]
)
def test_duplicates_are_distributed_evenly_across_shards(spark, no_broadcast, tag):
    docs_df = spark.range(6000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS doc_id", "'same' AS text", f"{tag} AS tags"
    )
    sharded_pdf = (
        shuffle_into_shards(docs_df, 10).select("doc_id", "shard", "slot").toPandas()
    )
    assert sorted(zip(sharded_pdf.shard, sharded_pdf.slot)) == [
        (shard, slot) for shard in range(10) for slot in range(600)
    ]
    duplicate_counts = Counter(sharded_pdf[sharded_pdf.doc_id == -1].shard)
    assert duplicate_counts.total() == 2000 and all(
        abs(duplicate_counts[shard] - 200) < 50 for shard in range(10)
    )


def test_empty_table(no_documents, tmp_path):
    assert write_shards(no_documents, str(tmp_path / "shards"), 3).count() == 0


def test_query_on_sample_data(spark, sample_tables):
    rows = pq.read_table(f"{sample_tables}/documents.parquet").to_pylist()
    manifest_df = queries.shuffled_shards(spark, sample_tables)
    encoded = ((row["doc_id"], row["text"].encode()) for row in rows)
    expected = Counter(
        (doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded
    )
    assert collect_multiset(manifest_df, "doc_id", "size", "text_crc32") == expected
    assert set(collect_multiset(manifest_df, "shard")) == {
        (shard,) for shard in range(24)
    }
