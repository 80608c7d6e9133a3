"""Test near-duplicate clustering against brute-force pairwise comparison."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadtide.llm import queries
from roadtide.llm.arrays import to_binary_array
from roadtide.llm.chosen_path import ChosenPathJoin
from roadtide.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from roadtide.llm.shingles import SIGNATURE_TOKENS, shingle_sets, minhash_signatures
from tests.llm.made_up import (
    collect_multiset,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    tokenize,
)


def brute_force_clusters(rows, shingle_size, threshold_pct):
    """Cluster rows by Jaccard similarity and return each cluster as a list of (doc_id, shingle count)."""
    shingles = [
        {
            tuple(tokens[n : n + shingle_size])
            for n in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in (tokenize(text) for _, text in rows)
    ]
    unvisited, clusters = set(range(len(rows))), []
    while unvisited:
        members = [unvisited.pop()]
        for current in (shingles[member] for member in members):
            matches = {
                n
                for n in unvisited
                if current
                and 100 * len(current & shingles[n])
                >= threshold_pct * len(current | shingles[n])
            }
            unvisited -= matches
            members += matches
        clusters.append([(rows[n][0], len(shingles[n])) for n in members])
    return clusters


def smallest_id(members):
    return min((doc_id for doc_id, _ in members if doc_id is not None), default=None)


def label_clusters(clusters):
    return Counter(
        (*member, smallest_id(members)) for members in clusters for member in members
    )


def test_threshold_boundary_transitive_matches_and_edge_cases(spark):
    words = generate_text("line", 400).split()
    at_threshold = [(1, " ".join(words[:100])), (2, " ".join(words[:85]))]
    below_threshold = [(3, " ".join(words[100:200])), (4, " ".join(words[100:184]))]
    chain = [(30 - n, " ".join(words[200 + 6 * n : 300 + 6 * n])) for n in range(12)]
    rows = [*make_edge_case_rows(), *at_threshold, *below_threshold, *chain]
    actual = collect_multiset(
        cluster_near_duplicates(documents(spark, rows), ChosenPathJoin(1, 0.85)), "*"
    )
    assert actual == label_clusters(brute_force_clusters(rows, 1, 85))
    assert {(2, 85, 1), (4, 84, 4), (30, 100, 19)} <= set(actual)


@pytest.mark.parametrize("task_node", [24, 1000])
def test_clusters_exceeding_small_node_limit(spark, no_broadcast, task_node):
    base_text = generate_text("family", 150)
    variant_text = replace_random_words(base_text, "cousin", 5)
    rows = [
        (n, replace_random_words(variant_text if n % 3 else base_text, n, n % 8))
        for n in range(240)
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, rows),
        ChosenPathJoin(3, 0.85, small_node=8, task_node=task_node),
    )
    assert collect_multiset(clusters_df, "*") == label_clusters(
        brute_force_clusters(rows, 3, 85)
    )


def test_keeps_one_row_per_cluster(spark):
    base_text = generate_text("base", 200)
    rows = [
        *make_edge_case_rows(500),
        (1, "two words"),
        (2, "TWO\twords"),
        *((10 + n, replace_random_words(base_text, n, n)) for n in range(9)),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = Counter(
        (smallest_id(members),)
        for members in brute_force_clusters(list(set(rows)), 5, 80)
    )
    assert collect_multiset(deduped_df, "doc_id") == expected


@pytest.mark.parametrize("recall", [0.8, 0.99])
def test_pairs_at_threshold_meet_target_recall(recall):
    texts = [
        text
        for n in range(300)
        for text in (
            generate_text(n, 100),
            " ".join(generate_text(n, 100).split()[:80]),
        )
    ]
    join = ChosenPathJoin(1, 0.8, recall)
    minhashes = minhash_signatures(*shingle_sets(pa.array(texts), 1), seed=0)
    member_ids = np.arange(len(texts))
    nodes = [[n // 2 * 1000 + tree for tree in range(join.trees)] for n in member_ids]
    for _ in range(3):
        signatures = to_binary_array(
            minhashes, np.arange(len(texts) + 1) * SIGNATURE_TOKENS
        )
        columns = {
            "member": member_ids,
            "component": member_ids,
            "weight": member_ids,
            "signature": signatures,
            "nodes": nodes,
        }
        children_pdf = join._branch(pa.record_batch(columns)).to_pandas()
        nodes = children_pdf.groupby("member").node.agg(list).tolist()
    shares_node = np.array(
        [bool(set(a) & set(b)) for a, b in zip(nodes[::2], nodes[1::2])]
    )
    assert (
        shares_node
        & ((minhashes[::2] == minhashes[1::2]).sum(axis=1) >= join.min_agreement)
    ).mean() >= recall - 0.02


def test_empty_table(no_documents):
    assert cluster_near_duplicates(no_documents).count() == 0


def test_query_on_sample_data(spark, sample_tables):
    table = pq.read_table(f"{sample_tables}/documents.parquet")
    expected = label_clusters(
        brute_force_clusters(
            list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist())), 3, 85
        )
    )
    assert collect_multiset(queries.near_copies(spark, sample_tables), "*") == Counter(
        (*row, row[0] == row[2]) for row in expected
    )
