"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, generate_text
from threadlake.llm.hamming import find_hamming_edges, trie_self_join
from threadlake.llm.queries import near_duplicates
from threadlake.llm.simhash import drop_near_duplicates, find_near_duplicate_groups


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), 42).intdigest() for shingle in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_close_pairs(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    is_close = np.triu(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, 1
    )
    return set(map(tuple, np.argwhere(is_close).tolist()))


def compute_component_labels(num_nodes, edges):
    labels = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def generate_clustered_fingerprints(count):
    rng = random.Random(5)
    fingerprints = [0, 2**63, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
    return sorted(set(fingerprints))


@pytest.mark.parametrize("budget", [0, 1, 2, 5])
def test_trie_self_join_returns_each_close_pair_once(budget):
    fingerprints = generate_clustered_fingerprints(2500)
    batches = trie_self_join(np.array(fingerprints, np.uint64), np.array([0]), budget)
    actual_pairs = [
        pair for left, right in batches for pair in zip(left.tolist(), right.tolist())
    ]
    assert sorted(actual_pairs) == sorted(find_close_pairs(fingerprints, budget))


@pytest.mark.parametrize("max_bucket", [40, 1 << 15])
def test_splitting_oversized_buckets_preserves_connected_components(spark, max_bucket):
    fingerprints = generate_clustered_fingerprints(500)
    signed_values = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint long"
    )
    edges = [
        tuple(map(signed_values.index, edge))
        for edge in find_hamming_edges(fingerprints_df, 2, max_bucket).collect()
    ]
    assert compute_component_labels(
        len(fingerprints), edges
    ) == compute_component_labels(len(fingerprints), find_close_pairs(fingerprints, 2))


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "One TWO",
        "one\ttwo",
        "É b c",
        "é b c",
        generate_text(1, 70_000),
    ]
    texts.append(texts[-1] + " more")
    fingerprints = list(map(plain_fingerprint, texts))
    rows = collect_sorted(find_near_duplicate_groups(documents(spark, texts)))
    assert [row["fingerprint"] % 2**64 for row in rows] == fingerprints
    assert [row["component_id"] for row in rows] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        6,
        8,
        9,
        10,
        10,
    ]


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 80) for seed in range(3))
    docs_df = documents(
        spark,
        [text_a, text_a, text_a, text_b, text_c, None, ""],
        [4, 4, None, 4, None, 8, 9],
    )
    deduped_rows = drop_near_duplicates(docs_df).collect()
    assert len(deduped_rows) == 4 and set(deduped_rows) == {
        (4, text_a),
        (4, text_b),
        (None, text_c),
        (8, None),
    }


def test_query_matches_brute_force(spark, corpus, corpus_texts):
    fingerprints = list(map(plain_fingerprint, corpus_texts))
    rows = collect_sorted(near_duplicates(spark, corpus))
    assert [row["fingerprint"] for row in rows] == [
        f"{value:016x}" for value in fingerprints
    ]
    component_labels = compute_component_labels(
        len(fingerprints), find_close_pairs(fingerprints, 2)
    )
    assert [row["component_id"] for row in rows] == [
        rows[i]["doc_id"] for i in component_labels
    ]
