"""Tests for substring deduplication and its suffix array against brute-force references."""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, generate_text
from threadlake.llm.queries import repeated_substrings
from threadlake.llm.substring_dedup import remove_repeated_substrings
from threadlake.llm.suffix_arrays import compute_bounded_lcp, build_suffix_array


def brute_force_substring_dedup(texts, length):
    seen_windows, results = set(), []
    for encoded in ((text or "").encode() for text in texts):
        removal_mask = bytearray(len(encoded))
        for start in range(len(encoded) - length + 1):
            if encoded[start : start + length] in seen_windows:
                removal_mask[start : start + length] = b"\1" * length
            seen_windows.add(encoded[start : start + length])
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(encoded, removal_mask, strict=True)
            if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"\1+", removal_mask)], kept_bytes)
        )
    return results


def collect_dedup_results(result_df):
    return [
        (
            [(span["start"], span["end"]) for span in row["removed_spans"]],
            row["kept_bytes"],
        )
        for row in collect_sorted(result_df)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=150), st.integers(1, 70))
def test_bounded_lcp_matches_common_prefixes_of_sorted_suffixes(symbols, limit):
    text = [*symbols, *symbols, 0]
    suffix_array = build_suffix_array(np.array(text), limit)
    prefixes = [text[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [0, *(len(os.path.commonprefix(pair)) for pair in pairwise(prefixes))]
    assert (
        compute_bounded_lcp(np.array(text)[suffix_array - 1], limit).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("length", "max_group"), [(1, 4096), (12, 2), (30, 3), (100, 4096)]
)
def test_repetitive_and_edge_case_texts_match_brute_force(spark, length, max_group):
    rng = random.Random(length)
    fragments = [generate_text(seed, rng.randint(1, 25)) for seed in range(12)]
    texts = [" ".join(rng.choices(fragments, k=4)) for _ in range(40)]
    texts += ["".join(rng.choices("ab", k=400)) for _ in range(10)]
    texts += [*EDGE_CASE_TEXTS, "z" * length, "z" * (length + 1), "é" * 333, *texts[:3]]
    result_df = remove_repeated_substrings(documents(spark, texts), length, max_group)
    assert collect_dedup_results(result_df) == brute_force_substring_dedup(
        texts, length
    )


def test_finds_repeats_across_block_boundaries_in_long_text(spark):
    long_text = generate_text(1, 60_000)
    texts = [
        long_text + long_text[100_000:400_000],
        long_text[:99],
        long_text[99:198],
        long_text[131_000:131_100],
    ]
    assert collect_dedup_results(
        remove_repeated_substrings(documents(spark, texts))
    ) == brute_force_substring_dedup(texts, 100)


def test_null_ids_sort_last_and_identical_rows_count_as_one_document(spark):
    text = generate_text(1, 40)
    other_text = generate_text(2, 40)
    docs_df = documents(
        spark,
        [text, text, text, other_text + "a", other_text + "b"],
        [5, 5, None, 7, 7],
    )
    kept_bytes = [
        row["kept_bytes"] for row in collect_sorted(remove_repeated_substrings(docs_df))
    ]
    assert [kept_bytes[0], kept_bytes[1], kept_bytes[4]] == [
        text.encode(),
        text.encode(),
        b"",
    ]
    assert sorted(map(len, kept_bytes[2:4])) == [1, len(other_text.encode()) + 1]


def test_query_matches_brute_force(spark, corpus, corpus_texts):
    expected = [
        (
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (spans, kept_bytes) in zip(
            corpus_texts, brute_force_substring_dedup(corpus_texts, 100), strict=True
        )
    ]
    rows = collect_sorted(repeated_substrings(spark, corpus))
    assert [
        (row["n_removed"], row["n_spans"], row["kept_sha256"]) for row in rows
    ] == expected
