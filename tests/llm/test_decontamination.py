"""Test benchmark decontamination against a brute-force n-gram lookup."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, generate_text
from threadlake.llm.decontamination import drop_contaminated, find_contamination
from threadlake.llm.queries import benchmark_overlaps


def words_of(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(texts, items, ngram_size):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for i in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index[words[i : i + ngram_size]].add(
                "" if item_id is None else str(item_id)
            )
    sizes, results = set(map(len, ngram_index)), []
    for words in map(words_of, texts):
        spans = [(i, i + size) for size in sizes for i in range(len(words) - size + 1)]
        spans = [span for span in spans if words[slice(*span)] in ngram_index]
        ids = {
            item_id for span in spans for item_id in ngram_index[words[slice(*span)]]
        }
        results.append(
            (len(words), len({i for span in spans for i in range(*span)}), sorted(ids))
        )
    return results


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("max_part_bytes", [400, 1 << 20])
def test_dense_overlaps_match_brute_force_across_part_sizes(spark, max_part_bytes):
    rng = random.Random(2)

    def random_text(min_words, max_words):
        return " ".join(
            rng.choices(
                ["a", "B,", "b", "é", "É", "7_x"], k=rng.randint(min_words, max_words)
            )
        )

    items = [(i, random_text(3, 14)) for i in range(30)]
    items += [
        (None, "x"),
        (31, None),
        (32, "?!"),
        items[0],
        (1, random_text(6, 9)),
        (33, items[2][1]),
    ]
    texts = [*EDGE_CASE_TEXTS, *(random_text(0, 60) for _ in range(80))] * 2
    contamination_df = find_contamination(
        documents(spark, texts), benchmark(spark, items), 5, max_part_bytes
    )
    results = [
        (row["n_words"], row["n_hit"], row["item_ids"])
        for row in collect_sorted(contamination_df)
    ]
    assert results == brute_force_contamination(texts, items, 5)


def test_locates_longest_match_at_end_of_very_long_text(spark):
    item = generate_text(1, 40)
    excerpt = " ".join(item.split()[7:30])
    docs = documents(spark, [f"{generate_text(2, 300_000)} {excerpt}"])
    (row,) = collect_sorted(find_contamination(docs, benchmark(spark, [(9, item)])))
    assert row["matches"] == [
        {"start": 300_000, "words": 23, "item_id": "9", "item_start": 7}
    ]


def test_drops_contaminated_documents_without_matching_across_boundaries(spark):
    words = generate_text(1, 20).split()
    texts = [" ".join(part) for part in (words[:9], words[9:18], words[5:15])]
    docs = documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    clean_df = drop_contaminated(docs, benchmark(spark, [(1, " ".join(words))]))
    assert sorted(clean_df.collect()) == list(enumerate(texts[:2]))
    assert drop_contaminated(docs, benchmark(spark, [])).count() == 3


def test_query_matches_brute_force(spark, corpus, corpus_texts):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{corpus}/benchmark.parquet").to_pylist()
    ]
    expected = [
        (
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for n_words, n_hit, ids in brute_force_contamination(corpus_texts, items, 10)
    ]
    rows = collect_sorted(benchmark_overlaps(spark, corpus))
    assert [tuple(row.values())[1:6] for row in rows] == expected
