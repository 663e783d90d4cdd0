"""Test line filters on synthetic low-quality text, and metrics against a brute-force reference."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, generate_text
from threadlake.llm.quality import apply_quality_rules
from threadlake.llm.queries import quality_verdicts

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = list(filter(word_pattern.search, (text or "").split("\n")))
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def extract_metrics(rows):
    return [tuple(row[name] for name in METRIC_COLUMNS) for row in rows]


def test_removes_bad_lines_and_keeps_document(spark):
    good_lines = [
        generate_text(1, 80),
        "",
        '"Quoted speech ends so."',
        f"{generate_text(2, 30)} a trailing word",
    ]
    bad_lines = [
        "Home | News | About",
        "We use cookies.",
        "Read more",
        "BUY!! NOW!!",
        "a### b$$$.",
        good_lines[2],
    ]
    (row,) = collect_sorted(
        apply_quality_rules(documents(spark, ["\n".join(good_lines + bad_lines)]))
    )
    assert row["kept"] and row["clean_text"] == "\n".join(good_lines)
    expected_counts = {
        "navigation": 1,
        "boilerplate": 1,
        "punctuation": 3,
        "repeated": 1,
    }
    assert dict(row["removed_lines"]) == expected_counts


def test_rejects_document_when_too_much_text_is_removed(spark):
    text = f"{generate_text(1, 60)}\n{generate_text(2, 60).replace(' ', ' | ')}"
    (row,) = collect_sorted(apply_quality_rules(documents(spark, [text])))
    assert not row["base_failed"] and not row["kept"] and row["lost_share"] > 0.5


def test_metrics_for_edge_case_borderline_and_very_long_texts(spark):
    half_repeated = (
        f"{generate_text(3, 25)} {generate_text(4, 50)} {generate_text(3, 25)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "x\n \nx\n \nx ",
        generate_text(1, 49),
        generate_text(1, 50),
        half_repeated,
        half_repeated,
    ]
    texts.append(generate_text(5, 300_000))
    rows = collect_sorted(apply_quality_rules(documents(spark, texts)))
    assert extract_metrics(rows) == list(map(brute_force, texts))
    assert [row["kept"] for row in rows] == [False] * 9 + [True] * 4


def test_query_matches_brute_force_and_labels(spark, corpus, corpus_texts):
    rows = collect_sorted(quality_verdicts(spark, corpus))
    assert extract_metrics(rows) == list(map(brute_force, corpus_texts))
    predictions = {row["doc_id"]: row["kept"] for row in rows if not row["base_failed"]}
    labels = pq.read_table(f"{corpus}/labels.parquet").to_pylist()
    label_matches = [
        predictions[row["doc_id"]] == row["quality"]
        for row in labels
        if row["doc_id"] in predictions
    ]
    assert sum(label_matches) > 0.99 * len(label_matches)
