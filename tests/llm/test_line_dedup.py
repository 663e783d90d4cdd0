"""Test template line deduplication with handwritten cases and a brute-force reference parser."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, generate_text
from threadlake.llm import line_dedup
from threadlake.llm.line_dedup import (
    TemplateTree,
    drop_template_lines,
    find_recurring_templates,
)
from threadlake.llm.queries import template_free_texts

TREE = TemplateTree(min_documents=3)
NAMES = ("ada", "bo", "cy", "di", "ed", "flo", "gus")


def brute_force_line_dedup(texts, min_documents):
    def mask_line(line):
        tokens = re.findall(r"\S+", line, re.ASCII)
        has_digit = [bool(re.search("[0-9]", token)) for token in tokens]
        return tuple(
            "<*>" if n and not all(has_digit) else t for t, n in zip(tokens, has_digit)
        )

    def max_wildcards(tokens):
        return len(tokens) * 30 // 100

    def position_keys(tokens):
        return [
            (len(tokens), tokens[:2], *indexed_token)
            for indexed_token in enumerate(tokens)
        ]

    def segment_keys(tokens):
        tail = tokens[2:]
        n_segments = max_wildcards(tokens) + 1
        segments = [
            tail[len(tail) * i // n_segments : len(tail) * (i + 1) // n_segments]
            for i in range(n_segments)
        ]
        return [(len(tokens), tokens[:2], *segment) for segment in enumerate(segments)]

    lines = [
        (doc_id, mask_line(line))
        for doc_id, text in enumerate(texts)
        for line in text.split("\n")
    ]
    segment_counts = Counter(
        key for _, tokens in lines if tokens for key in segment_keys(tokens)
    )
    lines = {
        line
        for line in lines
        if any(segment_counts[key] >= min_documents for key in segment_keys(line[1]))
    }
    support = Counter(key for _, tokens in lines for key in position_keys(tokens))
    patterns = {}
    docs_by_pattern = defaultdict(set)
    wildcard_positions = defaultdict(set)
    for doc_id, tokens in lines:
        baseline_support = sorted(support[key] for key in position_keys(tokens))[
            max_wildcards(tokens)
        ]
        rare_positions = {
            i
            for i, key in enumerate(position_keys(tokens))
            if 2 * support[key] < baseline_support
        }
        patterns[tokens] = tuple(
            "<*>" if i in rare_positions else t for i, t in enumerate(tokens)
        )
        docs_by_pattern[patterns[tokens]].add(doc_id)
        wildcard_positions[patterns[tokens]] |= rare_positions

    def is_recurring(pattern):
        """Return whether any allowed set of wildcard positions reaches `min_documents`."""
        required_wildcards = {
            other: wildcard_positions[pattern]
            | wildcard_positions[other]
            | {i for i, t in enumerate(pattern) if t != other[i]}
            for other in docs_by_pattern
            if (len(other), other[:2]) == (len(pattern), pattern[:2])
        }
        candidates = [wildcard_positions[pattern]]
        for candidate in candidates:
            matched_docs = {
                doc_id
                for other in required_wildcards
                if required_wildcards[other] <= candidate
                for doc_id in docs_by_pattern[other]
            }
            if len(matched_docs) >= min_documents:
                return True
            supersets = (
                candidate | positions for positions in required_wildcards.values()
            )
            candidates.extend(
                s
                for s in supersets
                if len(s) <= max_wildcards(pattern) and s not in candidates
            )
        return False

    template_lines = {
        tokens for tokens, pattern in patterns.items() if is_recurring(pattern)
    }
    return [
        "\n".join(x for x in text.split("\n") if mask_line(x) not in template_lines)
        for text in texts
    ]


def pages():
    return [
        f"Posted by {name} on day {i}, read more\n{generate_text(i, 30)}\n\nPage  {i}\tof 99\r"
        for i, name in enumerate(NAMES)
    ]


def test_replaces_variable_fields_with_wildcards(spark):
    templates = find_recurring_templates(documents(spark, pages()), TREE).collect()
    assert set(templates) == {
        ("Posted by <*> on day <*> read more", 7, 7),
        ("Page <*> of <*>", 7, 7),
    }


def test_wildcard_count_is_limited_only_by_token_ratio(spark):
    # Synthetic bylines. Up to five of the 17 tokens may vary.
    byline = "Posted by {} {} and edited by {} {} for the {} {} digest of this site"
    five_fields = [
        byline.format(*(name + suffix for suffix in "abcde"), "community")
        for name in NAMES
    ]
    six_fields = [
        byline.format(*(name + suffix for suffix in "abcdef")).lower() for name in NAMES
    ]
    rows = collect_sorted(
        drop_template_lines(documents(spark, five_fields + six_fields), TREE)
    )
    assert [row["text"] for row in rows] == [""] * len(five_fields) + six_fields


def test_frequent_value_does_not_split_template(spark):
    # Synthetic bylines. The last template has 18 lines but appears in only nine documents.
    posted = [
        f"Posted by {n} in the weekly digest"
        for n in ["admin"] * 9 + [*NAMES, "hal", "io"]
    ]
    edited = [f"Edited by {name} last night" for name in ["admin", "guest"] * 5]
    below_threshold = ["Seen by admin today\nSeen by guest today"] * 9
    rows = collect_sorted(
        drop_template_lines(
            documents(spark, posted + edited + below_threshold), keep_first=True
        )
    )
    assert [row["text"] for row in rows] == [
        posted[0],
        *[""] * 17,
        edited[0],
        *[""] * 9,
        *below_threshold,
    ]


def test_drops_near_duplicates_that_share_segment_with_more_frequent_lines(spark):
    frequent_lines = [f"a b c {name} {name} {name} {name}" for name in NAMES[:4]] * 3
    near_duplicates = ["a b c d e f g"] * 3 + [
        "a b c X e Y g",
        "a b c d X f Y",
        "a b Z d e f g",
    ]
    dissimilar_line = "a b c P Q R g"
    rows = collect_sorted(
        drop_template_lines(
            documents(spark, [*frequent_lines, *near_duplicates, dissimilar_line]), TREE
        )
    )
    assert [row["text"] for row in rows] == [""] * len(
        frequent_lines + near_duplicates
    ) + [dissimilar_line]


def test_avoids_all_pairs_comparison_of_near_duplicates(spark, monkeypatch):
    words = list(enumerate(generate_text(1, 40).split()))
    near_duplicates = [
        " ".join(
            generate_text(seed, 3).replace(" ", "") if i in edits else word
            for i, word in words
        )
        for seed, edits in enumerate(combinations(range(2, 40), 2))
    ]
    original_merge = line_dedup._merge
    pair_counts = []

    def merge_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_merge(pairs, *args)

    monkeypatch.setattr(line_dedup, "_merge", merge_spy)
    rows = collect_sorted(drop_template_lines(documents(spark, near_duplicates)))
    assert {row["text"] for row in rows} == {""}
    assert sum(pair_counts) < 50 * len(near_duplicates)


def test_drops_only_lines_that_recur_across_documents(spark):
    non_recurring = [
        "again\n" * 9,
        "Posted by mistake and never seen since then",
        "1 2",
        "3 4",
        "5 6",
    ]
    rows = collect_sorted(
        drop_template_lines(
            documents(spark, [*pages(), *non_recurring, *EDGE_CASE_TEXTS]), TREE
        )
    )
    cleaned = [f"{generate_text(i, 30)}\n" for i in range(len(NAMES))]
    assert [row["text"] for row in rows] == [*cleaned, *non_recurring, *EDGE_CASE_TEXTS]
    counts = [(row["n_lines"], row["n_dropped_lines"]) for row in rows]
    assert (counts[0], counts[12], counts[13]) == ((4, 2), (0, 0), (0, 0))


def test_keeps_first_occurrence_and_counts_duplicate_rows_once(spark):
    texts = ["hello\nhello"] * 3 + ["twin"] * 3
    docs = documents(spark, texts, [None, 2, 1, 7, 7, 7])
    rows = collect_sorted(drop_template_lines(docs, TREE, keep_first=True))
    assert [row["text"] for row in rows] == ["hello", "", "twin", "twin", "twin", ""]


def test_handles_very_long_lines_and_texts_without_truncation(spark):
    line = generate_text(1, 50_000)
    texts = [f"{line}\n{name}" for name in NAMES[:3]] + [
        "menu\n" * 50_000 + "end",
        "menu",
        "menu",
    ]
    rows = collect_sorted(drop_template_lines(documents(spark, texts), TREE))
    assert [row["text"] for row in rows] == [*NAMES[:3], "end", "", ""]


def test_query_matches_brute_force(spark, corpus, corpus_texts, without_broadcasts):
    cleaned = [
        row["text"] for row in collect_sorted(template_free_texts(spark, corpus))
    ]
    assert cleaned == brute_force_line_dedup(corpus_texts, 10) != corpus_texts
