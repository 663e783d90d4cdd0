"""Test models against closed-form solutions where available, otherwise by accuracy. Texts are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, monotonically_increasing_id

from tests.builders import epoch_ts, make_df, record
from tests.compare import assert_rows_equal, to_sorted_rows
from threadlake.functions.text import words
from threadlake.models import lemmas as lemma_model
from threadlake.models import segments, topics
from threadlake.models.forecast import forecast_daily_series
from threadlake.models.lemmas import lemmatise, lemmatise_in_context
from threadlake.models.mixtures import MixtureModel, fit_mixture
from threadlake.operators.activity import MEMBER_COUNT_COLUMNS, build_daily_series
from threadlake.queries import models
from threadlake.queries.topics import message_terms
from threadlake.queries.workspace import read_root_messages
from threadlake.runtime.scratch import stage
from threadlake.schemas import MESSAGE_RECORD_SCHEMA
from threadlake.sources.export import Export


def test_forecast_matches_least_squares_fit(spark):
    rng, start = random.Random(2), date(2021, 1, 1)
    counts = [1, *(rng.randrange(4) * (day % 7) for day in range(37)), 1]
    rows = [
        record(file_date=start + timedelta(day))
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    rows += [
        record(channel_name="short", file_date=start + timedelta(day))
        for day in (0, 26)
    ]

    days = np.arange(len(counts) + 14)
    design_matrix = np.column_stack([days, np.eye(7)[days % 7]])
    coefficients = np.linalg.lstsq(design_matrix[: len(counts)], counts)[0]
    expected = [
        (
            "general",
            start + timedelta(day),
            float(design_matrix[day] @ coefficients),
            float(coefficients[0]),
        )
        for day in range(len(counts), len(days))
    ]
    assert_rows_equal(
        forecast_daily_series(
            build_daily_series(make_df(spark, MESSAGE_RECORD_SCHEMA, rows))
        ),
        expected,
    )


def test_mixture_recovers_known_topics_and_round_trips_through_table(spark):
    rng = random.Random(4)
    themes = {"fruit": ["fig", "kiwi", "lime"], "tools": ["awl", "saw", "vice"]}
    rows = [
        (theme, rng.choices(terms, k=6))
        for theme, terms in themes.items()
        for _ in range(60)
    ]
    documents_df = make_df(
        spark, "theme string, terms array<string>", [*rows, ("fruit", ["rare"])]
    )
    model = fit_mixture(documents_df, "terms", 2)

    model_df = model.to_table()
    top_terms = defaultdict(list)
    for topic, _, term, _ in to_sorted_rows(topics.get_top_terms(model_df, 3)):
        top_terms[topic].append(term)
    assert sorted(map(sorted, top_terms.values())) == sorted(themes.values())

    shares_df = topics.compute_topic_shares(
        documents_df, MixtureModel.from_table(model_df), "theme"
    )
    assert_rows_equal(
        shares_df, topics.compute_topic_shares(documents_df, model, "theme")
    )
    for theme, topic, num_messages, share in to_sorted_rows(shares_df):
        matches_theme = sorted(top_terms[topic]) == themes[theme]
        assert (
            (num_messages >= 60 and share > 0.95)
            if matches_theme
            else (num_messages <= 1 and share < 0.05)
        )


def test_mixture_does_not_truncate_large_vocabulary(spark):
    terms_expr = "transform(sequence(0, 9), n -> concat('t', id * 10 + n)) AS terms"
    model = fit_mixture(
        spark.range(27_000).selectExpr(terms_expr), "terms", 2, tolerance=0.1
    )
    aggregates = count_distinct("item"), F.sum("weight"), F.min("weight") > 0
    expected = [(topic, 270_000, 1.0, True) for topic in range(2)]
    assert_rows_equal(model.to_table().groupBy("component").agg(*aggregates), expected)


def test_message_topics_are_diverse_and_coherent(spark, sample_export):
    documents = [
        set(row[2])
        for row in to_sorted_rows(message_terms(spark, sample_export))
        if row[2]
    ]
    top_terms = defaultdict(dict)
    for topic, rank, term, weight in to_sorted_rows(
        models.message_topics(spark, sample_export)
    ):
        top_terms[topic][rank] = term, weight
    terms = {
        term for ranked_terms in top_terms.values() for term, _ in ranked_terms.values()
    }
    inverted_index = {
        term: {doc_id for doc_id, doc in enumerate(documents) if term in doc}
        for term in terms
    }

    has_high_lift = []
    for topic in range(10):
        topic_terms, weights = zip(*(top_terms[topic][rank] for rank in range(1, 11)))
        assert list(weights) == sorted(weights, reverse=True) and 0 < sum(weights) <= 1
        for docs_a, docs_b in combinations(
            (inverted_index[term] for term in topic_terms), 2
        ):
            has_high_lift.append(
                len(docs_a & docs_b) * len(documents) >= 2 * len(docs_a) * len(docs_b)
            )
    assert len(terms) >= 60 and np.mean(has_high_lift) >= 0.3


def test_lemmas_are_learned_from_corpus_and_depend_on_context(spark):
    texts = [
        "we meet daily",
        "they meet daily",
        "the meeting room",
        "a meeting room",
    ] * 200
    texts += [
        "one table",
        "two tables",
        "we meeting daily",
        "children went news",
        "the 42",
        None,
    ]
    texts_df = make_df(spark, "key string, text string", zip(texts, texts))
    lemmas = dict(
        to_sorted_rows(
            lemmatise(texts_df, make_df(spark, "term string", [("the",), ("they",)]))
        )
    )
    assert lemmas["two tables"] == ("two", "table")
    assert lemmas["we meeting daily"] == ("meet", "daily")
    assert lemmas["the meeting room"] == ("meeting", "room")
    assert lemmas["children went news"] == ("child", "news")
    assert lemmas["the 42"] == lemmas[None] == ()


def test_learned_lemmas_match_held_out_word_list(spark, sample_export, monkeypatch):
    export = Export(spark, sample_export)
    indexed_df = read_root_messages(export).select(
        monotonically_increasing_id(), words("text")
    )
    words_df = stage(indexed_df.toDF("_row", "words"))
    words_by_row = dict(to_sorted_rows(words_df))
    gold_lemmas = dict(to_sorted_rows(export.table("word_lemmas")))

    def compute_accuracies() -> np.ndarray:
        predictions = to_sorted_rows(
            lemmatise_in_context(words_df, export.table("stop_words").select("term"))
        )
        pairs = [
            (words_by_row[row_id][position], lemma)
            for row_id, position, lemma in predictions
        ]
        is_correct = np.array(
            [lemma == gold_lemmas.get(word, word) for word, lemma in pairs]
        )
        is_inflected = [gold_lemmas.get(word, word) != word for word, _ in pairs]
        return np.array([is_correct.mean(), is_correct[is_inflected].mean()])

    accuracies_with_context = compute_accuracies()
    monkeypatch.setattr(lemma_model, "_log_fit", lambda *_: lit(0.0))
    assert (accuracies_with_context >= 0.85).all() and (
        accuracies_with_context >= compute_accuracies() - 0.001
    ).all()


def test_segment_count_is_capped_by_distinct_points(spark):
    schema = ", ".join(
        ["user_id string", *(f"{name} long" for name in MEMBER_COUNT_COLUMNS)]
    )
    members = [(f"U{i}", 1, 0, 0, 0) for i in range(50)]
    members += [("V", 2, 0, 0, 0), ("W", 900, 900, 0, 0)]
    segment_sizes_df = (
        segments.assign_segments(make_df(spark, schema, members))
        .groupBy("segment")
        .count()
    )
    assert_rows_equal(segment_sizes_df.select("count"), [(50,), (1,), (1,)])
