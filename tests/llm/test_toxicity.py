"""Tests for the toxicity classifier, evaluated on held-out texts. The insults are made-up words."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, generate_text
from threadlake.llm.queries import toxicity_scores
from threadlake.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    sample_labelled_examples,
    score_toxicity,
    train_toxicity_model,
)

# The last two templates differ only in the order of two words separated by an arbitrary word.
LABELED_TEMPLATES = (
    ("Grobnik!", True),
    ("", False),
    ("you {} snarf", True),
    ("snarf {} you", False),
)


def example(seed):
    template, is_toxic = LABELED_TEMPLATES[seed % len(LABELED_TEMPLATES)]
    return (
        f"{generate_text(seed, 20)} {template.format(f'w{seed}')} {generate_text(seed + 10**6, 20)}",
        is_toxic,
    )


@pytest.fixture(scope="module")
def examples(spark):
    rows = [*map(example, range(400)), (None, False), ("unlabelled", None), example(0)]
    return spark.createDataFrame(rows, "text string, toxic boolean")


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity_model(examples, TrainingConfig(shard_bytes=80_000))


def collect_toxicity_scores(spark, model, texts):
    return [
        row["toxicity"]
        for row in collect_sorted(score_toxicity(documents(spark, texts), model))
    ]


def test_learns_unigrams_and_skip_grams_with_sparse_weights(spark, model):
    texts, labels = zip(*map(example, range(1000, 1200)), strict=True)
    assert [
        score >= 0.7 for score in collect_toxicity_scores(spark, model, texts)
    ] == list(labels)
    assert len(model.weights) < 50


def test_learns_rare_toxic_term_from_counts_across_all_shards(spark, examples):
    # Six examples barely pass the G-test, so no two shards can both pass it independently.
    rare_examples = [
        (f"{generate_text(seed, 20)} Zlurp {generate_text(seed + 99, 20)}", True)
        for seed in range(500, 506)
    ]
    examples = examples.union(spark.createDataFrame(rare_examples, examples.schema))
    model = train_toxicity_model(examples, TrainingConfig(shard_bytes=80_000))
    clean_score, toxic_score = collect_toxicity_scores(
        spark, model, ["hello", "hello zlurp"]
    )
    assert clean_score < 0.3 and toxic_score > 0.7


def test_scores_full_text_and_uses_bias_for_texts_without_words(spark, model):
    long_text = generate_text(1, 300_000)
    clean_score, toxic_score, *edge_case_scores = collect_toxicity_scores(
        spark, model, [long_text, f"{long_text} grobnik", *EDGE_CASE_TEXTS]
    )
    assert clean_score < 0.3 and toxic_score > 0.7
    assert edge_case_scores == pytest.approx(
        [1 / (1 + np.exp(-model.bias))] * len(EDGE_CASE_TEXTS)
    )


def test_model_is_independent_of_partitioning(examples, model):
    retrained = train_toxicity_model(
        examples.repartition(7), TrainingConfig(shard_bytes=80_000)
    )
    assert (retrained.bias, retrained.weights.tolist()) == (
        model.bias,
        model.weights.tolist(),
    )


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded_model = ToxicityModel.load(spark, str(tmp_path / "model"))
    texts = [None, *(example(seed)[0] for seed in range(8))]
    assert loaded_model.grams == model.grams
    assert collect_toxicity_scores(
        spark, loaded_model, texts
    ) == collect_toxicity_scores(spark, model, texts)


def test_empty_training_set_scores_all_texts_one_half(spark, examples):
    assert collect_toxicity_scores(
        spark, train_toxicity_model(examples.limit(0)), ["any text", None]
    ) == [0.5, 0.5]


def test_sampling_respects_max_examples_and_ignores_null_labels(spark):
    docs_df = documents(spark, map(str, range(10)))
    labels_df = spark.createDataFrame(
        [(None, 1), (0, None), (1, 0), (2, 2)], "doc_id long, toxic int"
    )
    assert set(sample_labelled_examples(docs_df, labels_df).collect()) == {
        ("1", False),
        ("2", True),
    }
    assert sample_labelled_examples(docs_df, labels_df, max_examples=1).count() == 1


def test_query_detects_held_out_toxic_documents(spark, samples):
    sample_dir = samples / "sf0.1"
    scores = toxicity_scores(spark, str(sample_dir)).toPandas()
    assert all(
        scores.held_out
        == [zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scores.doc_id]
    )
    test_set = scores[scores.held_out].merge(
        pq.read_table(sample_dir / "labels.parquet").to_pandas()
    )
    assert test_set.predicted[test_set.toxic == 1].mean() > 0.9
    assert test_set.predicted[test_set.toxic == 0].mean() < 0.01
