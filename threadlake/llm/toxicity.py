"""Toxicity classifier: logistic regression on hashed n-grams and skip-grams.

The model is trained with FTRL-Proximal (McMahan et al., 2013), whose per-coordinate learning rates
suit rare words and whose L1 penalty leaves nearly all weights at exactly zero. Features are
selected on the full training set. Shards are then trained in parallel, and each weight is averaged
over the shards that contain its feature. Because the averaged weights were never fitted jointly, a
feature that is not statistically significant is kept only if it improves the fit given the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    greatest,
    length,
    lit,
    log,
    pmod,
    xxhash64,
)
from xxhash import xxh64_intdigest

from threadlake.llm.arrays import (
    sorted_lookup,
    sizes_to_offsets,
    offsets_to_segment_ids,
    find_run_starts,
)
from threadlake.llm.blocks import (
    BLOCK_BYTES,
    TextBlock,
    map_texts,
    tokenize_words,
    iter_text_blocks,
    to_utf8_bytes,
)
from threadlake.llm.documents import materialize_and_clean_shuffle

# The hash space is large enough that even very long texts rarely collide with a model feature.
_FEATURE_BITS = 40
_FEATURE_MASK = (1 << _FEATURE_BITS) - 1
_FILTER_MASK = (1 << 20) - 1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BIAS_FEATURE = -1

# Critical value of the G-test at p = 0.001.
_G_TEST_CRITICAL_VALUE = 10.83

# Minimum deviance reduction needed to keep a weight, following the AIC (Akaike, 1974).
_PRUNING_THRESHOLD = 2.0

_MODEL_SCHEMA = """
    grams array<struct<offsets: array<int>, stem_bytes: int>>,
    features array<long>, weights array<double>, bias double
"""


class NGramSpec(NamedTuple):
    """An n-gram feature template: the words at `offsets`, each truncated to `stem_bytes` if set."""

    offsets: tuple[int, ...]
    stem_bytes: int | None = None


# Unigrams, stemmed unigrams (which generalise to unseen inflections), bigrams and skip-grams.
NGRAM_SPECS = (
    NGramSpec((0,)),
    NGramSpec((0,), stem_bytes=6),
    NGramSpec((0, 1)),
    NGramSpec((0, 2)),
    NGramSpec((0, 3)),
)


@dataclass(frozen=True)
class TrainingConfig:
    """Feature templates and training hyperparameters.

    An n-word feature has the value 1/n when present. `alpha` and `beta` control the learning rates,
    and `l1` is the penalty per epoch. Each step drops a `dropout` fraction of an example's
    features, so that one insult does not prevent co-occurring ones from being learned. A feature is
    selected only if its G-statistic against the labels reaches `min_evidence`, since spurious
    weights would accumulate in long texts. Each task trains on about `shard_bytes` of text, and the
    model keeps the `max_weights` weights of largest magnitude, which bounds the broadcast size.
    """

    grams: tuple[NGramSpec, ...] = NGRAM_SPECS
    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 0.15
    l2: float = 0.0
    dropout: float = 0.7
    epochs: int = 40
    min_evidence: float = 8.0
    shard_bytes: int = 8 << 20
    max_weights: int = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model: sorted feature hashes and their log-odds weights."""

    grams: tuple[NGramSpec, ...]
    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by `save`."""
        grams, features, weights, bias = spark.read.parquet(path).first()
        specs = tuple(
            NGramSpec(tuple(offsets), stem_bytes) for offsets, stem_bytes in grams
        )
        return cls(specs, np.array(features, np.int64), np.array(weights, float), bias)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory, so other corpora can be scored without retraining."""
        row = list(self.grams), self.features.tolist(), self.weights.tolist(), self.bias
        spark.createDataFrame([row], _MODEL_SCHEMA).repartition(1).write.parquet(path)

    def score(self, texts: TextBlock) -> np.ndarray:
        """Return the probability that each text is toxic."""
        prefilter = np.zeros(_FILTER_MASK + 1, bool)
        prefilter[self.features & _FILTER_MASK] = True
        weights = np.append(self.weights, 0)
        logits = np.full(len(texts), self.bias)
        for keys in _extract_feature_keys(texts, self.grams):
            keys = _unique_keys(keys[prefilter[keys & _FILTER_MASK]])
            matched_weights = weights[
                sorted_lookup(self.features, keys & _FEATURE_MASK)
            ]
            logits += np.bincount(keys >> _FEATURE_BITS, matched_weights, len(texts))
        return _sigmoid(logits)


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    label: str = "toxic",
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return (text, toxic) examples for a deterministic sample of up to `max_examples` labels.

    Labels with a null id or value are ignored. Any value other than 0 or false means toxic.
    """
    parsed = labels.select(
        col(doc_id).alias("id"), col(label).cast("boolean").alias("toxic")
    )
    sampled = parsed.dropna().orderBy(xxhash64("id"), "id", "toxic").limit(max_examples)
    texts = docs.select(col(doc_id).alias("id"), col(text).alias("text"))
    return texts.join(broadcast(sampled), "id").select("text", "toxic")


def train_toxicity_model(
    examples: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on all (text, toxic) `examples`. Training is deterministic.

    Examples are deduplicated and unlabelled ones are dropped. If none remain, every score is 0.5.
    """
    dataset = examples.select(
        to_utf8_bytes("text").alias("data"), col("toxic").cast("boolean")
    ).dropna()
    dataset = materialize_and_clean_shuffle(
        dataset.distinct().withColumn("lot", xxhash64("data", "toxic"))
    )
    aggregates = F.count("*"), count_if("toxic"), F.sum(length("data"))
    total, total_toxic, total_bytes = dataset.agg(*aggregates).first()
    num_shards = max(1, math.ceil((total_bytes or 0) / config.shard_bytes))
    by_shard = dataset.groupBy(pmod("lot", lit(num_shards)).alias("shard"))
    selected_features, g_stats = _select_features(by_shard, total_toxic, total, config)

    def fit_shard(shard: pa.Table) -> pa.Table:
        features, weights = _train_shard(
            shard.sort_by("lot"), selected_features, config
        )
        sizes = np.full(len(features), len(shard))
        return pa.table(
            {"feature": features, "weight": weights * sizes, "examples": sizes}
        )

    shard_weights = by_shard.applyInArrow(
        fit_shard, "feature long, weight double, examples long"
    )
    # Sum as decimals so that the result does not depend on row order.
    mean = F.sum(col("weight").cast("decimal(28, 9)")).cast("double") / F.sum(
        "examples"
    )
    averaged = (
        shard_weights.groupBy("feature")
        .agg(mean.alias("weight"))
        .filter(col("weight") != 0)
    )
    ranked = averaged.orderBy(F.abs("weight").desc(), "feature")
    weights = dict(sorted(ranked.limit(config.max_weights).collect()))
    bias = weights.pop(_BIAS_FEATURE, 0.0)
    features = np.fromiter(weights, np.int64)
    model = ToxicityModel(
        config.grams, features, np.fromiter(weights.values(), float), bias
    )
    if num_shards == 1:
        return model
    return _prune_redundant_features(
        model, selected_features[g_stats < _G_TEST_CRITICAL_VALUE], by_shard
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a `toxicity` score from 0 to 1, computed only from each row's full text.

    Null, empty and wordless texts are scored by the bias alone. Identical texts get the same score.
    Empty input gives empty output, and an existing `toxicity` column is replaced.
    """
    return docs.withColumn("toxicity", map_texts(model.score, "double", text))


def _extract_feature_keys(
    texts: TextBlock, grams: tuple[NGramSpec, ...]
) -> Iterator[np.ndarray]:
    """Yield an array of keys per n-gram spec, with one key for each occurrence.

    A key packs the text index into the high bits and the feature hash into the low bits.
    """
    words = tokenize_words(texts)
    vocabulary = words.vocabulary.to_arrow().to_numpy(zero_copy_only=False)
    hashes = {
        stem_bytes: np.array(
            [xxh64_intdigest(word[:stem_bytes]) for word in vocabulary], np.uint64
        )[words.ids]
        for stem_bytes in {spec.stem_bytes for spec in grams}
    }
    rows = offsets_to_segment_ids(words.offsets)
    for spec_index, (offsets, stem_bytes) in enumerate(grams):
        count = max(len(rows) - offsets[-1], 0)
        ngram_hashes = np.full(count, spec_index, np.uint64)
        for offset in offsets:
            ngram_hashes = (
                ngram_hashes ^ hashes[stem_bytes][offset : offset + count]
            ) * _HASH_MULTIPLIER
        keys = rows[:count] << _FEATURE_BITS | (
            ngram_hashes >> 64 - _FEATURE_BITS
        ).view(np.int64)
        yield keys[rows[:count] == rows[offsets[-1] :]]


def _unique_keys(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[find_run_starts(keys)]


def _sigmoid(logits: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _extract_shard_keys(
    shard: pa.Table, grams: tuple[NGramSpec, ...]
) -> Iterator[np.ndarray]:
    """Yield a shard's distinct feature keys per n-gram spec, reading it one block at a time."""
    keys_by_spec = [[] for _ in grams]
    for start_row, texts in iter_text_blocks(
        shard["data"].combine_chunks(), BLOCK_BYTES
    ):
        for chunks, keys in zip(
            keys_by_spec, _extract_feature_keys(texts, grams), strict=True
        ):
            chunks.append(_unique_keys(keys) + (start_row << _FEATURE_BITS))
    while keys_by_spec:
        yield np.concatenate(keys_by_spec.pop(0))


def _select_features(
    by_shard: GroupedData, total_toxic: int, total: int, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features whose global G-statistic reaches `min_evidence`, and its values."""

    def count_features(shard: pa.Table) -> pa.Table:
        labels, tables = shard["toxic"].to_numpy(), []
        for keys in _extract_shard_keys(shard, config.grams):
            features, inverse, doc_counts = np.unique(
                keys & _FEATURE_MASK, return_inverse=True, return_counts=True
            )
            toxic_counts = np.bincount(
                inverse[labels[keys >> _FEATURE_BITS]], minlength=len(features)
            )
            tables.append(
                pa.table(
                    {"feature": features, "toxic": toxic_counts, "having": doc_counts}
                )
            )
        return pa.concat_tables(tables)

    counts = by_shard.applyInArrow(
        count_features, "feature long, toxic long, having long"
    )
    g_stat = _g_statistic(F.sum("toxic"), F.sum("having"), lit(total_toxic), lit(total))
    scored = counts.groupBy("feature").agg(g_stat.alias("evidence"))
    selected = (
        scored.filter(col("evidence") >= config.min_evidence)
        .toArrow()
        .sort_by("feature")
    )
    return selected["feature"].to_numpy(), selected["evidence"].to_numpy()


def _prune_redundant_features(
    model: ToxicityModel, candidates: np.ndarray, by_shard: GroupedData
) -> ToxicityModel:
    """Drop the `candidates` that barely reduce the deviance given the model's other features."""

    def compute_gains(shard: pa.Table) -> pa.Table:
        keys_by_spec = _extract_shard_keys(shard, model.grams)
        keys = np.concatenate(
            [
                chunk[np.isin(chunk & _FEATURE_MASK, model.features)]
                for chunk in keys_by_spec
            ]
        )
        rows = keys >> _FEATURE_BITS
        columns = model.features.searchsorted(keys & _FEATURE_MASK)
        weights = model.weights[columns]
        loss_signs = np.where(shard["toxic"].to_numpy()[rows], -1, 1)
        logits = model.bias + np.bincount(rows, weights, len(shard))[rows]
        loss_reduction = np.logaddexp(
            0, loss_signs * (logits - weights)
        ) - np.logaddexp(0, loss_signs * logits)
        gain = 2.0 * np.bincount(columns, loss_reduction, len(model.features))
        return pa.table({"feature": model.features, "gain": gain})

    by_feature = by_shard.applyInArrow(
        compute_gains, "feature long, gain double"
    ).groupBy("feature")
    total_gains = by_feature.agg(
        F.sum(col("gain").cast("decimal(28, 9)")).alias("gain")
    )
    redundant = (
        total_gains.filter(col("gain") < _PRUNING_THRESHOLD)
        .toArrow()["feature"]
        .to_numpy()
    )
    keep_mask = ~np.isin(model.features, np.intersect1d(candidates, redundant))
    return replace(
        model, features=model.features[keep_mask], weights=model.weights[keep_mask]
    )


def _train_shard(
    shard: pa.Table, selected_features: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one shard and return `_BIAS_FEATURE` and its `selected_features`, with their weights."""
    labels = shard["toxic"].to_numpy()
    features = np.array([_BIAS_FEATURE])
    values = np.ones(1)
    entries = [np.arange(len(shard)) << _FEATURE_BITS]
    for spec, keys in zip(
        config.grams, _extract_shard_keys(shard, config.grams), strict=True
    ):
        shard_features, inverse = np.unique(keys & _FEATURE_MASK, return_inverse=True)
        is_selected = np.isin(shard_features, selected_features, assume_unique=True)
        columns = len(features) + sizes_to_offsets(is_selected)[inverse]
        entries.append((keys & ~_FEATURE_MASK | columns)[is_selected[inverse]])
        features = np.append(features, shard_features[is_selected])
        values = np.append(values, np.full(is_selected.sum(), 1 / len(spec.offsets)))

    entries = np.sort(np.concatenate(entries))
    examples = np.split(
        entries & _FEATURE_MASK, find_run_starts(entries >> _FEATURE_BITS)[1:]
    )
    weights = values * _fit_ftrl(examples, labels.tolist(), values, config)
    weights[0] += _estimate_bias_correction(
        np.array([weights[row].sum() for row in examples]), labels
    )
    return features, weights


def _g_statistic(
    toxic_count: Column, doc_count: Column, total_toxic: Column, total: Column
) -> Column:
    """Compute the G-statistic between the label and a feature found in `doc_count` examples."""

    def log_likelihood(positives: Column, size: Column) -> Column:
        cells = (positives, size - positives)
        one = lit(1)
        return sum(
            cell * log(greatest(cell, one) / greatest(size, one)) for cell in cells
        )

    return 2 * (
        log_likelihood(toxic_count, doc_count)
        + log_likelihood(total_toxic - toxic_count, total - doc_count)
        - log_likelihood(total_toxic, total)
    )


def _estimate_bias_correction(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the MAP logit shift for examples without dropout, under a standard normal prior.

    The correction is needed because the learned bias also compensates for the dropped features.
    """

    def abs_gradient(shift: float) -> float:
        return abs((_sigmoid(logits + shift) - labels).sum() + shift)

    return min(np.linspace(-8, 8, 321), key=abs_gradient)


def _fit_ftrl(
    examples: list[np.ndarray],
    labels: list[bool],
    values: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Fit the weights of all columns with FTRL-Proximal.

    Each example is an array of column indices, starting with the bias, which has no L1 penalty.
    """
    z, n = np.zeros((2, len(values)))
    rng = np.random.default_rng(0)

    def solve_weights(
        z_values: np.ndarray, sqrt_n: np.ndarray, l1: float
    ) -> np.ndarray:
        thresholded = np.clip(z_values, -l1, l1) - z_values
        thresholded[0] = -z_values[0]
        return thresholded / ((config.beta + sqrt_n) / config.alpha + config.l2)

    for epoch in range(1, config.epochs + 1):
        for index in rng.permutation(len(examples)):
            keep_mask = rng.random(len(examples[index])) >= config.dropout
            keep_mask[0] = True
            columns = examples[index][keep_mask]
            z_prev = z[columns]
            n_prev = n[columns]
            inputs = values[columns]
            sqrt_n = np.sqrt(n_prev)
            weights = solve_weights(z_prev, sqrt_n, config.l1 * epoch)
            gradient = (_sigmoid(weights @ inputs) - labels[index]) * inputs
            n[columns] = n_new = n_prev + gradient**2
            sigma = (np.sqrt(n_new) - sqrt_n) / config.alpha
            z[columns] = z_prev + gradient - sigma * weights
    return solve_weights(z, np.sqrt(n), config.l1 * config.epochs)
