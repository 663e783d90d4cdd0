"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ka lo mi ra ten su vo ber né ü ion gal ster pi dra wen".split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r\n ",
    "x",
    "Ünï çödé 日本語 🙂\x00 end",
    "a\x0bb\x1cc\xa0d e",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate one line of random sentences. Different seeds share no long word n-grams."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    return (
        " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words)).rstrip(".")
        + "."
    )


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with three partitions. Ids default to 0, 1, 2, ..."""
    texts = pa.array(texts, pa.string())
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": doc_ids, "text": texts})
    ).repartition(3)


def collect_sorted(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts sorted by `doc_id`, nulls last."""
    return df.toArrow().sort_by("doc_id").to_pylist()
