"""Fixtures for the sample corpus and the tokenizer model."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from threadlake.llm.queries import load_default_piece_model
from threadlake.llm.sentence_pieces import PieceModel


@pytest.fixture(scope="session")
def corpus(samples: Path) -> str:
    """The directory of a sample corpus with 1,000 documents."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus: str) -> list[str]:
    """The document texts in `corpus`, sorted by `doc_id`."""
    return (
        pq.read_table(f"{corpus}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    return load_default_piece_model()
