"""Test encoding and decoding against the sentencepiece library."""

from __future__ import annotations

import hashlib
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, generate_text
from threadlake.llm import sentence_pieces
from threadlake.llm.blocks import TextBlock
from threadlake.llm.queries import piece_round_trips
from threadlake.llm.sentence_pieces import decode_pieces, encode_pieces

FRAGMENTS = st.sampled_from(
    [" ", "   ", "▁", "the", "a", "=", "-", "\n", "<s>", "<0x41>", "日本"]
)
TEXTS = st.lists(FRAGMENTS | st.text(max_size=4), max_size=60).map("".join)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )


@settings(deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_encode_matches_sentencepiece(piece_model, library, texts):
    assert piece_model.encode(
        TextBlock.of(pa.array(texts))
    ).to_pylist() == library.encode(texts)


@settings(deadline=None, database=None, max_examples=300)
@given(ids=st.lists(st.integers(0, 2) | st.integers(131, 262) | st.integers(0, 31_999)))
def test_decode_matches_sentencepiece(piece_model, library, ids):
    assert piece_model.decode(pa.array(ids, pa.int32())) == library.decode(ids)


def test_control_token_splits_multibyte_character(piece_model, library):
    ids = library.piece_to_id(["<0xC3>", "<s>", "<0xA9>"])
    assert piece_model.decode(pa.array(ids)) == library.decode(ids) == "��"


def test_widens_windows_on_tokenization_mismatch(piece_model, library, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "_WINDOW", 4)
    texts = ["internationalisationunderstandingresponsibilities", " " * 77, "=" * 99]
    assert piece_model.encode(
        TextBlock.of(pa.array(texts))
    ).to_pylist() == library.encode(texts)


def test_edge_case_texts_and_very_long_words_round_trip(spark, piece_model, library):
    genome = "".join(random.Random(1).choices("acgt", k=5_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 200_001,
        " " * 50_000,
        genome,
        genome,
        generate_text(1, 300_000),
    ]
    encoded_df = encode_pieces(documents(spark, texts), piece_model)
    rows = collect_sorted(decode_pieces(encoded_df, piece_model))
    expected_texts = [text or "" for text in texts]
    assert [row["token_ids"] for row in rows] == library.encode(expected_texts)
    assert [row["decoded_text"] for row in rows] == expected_texts


def test_handles_null_token_ids_and_invalid_utf8(spark, piece_model, library):
    token_ids_df = spark.createDataFrame(
        [(None,), ([None],), ([],)], "token_ids array<int>"
    )
    assert [
        row.decoded_text for row in decode_pieces(token_ids_df, piece_model).collect()
    ] == [""] * 3
    # The 0xFF byte is intentionally invalid UTF-8.
    invalid_utf8_df = spark.range(1).select(lit(b"a\xff").cast("string").alias("text"))
    ids = (
        encode_pieces(invalid_utf8_df, piece_model)
        .select("token_ids")
        .first()
        .token_ids
    )
    assert ids == library.encode("a�")


def test_query_matches_sentencepiece(spark, corpus, corpus_texts, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(library.decode(ids)))
        for ids in library.encode(corpus_texts)
    ]
    rows = collect_sorted(piece_round_trips(spark, corpus))
    assert [
        (row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) for row in rows
    ] == expected
