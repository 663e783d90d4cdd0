"""Predefined queries that run each operator over the full tables in a corpus directory.

The directory contains the Parquet tables `documents` (doc_id, text, ...), `pages` (page_id, url,
html), `benchmark` (item_id, text) and `labels` (doc_id, toxic). Large output values are reported as
hashes so that runs are cheap to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from threadlake.llm.blocks import to_utf8_bytes
from threadlake.llm.decontamination import find_contamination
from threadlake.llm.html_extraction import extract_main_text
from threadlake.llm.line_dedup import drop_template_lines
from threadlake.llm.quality import apply_quality_rules
from threadlake.llm.sentence_pieces import (
    PieceModel,
    encode_and_decode,
    load_piece_model,
)
from threadlake.llm.sharding import shuffle_into_shards
from threadlake.llm.simhash import find_near_duplicate_groups
from threadlake.llm.substring_dedup import remove_repeated_substrings
from threadlake.llm.toxicity import (
    sample_labelled_examples,
    score_toxicity,
    train_toxicity_model,
)
from threadlake.runtime.sizing import repartition_small_scan

NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def load_default_piece_model() -> PieceModel:
    """Load the 32,000-piece tokenizer model from the directory in the `TOKENIZER_DIR` env var."""
    return load_piece_model(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def document_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into 40 row-balanced shards."""
    return shuffle_into_shards(
        read_table(spark, corpus_dir, "documents"), NUM_SHARDS
    ).select(
        "doc_id",
        (length(to_utf8_bytes("text")).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(to_utf8_bytes("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_substrings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return per-document stats for deduplicating 100-byte substrings, keeping first occurrences."""
    n_bytes = length(to_utf8_bytes("text")).cast("long")
    return remove_repeated_substrings(_read_documents(spark, corpus_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash and group (connected component at Hamming distance <= 2)."""
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return find_near_duplicate_groups(_read_documents(spark, corpus_dir)).withColumn(
        "fingerprint", fingerprint_hex
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out third of labels."""
    docs = _read_documents(spark, corpus_dir)
    is_held_out = crc32(to_utf8_bytes(col("doc_id").cast("string"))) % 3 == 1
    train_labels = read_table(spark, corpus_dir, "labels").filter(~is_held_out)
    return score_toxicity(
        docs, train_toxicity_model(sample_labelled_examples(docs, train_labels))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def template_free_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document after removing lines whose template occurs in ten or more documents."""
    cleaned_docs = drop_template_lines(_read_documents(spark, corpus_dir))
    return cleaned_docs.select("doc_id", "n_lines", "n_dropped_lines", "text")


def page_articles(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_main_text(
        repartition_small_scan(read_table(spark, corpus_dir, "pages"))
    )
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def piece_round_trips(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    token_ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return encode_and_decode(
        _read_documents(spark, corpus_dir), load_default_piece_model()
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after line-level cleaning."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_docs = apply_quality_rules(_read_documents(spark, corpus_dir))
    return evaluated_docs.select(
        "doc_id", *count_columns, "base_failed", "kept", "lost_share"
    )


def benchmark_overlaps(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's word 10-gram overlap with the benchmark items."""
    benchmark = read_table(spark, corpus_dir, "benchmark")
    return find_contamination(_read_documents(spark, corpus_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        coalesce(array_max("matches.words"), lit(0)).alias("longest_match"),
    )


def _read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, corpus_dir, "documents")).select(
        "doc_id", "text"
    )
