"""Test that each pipeline stage removes the bad data injected for it and nothing else."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

import corpus_pipeline
from tests.llm.corpus import documents, collect_sorted, generate_text
from threadlake.llm.sentence_pieces import decode_pieces


def test_removes_injected_bad_data_and_tokenizes_clean_documents(
    spark, tmp_path, piece_model
):
    benchmark_text = generate_text(100, 30)
    long_text = generate_text(101, 100_000)
    texts = [
        f"{generate_text(i, 70)}\nEdition {i} was printed here." for i in range(12)
    ]
    texts += [
        f"{generate_text(12, 70)}\nHome | News | About",
        long_text,
        f"{long_text} More.",
    ]
    texts += [
        texts[3],
        f"{generate_text(13, 70)} {benchmark_text}",
        generate_text(14, 70).replace(" ", " | "),
        "Short.",
        None,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/tokens"])
    rows = collect_sorted(
        decode_pieces(spark.read.parquet(f"{tmp_path}/tokens"), piece_model)
    )
    expected = [texts[0], *(generate_text(i, 70) for i in range(1, 13)), long_text]
    assert [(row["doc_id"], row["decoded_text"]) for row in rows] == list(
        enumerate(expected)
    )
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"]) for row in rows
    )


def test_filtering_stages_preserve_schema_and_update_n_chars(spark, samples, tmp_path):
    sf_dir = str(samples / "sf0.001")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(str(tmp_path / name))
        output_df = spark.read.parquet(str(tmp_path / name))
        assert output_df.dtypes == docs.dtypes
        assert output_df.filter(col("n_chars") != length("text")).isEmpty()
        assert (
            0
            < output_df.agg(F.sum("n_chars")).first()[0]
            <= docs.agg(F.sum("n_chars")).first()[0]
        )
        docs = output_df
