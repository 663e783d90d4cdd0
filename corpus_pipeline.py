"""Corpus pipeline: quality filtering, line and near-duplicate dedup, decontamination, tokenization.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All but
the last preserve the input schema, passing extra columns through regardless of their names. Texts
are never truncated, null ids sort last, duplicate rows are retained until near-duplicate removal,
and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct

from threadlake.llm.decontamination import drop_contaminated
from threadlake.llm.documents import materialize_and_clean_shuffle
from threadlake.llm.line_dedup import drop_template_lines
from threadlake.llm.quality import apply_quality_rules
from threadlake.llm.queries import load_default_piece_model, read_table
from threadlake.llm.sentence_pieces import encode_and_decode
from threadlake.llm.simhash import drop_near_duplicates
from threadlake.runtime.session import start_session
from threadlake.runtime.sizing import repartition_small_scan


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including null and empty documents."""
    evaluated_df = apply_quality_rules(_pack_columns(repartition_small_scan(docs)))
    return _unpack_columns(
        evaluated_df.filter("kept").withColumn("text", col("clean_text"))
    )


def remove_template_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each cross-document line template. No rows are dropped."""
    return _unpack_columns(drop_template_lines(_pack_columns(docs), keep_first=True))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster. Null texts and texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap the corpus's benchmark. Null and empty texts are retained."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `token_ids` and whether they round-trip. Null text is treated as empty."""
    decoded_df = encode_and_decode(
        docs.select("doc_id", "text"), load_default_piece_model()
    )
    return decoded_df.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (col("decoded_text") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_template_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and tokenise a corpus."
    )
    parser.add_argument(
        "corpus", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args(argv)
    run(start_session("corpus"), args.corpus).write.parquet(args.output)


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting the input in a `row` struct so operators cannot overwrite it."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unpack_columns(packed_df: DataFrame) -> DataFrame:
    row = col("row").withField("text", col("text"))
    if "n_chars" in packed_df.schema["row"].dataType.names:
        row = row.withField("n_chars", length("text").cast("long"))
    return packed_df.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    main()
