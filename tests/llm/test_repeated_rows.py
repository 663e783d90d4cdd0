"""Test skew handling when a third of all rows share the same id and text.

The duplicates must not all land in one task, and no rows may be lost.
"""

from __future__ import annotations

import pytest
from pyspark.sql.functions import (
    col,
    length,
    md5,
    randstr,
    spark_partition_id,
    translate,
    when,
)

from tests.llm.corpus import generate_text
from threadlake.llm.documents import (
    DOC_KEY_COLUMNS,
    document_key,
    select_keyed_texts,
    with_document_results,
    deduplicate_hot_keys,
)
from threadlake.llm.line_dedup import drop_template_lines
from threadlake.llm.simhash import drop_near_duplicates
from threadlake.llm.substring_dedup import remove_repeated_substrings
from threadlake.runtime.metering import collect_task_metrics
from threadlake.runtime.session import settings

ROWS, REPEATS = 4500, 1500
SHARED = generate_text(1, 30)
OWN = generate_text(2, 30)


@pytest.fixture(scope="module")
def docs(spark):
    """A skewed corpus. Duplicates have a null id; their first line is ten other documents' text."""
    row_id = col("id")
    is_duplicate = col("id") % 3 == 0
    unique_text = translate(md5(row_id.cast("string")), "0123456789", "ghijklmnop")
    text = (
        when(is_duplicate, f"{SHARED}\n{OWN}")
        .when(row_id < 15, SHARED)
        .otherwise(unique_text)
    )
    range_df = spark.range(ROWS, numPartitions=8)
    return range_df.select(
        when(~is_duplicate, row_id).alias("doc_id"), text.alias("text")
    )


def test_result_join_spreads_duplicates_across_tasks(spark, docs):
    results_df = select_keyed_texts(docs, "doc_id", "text").select(
        *DOC_KEY_COLUMNS, length("text").alias("size")
    )
    join_key = document_key("doc_id", "text")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = with_document_results(
            docs,
            join_key,
            results_df.distinct(),
            lambda result: {"size": result["size"]},
        )
        rows = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert len(rows) == ROWS and all(rows["size"] == rows.text.str.len())
    assert rows[rows.doc_id.isna()].task.value_counts().max() < 0.6 * REPEATS


def test_deduplicates_hot_keys_before_shuffle(spark, docs):
    texts_df = select_keyed_texts(docs, "doc_id", "text").withColumn(
        "noise", randstr(200, 1)
    )
    deduplicated_df = deduplicate_hot_keys(texts_df)
    assert (
        collect_task_metrics(spark, deduplicated_df.collect).shuffled_bytes
        < 200 * REPEATS / 10
    )
    assert deduplicated_df.count() == ROWS - REPEATS + 1


def test_line_dedup_drops_recurring_line_from_every_duplicate(docs):
    rows = drop_template_lines(docs).toPandas()
    assert len(rows) == ROWS and rows.n_dropped_lines.sum() == REPEATS + 10
    assert set(rows[rows.doc_id.isna()].text) == {OWN}


def test_substring_dedup_removes_only_cross_document_text_from_duplicates(docs):
    rows = remove_repeated_substrings(docs).toPandas()
    assert len(rows) == ROWS
    assert (
        rows[rows.doc_id.isna()].kept_bytes.tolist() == [f"\n{OWN}".encode()] * REPEATS
    )


def test_near_dedup_keeps_one_duplicate_row(docs):
    rows = drop_near_duplicates(docs).toPandas()
    assert rows.doc_id.isna().sum() == 1 and len(rows) == ROWS - REPEATS + 1 - 9
