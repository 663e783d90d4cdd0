"""Tests for datasets with many small partitions. All rows are synthetic."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from tests.builders import (
    get_parquet_mtimes,
    make_df,
    reaction,
    record,
    is_written_by_arrow,
)
from tests.compare import assert_rows_equal
from threadlake.schemas import MESSAGE_RECORD_SCHEMA
from threadlake.sinks.datasets import Dataset

PARTITION_COLUMNS = ("type", "channel_name")


def test_arrow_writer_matches_spark_writer_for_new_partitions(spark, tmp_path):
    channel_names = [
        None,
        "",
        "007",
        "日本 é",
        *(f"a{chr(code)}" for code in range(1, 128)),
    ]
    reaction_fields = {"reactions": [reaction("up", "U2", None), None], "text": None}
    rows = [
        record(channel_name=name, **overrides)
        for overrides in ({}, reaction_fields)
        for name in channel_names
    ]
    rows = make_df(spark, MESSAGE_RECORD_SCHEMA, rows)
    arrow_dataset, spark_dataset = (
        Dataset(spark, f"{tmp_path}/{subdir}", MESSAGE_RECORD_SCHEMA, PARTITION_COLUMNS)
        for subdir in "ab"
    )
    arrow_dataset.replace(rows)
    rows.write.partitionBy(*PARTITION_COLUMNS).parquet(spark_dataset.path)

    arrow_files = get_parquet_mtimes(arrow_dataset.path)
    assert set(map(os.path.dirname, arrow_files)) == set(
        map(os.path.dirname, get_parquet_mtimes(spark_dataset.path))
    )
    assert_rows_equal(arrow_dataset.read(), spark_dataset.read())
    assert is_written_by_arrow(arrow_dataset.path)


def test_failed_write_leaves_no_output_directory(spark, tmp_path):
    df = make_df(spark, MESSAGE_RECORD_SCHEMA, [record()]).withColumn(
        "text", expr("raise_error(user)")
    )
    with pytest.raises(PySparkException, match="U1"):
        Dataset(
            spark, f"{tmp_path}/rows", MESSAGE_RECORD_SCHEMA, PARTITION_COLUMNS
        ).replace(df)
    assert not list(tmp_path.iterdir())


def test_only_large_files_use_dictionary_encoding_and_page_indexes(spark, tmp_path):
    rows = [record(channel_name="few")] * 3 + [record(channel_name="many")] * 1_500
    dataset = Dataset(
        spark, f"{tmp_path}/rows", MESSAGE_RECORD_SCHEMA, PARTITION_COLUMNS
    )
    dataset.replace(make_df(spark, MESSAGE_RECORD_SCHEMA, rows))

    footers = (
        pq.read_metadata(f"{dataset.path}/{file}")
        for file in get_parquet_mtimes(dataset.path)
    )
    column_chunks = [
        footer.row_group(0).column(footer.schema.names.index("text"))
        for footer in footers
    ]
    features_by_row_count = {
        chunk.num_values: (chunk.has_dictionary_page, chunk.has_offset_index)
        for chunk in column_chunks
    }
    assert features_by_row_count == {3: (False, False), 1_500: (True, True)}
    assert all(chunk.statistics.has_min_max for chunk in column_chunks)
