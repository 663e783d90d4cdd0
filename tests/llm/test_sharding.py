"""Tests that shards have exact sizes and contiguous slots, and that the shuffle is uniform."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import count_distinct

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted
from threadlake.llm.queries import document_shards
from threadlake.llm.sharding import (
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)


@pytest.mark.parametrize(("count", "shards"), [(1003, 8), (5, 7), (40, 1)])
def test_assigns_unique_slots_with_exact_shard_sizes(spark, count, shards):
    sharded_rows = shuffle_into_shards(
        spark.range(count, numPartitions=5), shards
    ).collect()
    assert sorted(row.id for row in sharded_rows) == list(range(count))
    assert {(row.slot, row.shard) for row in sharded_rows} == {
        divmod(i, shards) for i in range(count)
    }


def test_preserves_null_and_duplicate_rows_in_distinct_slots(spark):
    texts = [*EDGE_CASE_TEXTS, *["copy"] * 400]
    sharded_rows = shuffle_into_shards(
        documents(spark, texts, [None] * len(texts)), 4
    ).collect()
    assert Counter(row.text for row in sharded_rows) == Counter(texts)
    assert len({(row.shard, row.slot) for row in sharded_rows}) == len(texts)


def test_assignments_are_uncorrelated_with_input_order_and_determined_by_seed(spark):
    def collect_assignments(seed):
        sharded_df = shuffle_into_shards(spark.range(20_000, numPartitions=4), 5, seed)
        return sharded_df.orderBy("id").toPandas()

    baseline = collect_assignments(1)
    assert np.abs(baseline.corr().to_numpy() - np.eye(3)).max() < 0.03
    assert abs((baseline.shard.diff() == 0).mean() - 1 / 5) < 0.015
    assert baseline.equals(collect_assignments(1))
    assert abs((baseline.shard == collect_assignments(2).shard).mean() - 1 / 5) < 0.015


def test_shuffle_is_uniform_when_partitions_share_a_matrix_row(spark):
    df = spark.range(20_000, numPartitions=7)
    assignments = shuffle_into_shards(df, 5, max_cells=10).orderBy("id").toPandas()
    assert assignments.id.tolist() == list(range(20_000))
    assert set(zip(assignments.slot, assignments.shard)) == {
        divmod(i, 5) for i in range(20_000)
    }
    assert np.abs(assignments.corr().to_numpy() - np.eye(3)).max() < 0.03
    assert abs((assignments.shard.diff() == 0).mean() - 1 / 5) < 0.015


def test_communication_matrix_cell_follows_hypergeometric_distribution():
    frequencies = Counter(
        sample_communication_matrix([3, 5, 4], 2, seed)[1, 0] for seed in range(4000)
    )
    for rows_sent in range(6):
        expected = (
            math.comb(6, rows_sent) * math.comb(6, 5 - rows_sent) / math.comb(12, 5)
        )
        assert frequencies[rows_sent] / 4000 == pytest.approx(expected, abs=0.025)


def test_communication_matrix_is_exact_for_100_billion_rows():
    partition_sizes = [0, 1, 10**11, 7 * 10**9]
    matrix = sample_communication_matrix(partition_sizes, 40, seed=-3)
    assert matrix.sum(axis=1).tolist() == partition_sizes
    assert np.ptp(matrix.sum(axis=0)) == 1


def test_write_shards_writes_all_rows(spark, tmp_path):
    write_shards(spark.range(90), str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    shard_sizes_df = written_df.groupBy("shard").agg(count_distinct("id"))
    assert dict(shard_sizes_df.collect()) == {0: 30, 1: 30, 2: 30}


def test_query_computes_size_and_checksum_without_python_udfs(
    spark, corpus, corpus_texts
):
    result_df = document_shards(spark, corpus)
    expected = [
        (len(text.encode()) + 16, zlib.crc32(text.encode())) for text in corpus_texts
    ]
    assert [
        (row["size"], row["text_crc32"]) for row in collect_sorted(result_df)
    ] == expected
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "RDD" not in plan
