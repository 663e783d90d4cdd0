"""Tests that joins and rankings stay correct and balanced when a hot key has a third of the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, spark_partition_id, when

from tests.builders import make_df
from tests.compare import assert_rows_equal
from threadlake.operators.joins import lookup, may_match, with_group_totals
from threadlake.operators.ranking import (
    max_per_key,
    add_row_numbers,
    top_n,
    top_n_per_group,
)
from threadlake.runtime.session import settings

NUM_ROWS = 24_000


@pytest.fixture
def skewed(spark) -> DataFrame:
    key = when(col("id") % 3 == 0, "hot").when(
        col("id") % 100 > 0, F.hex(col("id") % 997)
    )
    return spark.range(NUM_ROWS, numPartitions=16).withColumn("key", key)


@pytest.fixture
def details(spark) -> DataFrame:
    rows = [(f"{number:X}", number) for number in range(900)]
    return make_df(
        spark, "key string, detail int", [*rows, ("hot", -1), ("1", -2), (None, -3)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, details, without_broadcasts, how):
    assert_rows_equal(
        lookup(skewed, details, "key", how), skewed.join(details, "key", how)
    )


@pytest.mark.parametrize("counted", [False, True])
def test_salted_lookup_spreads_hot_key_across_partitions(
    spark, skewed, details, without_broadcasts, counted
):
    lookup_kwargs = (
        {"keys_from": skewed.groupBy("key").count(), "weight": "count"}
        if counted
        else {}
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup(skewed, details, "key", **lookup_kwargs)
        partition_counts = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < NUM_ROWS / 4


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark, skewed):
    candidates_df = may_match(skewed, spark.range(0, NUM_ROWS, 10), ["id"]).filter(
        "may_match"
    )
    assert (
        candidates_df.filter("id % 10 = 0").count()
        == NUM_ROWS / 10
        > 0.99 * candidates_df.count()
    )


def test_lookup_rejects_join_types_incompatible_with_salting(skewed, details):
    with pytest.raises(ValueError, match="full"):
        lookup(skewed, details, "key", "full")


@pytest.mark.parametrize("max_groups", [1_000, 10**12], ids=["broadcast", "salted"])
def test_group_totals_match_window_aggregate(skewed, max_groups):
    df = skewed.dropna()
    totals_df = with_group_totals(df, ["key"], [F.sum("id").alias("total")], max_groups)
    expected_df = df.withColumn("total", F.sum("id").over(Window.partitionBy("key")))
    assert_rows_equal(totals_df.select(*expected_df.columns), expected_df)


def test_row_numbers_are_consecutive_when_group_spans_partitions(spark, skewed):
    df = skewed.dropna()
    window = Window.partitionBy("key")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = add_row_numbers(df, "key", [desc("id")])
    position = row_number().over(window.orderBy(desc("id"))) - 1
    assert_rows_equal(numbered_df, df.select("*", position, count("*").over(window)))


def test_top_n_breaks_ties_and_limits_rows(spark):
    counts = [("a", "y", 2), ("a", "x", 2), ("b", "z", 1)]
    df = make_df(spark, "group string, name string, n int", counts)
    order_by = [desc("n"), "name"]
    assert_rows_equal(top_n(df, 2, order_by), [("a", "x", 2, 1), ("a", "y", 2, 2)])
    assert_rows_equal(
        top_n_per_group(df, "group", 1, order_by), [("a", "x", 2, 1), ("b", "z", 1, 1)]
    )


def test_max_per_key_ranks_nulls_lowest(spark):
    rows = [("a", None, "z"), ("a", 1, None), ("a", 1, "b"), ("b", None, None)]
    versions_df = make_df(spark, "id string, updated int, name string", rows)
    result_df = max_per_key(versions_df, ["id"], ["updated", "name"])
    assert_rows_equal(result_df, [("a", 1, "b"), ("b", None, None)])
