"""Skew-tolerant top-N, max per key and row numbering that never need a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from threadlake.functions.columns import ColumnOrName
from threadlake.runtime.scratch import stage


def top_n(df: DataFrame, limit: int, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Return the first `limit` rows by `order_by` with a 1-based `rank`, ranking only those."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.withColumn("rank", row_number().over(Window.orderBy(*order_by)))


def top_n_per_group(
    df: DataFrame, group_col: str, limit: int, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first `limit` rows of each group by `order_by`, with a 1-based `rank`.

    Spark also applies the limit before the shuffle, so each task sends at most `limit` rows per
    group regardless of the group's size.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def max_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the greatest tuple of `order_by` values for each key.

    Columns are compared from left to right, with null lowest. Each task partially aggregates its
    rows before the shuffle.
    """
    return (
        df.groupBy(*key_cols)
        .agg(F.max(struct(*order_by)).alias("best"))
        .select(*key_cols, "best.*")
    )


def add_row_numbers(
    df: DataFrame, group_col: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add each row's 0-based `position` in its group, sorted by `order_by`, and the `group_size`.

    A window would sort a whole group in one task. Range partitioning instead splits a large group
    across partitions; each is numbered independently and then offset by the group's row count in
    earlier partitions. `group_col` must not be null, and `order_by` should be unique per group.
    """
    partitioned = stage(
        df.repartitionByRange(group_col, *order_by)
        .sortWithinPartitions(group_col, *order_by)
        .withColumns(
            {"_piece": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_sizes = partitioned.groupBy(group_col, "_piece").agg(
        count("*").alias("size"), F.min("_serial").alias("first_serial")
    )
    group_window = Window.partitionBy(group_col)
    rows_before = F.sum("size").over(group_window.orderBy("_piece")) - col("size")
    offsets = partition_sizes.select(
        group_col,
        "_piece",
        (rows_before - col("first_serial")).alias("_shift"),
        F.sum("size").over(group_window).alias("group_size"),
    )
    position = (col("_serial") + col("_shift")).alias("position")
    return partitioned.join(offsets, [group_col, "_piece"]).select(
        *df.columns, position, "group_size"
    )
