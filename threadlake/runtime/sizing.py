"""DataFrame size estimation for broadcast and partitioning decisions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from threadlake.runtime import footers

_ROW_GROUP_BYTES = 128 << 20
_MIN_SPLIT_BYTES = 4 << 20
_MIN_TASK_BYTES = 128 << 10
_MIN_TASK_ROWS = 25_000
_MAX_TASK_ROWS = 2_000_000


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, derived from input file sizes, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """Whether `rows` stay within the session's `spark.sql.autoBroadcastJoinThreshold`.

    Their size is taken from the files behind them, or from `max_rows` if the caller knows a bound.
    """
    if max_rows is None:
        size_bytes = estimated_bytes(df)
    else:
        size_bytes = max_rows * df._jdf.schema().defaultSize()
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one task reads in a file scan."""
    return spark._jconf.filesMaxPartitionBytes()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few input splits to use the available cores.

    This pays off before expensive per-row work such as parsing. A table with a file or row group
    for every core is returned unchanged, so large inputs are never shuffled.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    num_tasks = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    if num_tasks < 2 or size_bytes >= num_cores * _ROW_GROUP_BYTES:
        return df
    files = df.inputFiles()
    if 2 * len(files) > num_tasks:
        return df
    parquet_files = [file for file in files if file.endswith(".parquet")]
    num_row_groups = sum(
        len(footers.read_row_group_metadata(spark, file)) for file in parquet_files
    )
    num_splits = min(num_row_groups, math.ceil(size_bytes / _MIN_SPLIT_BYTES))
    return df if 2 * num_splits > num_tasks else df.repartition(num_tasks)


def estimate_partition_count(spark: SparkSession, num_rows: int) -> int:
    """Choose a partition count for `num_rows` narrow rows, avoiding tiny or oversized tasks."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / _MIN_TASK_ROWS)
    )
    return max(2, parallelism, math.ceil(num_rows / _MAX_TASK_ROWS))
