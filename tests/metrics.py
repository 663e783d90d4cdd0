"""Test helper for measuring the input and shuffle metrics of Spark jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from threadlake.runtime.metering import TaskMetrics, collect_task_metrics


def measure_usage(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> TaskMetrics:
    """Return the total task metrics of all jobs run to build and fully evaluate a DataFrame."""
    return collect_task_metrics(
        spark, lambda: build_df().write.format("noop").mode("append").save()
    )
