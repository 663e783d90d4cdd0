"""Backfill a streaming job's tables by replaying an archived table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from threadlake.runtime import filesystem
from threadlake.runtime.scratch import stage_files
from threadlake.runtime.session import settings
from threadlake.runtime.sizing import estimate_partition_count, get_shuffle_partitions
from threadlake.streaming.base import StreamJob


def replay(job: StreamJob, archive_path: str, batches: int = 3) -> DataFrame:
    """Stream the Parquet table at `archive_path` through a new job in about `batches` micro-batches.

    A file source cannot split a file across batches, so a table with too few files is first staged
    as smaller files, without the job's unused columns. Otherwise it is read in place.
    """
    spark = job.spark
    archive_df = spark.read.schema(job.source_schema).parquet(archive_path)
    row_count = archive_df.count()
    num_tasks = estimate_partition_count(spark, row_count // batches)
    if filesystem.count_input_files(archive_df) < max(2, batches):
        archive_path = stage_files(
            archive_df.drop(*job.unused_columns),
            math.ceil(row_count / batches / num_tasks),
        )
        archive_df = spark.read.schema(job.source_schema).parquet(archive_path)
    files_per_batch = math.ceil(filesystem.count_input_files(archive_df) / batches)
    # The number of state partitions is fixed when a stream first starts. When each row holds a
    # whole file, the row count is too poor an estimate of the workload to size them by.
    num_partitions = (
        num_tasks
        if job.has_narrow_rows
        else max(num_tasks, get_shuffle_partitions(spark))
    )
    with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        query = job.start(archive_path, f"{job.target}/checkpoint", files_per_batch)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return job.result()
