"""Write a large number of partition directories to a mounted file system.

Without its native library, Hadoop spawns a process for every file and directory it creates there,
which takes far longer than writing a small file. To avoid this, tasks write directly with Arrow.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from threadlake.runtime import filesystem

# Match how Spark and Hive encode partition values in directory names.
_ESCAPE_CHARS_PATTERN = re.compile(r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_ROW_GROUP_BYTES = 64 << 20
_BUFFER_BYTES = 64 << 10
_PARQUET_OPTIONS = {
    "store_schema": False,
    "write_page_index": True,
    "write_page_checksum": True,
}

# Files this small have one page per column, so a page index cannot skip anything and dictionary
# encoding saves little.
_SMALL_FILE_ROW_THRESHOLD = 1_000
_SMALL_FILE_PARQUET_OPTIONS = _PARQUET_OPTIONS | {
    "write_page_index": False,
    "use_dictionary": False,
}


def write_partitioned_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    cluster_by: Sequence[str] = (),
) -> None:
    """Write `df` as partitioned Parquet to a mounted `path` that does not exist yet.

    The directory appears only once all files are complete. A retried task overwrites its own files.
    """
    spark = df.sparkSession
    batch_id = uuid.uuid4().hex
    path = filesystem.qualified(spark, path)
    staging_path = f"{path.rpartition('/')[0]}/_writing-{batch_id}"
    local_root = filesystem.to_local_path(staging_path)

    def format_partition_dir(column: str, value: str) -> str:
        escaped = _ESCAPE_CHARS_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", value
        )
        return f"{column}={escaped or _HIVE_DEFAULT_PARTITION}"

    def split_by_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys, data = batch.select(partition_by).columns, batch.drop_columns(
                partition_by
            )
            codes = np.array(
                [key.dictionary_encode().indices.to_numpy() for key in keys]
            )
            starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0)).tolist()
            for start, end in pairwise([*starts, len(batch)]):
                values = (key[start].as_py() for key in keys)
                yield os.path.join(
                    local_root, *map(format_partition_dir, partition_by, values)
                ), data[start:end]

    def build_row_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, size_bytes = [], 0
        for batch in batches:
            size_bytes += buffer[-1].nbytes if buffer else 0
            if size_bytes >= _ROW_GROUP_BYTES:
                yield pa.Table.from_batches(buffer)
                buffer, size_bytes = [], 0
            buffer.append(batch)
        yield pa.Table.from_batches(buffer)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        file_name = f"part-{context.partitionId():05d}-{batch_id}.snappy.parquet"
        for partition_dir, slices in groupby(
            split_by_partition(batches), itemgetter(0)
        ):
            os.makedirs(partition_dir, exist_ok=True)
            temp_path = f"{partition_dir}/.{context.taskAttemptId()}"
            row_groups = build_row_groups(b for _, b in slices)
            first_group = next(row_groups)
            options = (
                _PARQUET_OPTIONS
                if len(first_group) > _SMALL_FILE_ROW_THRESHOLD
                else _SMALL_FILE_PARQUET_OPTIONS
            )
            with pa.output_stream(
                temp_path, compression=None, buffer_size=_BUFFER_BYTES
            ) as file:
                with pq.ParquetWriter(file, first_group.schema, **options) as writer:
                    writer.write_table(first_group)
                    for row_group in row_groups:
                        writer.write_table(row_group)
            os.replace(temp_path, f"{partition_dir}/{file_name}")
        yield from ()

    partition_exprs = {
        name: coalesce(col(name).cast("string"), lit("")) for name in partition_by
    }
    sorted_df = df.withColumns(partition_exprs).sortWithinPartitions(
        *partition_by, *cluster_by
    )
    filesystem.make_dirs(spark, staging_path)
    try:
        sorted_df.mapInArrow(write_batches, "nothing boolean").collect()
        filesystem.touch(spark, f"{staging_path}/_SUCCESS")
        filesystem.move(spark, staging_path, path)
    except BaseException:
        filesystem.remove_scratch_dir(spark, staging_path)
        raise
