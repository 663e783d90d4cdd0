"""Read and write Parquet datasets with an explicit schema."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from threadlake.runtime import filesystem
from threadlake.runtime.scratch import checkpoint
from threadlake.runtime.session import run_concurrently, create_empty_df, settings
from threadlake.runtime.sizing import estimated_bytes, get_max_partition_bytes
from threadlake.schemas import STRING, build_schema
from threadlake.sinks import small_files

# Estimated cost of opening a file, used when packing small files into scan tasks.
_OPEN_COST_BYTES = 64 << 10


def many_partitions_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Tune the session for a block that writes, lists or reads many partition directories.

    Adaptive execution splits large partitions across tasks, but must not coalesce small ones into
    a single task, because their write cost is per file rather than per byte. Partition discovery
    lists all months in one job with a task per core, not one job per month with a task per
    directory. Each scan task reads hundreds of small files to amortize task startup overhead.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
            "spark.sql.files.openCostInBytes": str(_OPEN_COST_BYTES),
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "8",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores),
        },
    )


def coalesce_small_file_scan(df: DataFrame) -> DataFrame:
    """Coalesce a small-file scan to the task count it would get under `many_partitions_conf`.

    This takes effect even if the scan is executed outside that context.
    """
    spark = df.sparkSession
    size_bytes = (
        estimated_bytes(df) + filesystem.count_input_files(df) * _OPEN_COST_BYTES
    )
    num_tasks = math.ceil(size_bytes / get_max_partition_bytes(spark))
    return df.coalesce(max(num_tasks, spark.sparkContext.defaultParallelism))


@dataclass(frozen=True)
class Dataset:
    """Parquet files at `path`, partitioned by `partition_by` and sorted within by `cluster_by`.

    The schema includes the partition columns, so a channel named `2021` is read back as a string.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()

    @classmethod
    def discover(
        cls, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> Dataset | None:
        """Infer a dataset from the Parquet files at `path`, or return None if there are none.

        If `schema` is given, only the partition columns are discovered and no file is opened.
        """
        directory, partition_by = path, []
        while partition_dirs := filesystem.glob(spark, f"{directory}/*=*"):
            directory = partition_dirs[-1]
            partition_by.append(directory.rpartition("/")[2].partition("=")[0])
        if not filesystem.glob(spark, f"{directory}/*.parquet"):
            return None
        if schema is None:
            file_schema = spark.read.parquet(directory).schema
            schema = build_schema(file_schema, **dict.fromkeys(partition_by, STRING))
        return cls(spark, path, schema, tuple(partition_by))

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if nothing has been written yet."""
        return self.read_partitions()

    def read_partitions(self, *partition_values: Collection[str] | None) -> DataFrame:
        """Read the partitions matching the given values of the leading partition columns.

        None matches any value. Directories of other partitions are not listed.
        """
        utils_class = "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
        pattern = filesystem.literally(self.path)
        for column, values in zip(self.partition_by, partition_values):
            escaped = values and list(
                map(getattr(self.spark._jvm, utils_class).escapePathName, values)
            )
            pattern += f"/{column}={filesystem.build_glob_pattern(escaped)}"
        if not filesystem.has_glob_match(self.spark, pattern):
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        with self._tuned():
            return reader.parquet(pattern).select(*self.schema.names)

    def _tuned(self) -> AbstractContextManager[None]:
        return many_partitions_conf(self.spark) if self.partition_by else nullcontext()

    def replace(self, rows: DataFrame, arranged: bool = False) -> None:
        """Overwrite the entire dataset with `rows`.

        Set `arranged` to skip the shuffle if the rows of each partition are already co-located.
        """
        self._write(rows, "overwrite", "static", arranged)

    def replace_partitions(self, rows: DataFrame, arranged: bool = False) -> None:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite).

        New files are written to a hidden staging directory and moved in once all are complete.
        """
        self._write(rows, "overwrite", "dynamic", arranged)

    def append(self, rows: DataFrame) -> None:
        """Append `rows` to the dataset."""
        self._write(rows, "append")

    def append_new(self, rows: DataFrame, key_columns: Sequence[str]) -> None:
        """Append rows whose key is not stored yet. If none, an existing dataset is left as is."""
        if not filesystem.exists(self.spark, self.path):
            self.append(rows)
            return
        new_df = checkpoint(
            conform_to_schema(rows, self.schema).join(
                self.read(), list(key_columns), "anti"
            )
        )
        if not new_df.isEmpty():
            self.append(new_df)

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        overwrite_mode: str = "static",
        arranged: bool = False,
    ) -> None:
        rows = conform_to_schema(rows, self.schema)
        if self.partition_by and not arranged:
            rows = rows.hint("rebalance", *self.partition_by)
        if len(self.partition_by) > 1 and self._is_new_and_mounted():
            with self._tuned():
                small_files.write_partitioned_parquet(
                    rows, self.path, self.partition_by, self.cluster_by
                )
            return
        if self.cluster_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.cluster_by)
        with self._tuned():
            writer = (
                filesystem.create_parquet_writer(rows)
                .mode(mode)
                .option("partitionOverwriteMode", overwrite_mode)
            )
            writer.partitionBy(*self.partition_by).parquet(self.path)

    def _is_new_and_mounted(self) -> bool:
        path = filesystem.qualified(self.spark, self.path)
        return bool(filesystem.to_local_path(path)) and not filesystem.exists(
            self.spark, path
        )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` in order, casting those whose type differs."""
    rows = rows.select(*schema.names)
    casts = {
        expected.name: col(expected.name).cast(expected.dataType)
        for actual, expected in zip(rows.schema, schema, strict=True)
        if actual.dataType.simpleString() != expected.dataType.simpleString()
    }
    return rows.withColumns(casts) if casts else rows


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to `path`, overwriting any previous output, and read the result back."""
    dataset = Dataset(rows.sparkSession, path, rows.schema)
    dataset.replace(rows)
    return dataset.read()


def save_all(tables: Mapping[str, DataFrame], output_dir: str) -> dict[str, DataFrame]:
    """Concurrently `save` each table under its name in `output_dir`."""
    writes = [partial(save, df, f"{output_dir}/{name}") for name, df in tables.items()]
    spark = next(iter(tables.values())).sparkSession
    return dict(zip(tables, run_concurrently(spark, writes), strict=True))
