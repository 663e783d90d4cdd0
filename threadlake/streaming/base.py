"""Base class for streaming jobs: file source, checkpointing and exactly-once table updates."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from threadlake.runtime import filesystem, scratch
from threadlake.runtime.session import settings
from threadlake.schemas import MESSAGE_RECORD_SCHEMA
from threadlake.sinks.versioned import VersionedTable

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A job that merges incoming Parquet files into tables under `target`.

    Micro-batch n is committed as version n of each table and depends only on earlier versions. When
    Spark retries a batch after a restart, only the missing versions are therefore written.
    Input files follow `source_schema` but may omit the job's `unused_columns`.
    """

    source_schema: StructType = MESSAGE_RECORD_SCHEMA
    unused_columns: tuple[str, ...] = ()
    output_mode = "append"
    has_narrow_rows = True

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.spark = spark
        self.target = target

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformation. Each output micro-batch is passed to `store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, version: int) -> None:
        """Commit one micro-batch as `version` of the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self,
        source: str,
        checkpoint: str,
        files_per_batch: int = 1_000,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume streaming from the `source` directory.

        With a trigger `interval` such as `5 minutes`, the job keeps polling for new files. Without
        one, it processes the available files and stops. State never expires, so it is kept in
        RocksDB on the executors' disks rather than in memory.
        """
        has_offsets = filesystem.exists(self.spark, f"{checkpoint}/offsets")
        if not has_offsets and filesystem.exists(self.spark, f"{self.target}/tables"):
            raise ValueError(
                f"{self.target} was written with another checkpoint than {checkpoint}"
            )
        reader = self.spark.readStream.schema(self.source_schema)
        stream_df = reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            filesystem.require_exists(self.spark, source)
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store_and_tidy)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
        )
        with settings(self.spark, _ROCKSDB_STATE_STORE_CONF):
            return writer.start()

    def _store_and_tidy(self, batch_df: DataFrame, version: int) -> None:
        with scratch.scope(self.spark):
            self.store(batch_df, version)

    def _table(
        self,
        name: str,
        schema: StructType,
        key: tuple[str, ...] = (),
        bucket_by: str | None = None,
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.target}/tables/{name}", schema, key, bucket_by
        )
