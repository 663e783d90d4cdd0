"""Directory layout of the data lake.

raw/         source files as delivered, with their own staging/ and retired/ directories
clean/       the four message and four user datasets
quarantine/  files and records that could not be loaded
logs/        delivery, load and backfill logs
staging/     uncommitted output of an in-progress load
retired/     superseded files of reloaded slices
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from threadlake.runtime import filesystem
from threadlake.schemas import (
    DATE,
    DELIVERY_SCHEMA,
    INT,
    LONG,
    MESSAGE_DATASET_SCHEMAS,
    SLICE_SCHEMA,
    STRING,
    TIMESTAMP,
    USER_DATASET_SCHEMAS,
    build_schema,
    select_fields,
)
from threadlake.sinks.datasets import Dataset, coalesce_small_file_scan
from threadlake.sinks.packed import ClusteredDatasets
from threadlake.sinks.slices import PartitionedDatasets

# Partition by month first so that a monthly job only lists the directories of its own months.
SLICE_COLUMNS = ("month", "channel_name")

RAW_MESSAGES = "message-data"

_PACKED = "_PACKED"

_FILE_SCHEMA = select_fields(DELIVERY_SCHEMA, ("path", "file_id", "content"))
_ROW_COUNTS_SCHEMA = build_schema(**dict.fromkeys(MESSAGE_DATASET_SCHEMAS, LONG))


@dataclass(frozen=True)
class Lake:
    """The datasets under `root`. Set `with_file_dates` to add a `file_date` column to messages."""

    spark: SparkSession
    root: str
    with_file_dates: bool = False

    def _dataset(
        self, relative_path: str, schema: StructType, *partition_by: str
    ) -> Dataset:
        return Dataset(self.spark, f"{self.root}/{relative_path}", schema, partition_by)

    def _is_packed(self, zone: str) -> bool:
        return filesystem.exists(self.spark, f"{self.root}/{zone}/{_PACKED}")

    def _slices(self, zone: str, name: str, schema: StructType) -> Dataset:
        if self._is_packed(zone):
            monthly_dataset = self._dataset(f"{zone}/{name}", schema, "month")
            return replace(monthly_dataset, cluster_by=("channel_name",))
        return self._dataset(f"{zone}/{name}", schema, *SLICE_COLUMNS)

    @property
    def is_packed(self) -> bool:
        """Whether the message datasets are partitioned by month only, so channels share files."""
        return self._is_packed("clean")

    def packed(self) -> Lake:
        """Configure a new lake to partition messages by month and cluster them by channel.

        With thousands of small channels, this avoids a directory, a file and a catalog entry per
        channel and month. The trade-off is that a load rewrites every month it touches in full.
        The raw zone uses the packed layout too, unless it already contains files.
        """
        paths = (self.clean(name).path for name in MESSAGE_DATASET_SCHEMAS)
        if not self.is_packed and any(
            filesystem.exists(self.spark, path) for path in paths
        ):
            raise ValueError(
                f"{self.root} already holds messages in a folder per channel"
            )
        filesystem.touch(self.spark, f"{self.root}/clean/{_PACKED}")
        if not filesystem.exists(self.spark, self.raw_messages.path):
            filesystem.touch(self.spark, f"{self.root}/raw/{_PACKED}")
        return self

    @property
    def raw_messages(self) -> Dataset:
        """The latest delivery of each day file."""
        return self._slices(
            "raw", RAW_MESSAGES, build_schema(DELIVERY_SCHEMA, SLICE_SCHEMA)
        )

    @property
    def raw_folders(self) -> PartitionedDatasets:
        """`raw_messages` wrapped for partition overwrites: per slice, or per month if packed."""
        return PartitionedDatasets(
            self.spark, f"{self.root}/raw", {RAW_MESSAGES: self.raw_messages}
        )

    @property
    def raw_users(self) -> Dataset:
        """The pages of the latest users export."""
        return self._dataset("raw/user-data", _FILE_SCHEMA)

    def clean(self, name: str) -> Dataset:
        """Return a clean dataset named in `MESSAGE_DATASET_SCHEMAS` or `USER_DATASET_SCHEMAS`."""
        if name in USER_DATASET_SCHEMAS:
            return self._dataset(f"clean/{name}", USER_DATASET_SCHEMAS[name])
        extra_fields = (
            {"file_date": DATE} if self.with_file_dates and name == "messages" else {}
        )
        return self._slices(
            "clean",
            name,
            build_schema(MESSAGE_DATASET_SCHEMAS[name], SLICE_SCHEMA, **extra_fields),
        )

    @property
    def message_datasets(self) -> PartitionedDatasets:
        """The four datasets in `MESSAGE_DATASET_SCHEMAS`, which are committed together."""
        datasets = {name: self.clean(name) for name in MESSAGE_DATASET_SCHEMAS}
        datasets_cls = ClusteredDatasets if self.is_packed else PartitionedDatasets
        return datasets_cls(self.spark, self.root, datasets)

    @property
    def damaged_files(self) -> Dataset:
        """Corrupt day files, which are not a valid JSON array of objects."""
        return self._dataset("quarantine/damaged_files", _FILE_SCHEMA)

    @property
    def damaged_user_pages(self) -> Dataset:
        """Corrupt pages of the latest users export, which are not a valid JSON array of objects."""
        return self._dataset("quarantine/damaged_user_pages", _FILE_SCHEMA)

    @property
    def rejected_records(self) -> Dataset:
        """Records from valid day files that have neither a timestamp nor an author."""
        schema = build_schema(path=STRING, file_id=LONG, position=INT, record=STRING)
        return self._dataset("quarantine/rejected_records", schema)

    @property
    def delivery_log(self) -> Dataset:
        """Metadata for every day file delivery received, excluding file content."""
        delivery_schema = select_fields(
            DELIVERY_SCHEMA, ("path", "file_id", "delivered_at")
        )
        return self._dataset(
            "logs/deliveries", build_schema(SLICE_SCHEMA, delivery_schema), "month"
        )

    @property
    def load_log(self) -> Dataset:
        """One row per completed slice load, with its input deliveries and load statistics."""
        stats_schema = build_schema(
            files=LONG, damaged_files=LONG, rejected_records=LONG, notices=LONG
        )
        schema = build_schema(
            SLICE_SCHEMA,
            stats_schema,
            _ROW_COUNTS_SCHEMA,
            file_ids=ArrayType(LONG),
            loaded_at=TIMESTAMP,
        )
        return self._dataset("logs/loads", schema)

    @property
    def backfill_log(self) -> Dataset:
        """The status of every slice processed by a backfill."""
        status_schema = build_schema(SLICE_SCHEMA, status=STRING, files=LONG)
        return self._dataset(
            "logs/backfill", build_schema(status_schema, _ROW_COUNTS_SCHEMA)
        )

    def read(self, name: str) -> DataFrame:
        """Read a clean dataset. Message datasets cannot be read during a commit."""
        if name not in MESSAGE_DATASET_SCHEMAS:
            return self.clean(name).read()
        self.message_datasets.require_settled()
        return coalesce_small_file_scan(self.clean(name).read())
