"""Ingest day files into the four message datasets as they are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlake.plans import raw_zone
from threadlake.plans.lake import Lake
from threadlake.plans.load_messages import load_landed
from threadlake.schemas import DELIVERY_SCHEMA, SLICE_KEY
from threadlake.sources.day_files import day_files
from threadlake.streaming.base import StreamJob


class FileIngestJob(StreamJob):
    """Keep the lake at `target` in sync with the latest delivery of each day file.

    Each micro-batch is landed in the raw zone and the affected slices are rebuilt from there, so
    the warehouse can publish this lake like any other. A delivery overwrites the rows for its path
    even if it is corrupt or empty. Both steps are idempotent, so a batch is safe to retry.
    """

    source_schema = DELIVERY_SCHEMA
    has_narrow_rows = False

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        self.lake = Lake(spark, target, with_file_dates=True)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return day_files(stream_df)

    def store(self, batch_df: DataFrame, version: int) -> None:
        lake = Lake(batch_df.sparkSession, self.target, with_file_dates=True)
        raw_zone.land_files(batch_df, lake)
        load_landed(batch_df.select(*SLICE_KEY), lake, clear_emptied=True)

    def read(self, name: str) -> DataFrame:
        """Read the current rows of one of the four message datasets."""
        return self.lake.read(name).drop("month")

    def result(self) -> DataFrame:
        return self.read("messages")
