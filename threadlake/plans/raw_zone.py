"""The raw zone, which stores the latest delivery of each day file unmodified, even if corrupt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count, lit, octet_length, sha2

from threadlake.operators.ranking import max_per_key
from threadlake.plans.lake import SLICE_COLUMNS, RAW_MESSAGES, Lake
from threadlake.runtime import filesystem
from threadlake.runtime.scratch import stage
from threadlake.schemas import SLICE_KEY
from threadlake.sources.day_files import DELIVERY_KEY, filter_deliveries_by_key

_OBJECT_PREFIX = "raw/message-data/"


def land_files(files: DataFrame, lake: Lake) -> None:
    """Upsert `day_files` into the raw zone, keeping the latest delivery for each path.

    Changes are detected from the delivery log of the incoming months, without reading file
    contents. Only changed slices are rewritten, and their other files are preserved, so `files` may
    contain just the new deliveries. In a packed raw zone, the affected months are fully rewritten.
    """
    lake.raw_folders.finish()
    incoming_df = files.select(*lake.delivery_log.schema.names)
    is_initial_load = not filesystem.exists(lake.spark, lake.delivery_log.path)
    logged_df = lake.delivery_log.read_partitions(
        [] if is_initial_load else _collect_months(incoming_df)
    )
    combined_df = incoming_df.withColumn("landed", lit(False)).unionByName(
        logged_df.withColumn("landed", lit(True))
    )
    latest_df = max_per_key(
        combined_df, [*SLICE_KEY, "path"], ["delivered_at", "file_id", "landed"]
    )
    changes = stage(latest_df.filter(~col("landed")))
    if not changes.isEmpty():
        _rewrite_partitions(files, changes, lake)
    # Write the log last so that an interrupted run is redone on retry.
    unlogged_df = incoming_df.join(logged_df, list(DELIVERY_KEY), "anti")
    if is_initial_load or not unlogged_df.isEmpty():
        lake.delivery_log.append(unlogged_df)


def _rewrite_partitions(files: DataFrame, changes: DataFrame, lake: Lake) -> None:
    """Rewrite the partitions affected by `changes`, upserting the matching rows of `files`."""
    raw_dataset = lake.raw_messages
    updates_df = filter_deliveries_by_key(files, changes).select(
        *raw_dataset.schema.names
    )
    if raw_dataset.partition_by == SLICE_COLUMNS:
        existing_df = read_raw_files(lake, changes)
    else:
        existing_df = raw_dataset.read_partitions(_collect_months(changes))
    merged_df = updates_df.unionByName(existing_df.join(changes, "path", "anti"))
    lake.raw_folders.replace(
        {RAW_MESSAGES: merged_df.hint("rebalance", *raw_dataset.partition_by)}
    )


def read_raw_files(lake: Lake, slices: DataFrame) -> DataFrame:
    """Read the raw files for `slices`. Each slice has at most 31 files.

    Only the matching month partitions are listed, and only the matching channels are scanned.
    """
    lake.raw_folders.require_settled()
    if not filesystem.exists(lake.spark, lake.raw_messages.path):
        return lake.raw_messages.read()
    slices = stage(slices.select(*SLICE_KEY).distinct())
    months = _collect_months(slices)
    # Dynamic partition pruning only applies if the other side of the join has a filter.
    filtered_slices = slices.filter(col("month").isin(months))
    return lake.raw_messages.read_partitions(months).join(
        filtered_slices, list(SLICE_KEY), "semi"
    )


def _collect_months(df: DataFrame) -> list[str]:
    return [row.month for row in df.select("month").distinct().collect()]


def build_manifest(lake: Lake) -> DataFrame:
    """Return the size and checksum of every stored file, with the delivery count for its path."""
    lake.raw_folders.require_settled()
    delivery_counts = (
        lake.delivery_log.read().groupBy("path").agg(count("*").alias("deliveries"))
    )
    file_stats = lake.raw_messages.read().select(
        *SLICE_KEY,
        *DELIVERY_KEY,
        octet_length("content").cast("long").alias("size_bytes"),
        sha2("content", 256).alias("sha256"),
    )
    object_name = concat(lit(_OBJECT_PREFIX), "path").alias("object_name")
    return file_stats.join(delivery_counts, "path").select(
        object_name, *SLICE_KEY, "file_id", "deliveries", "size_bytes", "sha256"
    )
