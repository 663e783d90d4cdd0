"""Publish the lake's clean datasets as external warehouse tables."""

from __future__ import annotations

import uuid
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, spark_partition_id

from threadlake.functions.times import epoch_to_timestamp
from threadlake.operators.messages import DATASET_BUILDERS, with_month, drop_notices
from threadlake.plans.lake import Lake
from threadlake.runtime import filesystem
from threadlake.runtime.scratch import stage
from threadlake.runtime.session import cached, run_concurrently, settings
from threadlake.schemas import DOUBLE, SLICE_KEY, USER_DATASET_SCHEMAS, build_schema
from threadlake.sinks import catalog
from threadlake.sinks.datasets import Dataset, many_partitions_conf

MESSAGE_TABLES = ("root_messages", "thread_replies", "reactions")
CLUSTERED_TABLE = "messages_clustered"

_LISTING_THRESHOLD = "spark.sql.sources.parallelPartitionDiscovery.threshold"


def write_message_datasets(records: DataFrame, lake: Lake) -> None:
    """Build the `MESSAGE_TABLES` datasets from raw records and write them together.

    Every channel-month in `records` is overwritten, so each must be complete. Records are shuffled
    once, before reactions are exploded. The `messages` dataset is also written if it exists.
    """
    has_messages = filesystem.exists(lake.spark, lake.clean("messages").path)
    dataset_names = DATASET_BUILDERS if has_messages else MESSAGE_TABLES
    partition_cols = lake.clean("messages").partition_by
    rebalanced_df = with_month(drop_notices(records)).hint("rebalance", *partition_cols)
    with many_partitions_conf(lake.spark), cached(rebalanced_df):
        # AQE materialises the whole cache before returning a row. Trigger that up front, or each
        # write will try to populate the cache and recompute or refetch the same blocks.
        rebalanced_df.select("month").first()
        datasets = {
            name: DATASET_BUILDERS[name](rebalanced_df, "month")
            for name in dataset_names
        }
        lake.message_datasets.replace(datasets)


def publish(lake: Lake, database: str) -> None:
    """Create or update the four user tables and the three message tables."""
    publish_user_tables(lake, database)
    publish_message_tables(lake, database)


def publish_message_tables(lake: Lake, database: str) -> None:
    """Create or update the `MESSAGE_TABLES` and register all written partitions.

    Root messages and replies use declared schemas. The reactions schema is inferred from its files.
    """
    lake.message_datasets.require_settled()
    _create_database(lake, database)

    def publish_table(name: str) -> None:
        declared_dataset, schema = lake.clean(name), None
        if name != "reactions":
            schema = build_schema(declared_dataset.schema, reply_count=DOUBLE)
            declared_dataset = replace(declared_dataset, schema=schema)
        dataset = (
            Dataset.discover(lake.spark, declared_dataset.path, schema)
            or declared_dataset
        )
        catalog.create_or_update_table(catalog.table_name(database, name), dataset)

    run_concurrently(
        lake.spark, [partial(publish_table, name) for name in MESSAGE_TABLES]
    )


def publish_user_tables(lake: Lake, database: str) -> None:
    """Create or update a table for the users dataset and for each of its subsets."""
    _create_database(lake, database)

    def publish_table(name: str) -> None:
        catalog.create_or_update_table(
            catalog.table_name(database, name), lake.clean(name)
        )

    run_concurrently(
        lake.spark, [partial(publish_table, name) for name in USER_DATASET_SCHEMAS]
    )


def summarise_tables(spark: SparkSession, database: str) -> DataFrame:
    """Return per-channel statistics for each of the `MESSAGE_TABLES`, read through the catalog."""

    def summarise_table(name: str) -> DataFrame:
        table_df = spark.table(catalog.table_name(database, name))
        agg_exprs = [count("*").alias("row_count")]
        if name != "reactions":
            agg_exprs += [
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                F.sum("reply_count").alias("stated_replies"),
            ]
        labelled_df = _restore_empty_channel(table_df).withColumn(
            "table_name", lit(name)
        )
        return labelled_df.groupBy("table_name", "channel_name").agg(*agg_exprs)

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    # Keep the session's listing threshold. The catalog returns all partition paths at once, so a
    # parallel listing job only pays off when there are many of them.
    listing_conf = {_LISTING_THRESHOLD: spark.conf.get(_LISTING_THRESHOLD)}
    with many_partitions_conf(spark), settings(spark, listing_conf):
        return stage(reduce(union_by_name, map(summarise_table, MESSAGE_TABLES)))


def publish_clustered_table(records: DataFrame, lake: Lake, database: str) -> DataFrame:
    """Overwrite and return the table of unmodified messages, partitioned by channel and month.

    Large partitions are split into sorted files that each cover a range of the derived `sent_at`
    column, so a query over a few hours benefits from file skipping as well as partition pruning.
    """
    messages_df = with_month(drop_notices(records)).withColumn(
        "sent_at", epoch_to_timestamp("ts")
    )
    path = f"{lake.root}/clean/{CLUSTERED_TABLE}"
    dataset = Dataset(
        lake.spark, path, messages_df.schema, SLICE_KEY, cluster_by=("sent_at",)
    )
    # Salt with the input partition ID so range partitioning can split rows that share a timestamp.
    salted_df = messages_df.withColumn("origin", spark_partition_id())
    _replace_clustered(
        dataset, salted_df.repartitionByRange(*SLICE_KEY, "sent_at", "origin"), lake
    )
    _create_database(lake, database)
    table_name = catalog.table_name(database, CLUSTERED_TABLE)
    catalog.create_or_update_table(table_name, dataset)
    return lake.spark.table(table_name)


def summarise_partitions(clustered_df: DataFrame) -> DataFrame:
    """Return the message count, author count and time range per clustered table partition."""
    by_partition = _restore_empty_channel(clustered_df).groupBy(*SLICE_KEY)
    summary_df = by_partition.agg(
        count("*").alias("messages"),
        count_distinct("user").alias("authors"),
        F.min("sent_at").alias("first_at"),
        F.max("sent_at").alias("last_at"),
    )
    with many_partitions_conf(clustered_df.sparkSession):
        return stage(summary_df)


def _replace_clustered(dataset: Dataset, partitioned_df: DataFrame, lake: Lake) -> None:
    """Overwrite the clustered dataset.

    Writing to a new directory is faster, so reruns write to staging and swap it in, moving the
    entire old directory to `retired`.
    """
    spark, run_id = lake.spark, uuid.uuid4().hex
    if not filesystem.exists(spark, dataset.path):
        dataset.replace(partitioned_df, arranged=True)
        return
    staging_dataset = replace(dataset, path=f"{lake.root}/staging/{run_id}")
    try:
        staging_dataset.replace(partitioned_df, arranged=True)
    except BaseException:
        filesystem.remove_scratch_dir(spark, staging_dataset.path)
        raise
    filesystem.move(
        spark, dataset.path, f"{lake.root}/retired/{run_id}/{CLUSTERED_TABLE}"
    )
    filesystem.move(spark, staging_dataset.path, dataset.path)


def _restore_empty_channel(df: DataFrame) -> DataFrame:
    """Restore empty channel names, since Spark reads empty partition values back as null."""
    return df.fillna({"channel_name": ""})


def _create_database(lake: Lake, database: str) -> None:
    catalog.create_database(lake.spark, database, f"{lake.root}/warehouse")
