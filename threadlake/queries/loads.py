"""Queries that ingest delivered files into the data lake and warehouse tables."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from threadlake.operators.messages import drop_notices
from threadlake.plans import load_messages, raw_zone, upserts, warehouse
from threadlake.plans.backfill import backfill
from threadlake.plans.erasure import Archive
from threadlake.plans.evolution import load_with_schema_evolution
from threadlake.plans.load_users import load_users, report_damage
from threadlake.queries.workspace import (
    move_columns_to_front,
    create_scratch_lake,
    generate_unique_name,
)
from threadlake.runtime.scratch import checkpoint, stage
from threadlake.schemas import BOOLEAN, INT, MESSAGE_SCHEMA, SLICE_KEY, build_schema
from threadlake.sinks import catalog
from threadlake.sources.day_files import (
    day_files,
    file_date,
    parse_records,
    read_records,
)
from threadlake.sources.deliveries import split_lines
from threadlake.sources.export import Export
from threadlake.sources.user_files import parse_pages, explode_users

# Date range for backfilling the monthly message load.
BACKFILL_START = date(2020, 10, 22)
BACKFILL_END = date(2022, 4, 22)

# Cutoff time for the first of two consecutive runs of an incremental job.
FIRST_RUN_AT = datetime(2021, 10, 1, tzinfo=UTC)

# Message schema versions as (first month, last month, schema); both months are inclusive.
SCHEMA_HISTORY = (
    ("0001-01", "2021-02", MESSAGE_SCHEMA),
    ("2021-03", "2021-06", build_schema(MESSAGE_SCHEMA, reply_users_count=INT)),
    (
        "2021-07",
        "9999-12",
        build_schema(MESSAGE_SCHEMA, reply_users_count=INT, is_locked=BOOLEAN),
    ),
)


def read_message_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest delivery of each daily file, taking channel and date from its path."""
    return read_records(Export(spark, folder).message_files)


def raw_zone_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land the daily files unchanged in the raw zone and return its manifest."""
    lake = create_scratch_lake(spark)
    raw_zone.land_files(day_files(Export(spark, folder).message_files), lake)
    return raw_zone.build_manifest(lake)


def users_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the users export, register its four tables and return the users table."""
    lake = create_scratch_lake(spark)
    database = generate_unique_name()
    load_users(Export(spark, folder).user_files, lake)
    warehouse.publish_user_tables(lake, database)
    return spark.table(catalog.table_name(database, "users"))


def read_user_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the users export line by line, so a malformed line drops only its own records."""
    parsed_lines = stage(parse_pages(split_lines(Export(spark, folder).user_files)))
    report_damage(parsed_lines, create_scratch_lake(spark))
    return explode_users(parsed_lines)


def messages_month_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every channel and month into the four message datasets and return the messages."""
    lake = create_scratch_lake(spark)
    load_messages.load_months(Export(spark, folder).message_files, lake)
    return move_columns_to_front(lake.read("messages"), *SLICE_KEY)


def requested_slices_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the requested channel-month partitions and return their root messages."""
    export = Export(spark, folder)
    lake = create_scratch_lake(spark)
    load_messages.load_requests(
        export.table("load_requests"), export.message_files, lake
    )
    return move_columns_to_front(lake.read("root_messages"), *SLICE_KEY)


def messages_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the monthly load for all channels and return each partition's load status."""
    deliveries = Export(spark, folder).message_files
    return backfill(
        deliveries, create_scratch_lake(spark), BACKFILL_START, BACKFILL_END
    )


def redelivered_slices_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Load files delivered before `FIRST_RUN_AT`, then later changes, and compare partitions."""
    deliveries = Export(spark, folder).message_files
    lake = create_scratch_lake(spark)

    def load_and_count(files: DataFrame, loaded_col: str, count_col: str) -> DataFrame:
        report = load_messages.load_changes(files, lake)
        counts = (
            lake.read("messages").groupBy(*SLICE_KEY).agg(count("*").alias(count_col))
        )
        loaded_partitions = report.select(*SLICE_KEY, lit(True).alias(loaded_col))
        return loaded_partitions.join(counts, list(SLICE_KEY), "full")

    initial_deliveries = deliveries.filter(col("delivered_at") < FIRST_RUN_AT)
    first_run = checkpoint(
        load_and_count(initial_deliveries, "in_first", "messages_before")
    )
    second_run = load_and_count(deliveries, "in_second", "messages_after")
    action = (
        when(col("in_second").isNull(), "kept")
        .when(col("in_first").isNull(), "added")
        .otherwise("reloaded")
    )
    joined = first_run.join(second_run, list(SLICE_KEY), "full").fillna(0)
    return joined.select(
        *SLICE_KEY, action.alias("action"), "messages_before", "messages_after"
    )


def messages_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert messages in two batches split at `FIRST_RUN_AT` and return the latest versions."""
    records = Export(spark, folder).records
    lake = create_scratch_lake(spark)
    is_first_batch = col("exported_at") < FIRST_RUN_AT
    upserts.merge_messages(records.filter(is_first_batch), lake)
    upserts.merge_messages(records.filter(~is_first_batch), lake)
    return upserts.latest_messages_table(lake).read()


def users_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the incoming users export into the stored users, keeping each user's latest record."""
    export = Export(spark, folder)
    lake = create_scratch_lake(spark)
    upserts.seed_users_table(export.users, lake)
    upserts.merge_users(export.user_files, lake)
    return upserts.latest_users_table(lake).read()


def closed_accounts_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Store messages and users, erase the closed accounts from both and return the messages."""
    export = Export(spark, folder)
    archive = Archive(spark, create_scratch_lake(spark).root)
    archive.store(export.records, export.users)
    archive.erase_closed_accounts()
    return archive.read("messages")


def schema_evolution_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load each month with its schema version into one table, adding columns as they appear."""
    lake = create_scratch_lake(spark)
    database = generate_unique_name()
    raw_zone.land_files(day_files(Export(spark, folder).message_files), lake)
    files = lake.raw_messages.read().withColumn("file_date", file_date())
    root = lake.root
    table = catalog.table_name(database, "messages")
    catalog.create_database(spark, database, f"{root}/warehouse")
    for first_month, last_month, schema in SCHEMA_HISTORY:
        batch = files.filter(col("month").between(first_month, last_month))
        load_with_schema_evolution(
            drop_notices(parse_records(batch, schema)), table, f"{root}/evolving"
        )
    return spark.table(table).select(
        *SLICE_KEY, "ts", "user", "reply_count", "reply_users_count", "is_locked"
    )


def warehouse_tables_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the root message, reply and reaction tables and summarise them per channel."""
    lake = create_scratch_lake(spark).packed()
    database = generate_unique_name()
    warehouse.write_message_datasets(Export(spark, folder).records, lake)
    warehouse.publish_message_tables(lake, database)
    return warehouse.summarise_tables(spark, database)


def messages_partition_and_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Partition messages by channel and month, sort by timestamp and summarise each partition."""
    table = warehouse.publish_clustered_table(
        Export(spark, folder).records,
        create_scratch_lake(spark),
        generate_unique_name(),
    )
    return warehouse.summarise_partitions(table)
