"""Tests for the external tables over the data lake. All messages are synthetic."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import col, raise_error

from tests.builders import (
    epoch_ts,
    get_parquet_mtimes,
    make_delivery,
    make_df,
    message,
    reaction,
    record,
    is_written_by_arrow,
)
from tests.compare import assert_rows_equal
from threadlake.plans import warehouse
from threadlake.plans.evolution import (
    IncompatibleSchemaError,
    load_with_schema_evolution,
)
from threadlake.plans.load_messages import load_months
from threadlake.runtime.metering import collect_task_metrics
from threadlake.schemas import (
    DELIVERY_SCHEMA,
    MESSAGE_RECORD_SCHEMA,
    SLICE_SCHEMA,
    STRING,
    build_schema,
)
from threadlake.sinks import catalog
from threadlake.sinks.datasets import Dataset
from threadlake.sinks.slices import PartitionedDatasets

JANUARY_RECORDS = [
    record(channel_name="help-desk", reply_count=2, reactions=[reaction("up", "U2")]),
    record(channel_name="desk"),
    record(channel_name="007"),
]


def test_republish_adds_new_partitions_without_modifying_files(spark, lake, database):
    warehouse.write_message_datasets(
        make_df(spark, MESSAGE_RECORD_SCHEMA, JANUARY_RECORDS), lake
    )
    warehouse.publish_message_tables(lake, database)
    february_record = record(channel_name="desk", file_date=date(2021, 2, 1))
    warehouse.write_message_datasets(
        make_df(spark, MESSAGE_RECORD_SCHEMA, [february_record]), lake
    )
    mtimes_before = get_parquet_mtimes(lake.root)
    warehouse.publish_message_tables(lake, database)

    assert get_parquet_mtimes(lake.root) == mtimes_before
    desk_df = spark.sql(
        f"SELECT month FROM {database}.root_messages WHERE channel_name = 'desk'"
    )
    assert_rows_equal(desk_df, [("2021-01",), ("2021-02",)])
    assert_rows_equal(
        warehouse.summarise_tables(spark, database).drop("first_ts", "last_ts"),
        [
            ("root_messages", "help-desk", 1, 2.0),
            ("root_messages", "desk", 2, None),
            ("root_messages", "007", 1, None),
            ("reactions", "help-desk", 1, None),
        ],
    )


def test_packed_lake_avoids_per_channel_files_and_overwrites_only_loaded_slices(
    spark, lake, database
):
    lake.packed()
    root_records = [
        record(channel_name=f"{channel_index:03d}") for channel_index in range(200)
    ]
    replies = [
        record(channel_name=name, parent_user_id="U2") for name in ("007", "008")
    ]
    reacted_record = record(channel_name="007", reactions=[reaction("up", "U2")])
    warehouse.write_message_datasets(
        make_df(
            spark, MESSAGE_RECORD_SCHEMA, [*root_records, *replies, reacted_record]
        ),
        lake,
    )
    assert len(get_parquet_mtimes(lake.root)) == len(warehouse.MESSAGE_TABLES)

    deliveries = [
        make_delivery(month, f"007/2021-0{month}-01.json", [message()] * 3)
        for month in (1, 2)
    ]
    load_months(make_df(spark, DELIVERY_SCHEMA, deliveries), lake)
    warehouse.publish_message_tables(lake, database)
    expected_root_counts = [
        ("root_messages", f"{n:03d}", 6 if n == 7 else 1) for n in range(200)
    ]
    assert_rows_equal(
        warehouse.summarise_tables(spark, database).select(
            "table_name", "channel_name", "row_count"
        ),
        [*expected_root_counts, ("thread_replies", "008", 1)],
    )


def test_datasets_are_written_from_fully_materialized_cache(spark, lake, monkeypatch):
    def get_cached_fractions() -> dict[int, float]:
        storage_info = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {
            rdd.id(): rdd.numCachedPartitions() / rdd.numPartitions()
            for rdd in storage_info
        }

    original_replace = PartitionedDatasets.replace
    cached_before = get_cached_fractions()
    cached_fractions = []
    shuffle_bytes = []

    def spy_replace(*args):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        cached_fractions.extend(
            fraction
            for rdd_id, fraction in get_cached_fractions().items()
            if rdd_id not in cached_before
        )
        shuffle_bytes.append(
            collect_task_metrics(spark, lambda: original_replace(*args)).shuffled_bytes
        )

    monkeypatch.setattr(PartitionedDatasets, "replace", spy_replace)
    rows = [
        record(ts=epoch_ts(n), file_date=date(2021, 1 + n % 12, 1)) for n in range(6000)
    ]
    warehouse.write_message_datasets(
        make_df(spark, MESSAGE_RECORD_SCHEMA, rows), lake.packed()
    )
    assert cached_fractions == [1] and shuffle_bytes == [0]
    assert lake.read("root_messages").count() == len(rows)


def test_publish_infers_schema_only_for_reactions(spark, lake, database, monkeypatch):
    rows = [*JANUARY_RECORDS, record(parent_user_id="U2")]
    warehouse.write_message_datasets(make_df(spark, MESSAGE_RECORD_SCHEMA, rows), lake)
    original_parquet = DataFrameReader.parquet
    read_paths = []

    def spy_parquet(reader, path):
        read_paths.append(path)
        return original_parquet(reader, path)

    monkeypatch.setattr(DataFrameReader, "parquet", spy_parquet)
    warehouse.publish_message_tables(lake, database)
    assert len(read_paths) == 1 and "/clean/reactions/" in read_paths[0]


@pytest.mark.parametrize(("months", "jobs"), [(12, 0), (48, 1)])
def test_parallel_listing_job_runs_only_for_many_partitions(
    spark, lake, database, months, jobs
):
    rows = [
        record(file_date=date(2021 + n // 12, 1 + n % 12, 1)) for n in range(months)
    ]
    warehouse.write_message_datasets(
        make_df(spark, MESSAGE_RECORD_SCHEMA, rows), lake.packed()
    )
    warehouse.publish_message_tables(lake, database)
    metrics = getattr(spark._jvm, "org.apache.spark.metrics.source.HiveCatalogMetrics")
    listing_job_counter = metrics.METRIC_PARALLEL_LISTING_JOB_COUNT()
    count_before = listing_job_counter.getCount()
    summary_df = warehouse.summarise_tables(spark, database)
    assert listing_job_counter.getCount() - count_before == jobs
    assert_rows_equal(
        summary_df.select("table_name", "row_count"), [("root_messages", months)]
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_table_summary_counts_duplicates_and_rows_with_nulls(
    spark, lake, database, copies
):
    rows = [
        record(
            channel_name=None,
            ts=None,
            text=None,
            user=None,
            type=None,
            exported_at=None,
        ),
        record(file_date=None, parent_user_id="U2", reply_count=1, reactions=[]),
        record(ts="soon", reactions=[None, {"name": "up"}, reaction(None, None, "U2")]),
        record(subtype="channel_join"),
    ]
    warehouse.write_message_datasets(
        make_df(spark, MESSAGE_RECORD_SCHEMA, rows * copies), lake.packed()
    )
    warehouse.publish_message_tables(lake, database)
    midnight = "2021-01-01 00:00:00"
    expected = [
        ("root_messages", "", 2, None, None, None),
        ("root_messages", "general", 2, None, None, None),
        ("thread_replies", "general", 2, midnight, midnight, 2.0),
        ("reactions", "general", 4, None, None, None),
    ]
    assert_rows_equal(
        warehouse.summarise_tables(spark, database), expected if copies else []
    )


def test_lake_partitioned_by_channel_cannot_be_packed(spark, lake):
    warehouse.write_message_datasets(
        make_df(spark, MESSAGE_RECORD_SCHEMA, JANUARY_RECORDS), lake
    )
    with pytest.raises(ValueError, match="folder per channel"):
        lake.packed()


def test_table_excludes_replies_removed_by_reload(spark, lake, database):
    reply = message(parent_user_id="U2")
    for file_id, messages in enumerate([[reply], [message()]]):
        delivery = make_delivery(
            file_id, "it's/2021-01-01.json", messages, on_day=file_id
        )
        load_months(make_df(spark, DELIVERY_SCHEMA, [delivery]), lake)
        if file_id == 0:
            warehouse.publish_message_tables(lake, database)
    assert spark.table(f"{database}.thread_replies").isEmpty()
    warehouse.publish_message_tables(lake, database)
    assert spark.table(f"{database}.thread_replies").isEmpty()
    assert spark.table(f"{database}.root_messages").count() == 1


def test_table_update_preserves_data_files_and_rejects_managed_tables(
    spark, tmp_path, database
):
    catalog.create_database(spark, database, str(tmp_path / "warehouse"))
    dataset = Dataset(spark, str(tmp_path / "rows"), SLICE_SCHEMA)
    dataset.replace(make_df(spark, SLICE_SCHEMA, [("a", "2021-01")]))
    catalog.create_or_update_table(f"{database}.rows", dataset)
    catalog.create_or_update_table(
        f"{database}.rows", Dataset(spark, dataset.path, build_schema(month=STRING))
    )
    assert_rows_equal(spark.table(f"{database}.rows"), [("2021-01",)])

    spark.sql(f"CREATE TABLE {database}.managed (n INT) USING parquet")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.create_or_update_table(f"{database}.managed", dataset)


def test_clustered_table_is_sorted_partition_pruned_and_overwritten(
    spark, lake, database
):
    warehouse.publish_clustered_table(
        make_df(spark, MESSAGE_RECORD_SCHEMA, [record()]), lake, database
    )
    unsorted_records = [
        record(channel_name="007", ts=ts)
        for ts in (epoch_ts(5), "99", None, epoch_ts(3))
    ]
    records_df = make_df(
        spark, MESSAGE_RECORD_SCHEMA, JANUARY_RECORDS + unsorted_records
    )
    table_df = warehouse.publish_clustered_table(records_df, lake, database)
    assert_rows_equal(table_df.select(*records_df.columns), records_df)

    table_path = f"{lake.root}/clean/{warehouse.CLUSTERED_TABLE}"
    for relative_path in get_parquet_mtimes(table_path):
        if relative_path.startswith("channel_name=007/"):
            timestamps = (
                pq.ParquetFile(f"{table_path}/{relative_path}").read()["ts"].to_pylist()
            )
            assert timestamps == [None, "99", epoch_ts(0), epoch_ts(3), epoch_ts(5)]
        else:
            with open(f"{table_path}/{relative_path}", "r+b") as data_file:
                data_file.write(b"?" * 10_000)
    # The other partitions were deliberately corrupted, so this read fails unless they are pruned.
    partition_df = table_df.filter(
        (col("channel_name") == "007") & (col("month") == "2021-01")
    )
    assert len(partition_df.collect()) == 1 + len(unsorted_records)


def test_new_clustered_table_uses_arrow_to_avoid_a_subprocess_per_file(
    spark, lake, database
):
    warehouse.publish_clustered_table(
        make_df(spark, MESSAGE_RECORD_SCHEMA, JANUARY_RECORDS), lake, database
    )
    assert is_written_by_arrow(f"{lake.root}/clean/{warehouse.CLUSTERED_TABLE}")


def test_clustered_table_overwrite_is_atomic_and_uses_arrow(spark, lake, database):
    records_df = make_df(spark, MESSAGE_RECORD_SCHEMA, JANUARY_RECORDS)
    table_df = warehouse.publish_clustered_table(records_df, lake, database)
    failing_df = records_df.withColumn("text", raise_error(col("user")).cast("string"))
    with pytest.raises(PySparkException, match="U1"):
        warehouse.publish_clustered_table(failing_df, lake, database)
    assert table_df.count() == len(JANUARY_RECORDS)

    table_df = warehouse.publish_clustered_table(
        make_df(spark, MESSAGE_RECORD_SCHEMA, [record()]), lake, database
    )
    assert_rows_equal(table_df.select("channel_name"), [("general",)])
    assert (
        spark.sql(f"SHOW PARTITIONS {database}.{warehouse.CLUSTERED_TABLE}").count()
        == 1
    )
    assert is_written_by_arrow(f"{lake.root}/clean/{warehouse.CLUSTERED_TABLE}")


def test_schema_evolution_adds_columns_and_rejects_incompatible_types(
    spark, tmp_path, database
):
    catalog.create_database(spark, database, str(tmp_path / "warehouse"))
    table_name = f"{database}.messages"
    path = str(tmp_path / "messages")

    def load_row(columns_ddl: str, *values) -> None:
        df = make_df(
            spark, f"channel_name string, month string, {columns_ddl}", [("a", *values)]
        )
        load_with_schema_evolution(df, table_name, path)

    load_row("replies int", "2021-01", 1)
    january_mtimes = get_parquet_mtimes(path)
    load_row("replies int, locked boolean", "2021-02", 2, True)
    load_row("replies bigint", "2021-03", 2**40)
    loaded_mtimes = get_parquet_mtimes(path)
    with pytest.raises(IncompatibleSchemaError, match="locked"):
        load_row("locked string", "2021-04", "yes")

    assert (
        january_mtimes.items() <= loaded_mtimes.items()
        and get_parquet_mtimes(path) == loaded_mtimes
    )
    assert_rows_equal(
        spark.table(table_name).select("month", "replies", "locked"),
        [("2021-01", 1, None), ("2021-02", 2, True), ("2021-03", 2**40, None)],
    )
