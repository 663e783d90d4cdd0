"""Test scan and task counts when reading small files from the lake. All rows are synthetic."""

from __future__ import annotations

from pyspark.sql.functions import udf

from tests.builders import make_delivery, make_df, message, write_export
from tests.compare import assert_rows_equal
from threadlake.plans import dashboard
from threadlake.plans.load_messages import load_months
from threadlake.plans.reconciliation import reconcile
from threadlake.queries.charts import export_to_dashboard
from threadlake.queries.loads import requested_slices_load
from threadlake.runtime.session import settings
from threadlake.schemas import DELIVERY_SCHEMA
from threadlake.sinks.datasets import Dataset


def test_reconciliation_reads_each_stored_row_once(spark, lake, tmp_path, monkeypatch):
    def make_deliveries_df(text: str):
        return make_df(
            spark,
            DELIVERY_SCHEMA,
            [make_delivery(1, "a/2021-01-01.json", [message(text=text)])],
        )

    load_months(make_deliveries_df("old"), lake)
    original_read = Dataset.read_partitions
    rows_read = spark.sparkContext.accumulator(0)
    count_row_udf = udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        Dataset,
        "read_partitions",
        lambda *args: original_read(*args).filter(count_row_udf()),
    )
    report_rows = reconcile(
        make_deliveries_df("new"), lake, f"{tmp_path}/report"
    ).collect()
    assert rows_read.value == sum(row.stored_rows for row in report_rows) == 2


def test_dashboard_scan_packs_small_files_into_one_task(spark, tmp_path, monkeypatch):
    deliveries = [
        make_delivery(i, f"c{i}/2021-01-01.json", [message()]) for i in range(20)
    ]
    original_table_queries = dashboard.table_queries
    partition_counts = []

    def table_queries_spy(session, table_names, channels):
        partition_counts.append(
            session.table(table_names.root_messages).rdd.getNumPartitions()
        )
        return original_table_queries(session, table_names, channels)

    monkeypatch.setattr(dashboard, "table_queries", table_queries_spy)
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "8m",
        "spark.sql.files.minPartitionNum": "1",
    }
    with settings(spark, split_conf):
        export_to_dashboard(
            spark, write_export(tmp_path, {"message_files": deliveries})
        )
    assert partition_counts == [1]


def test_requested_slices_are_packed_into_few_tasks_when_evaluated_lazily(
    spark, tmp_path
):
    parallelism = spark.sparkContext.defaultParallelism
    channels = [f"c{i}" for i in range(4 * parallelism)]
    deliveries = [
        make_delivery(i, f"{channel}/2021-01-01.json", [message()])
        for i, channel in enumerate(channels)
    ]
    requests = [(i, channel, "2021-01-15") for i, channel in enumerate(channels[1:])]
    export_dir = write_export(
        tmp_path, {"message_files": deliveries, "load_requests": requests}
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        root_messages_df = requested_slices_load(spark, export_dir)
        assert root_messages_df.rdd.getNumPartitions() == parallelism
    assert_rows_equal(root_messages_df.select("channel_name"), zip(channels[1:]))
