"""Estimate and measure the bytes scanned by each dashboard query.

Both metrics count Parquet file bytes. The estimate is based on the physical plan: for each scan, it
sums the footers and required columns of all files left after partition pruning. The actual bytes
read come from the query's task metrics.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator
from functools import partial

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    greatest,
    least,
    lit,
    struct,
    try_element_at,
    when,
)

from threadlake.functions.columns import zero_if_null
from threadlake.plans.dashboard import DashboardTables, table_queries
from threadlake.runtime.footers import read_file_metadata
from threadlake.runtime.metering import collect_task_metrics
from threadlake.runtime.session import run_concurrently, settings
from threadlake.sinks.datasets import many_partitions_conf

log = logging.getLogger(__name__)

_METERING_CONF = {
    # Disable AQE so that the physical plan exposes all of its scans before execution.
    "spark.sql.adaptive.enabled": "false",
    # Disable vectored I/O because task metrics only count bytes read on the task's own thread.
    "parquet.hadoop.vectored.io.enabled": "false",
}


def measure_dashboard_costs(
    spark: SparkSession, names: DashboardTables, channels: Collection[str] | None = None
) -> DataFrame:
    """Return the `query_cost` of each query that a dashboard refresh runs on its input tables."""
    with many_partitions_conf(spark):
        queries = table_queries(spark, names, channels)
        costs = run_concurrently(
            spark, [partial(query_cost, *entry) for entry in queries.items()]
        )
    return spark.createDataFrame(pa.Table.from_pylist(costs))


def query_cost(name: str, query: DataFrame) -> dict[str, str | int]:
    """Return the estimated and actual bytes read by a query on Parquet catalog tables.

    The query is executed and its result is discarded.
    """
    spark = query.sparkSession
    with settings(spark, _METERING_CONF):
        plan = query.select("*")._jdf.queryExecution().executedPlan()
        scans = list(_find_file_scans(plan))
        estimated_bytes = sum(_estimate_scan_bytes(spark, scan) for scan in scans)
        log.info("%s should read about %d bytes", name, estimated_bytes)
        metrics = collect_task_metrics(
            spark, query.write.format("noop").mode("append").save
        )
    columns = {
        f"{scan.tableIdentifier().get().table()}.{column}"
        for scan in scans
        for column in scan.requiredSchema().fieldNames()
    }
    return {
        "query": name,
        "scans": len(scans),
        "columns_read": ", ".join(sorted(columns)),
        "estimated_bytes": estimated_bytes,
        "processed_bytes": metrics.input_bytes,
    }


def _iter_scala_seq(sequence: JavaObject) -> Iterator[JavaObject]:
    return map(sequence.apply, range(sequence.size()))


def _find_file_scans(plan: JavaObject) -> Iterator[JavaObject]:
    for subplan in (plan, *_iter_scala_seq(plan.subqueriesAll())):
        for leaf in _iter_scala_seq(subplan.collectLeaves()):
            if leaf.getClass().getSimpleName() == "FileSourceScanExec":
                if leaf.tableIdentifier().isEmpty():
                    raise ValueError(
                        "only queries on tables of the catalog can be estimated"
                    )
                yield leaf


def _estimate_scan_bytes(spark: SparkSession, scan: JavaObject) -> int:
    table = spark.table(scan.tableIdentifier().get().quotedString())
    for partition_filter in _iter_scala_seq(scan.partitionFilters()):
        table = table.filter(partition_filter.sql())
    files = table.select(col("_metadata.file_path").alias("file")).distinct()
    required_columns = list(scan.requiredSchema().fieldNames())
    required_chunks = F.filter(
        "columns", lambda chunk: chunk["name"].isin(required_columns)
    )
    buffer_size = lit(
        spark._jsc.hadoopConfiguration().getInt("io.file.buffer.size", 4096)
    )

    def add_chunk_bytes(acc: Column, chunk: Column) -> Column:
        """Add a column chunk's bytes. A buffer miss reads at least a full buffer, capped at EOF."""
        start = greatest(acc["end"], chunk["start"])
        end = chunk["start"] + chunk["bytes"]
        read_end = least(greatest(end, start + buffer_size), col("bytes"))
        bytes_read = when(end > start, read_end - start).otherwise(0)
        return struct(
            (acc["total"] + bytes_read).alias("total"),
            (start + bytes_read).alias("end"),
        )

    initial_acc = struct(
        col("footer_bytes").alias("total"), lit(0).cast("long").alias("end")
    )
    bytes_per_file = aggregate(required_chunks, initial_acc, add_chunk_bytes)["total"]
    if scan.dataFilters().nonEmpty():
        # Filter pushdown first reads the two page indexes, stored between column data and footer.
        last_chunk = try_element_at("columns", lit(-1))
        bytes_per_file += 2 * least(
            col("bytes") - last_chunk["start"] - last_chunk["bytes"], buffer_size
        )
    return read_file_metadata(files).agg(zero_if_null(F.sum(bytes_per_file))).first()[0]
