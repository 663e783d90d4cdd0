"""Validate input and quarantine what cannot be loaded. Bad input is reported, never fatal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col

from threadlake.operators import quality
from threadlake.plans.lake import Lake
from threadlake.runtime.session import cached, run_concurrently
from threadlake.runtime.sizing import repartition_small_scan
from threadlake.sinks.datasets import save
from threadlake.sources.day_files import DELIVERY_KEY


def quarantine(parsed: DataFrame, lake: Lake) -> None:
    """Append damaged files and rejected records to the quarantine, skipping any already there."""
    # Both are usually rare, so rebalance to avoid writing one small file per parsing task.
    damaged_df = quality.damaged_files(parsed).hint("rebalance")
    rejected_df = quality.rejected_records(parsed).hint("rebalance")
    run_concurrently(
        lake.spark,
        [
            lambda: lake.damaged_files.append_new(damaged_df, DELIVERY_KEY),
            lambda: lake.rejected_records.append_new(
                rejected_df, (*DELIVERY_KEY, "position")
            ),
        ],
    )


def validate_files(deliveries: DataFrame, lake: Lake) -> DataFrame:
    """Report the status and record counts of each delivered file, and quarantine invalid input."""
    record_count = array_size("objects").cast("long")
    rejected_count = col("rejected").cast("long")
    with cached(
        quality.inspect_deliveries(repartition_small_scan(deliveries))
    ) as inspected_df:
        status_df = inspected_df.select(
            "file_id",
            "path",
            "status",
            record_count.alias("records"),
            (record_count - rejected_count).alias("accepted"),
            rejected_count.alias("rejected"),
        )
        report_df = save(status_df, f"{lake.root}/logs/validation")
        quarantine(inspected_df, lake)
    return report_df


def audit_messages(records: DataFrame, users: DataFrame, lake: Lake) -> DataFrame:
    """Quarantine messages that fail a data quality rule and count them by channel and rule."""
    invalid_df = quality.offending_messages(records, users)
    quarantined_df = save(invalid_df, f"{lake.root}/quarantine/offending_messages")
    return quality.count_violations(records, quarantined_df)
