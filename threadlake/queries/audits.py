"""Profiling, completeness and data quality checks for an export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadlake.operators import coverage, emojis, profiling
from threadlake.plans import validation
from threadlake.plans.load_messages import load_months
from threadlake.plans.reconciliation import reconcile
from threadlake.queries.loads import FIRST_RUN_AT
from threadlake.queries.workspace import create_scratch_lake
from threadlake.runtime.scratch import new_scratch_path
from threadlake.sources.export import Export


def message_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every delivered file, and quarantine damaged files and invalid records."""
    return validation.validate_files(
        Export(spark, folder).message_files, create_scratch_lake(spark)
    )


def slice_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each load request as `load` (has files), `skip` (no files) or `invalid`."""
    export = Export(spark, folder)
    return coverage.evaluate_load_requests(
        export.table("load_requests"), export.message_files
    )


def channel_file_span(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date range of each channel's daily files and the gaps within it."""
    return coverage.get_file_date_ranges(Export(spark, folder).message_files)


def export_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the fields and JSON types in the raw files, flagging those in the declared schema."""
    export = Export(spark, folder)
    return profiling.build_export_inventory(export.message_files, export.user_files)


def distinct_message_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences of each message type, subtype, channel topic and reaction name."""
    return profiling.count_field_values(Export(spark, folder).message_files)


def message_split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the notices, root messages and replies in each channel's raw records."""
    return profiling.count_records_by_destination(Export(spark, folder).records)


def unused_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the columns that are null in every root message or in every reply."""
    return profiling.find_unused_message_columns(Export(spark, folder).records)


def message_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine messages that fail a data quality rule and count them by channel and rule."""
    export = Export(spark, folder)
    return validation.audit_messages(
        export.records, export.users, create_scratch_lake(spark)
    )


def reaction_count_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each emoji's reported reaction count with the number of users listed."""
    return emojis.count_unlisted_reactions(Export(spark, folder).records)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records that arrived after their monthly load, per channel and month."""
    return profiling.count_late_arrivals(Export(spark, folder).records)


def lake_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Load files delivered before `FIRST_RUN_AT` and reconcile the lake with the full export."""
    deliveries = Export(spark, folder).message_files
    lake = create_scratch_lake(spark)
    load_months(deliveries.filter(col("delivered_at") < FIRST_RUN_AT), lake)
    return reconcile(deliveries, lake, new_scratch_path(spark, "reconciliation"))
