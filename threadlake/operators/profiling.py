"""Data profiling for an export: fields, value frequencies, unused columns and late arrivals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    inline,
    last_day,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import MapType, StructType, VariantType

from threadlake.functions.json_arrays import json_type, parse_objects
from threadlake.functions.records import (
    THREAD_BROADCAST_SUBTYPE,
    CHANNEL_JOIN_SUBTYPE,
    is_message,
    is_reply,
    is_root,
)
from threadlake.functions.times import to_utc_date
from threadlake.operators.messages import with_month, drop_notices
from threadlake.runtime.sizing import repartition_small_scan
from threadlake.schemas import (
    MESSAGE_SCHEMA,
    SLICE_KEY,
    STRING,
    USER_SCHEMA,
    build_schema,
)
from threadlake.sources.day_files import day_files, get_latest_deliveries, read_records


def count_records_by_destination(records: DataFrame) -> DataFrame:
    """Count each channel's raw records by destination: dropped notices, roots and replies."""
    return records.groupBy("channel_name").agg(
        count("*").alias("raw_rows"),
        count_if(col("subtype") == THREAD_BROADCAST_SUBTYPE).alias("broadcasts"),
        count_if(col("subtype") == CHANNEL_JOIN_SUBTYPE).alias("joins"),
        count_if(is_message()).alias("messages"),
        count_if(is_message() & is_root()).alias("root_messages"),
        count_if(is_message() & is_reply()).alias("thread_replies"),
    )


def profile_column_usage(
    df: DataFrame, dataset_filters: Mapping[str, Column], columns: Sequence[str]
) -> DataFrame:
    """Count the non-null values of each column among the rows matching each dataset's filter.

    All counts are computed in a single pass. Empty datasets are still reported.
    """
    column_stats = [
        struct(
            lit(dataset).alias("dataset"),
            lit(column).alias("column_name"),
            count_if(condition).alias("row_count"),
            count_if(condition & col(column).isNotNull()).alias("filled"),
        )
        for dataset, condition in dataset_filters.items()
        for column in columns
    ]
    usage = df.agg(array(*column_stats).alias("cells")).select(inline("cells"))
    return usage.withColumn("unused", col("filled") == 0)


def find_unused_message_columns(records: DataFrame) -> DataFrame:
    """Flag the message columns that are null in all roots, or all replies, and can be dropped."""
    dataset_filters = {"root_messages": is_root(), "thread_replies": is_reply()}
    columns = sorted(name for name in MESSAGE_SCHEMA.names if name != "type")
    return profile_column_usage(drop_notices(records), dataset_filters, columns)


def count_field_values(deliveries: DataFrame) -> DataFrame:
    """Count occurrences of each type, subtype, channel topic and reaction name in the day files."""
    records = read_records(
        deliveries, schema=build_schema(MESSAGE_SCHEMA, topic=STRING)
    )

    def build_entry(field: str, value: Column) -> Column:
        return struct(lit(field).alias("field"), value.alias("value"))

    field_entries = array(
        *(build_entry(field, col(field)) for field in ("type", "subtype", "topic"))
    )
    reaction_names = coalesce(when(is_message(), col("reactions.name")), array())
    reaction_entries = transform(
        reaction_names, lambda name: build_entry("reaction_name", name)
    )
    values = records.select(inline(concat(field_entries, reaction_entries)))
    return values.groupBy("field", "value").agg(count("*").alias("occurrences"))


def build_field_inventory(files: DataFrame, declared_schema: StructType) -> DataFrame:
    """List the top-level fields and JSON types found in well-formed files, declared or not.

    Unlike schema inference, this counts each type of a field separately instead of merging them.
    """
    objects = parse_objects("content", MapType(STRING, VariantType()))
    fields = (
        files.select("file_id", explode(objects).alias("object"))
        .select("file_id", explode("object").alias("field", "value"))
        .groupBy("field", json_type("value").alias("json_type"))
        .agg(count("*").alias("records"), count_distinct("file_id").alias("files"))
    )
    return fields.withColumn("declared", col("field").isin(declared_schema.names))


def build_export_inventory(
    message_deliveries: DataFrame, user_pages: DataFrame
) -> DataFrame:
    """Run `build_field_inventory` on the latest day files and the users export, by `source`."""
    messages = build_field_inventory(
        get_latest_deliveries(day_files(message_deliveries)), MESSAGE_SCHEMA
    )
    users = build_field_inventory(repartition_small_scan(user_pages), USER_SCHEMA)
    return messages.select(lit("messages").alias("source"), "*").unionByName(
        users.select(lit("users").alias("source"), "*")
    )


def count_late_arrivals(records: DataFrame) -> DataFrame:
    """Count the records in each slice that arrived too late for its monthly load.

    A month is loaded after the first day of the following month ends, in UTC.
    """
    arrival_date = to_utc_date("exported_at")
    cutoff_date = date_add(last_day("file_date"), 2)
    report = (
        with_month(records)
        .groupBy(*SLICE_KEY)
        .agg(
            count("*").alias("row_count"),
            count_if(arrival_date >= cutoff_date).alias("late_rows"),
            F.max(datediff(arrival_date, "file_date")).alias("max_delay_days"),
            F.max("exported_at").alias("last_exported_at"),
        )
    )
    return report.withColumn("needs_reload", col("late_rows") > 0)
