"""File coverage by day and month, computed from paths without reading file contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    datediff,
    dayofmonth,
    lag,
    lit,
    when,
)

from threadlake.functions.columns import zero_if_null
from threadlake.functions.times import format_month, parse_date
from threadlake.operators.joins import lookup
from threadlake.schemas import SLICE_KEY
from threadlake.sources.day_files import day_files

INVALID, SKIP, LOAD = "invalid", "skip", "load"


def count_files_per_slice(files: DataFrame) -> DataFrame:
    """Count the distinct day `files` in each non-empty (channel, month) slice."""
    day_bit = call_function("shiftleft", lit(1).cast("long"), dayofmonth("file_date"))
    return files.groupBy(*SLICE_KEY).agg(
        bit_count(bit_or(day_bit)).cast("long").alias("files")
    )


def evaluate_load_requests(requests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each load request's month, available file count and load or skip decision.

    A request is invalid if it has no channel or no valid `logical_date`.
    """
    month = format_month(parse_date("logical_date")).alias("month")
    requested_slices = requests.select("request_id", "channel_name", month)
    joined = lookup(
        requested_slices, count_files_per_slice(day_files(deliveries)), SLICE_KEY
    )
    decision = (
        when(col("channel_name").isNull() | col("month").isNull(), INVALID)
        .when(col("files").isNull(), SKIP)
        .otherwise(LOAD)
    )
    return joined.select(
        "request_id",
        *SLICE_KEY,
        zero_if_null("files").alias("files"),
        decision.alias("decision"),
    )


def get_file_date_ranges(deliveries: DataFrame) -> DataFrame:
    """Return each channel's first and last file date, with statistics on the gaps in between."""
    file_dates = day_files(deliveries).select("channel_name", "file_date").distinct()
    prev_date = lag("file_date").over(
        Window.partitionBy("channel_name").orderBy("file_date")
    )
    return (
        file_dates.withColumn(
            "gap", zero_if_null(datediff("file_date", prev_date) - 1).cast("long")
        )
        .groupBy("channel_name")
        .agg(
            F.min("file_date").alias("first_date"),
            F.max("file_date").alias("last_date"),
            count("*").alias("days_with_file"),
            F.sum("gap").alias("missing_days"),
            F.max("gap").alias("longest_gap"),
        )
    )
