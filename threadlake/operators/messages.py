"""Builders for the four cleaned datasets derived from raw message records.

Each builder accepts extra columns to pass through, such as the month that a writer partitions by.
All are narrow transformations (no shuffle) and support both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, timestamp_seconds, trunc, unix_seconds

from threadlake.functions import times
from threadlake.functions.records import is_message, is_reply, is_root
from threadlake.functions.text import clean_text


def drop_notices(records: DataFrame) -> DataFrame:
    """Filter out join notices and broadcast copies of replies, keeping only messages."""
    return records.filter(is_message())


def with_month(records: DataFrame) -> DataFrame:
    """Add `month` from the file date, which may differ from the UTC month of the timestamp."""
    return records.withColumn("month", times.format_month("file_date"))


def messages(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return all messages with cleaned text.

    Timestamps remain epoch strings because they identify a message within its channel.
    """
    return drop_notices(records).select(
        "client_msg_id",
        "parent_user_id",
        clean_text("text").alias("text"),
        "user",
        "ts",
        "thread_ts",
        "reply_count",
        "channel_name",
        *extra_cols,
    )


def root_messages(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return non-reply messages with cleaned text and a formatted UTC timestamp."""
    roots = (
        messages(records, *extra_cols)
        .filter(is_root())
        .drop("parent_user_id", "thread_ts")
    )
    return roots.withColumn("ts", times.epoch_datetime_text("ts"))


def thread_replies(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return replies with cleaned text and formatted UTC timestamps for the reply and its thread."""
    formatted_times = {
        name: times.epoch_datetime_text(name) for name in ("ts", "thread_ts")
    }
    return (
        messages(records, *extra_cols).filter(is_reply()).withColumns(formatted_times)
    )


def reactions(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per message, emoji and listed reactor."""
    exploded = drop_notices(records).withColumn("reaction", explode("reactions"))
    return exploded.select(
        "client_msg_id",
        col("user").alias("msg_owner"),
        "reaction.name",
        "channel_name",
        explode("reaction.users").alias("msg_reactor"),
        *extra_cols,
    )


DATASET_BUILDERS = {
    "messages": messages,
    "root_messages": root_messages,
    "thread_replies": thread_replies,
    "reactions": reactions,
}


def select_clean_texts(records: DataFrame) -> DataFrame:
    """Return the cleaned text of every record, including notices."""
    return records.select("channel_name", "ts", clean_text("text").alias("clean_text"))


def select_strict_clean_texts(records: DataFrame) -> DataFrame:
    """Clean each record's text with `strict_links` and flag where it `differs` from the default."""
    cleaned = records.withColumn("strict_text", clean_text("text", strict_links=True))
    has_markup = col("text").isNotNull() & col("text").contains("<")
    differs = has_markup & (col("strict_text") != clean_text("text"))
    return cleaned.select("channel_name", "ts", "strict_text", differs.alias("differs"))


def parse_timestamps(records: DataFrame) -> DataFrame:
    """Parse `ts` into timestamps and a UTC day, flagging records whose file is in another month."""
    parsed = records.withColumn("sent_at", times.epoch_to_timestamp("ts"))
    day = times.to_utc_date("sent_at")
    return parsed.select(
        "channel_name",
        "ts",
        "sent_at",
        timestamp_seconds(unix_seconds("sent_at")).alias("sent_second"),
        day.cast("string").alias("day"),
        (trunc(day, "month") != trunc("file_date", "month")).alias("other_month"),
    )
