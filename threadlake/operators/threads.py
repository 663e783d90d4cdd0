"""Thread metrics derived from replies, keyed by channel and the root's epoch timestamp string."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, lit, when

from threadlake.functions.columns import floor_divide
from threadlake.functions.records import is_reply, is_root
from threadlake.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    epoch_to_timestamp,
    is_epoch,
)
from threadlake.operators.messages import drop_notices
from threadlake.operators.ranking import add_row_numbers

THREAD_KEY = ("channel_name", "thread_ts")


def filter_replies_with_valid_times(records: DataFrame) -> DataFrame:
    """Return the replies whose `ts` and `thread_ts` are both valid epoch timestamps."""
    return drop_notices(records).filter(
        is_reply() & is_epoch("ts") & is_epoch("thread_ts")
    )


def compute_reply_delays(records: DataFrame) -> DataFrame:
    """Return replies with their `delay_micros` since the thread start, dropping negative delays."""
    delay = epoch_micros("ts") - epoch_micros("thread_ts")
    replies = drop_notices(records).filter(is_reply()).withColumn("delay_micros", delay)
    return replies.filter(col("delay_micros") >= 0)


def summarise_threads(records: DataFrame) -> DataFrame:
    """Summarise each thread's size, repliers and time span, plus its root's reply count if any."""
    threads = (
        filter_replies_with_valid_times(records)
        .withColumn("sent_at", epoch_to_timestamp("ts"))
        .groupBy(*THREAD_KEY)
        .agg(
            count_distinct("ts").alias("replies"),
            count_distinct("user").alias("repliers"),
            F.min("sent_at").alias("first_reply_at"),
            F.max("sent_at").alias("last_reply_at"),
        )
    )
    roots = (
        drop_notices(records)
        .filter(is_root())
        .groupBy("channel_name", col("ts").alias("thread_ts"))
        .agg(
            lit(True).alias("root_found"), F.max("reply_count").alias("stated_replies")
        )
    )
    return threads.join(roots, list(THREAD_KEY), "left").fillna({"root_found": False})


def summarise_first_reply_delays(records: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile time to first reply per channel.

    Replies by the author of the thread's root message are excluded.
    """
    first_reply_delays = (
        compute_reply_delays(records)
        .filter(col("user") != col("parent_user_id"))
        .groupBy(*THREAD_KEY)
        .agg(F.min("delay_micros").alias("wait"))
    )
    delay_seconds = col("wait") / MICROS_PER_SECOND

    def percentile(percent: int) -> Column:
        nearest_rank = floor_divide(col("group_size") * percent - 1, 100)
        return F.max(when(col("position") == nearest_rank, delay_seconds))

    return (
        add_row_numbers(first_reply_delays, "channel_name", ["wait", "thread_ts"])
        .groupBy("channel_name")
        .agg(
            count("*").alias("threads"),
            avg(delay_seconds).alias("mean_seconds"),
            percentile(50).alias("median_seconds"),
            percentile(90).alias("p90_seconds"),
        )
    )
