"""Sessionize user activity, allowing late messages to extend or merge sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, timestamp_micros, when

from threadlake.functions.columns import floor_divide
from threadlake.functions.records import is_reply
from threadlake.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    epoch_micros,
    is_epoch,
)
from threadlake.operators.messages import drop_notices
from threadlake.runtime.scratch import checkpoint
from threadlake.schemas import LONG, STRING, build_schema
from threadlake.sinks.versioned import TOMBSTONE_COLUMN
from threadlake.streaming.base import StreamJob

MAX_GAP_MICROS = 30 * 60 * MICROS_PER_SECOND
_DAY_MICROS = SECONDS_PER_DAY * MICROS_PER_SECOND

_SESSION_SCHEMA = build_schema(
    user=STRING, first=LONG, last=LONG, messages=LONG, thread_replies=LONG
)


class UserSessionsJob(StreamJob):
    """Maintain each user's sessions, including open ones, with gaps of at most 30 minutes.

    Messages in the same 30-minute tumbling window always share a session, so each batch is first
    pre-aggregated to one span per user and window. Only spans are then sorted per user: at most 48
    a day, however active the user is. A session is stored under every day it covers, so a batch
    can find all affected sessions by reading only the days around its own messages.
    """

    unused_columns = ("client_msg_id", "text", "reactions")

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        schema = build_schema(_SESSION_SCHEMA, day=LONG)
        self.table = self._table(
            "sessions", schema, ("user", "day", "first"), bucket_by="day"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        messages_df = drop_notices(stream_df).filter(
            is_epoch("ts") & col("user").isNotNull()
        )
        return messages_df.select(
            "user",
            epoch_micros("ts").alias("first"),
            epoch_micros("ts").alias("last"),
            lit(1).alias("messages"),
            is_reply().cast("int").alias("thread_replies"),
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        time_bucket = floor_divide(col("first"), MAX_GAP_MICROS)
        spans_df = checkpoint(
            batch_df.groupBy("user", time_bucket)
            .agg(*_session_aggregates())
            .select(*_SESSION_SCHEMA.names)
        )
        all_spans_df = spans_df.withColumn("is_new", lit(True)).unionByName(
            self._within_reach(spans_df, version).withColumn("is_new", lit(False))
        )
        affected_df = checkpoint(_assign_sessions(all_spans_df).filter("has_news"))
        merged_df = affected_df.groupBy("user", "session").agg(*_session_aggregates())
        superseded_df = affected_df.filter(
            ~col("is_new") & (col("first") != col("session"))
        )
        changes_df = merged_df.select(
            *_SESSION_SCHEMA.names, lit(False).alias(TOMBSTONE_COLUMN)
        ).union(superseded_df.select(*_SESSION_SCHEMA.names, lit(True)))
        self.table.commit(version, changes_df.select("*", _explode_span_days()))

    def _within_reach(self, spans_df: DataFrame, version: int) -> DataFrame:
        """Return each user's stored sessions on the days within the session gap of their spans."""
        candidates_df = self.table.matching(
            spans_df.select("user", _explode_span_days(MAX_GAP_MICROS)), before=version
        )
        return candidates_df.drop("day").distinct()

    def result(self) -> DataFrame:
        sessions_df = self.table.read().filter(
            col("day") == floor_divide(col("first"), _DAY_MICROS)
        )
        return sessions_df.select(
            "user",
            timestamp_micros("first").alias("first_at"),
            timestamp_micros("last").alias("last_at"),
            "messages",
            "thread_replies",
        )


def _explode_span_days(margin_micros: int = 0) -> Column:
    """Explode a span, padded by `margin_micros` at both ends, into one row per day it covers."""
    bounds = col("first") - margin_micros, col("last") + margin_micros
    return explode(
        sequence(*(floor_divide(bound, _DAY_MICROS) for bound in bounds))
    ).alias("day")


def _session_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge multiple spans into one."""
    return [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("messages").alias("messages"),
        F.sum("thread_replies").alias("thread_replies"),
    ]


def _assign_sessions(spans_df: DataFrame) -> DataFrame:
    """Add `session` (the session's start time) and `has_news` (whether it contains a new span)."""
    user_window = Window.partitionBy("user").orderBy("first", "is_new")
    prev_max_end = F.max("last").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = prev_max_end.isNull() | (
        col("first") - prev_max_end > MAX_GAP_MICROS
    )
    return (
        spans_df.withColumn("opens_at", when(is_session_start, col("first")))
        .withColumn("session", F.max("opens_at").over(user_window))
        .withColumn(
            "has_news", F.max("is_new").over(Window.partitionBy("user", "session"))
        )
    )
