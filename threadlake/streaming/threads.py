"""Streaming jobs that match thread roots with their replies, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, lit, timestamp_micros, when

from threadlake.functions.records import is_reply, is_root
from threadlake.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    epoch_micros,
    is_epoch,
)
from threadlake.operators.joins import lookup
from threadlake.operators.messages import drop_notices
from threadlake.operators.threads import THREAD_KEY
from threadlake.runtime.scratch import checkpoint
from threadlake.runtime.session import run_concurrently
from threadlake.schemas import BOOLEAN, LONG, STRING, build_schema
from threadlake.sinks.versioned import TOMBSTONE_COLUMN, day_bucket_expr
from threadlake.streaming.base import StreamJob

_DAY_MICROS = SECONDS_PER_DAY * MICROS_PER_SECOND
MATCH_WINDOW_MICROS = 7 * _DAY_MICROS
ANSWER_TIMEOUT_MICROS = _DAY_MICROS

_THREAD_KEY_SCHEMA = build_schema(channel_name=STRING, thread_ts=STRING)
_THREAD_DAY_BUCKET = day_bucket_expr("thread_ts")


def _with_thread_delay(records: DataFrame) -> DataFrame:
    """Add `delay_micros`, the time elapsed since `thread_ts`, to messages with a valid `ts`.

    Notices are dropped. For a root, `thread_ts` is set to its own `ts`.
    """
    thread_ts = when(is_root(), col("ts")).otherwise(col("thread_ts"))
    messages = (
        drop_notices(records).filter(is_epoch("ts")).withColumn("thread_ts", thread_ts)
    )
    return messages.withColumn(
        "delay_micros", epoch_micros("ts") - epoch_micros("thread_ts")
    )


class ReplyRootMatchJob(StreamJob):
    """Joins roots to replies posted within seven days, appending each match once both arrive."""

    unused_columns = ("client_msg_id", "text", "reactions")

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        # A post is a root if its `reply_ts` is null.
        post_schema = build_schema(_THREAD_KEY_SCHEMA, reply_ts=STRING, user=STRING)
        match_schema = build_schema(
            _THREAD_KEY_SCHEMA,
            reply_ts=STRING,
            root_user=STRING,
            reply_user=STRING,
            delay_micros=LONG,
        )
        self.posts = self._table("posts", post_schema, bucket_by=_THREAD_DAY_BUCKET)
        self.matches = self._table("matches", match_schema)

    def transform(self, records: DataFrame) -> DataFrame:
        in_window = _with_thread_delay(records).filter(
            col("delay_micros").between(0, MATCH_WINDOW_MICROS)
        )
        return in_window.select(
            *THREAD_KEY, when(is_reply(), col("ts")).alias("reply_ts"), "user"
        )

    def store(self, batch: DataFrame, version: int) -> None:
        batch_posts = checkpoint(batch.distinct())
        stored_posts = self.posts.matching(
            batch_posts.select(*THREAD_KEY), before=version
        )
        posts = checkpoint(
            batch_posts.withColumn("is_new", lit(True))
            .unionByName(stored_posts.withColumn("is_new", lit(False)))
            .groupBy(*batch_posts.columns)
            .agg(bool_and("is_new").alias("is_new"))
        )
        roots = posts.filter(col("reply_ts").isNull()).select(
            *THREAD_KEY,
            col("user").alias("root_user"),
            col("is_new").alias("root_is_new"),
        )
        replies = posts.filter(col("reply_ts").isNotNull()).withColumnRenamed(
            "user", "reply_user"
        )
        matches = (
            lookup(replies, roots, THREAD_KEY, "inner")
            .filter(col("is_new") | col("root_is_new"))
            .withColumn(
                "delay_micros", epoch_micros("reply_ts") - epoch_micros("thread_ts")
            )
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.matches.commit(version, matches),
                lambda: self.posts.commit(version, posts.filter("is_new")),
            ],
        )

    def result(self) -> DataFrame:
        return self.matches.read()


class UnansweredRootsJob(StreamJob):
    """Tracks roots that received no reply from another user within a day.

    The watermark is the maximum event time seen so far. A root becomes overdue when the watermark
    passes its due time, and is retracted if a reply posted by then arrives, no matter how late.
    """

    unused_columns = ("client_msg_id", "text", "reactions")

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        # The min and max user IDs are enough to tell whether anyone other than a given user has
        # answered, so the state is one row per thread regardless of the number of replies.
        answerers_schema = build_schema(
            _THREAD_KEY_SCHEMA, least_user=STRING, greatest_user=STRING
        )
        root_schema = build_schema(
            _THREAD_KEY_SCHEMA, user=STRING, due_micros=LONG, overdue=BOOLEAN
        )
        self.answerers = self._table(
            "answerers", answerers_schema, THREAD_KEY, _THREAD_DAY_BUCKET
        )
        self.unanswered = self._table(
            "unanswered", root_schema, (*THREAD_KEY, "user"), _THREAD_DAY_BUCKET
        )
        self.clock = self._table("clock", build_schema(micros=LONG))

    def transform(self, records: DataFrame) -> DataFrame:
        is_answer = is_reply() & col("delay_micros").between(0, ANSWER_TIMEOUT_MICROS)
        return _with_thread_delay(records.filter(col("user").isNotNull())).select(
            *THREAD_KEY,
            when(is_root(), col("user")).alias("user"),
            when(is_answer, col("user")).alias("answerer"),
            epoch_micros("ts").alias("micros"),
        )

    def store(self, batch: DataFrame, version: int) -> None:
        batch_summary = checkpoint(
            batch.groupBy(*THREAD_KEY, "user").agg(
                F.min("answerer").alias("least_user"),
                F.max("answerer").alias("greatest_user"),
                F.max("micros").alias("micros"),
            )
        )
        batch_max_df = batch_summary.agg(F.max("micros").alias("micros"))
        prev_watermark, batch_max_micros, answerers = run_concurrently(
            self.spark,
            [
                lambda: self.clock.read(before=version).agg(F.max("micros")).first()[0]
                or 0,
                lambda: batch_max_df.first()[0] or 0,
                lambda: self._answerers(batch_summary, version),
            ],
        )
        watermark = max(prev_watermark, batch_max_micros)

        user = col("user")
        due_micros = epoch_micros("thread_ts") + ANSWER_TIMEOUT_MICROS
        is_answered = (col("least_user") != user) | (col("greatest_user") != user)
        roots = lookup(
            self._affected_roots(batch_summary, version, prev_watermark, watermark),
            answerers,
            THREAD_KEY,
        )
        changes = roots.withColumns(
            {
                "due_micros": due_micros,
                "overdue": due_micros < watermark,
                TOMBSTONE_COLUMN: coalesce(is_answered, lit(False)),
            }
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.unanswered.commit(version, changes),
                lambda: self.answerers.commit(version, answerers),
                lambda: self.clock.commit(version, batch_max_df),
            ],
        )

    def _answerers(self, batch_summary: DataFrame, version: int) -> DataFrame:
        """Merge the min and max IDs of on-time answerers with stored state for the batch's threads."""
        stored_answerers = self.answerers.matching(
            batch_summary.select(*THREAD_KEY), before=version
        )
        batch_answerers = batch_summary.filter(col("least_user").isNotNull()).select(
            *stored_answerers.columns
        )
        return checkpoint(
            batch_answerers.unionByName(stored_answerers)
            .groupBy(*THREAD_KEY)
            .agg(
                F.min("least_user").alias("least_user"),
                F.max("greatest_user").alias("greatest_user"),
            )
        )

    def _affected_roots(
        self,
        batch_summary: DataFrame,
        version: int,
        prev_watermark: int,
        watermark: int,
    ) -> DataFrame:
        """Return the keys of roots that are in the batch, share a thread with it, or are newly overdue."""
        stored_roots = self.unanswered.matching(
            batch_summary.select(*THREAD_KEY), before=version
        )
        first_day, last_day = (
            (micros - ANSWER_TIMEOUT_MICROS) // _DAY_MICROS
            for micros in (prev_watermark, watermark)
        )
        candidates = self.unanswered.read(
            version, buckets=range(first_day, last_day + (watermark > prev_watermark))
        )
        newly_overdue = candidates.filter(
            col("due_micros").between(prev_watermark, watermark - 1)
        )
        key = self.unanswered.key
        batch_roots = batch_summary.filter(col("user").isNotNull()).select(*key)
        return batch_roots.union(
            stored_roots.union(newly_overdue).select(*key)
        ).distinct()

    def result(self) -> DataFrame:
        overdue = self.unanswered.read().filter("overdue")
        due_at = timestamp_micros("due_micros").alias("due_at")
        return overdue.select(
            "channel_name", col("thread_ts").alias("ts"), "user", due_at
        )
