"""Queries that replay a stored table through a streaming job in several micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlake.queries.workspace import move_columns_to_front, create_scratch_lake
from threadlake.runtime.scratch import new_scratch_path
from threadlake.sources.export import Export
from threadlake.streaming.base import StreamJob
from threadlake.streaming.counts import (
    DailyActivityJob,
    EmojiWindowsJob,
    StrongLinksJob,
)
from threadlake.streaming.dedup import MessageDedupJob
from threadlake.streaming.ingest import FileIngestJob
from threadlake.streaming.replay import replay
from threadlake.streaming.sessions import UserSessionsJob
from threadlake.streaming.threads import ReplyRootMatchJob, UnansweredRootsJob


def stream_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest daily files into the four message datasets as they arrive and return the messages."""
    job = FileIngestJob(spark, create_scratch_lake(spark).packed().root)
    messages = replay(job, Export(spark, folder).path("message_files"))
    return move_columns_to_front(messages, "channel_name", "file_date")


def stream_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily counts of root messages, replies and reactions per channel."""
    return _replay_message_records(
        DailyActivityJob(spark, new_scratch_path(spark, "daily_activity")), folder
    )


def stream_emoji_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain usage counts per emoji over sliding seven-day windows."""
    return _replay_message_records(
        EmojiWindowsJob(spark, new_scratch_path(spark, "emoji_windows")), folder
    )


def stream_network_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the strong edges of the reply and reaction networks, with user names."""
    users = Export(spark, folder).users
    return _replay_message_records(
        StrongLinksJob(spark, new_scratch_path(spark, "strong_links"), users), folder
    )


def stream_message_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the stream, emitting each message and each edit exactly once."""
    return _replay_message_records(
        MessageDedupJob(spark, new_scratch_path(spark, "first_appearances")), folder
    )


def stream_reply_root_match(spark: SparkSession, folder: str) -> DataFrame:
    """Join each reply to its root message, regardless of arrival order."""
    return _replay_message_records(
        ReplyRootMatchJob(spark, new_scratch_path(spark, "reply_matches")), folder
    )


def stream_unanswered_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Track root messages with no reply from another user within 24 hours."""
    return _replay_message_records(
        UnansweredRootsJob(spark, new_scratch_path(spark, "unanswered_roots")), folder
    )


def stream_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Group each user's messages into activity sessions."""
    return _replay_message_records(
        UserSessionsJob(spark, new_scratch_path(spark, "user_sessions")), folder
    )


def _replay_message_records(job: StreamJob, folder: str) -> DataFrame:
    return replay(job, Export(job.spark, folder).path("chat_messages"))
