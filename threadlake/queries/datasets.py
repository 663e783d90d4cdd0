"""Queries that build the cleaned message and user datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlake.operators import messages, users
from threadlake.runtime.sizing import repartition_small_scan
from threadlake.sources.export import Export

PREVIEW_ROWS = 1_000


def root_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return root (non-reply) messages with cleaned text and formatted timestamps."""
    return messages.root_messages(repartition_small_scan(Export(spark, folder).records))


def root_messages_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return up to `PREVIEW_ROWS` arbitrary root messages to preview the transformation."""
    return messages.root_messages(Export(spark, folder).records).limit(PREVIEW_ROWS)


def thread_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Return replies with cleaned text and formatted reply and thread timestamps."""
    return messages.thread_replies(
        repartition_small_scan(Export(spark, folder).records)
    )


def message_reactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per message, emoji and reacting user."""
    return messages.reactions(Export(spark, folder).records)


def clean_message_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return message text with mentions, links and formatting characters removed."""
    return messages.select_clean_texts(
        repartition_small_scan(Export(spark, folder).records)
    )


def clean_text_strict_links(spark: SparkSession, folder: str) -> DataFrame:
    """Clean text, preserving words between links, and flag differences from default cleaning."""
    return messages.select_strict_clean_texts(
        repartition_small_scan(Export(spark, folder).records)
    )


def message_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Parse epoch strings into timestamps and days, flagging messages outside the file's month."""
    return messages.parse_timestamps(Export(spark, folder).records)


def users_nested_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Nest user fields into identifiers, location and status structs."""
    return users.nest_user_fields(Export(spark, folder).users)


def users_without_blanks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user records that have no blank string fields."""
    return users.drop_blank_records(Export(spark, folder).users)
