"""Activity metrics for channels, threads and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlake.operators import activity, emojis, links, sketches, threads, timezones
from threadlake.runtime.scratch import new_scratch_path
from threadlake.sinks.datasets import save
from threadlake.sources.export import Export


def channel_activity_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages, reactions and authors by channel and month, with subtotals and a total."""
    return activity.build_channel_rollup(Export(spark, folder).records)


def channel_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled daily counts per channel, with a 7-day moving average and running total."""
    return activity.compute_daily_trend(Export(spark, folder).records)


def top_emojis_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 emojis per month and their share of that month's reactions."""
    return emojis.get_top_emojis_by_month(Export(spark, folder).records)


def local_hour_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages and authors by weekday and hour in the author's local time."""
    export = Export(spark, folder)
    return timezones.count_by_local_hour(export.records, export.users)


def timezone_reaction_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare observed and expected reaction counts by the time zone gap between users."""
    export = Export(spark, folder)
    return timezones.compute_reaction_affinity(export.records, export.users)


def timezone_reaction_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between reactor and author time zone offsets per channel."""
    export = Export(spark, folder)
    return timezones.compute_reaction_correlation(export.records, export.users)


def thread_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each thread's reply and participant counts, time range and whether its root exists."""
    return threads.summarise_threads(Export(spark, folder).records)


def first_reply_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the time from thread start to the first reply by another user, per channel."""
    return threads.summarise_first_reply_delays(Export(spark, folder).records)


def user_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages, reactions, channels and active days per user, including inactive users."""
    export = Export(spark, folder)
    return activity.build_engagement_profiles(export.records, export.users)


def user_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly retention for user cohorts defined by the month of their first message."""
    return activity.build_retention_cohorts(Export(spark, folder).records)


def approx_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Save an active user sketch per channel and month, then merge them to estimate totals."""
    sketches_df = sketches.active_user_sketches(Export(spark, folder).records)
    return sketches.estimate_active_users(
        save(sketches_df, new_scratch_path(spark, "active_user_sketches"))
    )


def approx_reply_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of the time from thread start to each reply, per channel."""
    return sketches.estimate_reply_delay_quantiles(Export(spark, folder).records)


def shared_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share, user and channel counts and the date range for each URL in messages."""
    return links.build_link_catalogue(Export(spark, folder).records)
