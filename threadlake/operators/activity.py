"""Message activity metrics by channel, time period and user.

Window functions here run over rows already aggregated by day or month, so partition size is
bounded by the date range rather than by the number of messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    get,
    grouping_id,
    inline,
    lead,
    lit,
    months_between,
    sequence,
    struct,
    substring,
    trunc,
    when,
)

from threadlake.functions.columns import array_size_or_zero, zero_if_null
from threadlake.functions.records import (
    is_reply,
    is_root,
    reaction_count,
    reacting_users,
)
from threadlake.functions.times import epoch_to_date, format_month
from threadlake.operators.messages import with_month, drop_notices
from threadlake.operators.users import current_names
from threadlake.schemas import SLICE_KEY

MEMBER_COUNT_COLUMNS = (
    "root_messages",
    "thread_replies",
    "reactions_given",
    "reactions_received",
)


def count_by_day(dataset: DataFrame) -> DataFrame:
    """Count `messages` per UTC `day` in the root messages or thread replies dataset."""
    by_day = dataset.groupBy(substring("ts", 1, 10).alias("day"))
    return by_day.agg(count("ts").alias("messages")).filter(col("messages") > 0)


def count_messages_over_time(
    root_messages: DataFrame, thread_replies: DataFrame
) -> DataFrame:
    """Build the activity chart: daily root and reply counts, and the monthly mean of daily roots.

    Days without messages have no row and are excluded from the mean.
    """
    daily_roots = count_by_day(root_messages).withColumn("is_root", lit(True))
    daily_replies = count_by_day(thread_replies).withColumn("is_root", lit(False))
    return _build_activity_chart(daily_roots.unionByName(daily_replies))


def count_records_over_time(records: DataFrame) -> DataFrame:
    """Build the same chart as `count_messages_over_time` in a single pass over raw records."""
    dated = drop_notices(records).withColumns(
        {"is_root": is_root(), "day": epoch_to_date("ts")}
    )
    daily_counts = dated.groupBy("is_root", "day").agg(count("day").alias("messages"))
    return _build_activity_chart(daily_counts.filter(col("messages") > 0))


def _build_activity_chart(daily_counts: DataFrame) -> DataFrame:
    def make_point(series: str, period: Column) -> Column:
        return struct(lit(series).alias("series"), period.alias("period"))

    day = col("day").cast("string")
    month = format_month("day")
    root_points = array(
        make_point("messages_daily", day), make_point("messages_monthly_mean", month)
    )
    reply_points = array(make_point("thread_replies_daily", day))
    points = inline(when(col("is_root"), root_points).otherwise(reply_points))
    by_period = daily_counts.select(points, "messages").groupBy("series", "period")
    return by_period.agg(avg("messages").alias("events"))


def grouping_level() -> Column:
    """Return the name of a row's aggregation level in a cube over channel and month."""
    levels = array(*map(lit, ("channel_month", "channel", "month", "all")))
    return get(levels, grouping_id().cast("int")).alias("level")


def build_channel_rollup(records: DataFrame) -> DataFrame:
    """Count messages, reactions and exact distinct authors in a cube over channel and month."""
    per_author = (
        with_month(drop_notices(records))
        .groupBy(*SLICE_KEY, "user")
        .agg(
            count_if(is_root()).alias("root_messages"),
            count_if(is_reply()).alias("thread_replies"),
            F.sum(reaction_count()).alias("reactions"),
        )
    )
    count_cols = ("root_messages", "thread_replies", "reactions")
    totals = per_author.cube(*SLICE_KEY).agg(
        grouping_level(),
        *(F.sum(name).alias(name) for name in count_cols),
        count_distinct("user").alias("authors"),
    )
    return totals.select("level", *SLICE_KEY, *count_cols, "authors")


def build_daily_series(records: DataFrame) -> DataFrame:
    """Count `messages` per channel and `day` from its first file date to its last, zero-filled."""
    daily_counts = drop_notices(records).groupBy("channel_name", "file_date").count()
    next_date = lead("file_date").over(
        Window.partitionBy("channel_name").orderBy("file_date")
    )
    gap_days = zero_if_null(datediff(next_date, "file_date") - 1)
    return (
        daily_counts.withColumn("quiet_days", gap_days)
        .withColumn("days_later", explode(sequence(lit(0), "quiet_days")))
        .select(
            "channel_name",
            date_add("file_date", "days_later").alias("day"),
            when(col("days_later") == 0, col("count")).otherwise(0).alias("messages"),
        )
    )


def compute_daily_trend(records: DataFrame) -> DataFrame:
    """Return each channel's zero-filled daily series with a 7-day rolling mean and running total."""
    channel_window = Window.partitionBy("channel_name").orderBy("day")
    rolling_window = channel_window.rowsBetween(-6, Window.currentRow)
    cumulative_window = channel_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return build_daily_series(records).withColumns(
        {
            "mean_7d": avg("messages").over(rolling_window),
            "running_total": F.sum("messages").over(cumulative_window),
        }
    )


def count_member_activity(records: DataFrame) -> DataFrame:
    """Compute `MEMBER_COUNT_COLUMNS`, channels and active days per user who posted or reacted."""
    messages = drop_notices(records)
    author_counts = (
        messages.filter(col("user").isNotNull())
        .withColumn("received", array_size_or_zero(array_compact(reacting_users())))
        .groupBy(col("user").alias("user_id"))
        .agg(
            count_if(is_root()).alias("root_messages"),
            count_if(is_reply()).alias("thread_replies"),
            F.sum("received").alias("reactions_received"),
            count_distinct("channel_name").alias("channels"),
            count_distinct("file_date").alias("active_days"),
        )
    )
    reactor_counts = (
        messages.select(explode(array_compact(reacting_users())).alias("user_id"))
        .groupBy("user_id")
        .agg(count("*").alias("reactions_given"))
    )
    counts = author_counts.join(reactor_counts, "user_id", "full").fillna(0)
    return counts.select("user_id", *MEMBER_COUNT_COLUMNS, "channels", "active_days")


def build_engagement_profiles(records: DataFrame, users: DataFrame) -> DataFrame:
    """Build a profile for every member, active or not, and for every unknown but active user id."""
    known_users = current_names(users).select(
        col("id").alias("user_id"), lit(True).alias("known"), "name"
    )
    return (
        known_users.join(count_member_activity(records), "user_id", "full")
        .fillna(0)
        .fillna(False)
    )


def build_retention_cohorts(records: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts of members grouped by the month they first posted."""
    user_months = (
        drop_notices(records)
        .filter(col("user").isNotNull())
        .select("user", trunc("file_date", "month").alias("active"))
        .distinct()
        .withColumn("cohort", F.min("active").over(Window.partitionBy("user")))
    )
    cohort_counts = user_months.groupBy(
        format_month("cohort").alias("cohort_month"),
        months_between("active", "cohort").cast("int").alias("months_since"),
    ).agg(count("*").alias("active_users"))
    # Every user is active in their cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return cohort_counts.withColumn("cohort_users", cohort_size).withColumn(
        "retention", col("active_users") / col("cohort_users")
    )
