"""Emoji usage metrics. Each listed reactor is one use, regardless of the export's stated count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, explode, greatest

from threadlake.functions.columns import array_size_or_zero, zero_if_null
from threadlake.operators.messages import with_month, drop_notices
from threadlake.operators.ranking import top_n, top_n_per_group

TOP_EMOJIS = 10


def entries(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per message and emoji `name`, with `stated` and `listed` reactor counts."""
    exploded = drop_notices(records).select(
        *extra_cols, explode("reactions").alias("reaction")
    )
    return exploded.filter(col("reaction.name").isNotNull()).select(
        *extra_cols,
        "reaction.name",
        zero_if_null("reaction.count").alias("stated"),
        array_size_or_zero("reaction.users").cast("long").alias("listed"),
    )


def get_top_emojis(reactions: DataFrame, limit: int = TOP_EMOJIS) -> DataFrame:
    """Return the most used emojis in the reactions dataset, for the reaction chart."""
    named_reactions = reactions.filter(col("name").isNotNull())
    usage_counts = named_reactions.groupBy("name").agg(count("*").alias("uses"))
    return top_n(usage_counts, limit, [desc("uses"), "name"])


def get_top_emojis_by_channel(
    reactions: DataFrame, limit: int = TOP_EMOJIS
) -> DataFrame:
    """Return the most used emojis in each channel."""
    named_reactions = reactions.filter(col("name").isNotNull())
    usage_counts = named_reactions.groupBy("channel_name", "name").agg(
        count("*").alias("uses")
    )
    return top_n_per_group(usage_counts, "channel_name", limit, [desc("uses"), "name"])


def get_top_emojis_by_month(records: DataFrame, limit: int = TOP_EMOJIS) -> DataFrame:
    """Return each month's most used emojis and their share of that month's total uses."""
    usage_counts = (
        entries(with_month(records), "month")
        .filter(col("month").isNotNull() & (col("listed") > 0))
        .groupBy("month", "name")
        .agg(F.sum("listed").alias("uses"))
    )
    totals = usage_counts.groupBy("month").agg(F.sum("uses").alias("total"))
    ranked = top_n_per_group(usage_counts, "month", limit, [desc("uses"), "name"])
    share = col("uses") / col("total")
    return ranked.join(totals, "month").select(
        "month", "name", "uses", share.alias("share"), "rank"
    )


def count_unlisted_reactions(records: DataFrame) -> DataFrame:
    """Count, per emoji, stated reactions missing from the dataset because no reactor is listed."""
    stated, listed = col("stated"), col("listed")
    return (
        entries(records)
        .groupBy("name")
        .agg(
            count("*").alias("entries"),
            F.sum(stated).alias("stated"),
            F.sum(listed).alias("listed"),
            F.sum(greatest(stated, listed) - listed).alias("unlisted"),
            count_if(listed == 0).alias("empty_entries"),
        )
    )
