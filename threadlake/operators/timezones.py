"""Time zone analytics: user distribution, activity by local hour and reaction affinity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_distinct,
    desc,
    explode,
    expr,
    floor,
    inline,
    lit,
    pmod,
    struct,
    when,
)

from threadlake.functions.columns import floor_divide, zero_if_null
from threadlake.functions.times import SECONDS_PER_HOUR, epoch_seconds, is_epoch
from threadlake.operators.interactions import links, extract_reaction_interactions
from threadlake.operators.joins import stage_for_lookup, join_endpoint_details, lookup
from threadlake.operators.messages import reactions, drop_notices
from threadlake.operators.ranking import top_n
from threadlake.operators.users import get_latest_offsets, drop_null_ids
from threadlake.runtime.scratch import checkpoint

TOP_ZONES = 30

_HOURS_PER_WEEK = 7 * 24
_EPOCH_HOUR_OF_WEEK = 3 * 24  # 1970-01-01 was a Thursday


def most_common(users: DataFrame, limit: int = TOP_ZONES) -> DataFrame:
    """Return the (tz, tz_label) pairs with the most user records, for the time zone chart."""
    users_with_tz = drop_null_ids(users).filter(
        col("tz").isNotNull() & col("tz_label").isNotNull()
    )
    zone_counts = users_with_tz.groupBy("tz", "tz_label").agg(
        F.count("*").alias("users")
    )
    return top_n(zone_counts, limit, [desc("users"), "tz", "tz_label"])


def count_by_local_hour(records: DataFrame, users: DataFrame) -> DataFrame:
    """Count messages and authors per weekday (1 is Monday) and hour in the author's local time."""
    messages = drop_notices(records).filter(is_epoch("ts"))
    messages = messages.select(
        col("user").alias("id"), epoch_seconds("ts").alias("second")
    )
    offsets = get_latest_offsets(users)
    with_offsets = lookup(stage_for_lookup(messages, offsets), offsets, "id", "inner")
    epoch_hour = floor_divide(col("second") + col("offset"), SECONDS_PER_HOUR)
    hour_of_week = pmod(epoch_hour + _EPOCH_HOUR_OF_WEEK, lit(_HOURS_PER_WEEK))
    return with_offsets.groupBy(
        (floor(hour_of_week / 24) + 1).cast("int").alias("weekday"),
        (hour_of_week % 24).cast("int").alias("hour"),
    ).agg(F.count("*").alias("messages"), count_distinct("id").alias("authors"))


def compute_reaction_correlation(records: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between reactor and author UTC offsets per channel.

    The correlation is null if all reactors, or all authors, share the same offset.
    """
    reactor_offset = col("source_offset")
    author_offset = col("target_offset")
    count = col("count")
    channel_window = Window.partitionBy("channel_name")

    def subtract_mean(offset: Column) -> Column:
        mean = F.sum(offset.cast("double") * count).over(channel_window) / F.sum(
            count
        ).over(channel_window)
        return offset - mean

    reaction_counts = _count_reactions_by_offset(records, users, "channel_name")
    reaction_counts = reaction_counts.withColumns(
        {"x": subtract_mean(reactor_offset), "y": subtract_mean(author_offset)}
    )
    both_vary = (F.min(reactor_offset) < F.max(reactor_offset)) & (
        F.min(author_offset) < F.max(author_offset)
    )
    pearson = expr(
        "try_divide(sum(count * x * y), sqrt(sum(count * x * x) * sum(count * y * y)))"
    )
    same_offset_count = zero_if_null(
        F.sum(when(reactor_offset == author_offset, count))
    )
    return reaction_counts.groupBy("channel_name").agg(
        F.sum(count).alias("reactions"),
        (same_offset_count / F.sum(count)).alias("same_offset_share"),
        when(both_vary, pearson).alias("correlation"),
    )


def compute_reaction_affinity(records: DataFrame, users: DataFrame) -> DataFrame:
    """Compare observed and expected reactions by the whole-hour gap between reactor and author.

    A `lift` above 1 at small gaps means that users react to those in nearby time zones more often
    than chance would predict.
    """
    reaction_counts = checkpoint(_count_reactions_by_offset(records, users))
    gap = _gap_hours(col("source_offset") - col("target_offset"))
    observed = reaction_counts.groupBy(gap).agg(F.sum("count").alias("observed"))
    gap_counts = (
        _expected_reactions_by_gap(reaction_counts)
        .join(observed, "gap_hours", "left")
        .fillna({"observed": 0})
    )
    lift = col("observed") / col("expected")
    return gap_counts.select("gap_hours", "observed", "expected", lift.alias("lift"))


def _count_reactions_by_offset(
    records: DataFrame, users: DataFrame, *group_cols: str
) -> DataFrame:
    """Count reactions per `source_offset` and `target_offset`, excluding self-reactions."""
    edges = links(
        extract_reaction_interactions(reactions(records), *group_cols), *group_cols
    )
    offsets = get_latest_offsets(users)
    with_offsets = join_endpoint_details(
        stage_for_lookup(edges, offsets), offsets, "inner"
    )
    return with_offsets.groupBy(*group_cols, "source_offset", "target_offset").agg(
        F.sum("weight").alias("count")
    )


def _gap_hours(seconds: Column) -> Column:
    return floor_divide(F.abs(seconds), SECONDS_PER_HOUR).cast("int").alias("gap_hours")


def _expected_reactions_by_gap(reaction_counts: DataFrame) -> DataFrame:
    """Compute expected reactions per gap under random pairing, without cross joining all offsets.

    The gap between two offsets depends only on their whole hours and on which has more seconds
    past the hour. Each source offset is therefore replicated once per target hour, and window sums
    give the reactions that hour receives before, at and after the source's second.
    """

    def sum_by_hour_and_second(
        offset_col: str, hour_col: str, count_col: str
    ) -> DataFrame:
        return reaction_counts.groupBy(
            floor_divide(col(offset_col), SECONDS_PER_HOUR).alias(hour_col),
            pmod(offset_col, lit(SECONDS_PER_HOUR)).alias("second"),
        ).agg(F.sum("count").cast("double").alias(count_col))

    target_counts = sum_by_hour_and_second("target_offset", "hour", "received")
    target_hours = reaction_counts.agg(
        collect_set(floor_divide(col("target_offset"), SECONDS_PER_HOUR))
    )
    source_counts = (
        sum_by_hour_and_second("source_offset", "own_hour", "given")
        .withColumn("hour", target_hours.scalar())
        .withColumn("hour", explode("hour"))
    )
    hour_window = Window.partitionBy("hour").orderBy("second")

    def count_pairings(start: int, end: int, remainder_sign: int) -> Column:
        received_count = zero_if_null(
            F.sum("received").over(hour_window.rangeBetween(start, end))
        )
        gap_seconds = (
            col("own_hour") - col("hour")
        ) * SECONDS_PER_HOUR + remainder_sign
        return struct(
            _gap_hours(gap_seconds), (col("given") * received_count).alias("pairings")
        )

    pairings_by_frame = array(
        count_pairings(Window.unboundedPreceding, -1, remainder_sign=1),
        count_pairings(0, 0, remainder_sign=0),
        count_pairings(1, Window.unboundedFollowing, remainder_sign=-1),
    )
    total = reaction_counts.agg(F.sum("count")).scalar()
    return (
        source_counts.unionByName(target_counts, allowMissingColumns=True)
        .select(pairings_by_frame.alias("sides"))
        .select(inline("sides"))
        .filter(col("pairings") > 0)
        .groupBy("gap_hours")
        .agg(F.sum("pairings").alias("pairings"))
        .select("gap_hours", (col("pairings") / total).alias("expected"))
    )
