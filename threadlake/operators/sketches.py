"""Approximate aggregations based on mergeable sketches of bounded size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from threadlake.functions.records import reacting_users
from threadlake.operators.activity import grouping_level
from threadlake.operators.lexicon import Lexicon
from threadlake.operators.messages import with_month, drop_notices
from threadlake.operators.threads import compute_reply_delays
from threadlake.schemas import SLICE_KEY

# 2^14 registers give a standard error of 0.8% in at most 16 KiB.
_USER_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000

# A frequent-items sketch overcounts by at most this factor * total count / sketch capacity.
_FREQUENT_ITEMS_ERROR = 3.5

# Per-task sketches are merged in two stages: first into this many groups, then into one sketch.
_MERGE_GROUPS = 256


def active_user_sketches(records: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` per slice of the users who posted or reacted."""
    user_ids = concat(array("user"), coalesce(reacting_users(), array()))
    active_users = with_month(drop_notices(records)).withColumn("id", explode(user_ids))
    # Hash the ids because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("id"), _USER_SKETCH_BITS)
    return (
        active_users.filter(col("id").isNotNull())
        .groupBy(*SLICE_KEY)
        .agg(sketch.alias("sketch"))
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Merge slice sketches to estimate active users per slice, channel, month and workspace."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("active_users")
    totals = sketches.cube(*SLICE_KEY).agg(grouping_level(), estimate)
    return totals.select("level", *SLICE_KEY, "active_users")


def estimate_reply_delay_quantiles(
    records: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate per-channel percentiles of the delay from a thread's start to each reply."""
    fractions = [percentile / 100 for percentile in percentiles]
    channel_stats = (
        compute_reply_delays(records)
        .groupBy("channel_name")
        .agg(
            count("*").alias("replies"),
            percentile_approx("delay_micros", fractions, _QUANTILE_ACCURACY).alias(
                "delay"
            ),
            F.min("delay_micros").alias("shortest"),
            F.max("delay_micros").alias("longest"),
        )
    )
    quantiles = channel_stats.withColumn("percent", lit(list(percentiles))).select(
        "channel_name",
        "replies",
        "shortest",
        "longest",
        inline(arrays_zip("percent", "delay")),
    )
    # Clamp to the observed range: the sketch stores doubles, which lose microsecond precision
    # for delays spanning centuries.
    delay = greatest("shortest", least("delay", "longest")).alias("delay_micros")
    return quantiles.select("channel_name", "percent", "replies", delay)


def find_frequent_terms(
    texts: DataFrame,
    lexicon: Lexicon,
    min_share: float = 0.001,
    max_error: float = 0.0002,
) -> DataFrame:
    """Find the terms that make up at least `min_share` of all occurrences, in a single pass.

    There are no false negatives. Counts are overestimated by at most `max_error` times the `total`,
    so terms within that margin below the threshold may also be returned.
    """
    if not 0 < max_error < min_share:
        raise ValueError("max_error must lie between 0 and min_share")
    sketch_capacity = lit(math.ceil(_FREQUENT_ITEMS_ERROR / max_error))
    max_results = lit(math.ceil(1 / (min_share - max_error)))
    # A plain explode would make the optimizer recompute the terms just to filter out empty arrays.
    terms = lexicon.with_terms(texts.select("text")).select(
        explode_outer("terms").alias("term")
    )
    bucketed_terms = terms.dropna().withColumn(
        "group", spark_partition_id() % _MERGE_GROUPS
    )
    partial_sketches = bucketed_terms.groupBy("group").agg(
        call_function("approx_top_k_accumulate", col("term"), sketch_capacity).alias(
            "sketch"
        ),
        count("*").alias("total"),
    )
    # Group by a constant so that empty input yields no rows instead of an unreadable sketch.
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), sketch_capacity).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    top_terms = call_function("approx_top_k_estimate", col("sketch"), max_results)
    estimates = merged.select(inline(top_terms).alias("term", "occurrences"), "total")
    return estimates.filter(col("occurrences") / col("total") >= min_share)
