"""Emoji recommendations based on usage by members with similar tastes.

Members are clustered by the dominant mixture component of their emojis, and all emojis are ranked
once per cluster. For a member who has used k emojis, the top k + 10 of that ranking contain the ten
best unused ones, so the top ten are exact without scoring every member against every emoji.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    create_map,
    desc,
    explode,
    flatten,
    lit,
    log2,
    map_from_entries,
    max_by,
    md5,
    pmod,
    sequence,
    sort_array,
    struct,
    try_element_at,
)

from threadlake.functions.columns import zero_if_null
from threadlake.models.mixtures import fit_mixture
from threadlake.operators.joins import lookup
from threadlake.operators.ranking import add_row_numbers, top_n_per_group
from threadlake.runtime.scratch import stage

NUM_RECOMMENDATIONS = 10
NUM_TASTE_CLUSTERS = 14

# Minimum number of distinct emojis a member needs for one to be held out for evaluation.
MIN_EMOJIS = 5

# Members with more distinct emojis than this are split across several bags.
_EMOJIS_PER_BAG = 4096

# Smooth each cluster's scores towards global popularity by adding this many average members.
_PRIOR_MEMBERS = 10


def split_leave_one_out(reactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split reactions into a (user_id, name, uses) training set and a (user_id, name) holdout set.

    Each member's held-out emoji is chosen by hash, so the split is deterministic.
    """
    interactions = reactions.select(
        col("msg_reactor").alias("user_id"), "name"
    ).dropna()
    usage_counts = stage(
        interactions.groupBy("user_id", "name").agg(count("*").alias("uses"))
    )
    sampled_emoji = max_by("name", md5(concat_ws(":", "user_id", "name"))).alias("name")
    members = usage_counts.groupBy("user_id").agg(
        sampled_emoji, count("*").alias("emojis")
    )
    held_out = stage(members.filter(col("emojis") >= MIN_EMOJIS).drop("emojis"))
    return stage(usage_counts.join(held_out, ["user_id", "name"], "anti")), held_out


def fit_taste_clusters(
    training: DataFrame, num_clusters: int = NUM_TASTE_CLUSTERS
) -> DataFrame:
    """Return (user_id, taste) for every member, weighting each emoji by the log of its uses."""
    heavy_users = (
        training.groupBy("user_id").count().filter(col("count") > _EMOJIS_PER_BAG)
    )
    bag_id = pmod(F.hash("name"), ceil(col("count") / _EMOJIS_PER_BAG)).alias("bag")
    repeated_emojis = array_repeat("name", (log2("uses") + 1).cast("int"))
    bags = stage(
        lookup(training, stage(heavy_users), "user_id")
        .groupBy("user_id", bag_id)
        .agg(sort_array(flatten(collect_list(repeated_emojis))).alias("emojis"))
    )
    proportions = fit_mixture(bags, "emojis", num_clusters).blend(bags, "emojis")
    cluster_weights = array(
        *(F.sum(col("blend")[cluster]) for cluster in range(num_clusters))
    )
    dominant_cluster = array_position(cluster_weights, array_max(cluster_weights)) - 1
    return stage(
        proportions.groupBy("user_id").agg(dominant_cluster.cast("int").alias("taste"))
    )


def assign_single_cluster(training: DataFrame) -> DataFrame:
    """Assign all members to one cluster, which makes `recommend_emojis` rank by popularity."""
    return training.select("user_id", lit(0).alias("taste")).distinct()


def recommend_emojis(
    training: DataFrame,
    clusters: DataFrame,
    members: DataFrame,
    limit: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return the top unused emojis for each `user_id` in `members`, ranked by `score`.

    The score estimates the fraction of the member's taste cluster that uses the emoji.
    """
    positions = (
        training.groupBy("user_id")
        .count()
        .join(members.select("user_id"), "user_id", "semi")
        .join(clusters, "user_id")
        .withColumn("position", explode(sequence(lit(0), col("count") + limit - 1)))
    )
    ranking = stage(
        add_row_numbers(
            _score_emojis(training, clusters), "taste", [desc("score"), "name"]
        )
    )
    candidates = lookup(positions, ranking, ["taste", "position"], "inner")
    unused = candidates.join(training, ["user_id", "name"], "anti")
    recommendations = top_n_per_group(unused, "user_id", limit, ["position"])
    return recommendations.select("user_id", "rank", "name", "score")


def mark_hits(recommendations: DataFrame, held_out: DataFrame) -> DataFrame:
    """Add a `hit` flag for whether each recommendation is the member's held-out emoji."""
    joined = recommendations.join(
        held_out.withColumnRenamed("name", "held_out"), "user_id"
    )
    return joined.withColumn("hit", col("name") == col("held_out")).drop("held_out")


def _score_emojis(training: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return (taste, name, score) for every emoji in each cluster. Assumes few clusters."""
    cluster_sizes = dict(clusters.groupBy("taste").count().collect())
    size_map = create_map(
        *(lit(value) for pair in cluster_sizes.items() for value in pair)
    )
    emoji_stats = (
        lookup(training, clusters, "user_id", "inner")
        .groupBy("name", "taste")
        .count()
        .groupBy("name")
        .agg(
            map_from_entries(collect_list(struct("taste", "count"))).alias("users"),
            (F.sum("count") / sum(cluster_sizes.values())).alias("popularity"),
        )
    )
    smoothed_users = zero_if_null(
        try_element_at("users", "taste")
    ) + _PRIOR_MEMBERS * col("popularity")
    return (
        stage(emoji_stats)
        .select(
            "*", explode(size_map.cast("map<int,bigint>")).alias("taste", "members")
        )
        .select(
            "taste",
            "name",
            (smoothed_users / (col("members") + _PRIOR_MEMBERS)).alias("score"),
        )
    )
