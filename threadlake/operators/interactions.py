"""User interaction graphs.

An interaction goes from a `source` user to a different `target` user: from a replier to the thread
owner, or from a reactor to the message author. Interactions are aggregated into directed edges
(links) or undirected edges. They are partially aggregated per user pair before the shuffle, so a
very active user or pair does not skew any single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrays_zip,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
)

from threadlake.functions.text import extract_mentioned_users
from threadlake.operators.messages import reactions, thread_replies, drop_notices

REPLY_NETWORK = "thread_replies"
REACTION_NETWORK = "reactions"

# Minimum number of interactions for a directed or undirected edge to count as strong.
STRONG_EDGE_WEIGHT = 10


def extract_reply_interactions(replies: DataFrame, *extra_cols: str) -> DataFrame:
    """Extract (network, source, target) interactions from the thread replies dataset."""
    return _select_interactions(
        replies, REPLY_NETWORK, "user", "parent_user_id", extra_cols
    )


def extract_reaction_interactions(
    reactions_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Extract (network, source, target) interactions from the reactions dataset."""
    return _select_interactions(
        reactions_df, REACTION_NETWORK, "msg_reactor", "msg_owner", extra_cols
    )


def _select_interactions(
    df: DataFrame,
    network: str,
    source_col: str,
    target_col: str,
    extra_cols: tuple[str, ...],
) -> DataFrame:
    return df.filter(col(source_col) != col(target_col)).select(
        lit(network).alias("network"),
        col(source_col).alias("source"),
        col(target_col).alias("target"),
        *extra_cols,
    )


def extract_interactions(records: DataFrame) -> DataFrame:
    """Extract replies and reactions from raw records as (network, source, target, channel_name)."""
    replies = extract_reply_interactions(thread_replies(records), "channel_name")
    return replies.unionByName(
        extract_reaction_interactions(reactions(records), "channel_name")
    )


def links(interactions: DataFrame, *group_cols: str) -> DataFrame:
    """Build directed edges per `group_cols`, with the interaction count as `weight`."""
    return interactions.groupBy(*group_cols, "source", "target").agg(
        count("*").alias("weight")
    )


def strong_links(
    interactions: DataFrame, min_weight: int = STRONG_EDGE_WEIGHT
) -> DataFrame:
    """Return each network's directed edges with at least `min_weight` interactions."""
    return links(interactions, "network").filter(col("weight") >= min_weight)


def build_undirected_edges(interactions: DataFrame, min_weight: int = 1) -> DataFrame:
    """Build undirected edges, with the smaller id as `source` and both directions in `weight`."""
    pairs = interactions.groupBy(
        _min_endpoint().alias("source"), _max_endpoint().alias("target")
    )
    return pairs.agg(count("*").alias("weight")).filter(col("weight") >= min_weight)


def _min_endpoint() -> Column:
    return least("source", "target")


def _max_endpoint() -> Column:
    return greatest("source", "target")


def _is_forward() -> Column:
    return col("source") < col("target")


def build_edge_profiles(interactions: DataFrame) -> DataFrame:
    """Return each undirected edge's interaction counts by type, channel count and `mutual` flag."""
    return interactions.groupBy(
        _min_endpoint().alias("user_a"), _max_endpoint().alias("user_b")
    ).agg(
        count_if(col("network") == REPLY_NETWORK).alias("replies"),
        count_if(col("network") == REACTION_NETWORK).alias("reactions"),
        count("*").alias("weight"),
        count_distinct("channel_name").alias("channels"),
        (bool_or(_is_forward()) & bool_or(~_is_forward())).alias("mutual"),
    )


def _aggregate_by_neighbour(interactions: DataFrame, *group_cols: str) -> DataFrame:
    """Return one row per undirected edge and endpoint `user_id`, with `sent` and `received` counts.

    Both directions are counted in one aggregation, so mutual edges are found without a self-join.
    """
    pairs = interactions.groupBy(
        *group_cols, _min_endpoint().alias("a"), _max_endpoint().alias("b")
    ).agg(
        count_if(_is_forward()).alias("a_to_b"),
        count_if(~_is_forward()).alias("b_to_a"),
    )

    def make_endpoint(user_col: str, sent_col: str, received_col: str) -> Column:
        return struct(
            col(user_col).alias("user_id"),
            col(sent_col).alias("sent"),
            col(received_col).alias("received"),
        )

    endpoints = array(
        make_endpoint("a", "a_to_b", "b_to_a"), make_endpoint("b", "b_to_a", "a_to_b")
    )
    return pairs.select(*group_cols, inline(endpoints))


def compute_directed_degrees(interactions: DataFrame) -> DataFrame:
    """Compute each user's out- and in-degree, weighted degrees and mutual neighbour count."""
    has_outgoing = col("sent") > 0
    has_incoming = col("received") > 0
    return (
        _aggregate_by_neighbour(interactions)
        .groupBy("user_id")
        .agg(
            count_if(has_outgoing).alias("out_degree"),
            count_if(has_incoming).alias("in_degree"),
            F.sum("sent").alias("out_weight"),
            F.sum("received").alias("in_weight"),
            count_if(has_outgoing & has_incoming).alias("mutual"),
        )
    )


def summarise_channel_networks(
    interactions: DataFrame, min_weight: int = STRONG_EDGE_WEIGHT
) -> DataFrame:
    """Compute the size, density and reciprocity of each channel's interaction network."""
    has_outgoing = col("sent") > 0
    channel_stats = (
        _aggregate_by_neighbour(interactions, "channel_name")
        .groupBy("channel_name")
        .agg(
            F.sum("sent").alias("actions"),
            count_distinct("user_id").alias("users"),
            count_if(has_outgoing).alias("links"),
            count_if(col("sent") >= min_weight).alias("strong_links"),
            count_if(has_outgoing & (col("received") > 0)).alias("returned"),
        )
    )
    possible_links = col("users").cast("double") * (col("users") - 1)
    return channel_stats.withColumns(
        {
            "density": col("links") / possible_links,
            "reciprocity": col("returned") / col("links"),
        }
    ).drop("returned")


def build_mention_edges(records: DataFrame) -> DataFrame:
    """Build edges from authors to the users they mention, with mention and message counts."""
    with_mentions = drop_notices(records).filter(col("text").contains("<@"))
    sorted_targets = with_mentions.select(
        col("user").alias("source"),
        sort_array(extract_mentioned_users("text")).alias("target"),
    )
    # The array is sorted, so a user's first mention is the one that differs from the previous entry.
    mentions = (
        sorted_targets.withColumn("before", array_prepend("target", ""))
        .select("source", inline(arrays_zip("target", "before")))
        .filter(col("source") != col("target"))
    )
    return mentions.groupBy("source", "target").agg(
        count("*").alias("mentions"),
        count_if(col("target") != col("before")).alias("messages"),
    )
