"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from threadlake.graph.adjacency import (
    adjacency,
    symmetrize_edges,
    get_node_ids,
    add_self_loops,
)
from threadlake.operators.joins import join_endpoint_details, lookup
from threadlake.runtime.scratch import stage

# Search radius for leader election. Most members of a community are within this many hops.
_LEADER_SEARCH_HOPS = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node's `component` (smallest member id) and the component's `size`.

    In each round, every node elects a leader from its neighbourhood and nodes with the same leader
    are merged. The graph shrinks by a constant factor per round, so even a long chain needs only
    O(log n) rounds. A self-loop only adds its node to the graph.
    """
    leaders_by_round: list[DataFrame] = []
    edges = stage(edges.select("source", "target"))
    while not leaders_by_round or not edges.isEmpty():
        leaders_by_round.append(_elect_leaders(edges, seed=len(leaders_by_round)))
        edges = stage(_contract_edges(edges, leaders_by_round[-1]))

    leaders = leaders_by_round.pop()
    for previous_leaders in reversed(leaders_by_round):
        resolved = lookup(previous_leaders, leaders.toDF("leader", "final"), "leader")
        leaders = stage(
            resolved.select("id", coalesce("final", "leader").alias("leader"))
        )
    agg_exprs = F.min("id").alias("component"), count("*").alias("size")
    return lookup(leaders, leaders.groupBy("leader").agg(*agg_exprs), "leader").drop(
        "leader"
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's `leader`: the node with the lowest hash within `_LEADER_SEARCH_HOPS` hops."""
    nodes = get_node_ids(edges)
    priority = struct(
        xxhash64(lit(str(seed)), "id").alias("drawn"), col("id").alias("leader")
    )
    state = nodes.withColumn("lot", priority)
    with adjacency(add_self_loops(symmetrize_edges(edges), nodes)) as graph:
        for _ in range(_LEADER_SEARCH_HOPS):
            state = graph.gather(state, F.min("lot").alias("lot"))
        return stage(state.select("id", "lot.leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    endpoints = ("source_leader", "target_leader")
    cross_edges = join_endpoint_details(edges, leaders).filter(
        col(endpoints[0]) != col(endpoints[1])
    )
    return (
        cross_edges.select(least(*endpoints), greatest(*endpoints))
        .toDF("source", "target")
        .distinct()
    )
