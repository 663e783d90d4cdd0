"""Community detection with a parallel Louvain method (Blondel et al., 2008).

Weights are integers and all randomness comes from hashing ids, so results are deterministic
regardless of partitioning.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from threadlake.functions.columns import zero_if_null
from threadlake.graph.adjacency import (
    Adjacency,
    adjacency,
    symmetrize_edges,
    is_self_loop,
    add_self_loops,
)
from threadlake.graph.components import connected_components
from threadlake.operators.joins import join_endpoint_details, lookup, with_group_totals
from threadlake.runtime.scratch import checkpoint, stage

# Only a sample of nodes moves per iteration; otherwise neighbours would keep swapping communities.
_MOVE_PERCENT = 65

# A level has converged when the expected modularity gain of all candidate moves, or the actual gain
# over the last few iterations, falls below this threshold.
_MIN_PROGRESS = 0.005
_MAX_STALLED_ITERATIONS = 4


def find_communities(edges: DataFrame, min_gain: float = 0.02) -> DataFrame:
    """Return each node's `community` (smallest member id), its `size` and the overall `modularity`.

    Each level moves nodes to the neighbouring community with the highest modularity gain, then
    aggregates every community into a single node for the next level. This repeats until a level
    gains no more than `min_gain`. Disconnected communities are split into connected components.
    """
    edges = stage(edges.select("source", "target", "weight"))
    arcs = symmetrize_edges(edges)
    total_weight = arcs.agg(F.sum("weight")).first()[0] or 1

    level_membership, gain = _run_local_moving(arcs, total_weight)
    membership = level_membership
    while gain > min_gain:
        arcs = stage(_aggregate_communities(arcs, level_membership))
        level_membership, gain = _run_local_moving(arcs, total_weight)
        membership = _relabel_communities(membership, level_membership)

    internal_edges = join_endpoint_details(edges, membership).filter(
        "source_community = target_community"
    )
    components = stage(
        connected_components(add_self_loops(internal_edges, membership)).toDF(
            "id", "community", "size"
        )
    )
    score = modularity(edges, components.select("id", "community"))
    return components.withColumn("modularity", lit(score).cast("double"))


def modularity(edges: DataFrame, membership: DataFrame) -> float | None:
    """Return the weighted modularity of an (id, community) assignment, or None without edges."""
    weight = col("weight").cast("decimal(18,0)")
    communities = (
        _aggregate_communities(symmetrize_edges(edges), membership)
        .groupBy("source")
        .agg(
            F.sum(when(is_self_loop(), weight)).alias("inside"),
            F.sum(weight).alias("strength"),
        )
    )
    internal_weight, sum_of_squares, total = communities.agg(
        zero_if_null(F.sum("inside")),
        F.sum(col("strength") * col("strength")),
        F.sum("strength"),
    ).first()
    return (
        None
        if total is None
        else (int(internal_weight) * int(total) - int(sum_of_squares)) / int(total) ** 2
    )


def _aggregate_communities(arcs: DataFrame, membership: DataFrame) -> DataFrame:
    """Collapse each community into one node, with its internal weight on a self-loop."""
    endpoints = [
        col(f"{endpoint}_community").alias(endpoint)
        for endpoint in ("source", "target")
    ]
    return (
        join_endpoint_details(arcs, membership)
        .groupBy(*endpoints)
        .agg(F.sum("weight").alias("weight"))
    )


def _relabel_communities(
    membership: DataFrame, level_membership: DataFrame
) -> DataFrame:
    """Replace each node's community with its parent community at the next level."""
    joined = lookup(
        membership, level_membership.toDF("community", "parent"), "community"
    )
    return stage(joined.select("id", col("parent").alias("community")))


def _run_local_moving(arcs: DataFrame, total_weight: int) -> tuple[DataFrame, float]:
    """Run the local moving phase and return the best (id, community) and its modularity gain."""
    nodes = stage(
        arcs.groupBy(col("source").alias("id")).agg(F.sum("weight").alias("strength"))
    )
    arcs_with_strength = lookup(
        add_self_loops(arcs, nodes), nodes.withColumnRenamed("id", "target"), "target"
    )
    volume = F.sum("strength").alias("volume")
    node_count = nodes.count()
    convergence_aggs = zero_if_null(F.sum("fit")), zero_if_null(F.sum("promise"))

    state = nodes.withColumn("community", col("id"))
    memberships, scores = [], []
    with adjacency(arcs_with_strength.fillna({"weight": 0})) as graph:
        for step in count():
            state_with_volume = with_group_totals(
                state, ["community"], [volume], node_count
            )
            candidates = checkpoint(
                _score_candidate_moves(graph, state_with_volume, total_weight)
            )
            score, expected_gain = candidates.agg(*convergence_aggs).first()
            memberships.append(candidates)
            scores.append(score)
            progress = (
                max(scores) - max(scores[:-_MAX_STALLED_ITERATIONS])
                if step >= _MAX_STALLED_ITERATIONS
                else 2 * expected_gain
            )
            if min(2 * expected_gain, progress) < _MIN_PROGRESS * total_weight:
                break
            move_condition = (
                f"pmod(xxhash64(id, '{node_count}/{step}'), 100) < {_MOVE_PERCENT}"
            )
            if step % 2 and score <= max(scores[:-1]):
                # Only allow moves to a smaller community id, so that nodes cannot swap communities.
                move_condition = "wished < community"
            state = candidates.withColumn(
                "community", expr(f"if({move_condition}, wished, community)")
            )
    best_membership = memberships[scores.index(max(scores))]
    return (
        stage(best_membership.select("id", "community")),
        float(max(scores) - scores[0]) / total_weight,
    )


def _score_candidate_moves(
    graph: Adjacency, state: DataFrame, total_weight: int
) -> DataFrame:
    """Return each node's current score (`fit`), best community (`wished`) and move gain (`promise`).

    `fit` sums to the modularity times the total weight. `gain` excludes the node's own
    contribution, which is the same in every community and must not favour the current one. Scores
    are cast to decimal so that their sums do not depend on row order.
    """
    strength_share = f"strength / {total_weight}"
    candidate = "struct(gain, own_weight IS NOT NULL AS is_own, community, fit)"
    return (
        graph.send(state.select("id", "community", "volume"))
        .groupBy("target", "strength", "community", "volume")
        .agg(
            expr(f"sum(weight) - {strength_share} * volume AS fit"),
            expr("sum(weight) FILTER (WHERE source = target) AS own_weight"),
        )
        .withColumn(
            "gain", expr(f"fit - coalesce(own_weight - {strength_share} * strength, 0)")
        )
        .groupBy("target")
        .agg(
            expr("max(strength) AS strength"),
            expr(f"max({candidate}) AS best"),
            expr(f"max({candidate}) FILTER (WHERE own_weight IS NOT NULL) AS own"),
        )
        .selectExpr(
            "target AS id",
            "strength",
            "own.community",
            "best.community AS wished",
            "CAST(own.fit AS DECIMAL(24, 6)) AS fit",
            "CAST(best.gain - own.gain AS DECIMAL(24, 6)) AS promise",
        )
    )
