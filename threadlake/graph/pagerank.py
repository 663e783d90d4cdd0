"""Weighted PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from threadlake.graph.adjacency import adjacency, is_self_loop, add_self_loops
from threadlake.operators.joins import lookup
from threadlake.runtime.scratch import checkpoint, stage

DAMPING = 0.85

_STEPS_PER_CHECKPOINT = 8


def pagerank(
    edges: DataFrame, damping: float = DAMPING, tolerance: float = 1e-9
) -> DataFrame:
    """Return (id, score) for each node of a weighted graph without self-loops. Scores sum to 1.

    The score of dangling nodes is redistributed uniformly, like the teleport probability. Both are
    combined into one `base` term that is recomputed at each checkpoint, so the iterations in
    between need no global aggregation and cost one shuffle each. The algorithm has converged when
    no score has a relative change above `tolerance` in one iteration.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    edges = stage(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, NULL) AS (id, given)"
    )
    nodes = stage(endpoints.groupBy("id").agg(F.sum("given").alias("given")))
    node_damping = when(col("given").isNotNull(), damping).otherwise(0.0)
    out_weights = nodes.withColumnRenamed("id", "source")
    # Each node's self-loop carries the base term, its previous score and its damping factor.
    arcs = lookup(add_self_loops(edges, nodes), out_weights, "source").select(
        "source",
        "target",
        (damping * col("weight") / col("given")).alias("share"),
        when(is_self_loop(), node_damping).alias("own_passing"),
    )

    score, base = col("score"), col("base")
    update_aggs = (
        F.sum(when(is_self_loop(), base).otherwise(col("share") * score)).alias(
            "score"
        ),
        F.max(base).alias("base"),
    )
    checkpoint_aggs = (
        F.max(when(is_self_loop(), score)).alias("previous"),
        F.max("own_passing").alias("passing"),
    )
    relative_change = F.abs(score - col("previous")) / score
    summary_aggs = (
        F.sum(score),
        avg(score * (1 - col("passing"))),
        F.max(relative_change),
    )

    state = nodes.withColumns(
        {"score": lit(1.0), "previous": lit(0.0), "passing": node_damping}
    )
    with adjacency(arcs) as graph:
        while True:
            total_score, base_score, max_change = state.agg(*summary_aggs).first()
            if max_change is None or max_change <= tolerance:
                return state.select("id", (score / lit(total_score)).alias("score"))
            state = state.select("id", "score", lit(base_score).alias("base"))
            for _ in range(_STEPS_PER_CHECKPOINT - 1):
                state = graph.gather(state, *update_aggs)
            state = checkpoint(graph.gather(state, *update_aggs, *checkpoint_aggs))
