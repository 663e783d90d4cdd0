"""Shortest-path distances from the highest-degree node, by breadth-first search."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from threadlake.graph.adjacency import (
    Adjacency,
    adjacency,
    symmetrize_edges,
    compute_degrees,
    add_self_loops,
)
from threadlake.runtime.scratch import checkpoint, stage

_INITIAL_STEPS = 3
_MAX_STEPS_PER_CHECKPOINT = 12


def hub_distances(edges: DataFrame) -> DataFrame:
    """Return the `hub`, each node's distance from it (`hops`) and its smallest predecessor (`via`).

    The hub is the highest-degree node, with ties broken by smallest id. `hops` is null for
    unreachable nodes. The search has no depth limit.
    """
    edges = stage(edges.select("source", "target"))
    nodes = stage(compute_degrees(edges))
    hub = nodes.orderBy(desc("degree"), "id").limit(1).select("id")
    null_id = lit(None).cast(nodes.schema["id"].dataType)
    state = hub.withColumns({"hops": lit(0), "via": null_id, "is_new": lit(True)})
    visited_batches = [state]
    depth = 0
    steps = _INITIAL_STEPS

    with adjacency(add_self_loops(symmetrize_edges(edges), nodes)) as graph:
        while not state.filter("is_new").isEmpty():
            # Neighbours of the frontier are at most one hop closer, so earlier levels can be pruned.
            state = state.filter(col("hops") >= depth - 1)
            for _ in range(steps):
                state = _expand_frontier(graph, state)
            state = checkpoint(state)
            visited_batches.append(state.filter(col("hops") > depth))
            depth, steps = depth + steps, min(2 * steps, _MAX_STEPS_PER_CHECKPOINT)

    distances = nodes.join(reduce(DataFrame.union, visited_batches), "id", "left")
    return distances.select("id", hub.scalar().alias("hub"), "hops", "via")


def _expand_frontier(graph: Adjacency, state: DataFrame) -> DataFrame:
    """Run one BFS step, keeping the visited nodes and adding the neighbours of the frontier."""
    nearest = expr("""
        min(CASE WHEN source = target THEN struct(hops, via, false AS is_new)
                 WHEN is_new THEN struct(hops + 1 AS hops, source AS via, true AS is_new) END)
    """)
    visited = graph.gather(state, nearest.alias("nearest")).filter(
        "nearest IS NOT NULL"
    )
    return visited.select("id", "nearest.*")
