"""Exact k-core decomposition by h-index iteration (Lü, Zhou, Zhang and Stanley, 2016)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from threadlake.graph.adjacency import (
    Adjacency,
    adjacency,
    symmetrize_edges,
    compute_degrees,
)
from threadlake.runtime.scratch import stage


def compute_core_numbers(edges: DataFrame) -> DataFrame:
    """Return (id, degree, core) for each node of an undirected graph.

    A node's degree is an upper bound on its core number. Replacing each bound with the h-index of
    the neighbours' bounds never increases it, and the bounds converge to the core numbers. After
    the first iteration, only nodes that have lost a supporting neighbour are recomputed.
    """
    edges = stage(edges.select("source", "target"))
    nodes = stage(compute_degrees(edges))
    bounds = nodes.select("id", col("degree").alias("core"))
    with adjacency(symmetrize_edges(edges)) as graph:
        active_graph = graph
        while True:
            bounds_by_node = bounds.union(_h_indexes(active_graph, bounds)).groupBy(
                "id"
            )
            state = stage(
                bounds_by_node.agg(
                    F.min("core").alias("core"), F.max("core").alias("earlier")
                )
            )
            bounds, decreased = state.drop("earlier"), state.filter("core < earlier")
            if decreased.isEmpty():
                return nodes.join(bounds, "id").withColumn(
                    "core", col("core").cast("int")
                )
            active_graph = graph.towards(_find_active_nodes(graph, bounds, decreased))


def _find_active_nodes(
    graph: Adjacency, bounds: DataFrame, decreased: DataFrame
) -> DataFrame:
    """Return the nodes with a neighbour whose bound just dropped below their own."""
    updates = graph.gather(
        decreased, F.min("core").alias("lowest"), F.max("earlier").alias("highest")
    )
    return updates.join(bounds.hint("shuffle_hash"), "id").filter(
        "lowest < core AND core <= highest"
    )


def _h_indexes(graph: Adjacency, bounds: DataFrame) -> DataFrame:
    """Return, per node, the largest h such that h of its neighbours have a bound of at least h.

    Neighbour counts are pre-aggregated per bound. A graph with m edges has at most 2 * sqrt(m)
    distinct degrees, so the window partition stays small even for a hub.
    """
    cumulative_count = "sum(count) OVER (PARTITION BY target ORDER BY core DESC)"
    return (
        graph.send(bounds)
        .groupBy("target", "core")
        .count()
        .selectExpr("target AS id", f"least(core, {cumulative_count}) AS supported")
        .groupBy("id")
        .agg(F.max("supported").alias("core"))
    )
