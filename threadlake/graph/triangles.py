"""Exact triangle counts and local clustering coefficients (based on Suri and Vassilvitskii, 2011)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    least,
    lit,
    size,
    struct,
    transform,
    try_divide,
)

from threadlake.functions.columns import zero_if_null
from threadlake.graph.adjacency import compute_degrees
from threadlake.operators.joins import join_endpoint_details, lookup
from threadlake.runtime.scratch import stage
from threadlake.runtime.sizing import repartition_small_scan


def compute_local_clustering(edges: DataFrame) -> DataFrame:
    """Return (id, degree, triangles, clustering) for each node of an undirected graph.

    Each edge is oriented towards its higher-degree endpoint. In a graph with m edges this bounds
    the out-degree by sqrt(2m) and leaves hubs with very few outgoing edges. Each triangle is found
    once, by intersecting the adjacency lists of its two lowest-ranked nodes, so neighbour pairs are
    never enumerated.
    """
    edges = stage(edges.select("source", "target"))
    nodes = stage(compute_degrees(edges))
    out_neighbours = stage(_collect_higher_degree_neighbours(edges, nodes))
    oriented_edges = repartition_small_scan(out_neighbours).withColumn(
        "middle", explode("higher")
    )
    common_neighbours = lookup(
        oriented_edges, out_neighbours.toDF("middle", "beyond"), "middle", "inner"
    ).select("id", "middle", array_intersect("higher", "beyond").alias("tops"))

    def count_struct(node: Column, triangles: Column) -> Column:
        return struct(node.alias("id"), triangles.alias("triangles"))

    contributions = concat(
        array(
            count_struct(col("id"), size("tops")),
            count_struct(col("middle"), size("tops")),
        ),
        transform("tops", lambda neighbour: count_struct(neighbour, lit(1))),
    )
    partial_counts = common_neighbours.select(inline(contributions))
    triangle_counts = partial_counts.groupBy("id").agg(
        F.sum("triangles").alias("triangles")
    )
    possible_triangles = col("degree").cast("double") * (col("degree") - 1) / 2
    return (
        nodes.join(triangle_counts, "id", "left")
        .fillna({"triangles": 0})
        .withColumn(
            "clustering", zero_if_null(try_divide("triangles", possible_triangles))
        )
    )


def _collect_higher_degree_neighbours(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        return struct(
            col(f"{endpoint}_degree").alias("degree"), col(endpoint).alias("id")
        )

    endpoints = sort_key("source"), sort_key("target")
    by_lower_endpoint = join_endpoint_details(edges, nodes).groupBy(
        least(*endpoints)["id"].alias("id")
    )
    return by_lower_endpoint.agg(
        collect_list(greatest(*endpoints)["id"]).alias("higher")
    )
