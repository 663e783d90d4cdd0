"""Approximate k-hop neighbourhood sizes with HyperANF (Boldi, Rosa and Vigna, 2011)."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    when,
    xxhash64,
)

from threadlake.graph.adjacency import symmetrize_edges, compute_degrees, add_self_loops
from threadlake.operators.joins import detect_hot_keys
from threadlake.runtime.scratch import stage
from threadlake.runtime.session import settings
from threadlake.runtime.sizing import estimate_partition_count

# 2^12 registers give a standard error of 1.6% in at most 4 KiB per node.
SKETCH_BITS = 12

# Approximate number of node sketches that each task holds in memory.
_NODES_PER_BLOCK = 25_000

_BLOCKWISE_AGGREGATION_CONF = {
    # Let rows already partitioned by block be joined on (block, node) without another shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Above this many groups, sort-based aggregation takes over and spills one sketch per edge.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
        2 * _NODES_PER_BLOCK
    ),
}


def estimate_reach(edges: DataFrame, max_hops: int = 3) -> DataFrame:
    """Return (id, hops, reach) for each node of an undirected graph. Reach includes the node itself.

    A single hub can connect almost all nodes, so exact reachable sets would need quadratic space.
    Instead, each node keeps a HyperLogLog sketch and merges its neighbours' sketches once per hop.
    The one-hop reach is exact.

    Nodes are hash-partitioned into blocks, and each sketch is sent once to every block containing
    a neighbour. To avoid skew, a hub's incoming sketches are partially aggregated in its
    neighbours' blocks, so that no single task receives all of them.
    """
    edges = stage(edges.select("source", "target"))
    spark = edges.sparkSession
    nodes = stage(compute_degrees(edges))
    num_blocks = max(
        estimate_partition_count(spark, 2 * edges.count()),
        math.ceil(nodes.count() / _NODES_PER_BLOCK),
    )
    is_hub = detect_hot_keys(
        nodes.toDF("target", "degree"), ["target"], num_blocks, "degree"
    )
    partition_key = col("target")
    if is_hub is not None:
        partition_key = when(is_hub, col("source")).otherwise(partition_key)
    arcs = add_self_loops(symmetrize_edges(edges), nodes).withColumn(
        "block", pmod(F.hash(partition_key), num_blocks)
    )
    routing_table = stage(
        arcs.groupBy("source").agg(collect_set("block").alias("blocks"))
    )
    arcs = arcs.repartitionById(num_blocks, "block")

    def merge_sketches(received: DataFrame, sketch_agg: Column) -> DataFrame:
        partial_sketches = received.groupBy("block", "target").agg(
            sketch_agg.alias("sketch")
        )
        by_node = partial_sketches.groupBy(col("target").alias("id"))
        with settings(spark, _BLOCKWISE_AGGREGATION_CONF):
            return stage(by_node.agg(hll_union_agg("sketch").alias("sketch")))

    sketches = merge_sketches(arcs, hll_sketch_agg(xxhash64("source"), SKETCH_BITS))
    reach = nodes.select("id", lit(1).alias("hops"), (col("degree") + 1).alias("reach"))
    for hops in range(2, max_hops + 1):
        messages = sketches.toDF("source", "sketch").join(
            routing_table.hint("shuffle_hash"), "source"
        )
        messages = messages.select("source", "sketch", explode("blocks").alias("block"))
        messages = messages.repartitionById(num_blocks, "block")
        received = messages.join(arcs.hint("shuffle_hash"), ["block", "source"])
        sketches = merge_sketches(received, hll_union_agg("sketch"))
        reach = reach.union(
            sketches.select("id", lit(hops), hll_sketch_estimate("sketch"))
        )
    return reach.withColumn(
        "reach", F.max("reach").over(Window.partitionBy("id").orderBy("hops"))
    )
