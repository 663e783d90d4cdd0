"""Iterative message passing over a cached edge list, without reshuffling the edges."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from threadlake.operators.joins import MIN_HOT_ROWS, detect_hot_keys
from threadlake.runtime.scratch import checkpoint
from threadlake.runtime.session import cached, settings
from threadlake.runtime.sizing import estimate_partition_count


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""

    def make_arc(source: str, target: str) -> Column:
        return struct(col(source).alias("source"), col(target).alias("target"))

    other_columns = [name for name in edges.columns if name not in ("source", "target")]
    arcs = array(make_arc("source", "target"), make_arc("target", "source"))
    return edges.select(inline(arcs), *other_columns)


def get_node_ids(edges: DataFrame) -> DataFrame:
    """Return the distinct `id` of every node in the edge list."""
    return edges.select(explode(array("source", "target")).alias("id")).distinct()


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return (id, degree) for every node of an undirected graph."""
    endpoints = edges.select(explode(array("source", "target")).alias("id"))
    return endpoints.groupBy("id").agg(count("*").alias("degree"))


def add_self_loops(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add a self-loop to each node so that it carries its own state into the next iteration."""
    self_loops = nodes.select(col("id").alias("source"), col("id").alias("target"))
    return edges.unionByName(self_loops, allowMissingColumns=True)


def is_self_loop() -> Column:
    """Check whether an edge has the same source and target."""
    return col("source") == col("target")


@dataclass(frozen=True)
class Adjacency:
    """Cached directed edges, partitioned by source. Hub edges are salted across all partitions."""

    edges: DataFrame
    shard_count: Column | None

    def send(self, state: DataFrame) -> DataFrame:
        """Inner join each edge with the `state` row whose `id` matches its source."""
        senders = state.withColumnRenamed("id", "source")
        join_keys = ["source"]
        if self.shard_count is not None:
            shards = explode(sequence(lit(0), self.shard_count - 1))
            senders = senders.withColumn("shard", shards)
            join_keys = ["source", "shard"]
        return self.edges.join(senders.hint("shuffle_hash"), join_keys)

    def towards(self, nodes: DataFrame) -> Adjacency:
        """Keep only the edges whose target is an `id` in `nodes`. Requires symmetric edges."""
        edges = (
            self.send(nodes.select("id"))
            .select("target", "source")
            .toDF("source", "target")
        )
        return Adjacency(_with_shard(edges, self.shard_count), self.shard_count)

    def gather(self, state: DataFrame, *agg_exprs: Column) -> DataFrame:
        """Send `state` along the edges and aggregate the incoming messages per `id`."""
        return (
            self.send(state)
            .groupBy("target")
            .agg(*agg_exprs)
            .withColumnRenamed("target", "id")
        )


def _with_shard(edges: DataFrame, shard_count: Column | None) -> DataFrame:
    if shard_count is None:
        return edges
    return edges.withColumn("shard", pmod(F.hash("target"), shard_count))


def fixed_shuffle_partitions(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily fix the number of shuffle partitions for an iterative algorithm.

    State aggregated by node then stays co-partitioned with the edges for the next iteration, which
    adaptive query execution would break. The settings also let identical iterations reuse their
    generated code, and stop the optimizer from inferring filters across long join chains.
    """
    return settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.codegen.useIdInClassName": "false",
            "spark.sql.constraintPropagation.enabled": "false",
        },
    )


@contextmanager
def adjacency(edges: DataFrame) -> Iterator[Adjacency]:
    """Partition and cache `edges` for the duration of the block. The input should be cheap to scan."""
    spark = edges.sparkSession
    edge_count = edges.count()
    num_partitions = estimate_partition_count(spark, edge_count)
    with fixed_shuffle_partitions(spark, num_partitions):
        is_hub = (
            detect_hot_keys(edges, ["source"], num_partitions)
            if edge_count > MIN_HOT_ROWS
            else None
        )
        shard_count = (
            None if is_hub is None else when(is_hub, num_partitions).otherwise(1)
        )
        partition_keys = ["source"] if is_hub is None else ["source", "shard"]
        partitioned_edges = _with_shard(edges, shard_count).repartition(
            num_partitions, *partition_keys
        )
        # Truncate the lineage so that each iteration does not carry the full query plan of the edges.
        with cached(checkpoint(partitioned_edges)) as cached_edges:
            yield Adjacency(cached_edges, shard_count)
