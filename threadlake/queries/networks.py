"""Graph queries over the reply, reaction and mention networks between users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadlake.graph import distances
from threadlake.graph.communities import find_communities
from threadlake.graph.components import connected_components
from threadlake.graph.cores import compute_core_numbers
from threadlake.graph.layout import force_layout
from threadlake.graph.pagerank import pagerank
from threadlake.graph.reach import estimate_reach
from threadlake.graph.triangles import compute_local_clustering
from threadlake.operators import interactions, messages
from threadlake.operators.interactions import (
    STRONG_EDGE_WEIGHT,
    links,
    build_undirected_edges,
)
from threadlake.operators.named_graphs import NamedGraphs, named_links
from threadlake.sources.export import Export


def reply_edges_named(spark: SparkSession, folder: str) -> DataFrame:
    """Return strong edges from repliers to thread authors, with weights and user names."""
    export = Export(spark, folder)
    replies = interactions.extract_reply_interactions(
        messages.thread_replies(export.records)
    )
    return named_links(replies, export.users).drop("network")


def reaction_edges_named(spark: SparkSession, folder: str) -> DataFrame:
    """Return strong edges from reacting users to message authors, with weights and user names."""
    export = Export(spark, folder)
    reactions = interactions.extract_reaction_interactions(
        messages.reactions(export.records)
    )
    return named_links(reactions, export.users).drop("network")


def edge_weight_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count strong edges by weight in the reply and reaction networks."""
    return _load_graphs(spark, folder).weight_distribution()


def network_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nodes of the reply and reaction graphs with sequential IDs."""
    return _load_graphs(spark, folder).nodes


def network_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Precompute a force-directed layout for rendering the reply and reaction graphs."""
    graphs = _load_graphs(spark, folder)
    edges = graphs.edges().select("network", "from_id", "to_id")
    self_loops = graphs.nodes.select("network", "id", col("id").alias("itself"))
    positions = force_layout(
        edges.union(self_loops).toDF("drawing", "source", "target")
    )
    return graphs.nodes.join(
        positions.toDF("network", "id", "x", "y"), ["network", "id"]
    )


def workspace_network(spark: SparkSession, folder: str) -> DataFrame:
    """Return one undirected edge per pair of users connected by a reply or reaction."""
    return interactions.build_edge_profiles(_load_interactions(spark, folder))


def directed_user_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's in-degree, out-degree, weighted degrees and mutual neighbour count."""
    return interactions.compute_directed_degrees(_load_interactions(spark, folder))


def channel_network_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the size, density and reciprocity of each channel's network."""
    return interactions.summarise_channel_networks(_load_interactions(spark, folder))


def mention_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return directed edges from message authors to the users they mention."""
    return interactions.build_mention_edges(Export(spark, folder).records)


def user_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    return _rename_id_to_user_id(
        compute_local_clustering(
            build_undirected_edges(_load_interactions(spark, folder))
        )
    )


def network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the graph of strong edges."""
    return _rename_id_to_user_id(
        connected_components(
            build_undirected_edges(
                _load_interactions(spark, folder), STRONG_EDGE_WEIGHT
            )
        )
    )


def user_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's PageRank over reply and reaction edges."""
    return _rename_id_to_user_id(pagerank(links(_load_interactions(spark, folder))))


def hub_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's hop distance from the highest-degree user over strong edges."""
    return _rename_id_to_user_id(
        distances.hub_distances(
            build_undirected_edges(
                _load_interactions(spark, folder), STRONG_EDGE_WEIGHT
            )
        )
    )


def network_core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's k-core number."""
    return _rename_id_to_user_id(
        compute_core_numbers(build_undirected_edges(_load_interactions(spark, folder)))
    )


def network_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of users who mostly reply and react to each other."""
    return _rename_id_to_user_id(
        find_communities(build_undirected_edges(_load_interactions(spark, folder)))
    )


def approx_network_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many users are reachable from each user within one, two and three hops."""
    return _rename_id_to_user_id(
        estimate_reach(build_undirected_edges(_load_interactions(spark, folder)))
    )


def _load_interactions(spark: SparkSession, folder: str) -> DataFrame:
    return interactions.extract_interactions(Export(spark, folder).records)


def _load_graphs(spark: SparkSession, folder: str) -> NamedGraphs:
    return NamedGraphs.of(
        _load_interactions(spark, folder), Export(spark, folder).users
    )


def _rename_id_to_user_id(nodes: DataFrame) -> DataFrame:
    return nodes.withColumnRenamed("id", "user_id")
