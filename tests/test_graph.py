"""Test graph algorithms against brute-force results on graphs with a hub, a long chain and cliques."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import mean

import numpy as np
import pytest

from tests.builders import make_df
from tests.compare import assert_rows_equal, to_sorted_rows
from threadlake.graph import cores
from threadlake.graph.communities import find_communities
from threadlake.graph.components import connected_components
from threadlake.graph.cores import compute_core_numbers
from threadlake.graph.distances import hub_distances
from threadlake.graph.layout import force_layout
from threadlake.graph.pagerank import DAMPING, pagerank
from threadlake.graph.reach import estimate_reach
from threadlake.graph.triangles import compute_local_clustering
from threadlake.operators.joins import MIN_HOT_ROWS
from threadlake.queries import networks
from threadlake.runtime.scratch import stage

AdjacencyList = dict[str, set[str]]


def _make_edge_case_graph() -> list[tuple[str, str]]:
    rng = random.Random(5)
    hub_neighbours = [f"m{i}" for i in range(MIN_HOT_ROWS + 100)]
    edges = [("hub", node) for node in hub_neighbours]
    edges += [tuple(rng.sample(hub_neighbours[:120], 2)) for _ in range(500)]
    chain = ["m0", *(f"c{i}" for i in range(14))]
    edges += zip(chain, chain[1:])
    edges += [*combinations(["", "é", "𝒜", "￮", "Z"], 2), ("one", "other")]
    return sorted({(min(edge), max(edge)) for edge in edges})


def _build_adjacency_list(edges) -> AdjacencyList:
    neighbours = defaultdict(set)
    for source, target, *_ in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    return dict(neighbours)


def _bfs_distances(
    start: str, neighbours: AdjacencyList, limit: float = math.inf
) -> dict[str, int]:
    distances, frontier, depth = {start: 0}, {start}, 0
    while frontier and depth < limit:
        depth += 1
        frontier = (
            set().union(*(neighbours.get(node, ()) for node in frontier))
            - distances.keys()
        )
        distances |= dict.fromkeys(frontier, depth)
    return distances


def _compute_modularity(edges, community_by_node: dict[str, str]) -> float:
    total_weight = sum(weight for *_, weight in edges)
    internal_weight = 0
    strength = Counter()
    for source, target, weight in edges:
        internal_weight += weight * (
            community_by_node[source] == community_by_node[target]
        )
        strength[community_by_node[source]] += weight
        strength[community_by_node[target]] += weight
    return internal_weight / total_weight - sum(
        (value / 2 / total_weight) ** 2 for value in strength.values()
    )


def _make_ring_of_cliques(num_cliques: int, clique_size: int) -> list[tuple[str, str]]:
    cliques = [
        [f"{clique_id}-{member}" for member in range(clique_size)]
        for clique_id in range(num_cliques)
    ]
    edges = [edge for clique in cliques for edge in combinations(clique, 2)]
    return edges + [
        (cliques[index - 1][-1], cliques[index][0]) for index in range(num_cliques)
    ]


EDGES = _make_edge_case_graph()
NEIGHBOURS = _build_adjacency_list(EDGES)


@pytest.fixture
def edges(spark, without_broadcasts):
    return make_df(spark, "source string, target string", EDGES)


def test_connected_components(edges):
    expected = {}
    for node in NEIGHBOURS:
        if node not in expected:
            members = _bfs_distances(node, NEIGHBOURS)
            expected |= dict.fromkeys(members, (min(members), len(members)))
    assert_rows_equal(
        connected_components(edges),
        [(node, *component) for node, component in expected.items()],
    )


def test_hub_distances(edges):
    distances = _bfs_distances("hub", NEIGHBOURS)

    def get_predecessor(node: str) -> str | None:
        candidates = (
            neighbour
            for neighbour in NEIGHBOURS[node]
            if distances[neighbour] == distances[node] - 1
        )
        return min(candidates, default=None) if node in distances else None

    expected = [
        (node, "hub", distances.get(node), get_predecessor(node)) for node in NEIGHBOURS
    ]
    assert_rows_equal(hub_distances(edges), expected)


def test_core_numbers(edges):
    remaining, core_numbers, k = set(NEIGHBOURS), {}, 0
    while remaining:
        peeled = {node for node in remaining if len(NEIGHBOURS[node] & remaining) <= k}
        core_numbers |= dict.fromkeys(peeled, k)
        remaining -= peeled
        k += not peeled
    assert_rows_equal(
        compute_core_numbers(edges),
        [(node, len(NEIGHBOURS[node]), core_numbers[node]) for node in core_numbers],
    )


def test_core_numbers_survive_loss_of_cached_blocks_and_shuffle_output(
    spark, monkeypatch
):
    jsc, evicted_rdd_ids = spark.sparkContext._jsc, []

    def stage_and_drop_executor_state(df):
        staged_df = stage(df)
        for rdd_id in jsc.getPersistentRDDs():
            jsc.env().blockManager().master().removeRdd(rdd_id, True)
            evicted_rdd_ids.append(rdd_id)
        jsc.env().mapOutputTracker().removeOutputsOnExecutor(jsc.env().executorId())
        return staged_df

    monkeypatch.setattr(cores, "stage", stage_and_drop_executor_state)
    ring = _make_ring_of_cliques(3, 4)
    tail = [(ring[0][0], "near"), ("near", "far")]
    result_df = compute_core_numbers(
        make_df(spark, "source string, target string", ring + tail)
    )
    expected = [(node, 3) for node in _build_adjacency_list(ring)] + [
        ("near", 1),
        ("far", 1),
    ]
    assert_rows_equal(result_df.drop("degree"), expected)
    assert len(evicted_rdd_ids) > 1


def test_triangle_counts_and_clustering_coefficients(edges):
    expected = []
    for node, neighbours in NEIGHBOURS.items():
        num_triangles = sum(
            second in NEIGHBOURS[first] for first, second in combinations(neighbours, 2)
        )
        expected.append(
            (
                node,
                len(neighbours),
                num_triangles,
                num_triangles / max(1, math.comb(len(neighbours), 2)),
            )
        )
    assert_rows_equal(compute_local_clustering(edges), expected)


def test_reach_estimates_approximate_exact_counts(edges):
    reach = {
        (node, hops): estimate
        for node, hops, estimate in to_sorted_rows(estimate_reach(edges))
    }
    assert len(reach) == 3 * len(NEIGHBOURS)
    for node in NEIGHBOURS:
        distances = _bfs_distances(node, NEIGHBOURS, limit=3).values()
        exact = [sum(distance <= hops for distance in distances) for hops in (1, 2, 3)]
        estimates = [reach[node, hops] for hops in (1, 2, 3)]
        assert estimates == sorted(estimates) == pytest.approx(exact, rel=0.1, abs=2)


def test_pagerank_with_dangling_nodes_rank_sink_and_hub(spark, without_broadcasts):
    rng = random.Random(7)
    weighted_edges = [(source, target, rng.randint(1, 9)) for source, target in EDGES]
    weighted_edges += [("other", "one", 3), ("m1", "one", 50), ("m2", "hub", 1)]
    node_index = {node: position for position, node in enumerate(NEIGHBOURS)}
    weights = np.zeros((len(node_index), len(node_index)))
    for source, target, weight in weighted_edges:
        weights[node_index[target], node_index[source]] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    teleport = np.full(len(node_index), (1 - DAMPING) / len(node_index))
    expected = np.linalg.solve(
        np.eye(len(node_index)) - DAMPING * weights / weights.sum(axis=0), teleport
    )

    scores_df = pagerank(
        make_df(spark, "source string, target string, weight long", weighted_edges)
    )
    assert_rows_equal(scores_df, zip(node_index, expected.tolist()))


def test_communities_match_cliques_in_ring(spark, without_broadcasts):
    weighted_edges = [(*edge, 2) for edge in _make_ring_of_cliques(6, 6)]
    result_df = find_communities(
        make_df(spark, "source string, target string, weight long", weighted_edges)
    )
    clique_by_node = {
        node: f"{node[0]}-0" for node in _build_adjacency_list(weighted_edges)
    }
    modularity = _compute_modularity(weighted_edges, clique_by_node)
    assert_rows_equal(
        result_df,
        [(node, clique, 6, modularity) for node, clique in clique_by_node.items()],
    )


def test_workspace_communities_are_connected_modular_and_deterministic(
    spark, sample_export
):
    network_df = networks.workspace_network(spark, sample_export)
    weighted_edges = to_sorted_rows(network_df.select("user_a", "user_b", "weight"))
    actual = to_sorted_rows(networks.network_communities(spark, sample_export))

    labels = {node: label for node, label, *_ in actual}
    assert labels.keys() == _build_adjacency_list(weighted_edges).keys()
    internal_adjacency = _build_adjacency_list(
        edge for edge in weighted_edges if labels[edge[0]] == labels[edge[1]]
    )
    reachable = {
        label: _bfs_distances(label, internal_adjacency)
        for label in set(labels.values())
    }
    for node, label, size, _ in actual:
        assert node in reachable[label]
        assert (label, size) == (min(reachable[label]), len(reachable[label]))
    assert (
        actual[0][3] == pytest.approx(_compute_modularity(weighted_edges, labels))
        and actual[0][3] >= 0.4
    )

    reordered_df = make_df(
        spark, "source string, target string, weight long", weighted_edges[::-1]
    ).repartition(3)
    assert to_sorted_rows(find_communities(reordered_df)) == actual


def test_force_layout_places_adjacent_nodes_close_without_overlap(spark):
    ring = _make_ring_of_cliques(8, 5)
    rows = [("ring", *edge) for edge in ring] + [
        ("pair", "a", "b"),
        ("pair", "alone", "alone"),
    ]
    edges_df = make_df(spark, "drawing string, source string, target string", rows)
    positions = to_sorted_rows(force_layout(edges_df))

    assert {node for drawing, node, *_ in positions if drawing == "pair"} == {
        "a",
        "b",
        "alone",
    }
    ring_positions = {
        node: (x, y) for drawing, node, x, y in positions if drawing == "ring"
    }
    assert len(ring_positions) == 40
    pairwise_distances = [
        math.dist(*pair) for pair in combinations(ring_positions.values(), 2)
    ]
    edge_lengths = [
        math.dist(ring_positions[source], ring_positions[target])
        for source, target in ring
    ]
    assert mean(edge_lengths) < 0.3 * mean(pairwise_distances)
    assert min(pairwise_distances) > 0.005 * mean(pairwise_distances)


def test_force_layout_distances_correlate_with_graph_distances_on_large_grid(spark):
    cells = [(row, column) for row in range(30) for column in range(30)]
    edges = [
        (0, 30 * row + column, 30 * row + column + 1)
        for row, column in cells
        if column < 29
    ]
    edges += [(0, node, node + 30) for node in range(29 * 30)]
    layout_rows = to_sorted_rows(
        force_layout(make_df(spark, "drawing int, source int, target int", edges))
    )
    grid_coords = np.array([divmod(row[1], 30) for row in layout_rows])
    positions = np.array(layout_rows)[:, 2:]
    graph_distances = np.abs(grid_coords[:, None] - grid_coords).sum(axis=2)
    layout_distances = np.linalg.norm(positions[:, None] - positions, axis=2)
    assert np.corrcoef(graph_distances.ravel(), layout_distances.ravel())[0, 1] >= 0.8


def test_core_numbers_skip_dense_core_edges_when_peeling_chain(spark, monkeypatch):
    edges = [*combinations(range(30), 2), *((node, node + 1) for node in range(29, 38))]
    original_h_indexes = cores._h_indexes
    edge_counts = []

    def h_indexes_spy(graph, bounds):
        edge_counts.append(graph.edges.count())
        return original_h_indexes(graph, bounds)

    monkeypatch.setattr(cores, "_h_indexes", h_indexes_spy)
    result_df = compute_core_numbers(make_df(spark, "source int, target int", edges))
    assert_rows_equal(
        result_df.select("id", "core"),
        [(node, 29 if node < 30 else 1) for node in range(39)],
    )
    assert edge_counts[0] == 2 * len(edges) and max(edge_counts[1:]) <= 2
