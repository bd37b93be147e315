"""Test the graph algorithms against brute-force dense-matrix implementations."""

import random

import numpy as np
import pytest

from farefolio.operators.graph.communities import refine_communities
from farefolio.operators.graph.components import find_connected_components
from farefolio.operators.graph.pagerank import pagerank
from farefolio.operators.graph.paths import shortest_paths
from farefolio.queries.sql_terms import CLEAN_CTE
from farefolio.schema import DROPOFF_TIME, PICKUP_TIME
from tests.support import assert_same_rows, make_df, collect_tuples

EDGES_SCHEMA = "src bigint, dst bigint, weight bigint"

FLOWS_SQL = f"""
WITH {CLEAN_CTE}
SELECT pulocationid, dolocationid, count(*)
FROM clean WHERE pulocationid <> dolocationid GROUP BY ALL
"""
MEDIAN_SECONDS_SQL = f"""
WITH {CLEAN_CTE}
SELECT pulocationid, dolocationid, list(seconds ORDER BY seconds)[(count(*) + 1) // 2]
FROM (SELECT *, (epoch_us({DROPOFF_TIME}) - epoch_us({PICKUP_TIME})) // 1000000 AS seconds FROM clean)
WHERE pulocationid <> dolocationid AND seconds >= 1 GROUP BY ALL
"""


def to_adjacency_matrix(edges, fill_value=0.0):
    nodes = sorted({node for src, dst, _ in edges for node in (src, dst)})
    node_index = {node: index for index, node in enumerate(nodes)}
    matrix = np.full((len(nodes), len(nodes)), fill_value)
    for src, dst, value in edges:
        matrix[node_index[src], node_index[dst]] = value
    return nodes, matrix


def solve_pagerank(edges):
    nodes, weights = to_adjacency_matrix(edges)
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T, np.ones(len(nodes))
    )
    return zip(nodes, (scores / scores.sum()).tolist())


def floyd_warshall(edges):
    nodes, dist = to_adjacency_matrix(edges, np.inf)
    hops = np.ones_like(dist)
    for via in range(len(nodes)):
        new_dist = dist[:, [via]] + dist[via]
        new_hops = hops[:, [via]] + hops[via]
        improved = (new_dist < dist) | ((new_dist == dist) & (new_hops < hops))
        dist, hops = np.where(improved, new_dist, dist), np.where(
            improved, new_hops, hops
        )
    return [
        (nodes[src], nodes[dst], int(dist[src, dst]), int(hops[src, dst]))
        for src, dst in np.argwhere(np.isfinite(dist))
        if src != dst
    ]


def assert_locally_optimal_communities(result, edges, initial_communities):
    """Assert correct labels and degrees, and locally optimal modularity at least as high as the initial."""
    nodes, weights = to_adjacency_matrix(edges)
    undirected_weights = weights + weights.T
    degrees = undirected_weights.sum(axis=1)
    modularity_matrix = (
        undirected_weights - np.outer(degrees, degrees) / degrees.sum()
    ) / degrees.sum()

    def compute_modularity(labels):
        return modularity_matrix[np.equal.outer(labels, labels)].sum()

    rows = sorted(collect_tuples(result))
    assert [row[:2] for row in rows] == list(zip(nodes, degrees))
    labels = np.array([row[2] for row in rows])
    final_modularity = compute_modularity(labels)
    assert (
        final_modularity
        >= compute_modularity(
            np.array([str(initial_communities.get(node)) for node in nodes])
        )
        - 1e-12
    )
    for label in set(labels):
        assert label == min(np.array(nodes)[labels == label])
        for index in range(len(nodes)):
            candidate_labels = np.where(np.arange(len(nodes)) == index, label, labels)
            assert compute_modularity(candidate_labels) <= final_modularity + 0.001


@pytest.mark.usefixtures("no_broadcasts")
def test_pagerank_handles_dangling_nodes_without_broadcast(spark):
    edges = [(1, 2, 5), (1, 3, 1), (2, 3, 2), (4, 3, 9), (3, 5, 1), (6, 7, 1)]
    assert_same_rows(
        pagerank(make_df(spark, EDGES_SCHEMA, edges)), solve_pagerank(edges)
    )


def test_pagerank_converges_on_cycle_where_extrapolation_does_not_help(spark):
    edges = [*((node, (node + 1) % 12, 1) for node in range(12)), (20, 0, 1)]
    actual = dict(
        collect_tuples(pagerank(make_df(spark, EDGES_SCHEMA, edges), tolerance=1e-3))
    )
    assert (
        sum(abs(actual[node] - score) for node, score in solve_pagerank(edges)) <= 1e-3
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_shortest_paths_break_ties_by_fewest_hops_without_broadcast(spark):
    edges = [
        *((node, node + 1, 1) for node in range(7)),
        (0, 3, 3),
        (2, 7, 6),
        (7, 0, 1),
        (20, 21, 4),
    ]
    paths_df = shortest_paths(
        make_df(spark, "src bigint, dst bigint, length bigint", edges)
    )
    assert_same_rows(paths_df, floyd_warshall(edges))


def test_connected_components_handle_long_chains_ending_in_cycles_or_sinks(spark):
    nodes = random.Random(6).sample(range(1000), 401)
    chain = sorted(nodes[:200])
    chain_with_cycle = nodes[200:400]
    isolated = nodes[400:]
    targets = [
        [*chain[1:], None],
        [*chain_with_cycle[1:], chain_with_cycle[130]],
        [None],
    ]
    expected = [
        (node, target, min(members), len(members))
        for members, member_targets in zip([chain, chain_with_cycle, isolated], targets)
        for node, target in zip(members, member_targets)
    ]
    assert_same_rows(
        find_connected_components(
            make_df(spark, "node bigint, target bigint", expected)
        ),
        expected,
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_star_graph_forms_one_component_without_broadcast(spark):
    star = [(node, 7, 0, 300) for node in range(300)]
    expected = [*star, (400, 401, 400, 2), (401, None, 400, 2)]
    assert_same_rows(
        find_connected_components(
            make_df(spark, "node bigint, target bigint", expected)
        ),
        expected,
    )


def test_community_refinement_converges_when_labels_could_oscillate(spark):
    edges = [(1, 2, 10), (3, 4, 10), (5, 6, 10), (2, 3, 1)]
    singleton_communities = {node: node for node in range(1, 7)}
    initial_df = make_df(
        spark, "node bigint, community bigint", singleton_communities.items()
    )
    result = refine_communities(make_df(spark, EDGES_SCHEMA, edges), initial_df)
    assert_locally_optimal_communities(result, edges, singleton_communities)
    assert [row[2] for row in sorted(collect_tuples(result))] == [1, 1, 3, 3, 5, 5]
