"""Community detection by local-move modularity optimization."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    max_by,
    stack,
    struct,
    when,
)

from farefolio.operators.graph.nodes import build_self_loops
from farefolio.operators.joins import fits_broadcast, lookup_join
from farefolio.workspace import checkpoint, checkpoint_with_metrics

_BYTES_PER_NODE = 32


class _CommunityState(NamedTuple):
    """Each node's community and best move, the modularity, and the best move overall."""

    nodes: DataFrame
    modularity: float
    best: Row


def refine_communities(
    edges_df: DataFrame, initial_df: DataFrame, min_gain: float = 1e-4
) -> DataFrame:
    """Refine the initial communities until no move improves modularity by more than ``min_gain``.

    ``edges_df`` holds ``(src, dst, weight)`` edges with integer weights and no self-loops, treated
    as undirected. ``initial_df`` assigns every ``node`` a numeric ``community``. Returns
    ``(node, degree, community)``, with each community identified by its minimum node ID.

    All nodes apply their best move simultaneously. Since these moves can cancel out, an iteration
    is accepted only if modularity increases. Otherwise it is retried with moves in one direction
    only, which prevents swaps, and finally with the single best move, which always improves it.
    """
    both_directions = stack(lit(2), "src", "dst", "dst", "src").alias("src", "dst")
    adjacency_df = edges_df.select(both_directions, "weight")
    degrees_df = adjacency_df.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    nodes_df, graph_metrics = checkpoint_with_metrics(
        degrees_df.join(initial_df, "node"), size=count("*"), degree=F.sum("degree")
    )
    if not graph_metrics["size"]:
        return nodes_df

    evaluate = _build_community_evaluator(
        adjacency_df, nodes_df, graph_metrics["size"], graph_metrics["degree"]
    )
    state = evaluate(nodes_df)
    while state.best.gain > min_gain:
        for move_filter in _candidate_move_filters(state.best):
            community = when(move_filter, col("target")).otherwise(col("community"))
            candidate_state = evaluate(state.nodes.withColumn("community", community))
            if candidate_state.modularity > state.modularity + min_gain:
                break
        state = candidate_state

    labels_df = state.nodes.groupBy("community").agg(F.min("node").alias("name"))
    return lookup_join(state.nodes, labels_df, ["community"]).select(
        "node", "degree", col("name").alias("community")
    )


def _candidate_move_filters(best_move: Row) -> Iterator[Column]:
    has_gain = col("gain") > 0
    yield has_gain
    yield has_gain & (
        (col("target") < col("community")) == (best_move.target < best_move.community)
    )
    yield col("node") == best_move.node


def _build_community_evaluator(
    adjacency_df: DataFrame, nodes_df: DataFrame, num_nodes: int, total_degree: int
) -> Callable[[DataFrame], _CommunityState]:
    """Build a function that computes an assignment's modularity and each node's best move."""
    maybe_broadcast = (
        broadcast if fits_broadcast(num_nodes * _BYTES_PER_NODE) else lambda df: df
    )
    adjacency_df = checkpoint(
        adjacency_df.unionByName(build_self_loops(nodes_df, "weight"))
        .join(maybe_broadcast(nodes_df), col("src") == col("node"))
        .select("node", "degree", "dst", "weight")
    )

    # Affinity is a node's edge weight to a community's other members, minus the weight expected
    # in a random graph, normalized by the total degree.
    is_own = col("is_own")
    community = col("community")
    other_volume = col("volume") - when(is_own, col("degree")).otherwise(0)
    affinity = (
        col("weight") - col("degree") * (other_volume / total_degree)
    ) / total_degree
    own_affinity = F.max(when(is_own, affinity))
    best_move_aggs = [
        F.max(when(is_own, community)).alias("community"),
        own_affinity.alias("own_pull"),
        max_by(community, struct(affinity, community)).alias("target"),
        (2 * (F.max(affinity) - own_affinity)).alias("gain"),
    ]

    def evaluate(assignments_df: DataFrame) -> _CommunityState:
        volumes_df = assignments_df.groupBy(community).agg(
            expr("sum(degree) AS volume")
        )
        dst_communities_df = assignments_df.selectExpr("node AS dst", "community")
        neighbours_df = dst_communities_df.join(
            maybe_broadcast(volumes_df), "community"
        )
        candidates_df = (
            adjacency_df.join(maybe_broadcast(neighbours_df), "dst")
            .groupBy("node", "degree", "community", "volume")
            .agg(expr("sum(weight) AS weight"), expr("bool_or(node = dst) AS is_own"))
        )
        evaluated_df, metrics = checkpoint_with_metrics(
            candidates_df.groupBy("node", "degree").agg(*best_move_aggs),
            modularity=F.sum("own_pull"),
            best=F.max(struct("gain", "node", "community", "target")),
        )
        return _CommunityState(evaluated_df, **metrics)

    return evaluate
