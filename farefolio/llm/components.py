"""Connected components of a graph with 64-bit node IDs, using randomised contraction.

In each iteration, every node picks as its leader the lowest-hash node among itself and its
neighbours, and edges are rewritten to connect the leaders. The graph shrinks by a constant factor
per iteration regardless of topology (Bögeholz, Brand and Todor, 2020). Contraction stops once
the remaining edges fit in a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from farefolio.llm.groups import join_lookup, with_group_totals
from farefolio.llm.tasks import Columns, map_partitions
from farefolio.workspace import checkpoint_to_parquet

MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for each node in a ``(left, right)`` edge list.

    Edges must not be self-loops. Each component is identified by one of its node IDs. No task
    holds more than ``task_links`` edges in memory at once.
    """
    edges_df = checkpoint_to_parquet(edges_df.select("left", "right"))
    leader_mappings = []
    while edges_df.count() > task_links:
        with_leaders_df = checkpoint_to_parquet(
            _with_leaders(edges_df, seed=len(leader_mappings))
        )
        leader_mappings.append(with_leaders_df.select("node", "leader").distinct())
        edges_df = checkpoint_to_parquet(
            with_leaders_df.groupBy(
                least("node", "neighbour"), greatest("node", "neighbour")
            )
            .agg(F.min("leader").alias("left"), F.max("leader").alias("right"))
            .filter("left != right")
            .select("left", "right")
            .distinct()
        )

    components_df = map_partitions(
        edges_df.repartition(1),
        _resolve_partition_components,
        "node bigint, component bigint",
    )
    for leaders_df in reversed(leader_mappings):
        joined_df = join_lookup(
            leaders_df, components_df.toDF("leader", "component"), "leader", ["node"]
        )
        components_df = joined_df.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return checkpoint_to_parquet(components_df)


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the smallest ID in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    parents = np.arange(len(nodes))
    while True:
        low_roots, high_roots = np.sort(parents[endpoints].reshape(2, -1), axis=0)
        if np.array_equal(low_roots, high_roots):
            return nodes, nodes[parents]
        np.minimum.at(parents, high_roots, low_roots)
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents


def _with_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    """Return each edge in both directions as ``(node, neighbour)``, with the node's ``leader``."""
    directed_df = edges_df.union(edges_df.select("right", "left")).toDF(
        "node", "neighbour"
    )
    node_hash, neighbour_hash = (
        xxhash64(lit(seed), name) for name in directed_df.columns
    )
    candidate = when(node_hash < neighbour_hash, col("node")).otherwise(
        col("neighbour")
    )
    leader = min_by(candidate, least(node_hash, neighbour_hash))
    return with_group_totals(directed_df, "node", ["neighbour"], leader=leader)


def _resolve_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    if edge_batches := list(batches):
        nodes, component_ids = local_connected_components(
            *map(np.asarray, pa.concat_batches(edge_batches).columns)
        )
        yield {"node": nodes, "component": component_ids}
