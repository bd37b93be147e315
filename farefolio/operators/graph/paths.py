"""All-pairs shortest paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from farefolio.functions.money import integer_divide
from farefolio.operators.graph.nodes import get_distinct_nodes, build_self_loops
from farefolio.operators.joins import broadcast_if_small
from farefolio.workspace import checkpoint, checkpoint_with_metrics

PATHS_PER_TASK = 1_000_000


def shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Return ``(src, dst, length, legs)`` for every reachable pair of distinct nodes.

    ``edges_df`` holds directed ``(src, dst, length)`` edges with positive integer lengths.
    ``legs`` is the minimum hop count among the shortest paths.

    Runs Bellman-Ford from all origins at once. Each iteration extends only the paths improved by
    the previous one, and the search stops when none improve. Paths are partitioned by origin, so
    if the edges can be broadcast, extended paths are aggregated without another shuffle.
    """
    edges_df = checkpoint(edges_df)
    nodes_df, graph_metrics = checkpoint_with_metrics(
        get_distinct_nodes(edges_df), size=count("*")
    )

    # Encode cost as length * scale + legs: one number orders by both and allows hash aggregation.
    scale = graph_metrics["size"] + 1
    edge_costs_df = edges_df.select(
        "src", "dst", (col("length").cast("bigint") * scale + 1).alias("step")
    )
    steps_df = broadcast_if_small(
        edge_costs_df.unionByName(build_self_loops(nodes_df, "step"))
    )

    join_condition = when(col("improved"), col("end")) == col("src")
    new_end = coalesce("dst", "end").alias("end")
    step_cost = coalesce("step", lit(0))
    best_cost = F.min(col("cost") + step_cost)
    prev_cost = F.min(when(step_cost == 0, col("cost")))
    relaxation_aggs = [
        best_cost.alias("cost"),
        (~best_cost.eqNullSafe(prev_cost)).alias("improved"),
    ]
    metric_exprs = {"paths": count("*"), "improved": count_if("improved")}

    paths_df = edge_costs_df.toDF("origin", "end", "cost").withColumn(
        "improved", lit(True)
    )
    num_partitions = edges_df.sparkSession.sparkContext.defaultParallelism
    num_improved = graph_metrics["size"]
    while num_improved:
        extended_df = paths_df.repartition(num_partitions, "origin").join(
            steps_df, join_condition, "left"
        )
        paths_df, metrics = checkpoint_with_metrics(
            extended_df.groupBy("origin", new_end)
            .agg(*relaxation_aggs)
            .filter("origin != end"),
            **metric_exprs,
        )
        num_improved = metrics["improved"]
        num_partitions = max(num_partitions, metrics["paths"] // PATHS_PER_TASK)
    return paths_df.select(
        col("origin").alias("src"),
        col("end").alias("dst"),
        integer_divide(col("cost"), scale).alias("length"),
        (col("cost") % scale).cast("int").alias("legs"),
    )
