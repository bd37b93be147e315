"""Connected components of a graph in which every node has at most one outgoing edge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, least

from farefolio.operators.joins import fits_broadcast, lookup_join
from farefolio.workspace import checkpoint_to_parquet

_BYTES_PER_NODE = 40


def find_connected_components(pointers_df: DataFrame) -> DataFrame:
    """Add the ``component`` (its minimum node ID) and its ``size`` to ``(node, target)`` rows.

    Every non-null target must be a node; null means no outgoing edge. Connectivity ignores edge
    direction.

    Uses pointer jumping. All paths in a component lead to the same cycle or sink. Each iteration
    doubles the path length covered from every node, and labels the node with the minimum ID in the
    new half. Labels converge to those of the cycles after log n iterations, and are final once
    every node's label matches its target's. Each node also tracks its target's path, so the
    convergence check needs no extra join.

    Paths quickly converge on a few nodes, so to avoid skew no join shuffles on those keys alone.
    """
    first_hop = coalesce("target", "node")
    paths_df = checkpoint_to_parquet(
        pointers_df.withColumns(
            {"ahead": first_hop, "lowest": col("node"), "target_lowest": first_hop}
        )
    )
    can_broadcast = fits_broadcast(paths_df.count() * _BYTES_PER_NODE)

    def join_lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
        if can_broadcast:
            return df.join(broadcast(lookup_df), key)
        return lookup_join(df, lookup_df, [key], "inner")

    while True:
        next_hop_df = paths_df.select("node", "ahead", "lowest", "target_lowest").toDF(
            "ahead", "further", "label", "target_label"
        )
        paths_df = checkpoint_to_parquet(
            join_lookup(paths_df.drop("label", "target_label"), next_hop_df, "ahead")
            .withColumns(
                {
                    "ahead": col("further"),
                    "lowest": least("lowest", "label"),
                    "target_lowest": least("target_lowest", "target_label"),
                }
            )
            .drop("further")
        )
        if paths_df.filter("label != target_label").isEmpty():
            break
    components_df = paths_df.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_lookup(paths_df, components_df, "label").select(
        "node", "target", "component", "size"
    )
