"""Node helpers for edge tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode


def get_distinct_nodes(edges_df: DataFrame) -> DataFrame:
    """Return each distinct ``node`` that appears as an edge's source or destination."""
    return edges_df.select(explode(array("src", "dst")).alias("node")).distinct()


def build_self_loops(nodes_df: DataFrame, weight_col: str) -> DataFrame:
    """Build a zero-weight self-loop for each node, so that joins on edges retain every node."""
    return nodes_df.selectExpr("node AS src", "node AS dst", f"0 AS {weight_col}")
