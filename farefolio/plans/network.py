"""Graph analyses of trips, with locations as nodes and travelled routes as edges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc_nulls_last,
    floor,
    lit,
    stack,
    xxhash64,
)

from farefolio.functions.clock import seconds_between
from farefolio.operators.graph.communities import refine_communities
from farefolio.operators.graph.components import find_connected_components
from farefolio.operators.graph.nodes import get_distinct_nodes
from farefolio.operators.graph.pagerank import pagerank
from farefolio.operators.graph.paths import shortest_paths
from farefolio.operators.ranks import nearest_rank, compute_order_statistics
from farefolio.operators.top_k import first_per_group
from farefolio.schema import DROPOFF_TIME, PICKUP_TIME
from farefolio.workspace import checkpoint


def _filter_inter_zone_trips(cleaned_trips: DataFrame) -> DataFrame:
    trip_edges = cleaned_trips.withColumnsRenamed(
        {"pulocationid": "src", "dolocationid": "dst"}
    )
    return trip_edges.filter(col("src") != col("dst"))


def build_flow_edges(cleaned_trips: DataFrame) -> DataFrame:
    """Build ``(src, dst, weight)`` edges between distinct locations, weighted by trip count."""
    return (
        _filter_inter_zone_trips(cleaned_trips)
        .groupBy("src", "dst")
        .agg(count("*").alias("weight"))
    )


def zone_flow_rank(cleaned_trips: DataFrame) -> DataFrame:
    """Compute each location's PageRank centrality in the trip graph."""
    return pagerank(build_flow_edges(cleaned_trips)).toDF("locationid", "score")


def zone_fastest_paths(cleaned_trips: DataFrame) -> DataFrame:
    """Find the shortest paths between locations, weighting each route by its median duration."""
    durations = (
        _filter_inter_zone_trips(cleaned_trips)
        .withColumn("seconds", floor(seconds_between(PICKUP_TIME, DROPOFF_TIME)))
        .filter(col("seconds") >= 1)
    )
    edges = compute_order_statistics(
        durations, ["src", "dst"], "seconds", {"length": nearest_rank(1, 2)}
    )
    return shortest_paths(edges).toDF("from_id", "to_id", "seconds", "legs")


def zone_flow_regions(cleaned_trips: DataFrame) -> DataFrame:
    """Find catchment regions as connected components, linking each location to its top destination."""
    # Also emit each destination with a null target to retain locations with no outgoing trips.
    null_value = lit(None)
    candidates = build_flow_edges(cleaned_trips).select(
        stack(lit(2), "src", "dst", "weight", "dst", null_value, null_value).alias(
            "node", "target", "weight"
        )
    )
    top_destinations = first_per_group(
        candidates, ["node"], [desc_nulls_last("weight"), asc("target")]
    )
    return find_connected_components(top_destinations.drop("weight")).toDF(
        "locationid", "main_destination", "region_id", "region_size"
    )


def zone_communities(cleaned_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Find service districts by community detection on the trip graph, seeded with the boroughs."""
    edges = checkpoint(build_flow_edges(cleaned_trips))
    initial_communities = (
        get_distinct_nodes(edges)
        .join(zones, col("node") == col("locationid"), "left")
        .select("node", xxhash64("borough").alias("community"))
    )
    return refine_communities(edges, initial_communities).toDF(
        "locationid", "trips", "district_id"
    )
