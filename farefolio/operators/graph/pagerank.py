"""Weighted PageRank."""

import itertools
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, stack

from farefolio.operators.graph.nodes import build_self_loops
from farefolio.operators.joins import broadcast_if_small
from farefolio.workspace import checkpoint, checkpoint_with_metrics

CHECKPOINT_INTERVAL = 6

# A node's scores from the latest iteration and the three before it.
_SCORE_COLUMNS = ("score", "score_1", "score_2", "score_3")
_SCORE_DELTA_EXPRS = [
    f"({newer} - {older})" for newer, older in itertools.pairwise(_SCORE_COLUMNS)
]


def pagerank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute ``(node, score)`` for directed ``(src, dst, weight)`` edges without self-loops.

    Scores sum to 1, with an L1 error of at most ``tolerance``. Dangling nodes teleport uniformly
    to all nodes, so omitting their contribution only rescales the solution. Each iteration is
    therefore a plain join, and scores are normalized at the end.

    Anderson acceleration is applied at each checkpoint, roughly halving the number of iterations.
    It is permanently disabled if it falls behind the guaranteed rate of plain power iteration.
    """
    edges_df = checkpoint(edges_df)
    endpoints = stack(lit(2), "src", "weight", "dst", lit(None)).alias("node", "weight")
    nodes_df, graph_metrics = checkpoint_with_metrics(
        edges_df.select(endpoints)
        .groupBy("node")
        .agg(F.sum("weight").alias("outflow")),
        size=count("*"),
    )
    scores_df = nodes_df.select(
        "node", lit(1 / max(graph_metrics["size"], 1)).alias("score")
    )
    if not graph_metrics["size"]:
        return scores_df

    shares_df = edges_df.join(nodes_df, col("src") == col("node")).select(
        "src", "dst", (col("weight") / col("outflow") * damping).alias("share")
    )
    transitions_df = broadcast_if_small(
        shares_df.unionByName(build_self_loops(nodes_df, "share"))
    )
    metric_exprs = {
        "total": F.sum("score"),
        "change": expr(f"sum(abs({_SCORE_DELTA_EXPRS[0]}))"),
        "products": array(
            *(
                expr(f"sum({a} * {b})")
                for a in _SCORE_DELTA_EXPRS
                for b in _SCORE_DELTA_EXPRS
            )
        ),
    }

    use_acceleration, prev_change = True, math.inf
    while True:
        for _ in range(CHECKPOINT_INTERVAL):
            scores_df = _step(
                scores_df, transitions_df, (1 - damping) / graph_metrics["size"]
            )
        scores_df, metrics = checkpoint_with_metrics(scores_df, **metric_exprs)
        # Each iteration shrinks the error by the damping factor; normalizing at most doubles it.
        if (
            2 * metrics["change"] * damping / (1 - damping)
            <= tolerance * metrics["total"]
        ):
            return scores_df.select(
                "node", (col("score") / metrics["total"]).alias("score")
            )
        use_acceleration &= (
            metrics["change"] <= prev_change * damping**CHECKPOINT_INTERVAL
        )
        prev_change = metrics["change"]
        scores_df = (
            _apply_anderson_acceleration(scores_df, metrics["products"])
            if use_acceleration
            else scores_df.select("node", "score")
        )


def _step(
    scores_df: DataFrame, transitions_df: DataFrame, teleport_prob: float
) -> DataFrame:
    """Propagate scores along the edges once, retaining each node's history via its self-loop."""
    history_aggs = [
        expr(f"max(if(src = dst, {newer}, NULL)) AS {older}")
        for newer, older in itertools.pairwise(_SCORE_COLUMNS)
        if newer in scores_df.columns
    ]
    return (
        scores_df.join(transitions_df, expr("node = src"))
        .groupBy(expr("dst AS node"))
        .agg(expr(f"sum(score * share) + {teleport_prob!r}D AS score"), *history_aggs)
    )


def _apply_anderson_acceleration(
    scores_df: DataFrame, inner_products: list[float]
) -> DataFrame:
    """Return the weighted combination of recent scores that minimizes the residual.

    ``inner_products`` is the flattened Gram matrix of the most recent score deltas.
    """
    num_deltas = len(_SCORE_DELTA_EXPRS)
    system = np.ones((num_deltas + 1, num_deltas + 1))
    system[:num_deltas, :num_deltas] = np.reshape(
        inner_products, (num_deltas, num_deltas)
    ) / max(inner_products)
    system[num_deltas, num_deltas] = 0
    weights = np.linalg.lstsq(system, np.eye(num_deltas + 1)[num_deltas], rcond=None)[
        0
    ][:num_deltas]
    extrapolated_score = sum(
        col(name) * weight for name, weight in zip(_SCORE_COLUMNS, weights.tolist())
    )
    return scores_df.select("node", extrapolated_score.alias("score"))
