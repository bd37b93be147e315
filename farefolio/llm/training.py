"""Shared training utilities: bounded sampling of labelled texts and an optimizer."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, octet_length, xxhash64

from farefolio.operators.joins import lookup_join
from farefolio.workspace import checkpoint

MAX_TEXT_SHARE = 1 / 16


def collect_labelled_sample(
    examples: DataFrame, max_rows: int, max_bytes: int
) -> pa.RecordBatch:
    """Collect up to ``max_rows`` distinct ``(text, label)`` rows, totalling at most ``max_bytes``.

    Sampling is deterministic and roughly class-balanced, as long as each label has enough rows.
    Texts are never truncated. Rows with no label or text are excluded, as are texts long enough
    to dominate the byte budget.
    """
    eligible = examples.select(
        "text",
        "label",
        xxhash64("text").alias("ticket"),
        octet_length("text").alias("size"),
    ).filter(isnotnull("label") & col("size").between(1, max_bytes * MAX_TEXT_SHARE))
    label_counts = examples.groupBy("label").count()
    approx_rank = (col("ticket") / 2.0**64 + 0.5) * col("count")
    selected = (
        lookup_join(eligible.drop("text").distinct(), label_counts, ["label"])
        .select("ticket", "label", "size", approx_rank.alias("turn"))
        .orderBy("turn", "ticket", "label")
        .limit(max_rows)
        .withColumn(
            "bytes_so_far", F.sum("size").over(Window.orderBy("turn", "ticket"))
        )
        .filter(col("bytes_so_far") <= max_bytes)
    )
    # The first semi join depends only on the text, so it can be pushed below the label join.
    selected = broadcast(checkpoint(selected))
    sample = eligible.join(selected, "ticket", "semi").join(
        selected, ["ticket", "label"], "semi"
    )
    table = (
        sample.distinct()
        .toArrow()
        .sort_by([("ticket", "ascending"), ("label", "ascending")])
    )
    return pa.record_batch(
        {name: table[name].combine_chunks() for name in ("text", "label")}
    )


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._parameters = parameters
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one update, changing each parameter by at most about ``learning_rate``."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for param, gradient, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    """Convert logits to probabilities along ``axis``."""
    probs = np.exp(logits - logits.max(axis, keepdims=True))
    probs /= probs.sum(axis, keepdims=True)
    return probs
