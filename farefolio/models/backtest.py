"""Model backtesting on the latest data, with evaluation reports."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, floor, lit, try_divide

from farefolio.sources.csv import read_csv, write_report
from farefolio.sources.parquet import write_parquet

log = logging.getLogger(__name__)

_ROC_STEPS = 10_000


class Backtest(NamedTuple):
    """Holdout predictions and a function that aggregates them into one row of metrics."""

    predictions: DataFrame
    score: Callable[[DataFrame], DataFrame]

    def scores(self) -> DataFrame:
        """Compute the evaluation metrics without writing any output."""
        return self.score(self.predictions)

    def report(self, output_dir: str) -> DataFrame:
        """Write ``predictions/`` and ``scores/``, log the scores, and return the predictions."""
        predictions = write_parquet(self.predictions, f"{output_dir}/predictions")
        scores = self.score(predictions)
        write_report(scores, f"{output_dir}/scores")
        saved_scores = read_csv(
            scores.sparkSession, f"{output_dir}/scores", scores.schema.toDDL()
        )
        log.info("Held-out scores in %s: %s", output_dir, saved_scores.first())
        return predictions


def is_in_latest_file(trips: DataFrame) -> Column:
    """Return a predicate for the holdout set: rows in the latest ``file_month`` of ``trips``."""
    latest_month = trips.agg(F.max("file_month")).first()[0]
    return col("file_month") == lit(latest_month)


def area_under_roc(rows: DataFrame, outcome: str, probability: str) -> DataFrame:
    """Return one row with the row count, ``auc``, positive rate and mean probability.

    Probabilities are bucketed in steps of 0.0001, so the curve is built from counts without
    sorting the input. Ties count as half.
    """
    histogram = rows.groupBy(floor(col(probability) * _ROC_STEPS).alias("step")).agg(
        count_if(outcome).alias("positives"),
        count_if(~col(outcome)).alias("negatives"),
        F.sum(probability).alias("expected"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("step")) - col("negatives") / 2
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return histogram.withColumn("wins", col("positives") * negatives_below).agg(
        coalesce(positives + negatives, lit(0)).alias("held_out"),
        try_divide(try_divide(F.sum("wins"), positives), negatives).alias("auc"),
        (positives / (positives + negatives)).alias("positive_share"),
        (F.sum("expected") / (positives + negatives)).alias("mean_probability"),
    )
