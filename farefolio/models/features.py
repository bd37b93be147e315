"""Feature engineering and training data pre-aggregation for linear models."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    hour,
    isnull,
    lit,
    log,
    when,
)

from farefolio.functions.trips import MAX_PLAUSIBLE_MILES, is_weekend
from farefolio.schema import PICKUP_TIME, ROUTE_COLUMNS
from farefolio.workspace import checkpoint_with_metrics

TYPICAL_MILES = 2.0
_MILE_KNOTS = (0.01, 0.5, 1, 2, 4, 8, 16)


class Features(NamedTuple):
    """Feature specification for a linear model.

    ``numbers`` are numeric features, with nulls imputed as 0. ``codes`` are categorical features:
    each category seen in training, including null, gets a coefficient, and unseen categories have
    no effect. ``bands`` are buckets that group rows with similar numeric features.
    """

    numbers: Sequence[Column]
    codes: Sequence[Column]
    bands: Sequence[Column]

    def pool(self, examples: DataFrame) -> tuple[DataFrame, float]:
        """Pre-aggregate rows with a ``label`` and ``weight``; return them and their total weight.

        Rows are grouped by category and bucket, taking the weighted mean of the numeric features
        and label and summing the weights. Averaging preserves linear relationships, so one cheap
        aggregation lets every row contribute while keeping the training table bounded in size.
        """
        numeric = self._numbers()
        categorical = self._codes()
        weight = col("weight")
        means = [
            (F.sum(value * weight) / F.sum(weight)).alias(name)
            for name, value in {**numeric, "label": col("label")}.items()
        ]
        grouped = examples.withColumns(categorical).groupBy(*categorical, *self.bands)
        agg_df, totals = checkpoint_with_metrics(
            grouped.agg(F.sum(weight).alias("weight"), *means), weight=F.sum(weight)
        )
        agg_df = self._with_code_names(
            agg_df.select("label", "weight", *numeric, *categorical)
        )
        return agg_df, totals["weight"] or 0.0

    def fit(self, agg_df: DataFrame, estimator: Estimator) -> PipelineModel:
        """Fit a pipeline on the output of ``pool``. Category indexes are saved with the model."""
        names = list(self._codes())
        indexed, encoded = (
            [f"{name}_{kind}" for name in names] for kind in ("slot", "indicator")
        )
        stages = [
            StringIndexer(inputCols=names, outputCols=indexed, handleInvalid="keep"),
            # Drop the last index, reserved for unseen categories. Its all-zero column would make
            # the normal equations singular, and Spark would fall back to an iterative solver.
            OneHotEncoder(inputCols=indexed, outputCols=encoded, dropLast=True),
            VectorAssembler(
                inputCols=[*self._numbers(), *encoded], outputCol="features"
            ),
        ]
        return Pipeline(stages=[*stages, estimator]).fit(agg_df)

    def apply(self, model: PipelineModel, df: DataFrame) -> DataFrame:
        """Apply a model returned by ``fit`` to a batch or streaming DataFrame."""
        inputs = df.withColumns(self._numbers() | self._codes())
        return model.transform(self._with_code_names(inputs))

    def _numbers(self) -> dict[str, Column]:
        return {
            f"_number_{index}": coalesce(feature.cast("double"), lit(0.0))
            for index, feature in enumerate(self.numbers)
        }

    def _codes(self) -> dict[str, Column]:
        return {f"_code_{index}": feature for index, feature in enumerate(self.codes)}

    def _with_code_names(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: coalesce(col(name).cast("string"), lit("none"))
                for name in self._codes()
            }
        )


def log_miles() -> Column:
    """Return the log of the distance relative to ``TYPICAL_MILES``, or null if implausible."""
    miles = col("trip_distance")
    return when(miles <= MAX_PLAUSIBLE_MILES, log(miles / TYPICAL_MILES))


def log2_bucket(log_value: Column) -> Column:
    """Map a natural log to a power-of-two bucket. The distance spline is linear within a bucket."""
    return floor(log_value / math.log(2))


def distance_spline_features() -> list[Column]:
    """Return an invalid-distance indicator and a linear spline basis for log distance.

    Invalid distances are imputed as ``TYPICAL_MILES``, so a faulty meter cannot cause an extreme
    prediction.
    """
    log_distance = coalesce(log_miles(), lit(0.0))
    knots = [math.log(miles / TYPICAL_MILES) for miles in _MILE_KNOTS]
    return [
        isnull(log_miles()),
        *(greatest(log_distance - knot, lit(0.0)) for knot in knots),
    ]


def location_time_features() -> list[Column]:
    """Return the pickup and dropoff locations, and the pickup hour crossed with a weekend flag."""
    return [*map(col, ROUTE_COLUMNS), hour(PICKUP_TIME) + 24 * is_weekend().cast("int")]
