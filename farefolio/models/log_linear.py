"""Ridge regression on a log-transformed positive target."""

from abc import ABC, abstractmethod
from typing import ClassVar, Self

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, greatest, least, lit, log, when

from farefolio.models.features import Features
from farefolio.sources.filesystem import create_marker, exists

# L2 regularization strength, in pseudo-observations. It only matters for rare categories.
PRIOR_ROWS = 1.0
# Sample weight for implausible targets. Nonzero so that a model can be fitted on such rows alone.
_IMPLAUSIBLE_WEIGHT = 0.001
_UNTRAINED_MARKER = "_UNTRAINED"


class LogLinearModel(ABC):
    """Predicts ``target`` into the ``predicted`` column, clamped to the ``plausible`` range.

    The log transform makes effects multiplicative and dampens outliers, so predictions are close
    to the median. Spark solves the normal equations in a single pass, or iterates if one-hot
    encoding yields more than 4,096 features. A model fitted on empty data predicts null.
    """

    target: ClassVar[str]
    predicted: ClassVar[str]
    plausible: ClassVar[tuple[float, float]]

    def __init__(self, regression: PipelineModel | None):
        self.regression = regression

    @staticmethod
    @abstractmethod
    def features() -> Features:
        """Return the model's feature specification."""

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Fit the model on all rows of ``train_df``."""
        target = col(cls.target)
        weight = when(target.between(*cls.plausible), 1.0).otherwise(
            _IMPLAUSIBLE_WEIGHT
        )
        examples = train_df.withColumns(
            {"label": log(cls._clamp(target)), "weight": weight}
        )
        agg_df, total_weight = cls.features().pool(examples)
        if not total_weight:
            return cls(None)
        regression = LinearRegression(
            regParam=PRIOR_ROWS / total_weight,
            standardization=False,
            weightCol="weight",
        )
        return cls(cls.features().fit(agg_df, regression))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the prediction column to a batch or streaming DataFrame."""
        if self.regression is None:
            return df.withColumn(self.predicted, lit(None).cast("double"))
        scored = self.features().apply(self.regression, df)
        return scored.select(
            *df.columns, self._clamp(exp("prediction")).alias(self.predicted)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new path. Never overwrites a model, as a running stream may be using it."""
        if exists(spark, path):
            raise FileExistsError(path)
        if self.regression is None:
            create_marker(spark, f"{path}/{_UNTRAINED_MARKER}")
        else:
            self.regression.save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model that ``save`` wrote to ``path``."""
        is_untrained = exists(spark, f"{path}/{_UNTRAINED_MARKER}")
        return cls(None if is_untrained else PipelineModel.load(path))

    @classmethod
    def _clamp(cls, value: Column) -> Column:
        low, high = cls.plausible
        return least(greatest(value, lit(low)), lit(high))
