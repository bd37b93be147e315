"""Tip probability prediction for trips paid by card."""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, floor, greatest, hour, lit, log

from farefolio.functions.trips import has_recorded_tip
from farefolio.models.backtest import Backtest, area_under_roc, is_in_latest_file
from farefolio.models.features import Features, log2_bucket, log_miles
from farefolio.models.log_linear import PRIOR_ROWS
from farefolio.plans.cleaning import clean_trips
from farefolio.schema import PICKUP_TIME

TYPICAL_FARE = 20.0
MAX_ITERATIONS = 30


def tip_features() -> Features:
    """Return features for pickup location and time, vendor, rate code, distance and fare.

    Tip and total amounts are excluded to avoid target leakage.
    """
    log_fare = log(col("fare_amount") / TYPICAL_FARE)
    return Features(
        numbers=[log_miles(), log_fare, greatest(log_fare, lit(0.0))],
        codes=[
            col("pulocationid"),
            floor(hour(PICKUP_TIME) / 3),
            col("vendorid"),
            col("ratecodeid"),
        ],
        # The classifier requires binary labels, so aggregate each class separately.
        bands=[log2_bucket(log_miles()), log2_bucket(log_fare), col("tipped")],
    )


def predict_tipping(train_df: DataFrame, trips: DataFrame) -> DataFrame:
    """Fit logistic regression on ``train_df.tipped`` and add ``tip_probability`` to ``trips``.

    The probability is a constant 0 or 1 if ``train_df`` has only one class, and null if it is empty.
    """
    features = tip_features()
    agg_df, total_weight = features.pool(
        train_df.withColumns(
            {"label": col("tipped").cast("double"), "weight": lit(1.0)}
        )
    )
    (mean_label,) = agg_df.agg(avg("label")).first()
    if mean_label in (None, 0.0, 1.0):
        return trips.withColumn("tip_probability", lit(mean_label).cast("double"))
    regression = LogisticRegression(
        regParam=PRIOR_ROWS / total_weight,
        standardization=False,
        weightCol="weight",
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    scored = features.apply(features.fit(agg_df, regression), trips)
    probability = vector_to_array(col("probability"))[1]
    return scored.select(*trips.columns, probability.alias("tip_probability"))


def backtest_tipping(trips: DataFrame) -> Backtest:
    """Backtest on the latest file's clean card trips, training on all earlier ones."""
    is_test = is_in_latest_file(trips)
    tipped = col("tip_amount") > 0
    card_trips = (
        clean_trips(trips).filter(has_recorded_tip()).withColumn("tipped", tipped)
    )
    predictions = predict_tipping(
        card_trips.filter(~is_test), card_trips.filter(is_test)
    )
    return Backtest(
        predictions.select(
            PICKUP_TIME, "pulocationid", "fare_amount", "tipped", "tip_probability"
        ),
        partial(area_under_roc, outcome="tipped", probability="tip_probability"),
    )
