"""Fare prediction and tariff estimation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    lit,
    percentile_approx,
    try_divide,
    var_pop,
    when,
)

from farefolio.functions.trips import (
    MAX_PLAUSIBLE_MILES,
    MAX_PLAUSIBLE_MINUTES,
    trip_minutes,
)
from farefolio.models.backtest import Backtest, is_in_latest_file
from farefolio.models.features import (
    Features,
    distance_spline_features,
    log2_bucket,
    log_miles,
    location_time_features,
)
from farefolio.models.log_linear import LogLinearModel
from farefolio.plans.cleaning import clean_trips
from farefolio.schema import PICKUP_TIME, ROUTE_COLUMNS

# Rate codes other than the standard meter. Each may have its own distance pricing or a flat fare.
SPECIAL_TARIFFS = (2, 3, 4, 5, 6)

# Miles and minutes are treated as collinear when 1 - r^2 does not exceed this threshold.
_COLLINEARITY_THRESHOLD = 1e-12


class FareModel(LogLinearModel):
    """Predicts fares from distance, rate code, locations and pickup time.

    Monetary columns and dropoff time are not used as features.
    """

    target = "fare_amount"
    predicted = "predicted_fare"
    plausible = (0.5, 10_000.0)

    @staticmethod
    def features() -> Features:
        log_distance = log_miles()
        slopes = [
            when(col("ratecodeid") == code, log_distance) for code in SPECIAL_TARIFFS
        ]
        return Features(
            numbers=[*distance_spline_features(), *slopes],
            codes=[col("ratecodeid"), *location_time_features()],
            bands=[log2_bucket(log_distance)],
        )


def backtest_fares(trips: DataFrame) -> Backtest:
    """Backtest on the latest file's clean trips against a median-fare baseline."""
    is_test = is_in_latest_file(trips)
    cleaned_trips = clean_trips(trips)
    train_df = cleaned_trips.filter(~is_test)
    predictions = FareModel.fit(train_df).predict(cleaned_trips.filter(is_test))

    def mean_absolute_errors(scored: DataFrame) -> DataFrame:
        median = train_df.agg(percentile_approx("fare_amount", 0.5)).first()[0]
        fare = col("fare_amount")
        return scored.agg(
            count("*").alias("held_out"),
            avg(F.abs(fare - col("predicted_fare"))).alias("model_mae"),
            avg(F.abs(fare - lit(median))).alias("baseline_mae"),
        )

    columns = (
        PICKUP_TIME,
        *ROUTE_COLUMNS,
        "trip_distance",
        "fare_amount",
        "predicted_fare",
    )
    return Backtest(predictions.select(*columns), mean_absolute_errors)


def fare_rate_fit(cleaned_trips: DataFrame) -> DataFrame:
    """Estimate each tariff's base fare, per-mile and per-minute rates by ordinary least squares.

    All tariffs are fitted in one aggregation, using centred second moments and Cramer's rule.
    Coefficients are null when there is no unique solution.
    """
    miles = "trip_distance"
    minutes = "minutes"
    fare = "fare_amount"
    var_miles = var_pop(miles)
    var_minutes = var_pop(minutes)
    cov = covar_pop(miles, minutes)
    cov_fare_miles = covar_pop(fare, miles)
    cov_fare_minutes = covar_pop(fare, minutes)

    determinant = var_miles * var_minutes - cov * cov
    is_full_rank = (
        (count("*") >= 3)
        & (F.min(miles) < F.max(miles))
        & (F.min(minutes) < F.max(minutes))
        & (determinant > _COLLINEARITY_THRESHOLD * var_miles * var_minutes)
    )
    per_mile = try_divide(
        cov_fare_miles * var_minutes - cov_fare_minutes * cov, determinant
    )
    per_minute = try_divide(
        cov_fare_minutes * var_miles - cov_fare_miles * cov, determinant
    )
    coefficients = {
        "base": avg(fare) - per_mile * avg(miles) - per_minute * avg(minutes),
        "per_mile": per_mile,
        "per_minute": per_minute,
    }
    coefficient_cols = [
        when(is_full_rank, F.round(value, 6)).alias(name)
        for name, value in coefficients.items()
    ]
    return (
        cleaned_trips.select("ratecodeid", miles, fare, trip_minutes())
        .filter(
            (col(miles) <= MAX_PLAUSIBLE_MILES)
            & (col(minutes) <= MAX_PLAUSIBLE_MINUTES)
        )
        .groupBy("ratecodeid")
        .agg(count("*").alias("trips"), *coefficient_cols)
    )
