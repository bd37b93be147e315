"""Trip duration prediction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, log1p, percentile_approx

from farefolio.functions.trips import MAX_PLAUSIBLE_MINUTES, trip_minutes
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
from farefolio.plans.weather import sky, with_weather
from farefolio.schema import PICKUP_TIME, ROUTE_COLUMNS


class DurationModel(LogLinearModel):
    """Predicts trip minutes from distance, locations, pickup time and ``with_weather`` columns."""

    target = "minutes"
    predicted = "predicted_minutes"
    plausible = (0.1, float(MAX_PLAUSIBLE_MINUTES))

    @staticmethod
    def features() -> Features:
        weather = [
            sky() == "rain",
            sky() == "snow",
            log1p(greatest("precip_mm", lit(0.0))),
        ]
        return Features(
            numbers=[*distance_spline_features(), *weather],
            codes=location_time_features(),
            bands=[log2_bucket(log_miles()), sky()],
        )


def backtest_durations(trips: DataFrame, weather: DataFrame) -> Backtest:
    """Backtest on the latest file's clean trips against a median-duration baseline."""
    is_test = is_in_latest_file(trips)
    columns = (PICKUP_TIME, *ROUTE_COLUMNS, "trip_distance", "minutes")
    df = (
        clean_trips(trips)
        .withColumn("minutes", trip_minutes())
        .select(*columns, "file_month")
    )
    examples = with_weather(df, weather)
    predictions = DurationModel.fit(examples.filter(~is_test)).predict(
        examples.filter(is_test)
    )

    def median_absolute_errors(scored: DataFrame) -> DataFrame:
        median = df.filter(~is_test).agg(percentile_approx("minutes", 0.5)).first()[0]
        model_error = F.abs(col("minutes") - col("predicted_minutes"))
        baseline_error = F.abs(col("minutes") - lit(median))
        return scored.agg(
            count("*").alias("held_out"),
            percentile_approx(model_error, 0.5).alias("model_median_error"),
            percentile_approx(baseline_error, 0.5).alias("baseline_median_error"),
        )

    return Backtest(
        predictions.select(*columns, "predicted_minutes"), median_absolute_errors
    )
