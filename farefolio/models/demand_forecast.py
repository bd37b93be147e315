"""Forecast one week of hourly pickups for each location."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    least,
    lit,
    sequence,
    sqrt,
    weekday,
    when,
)

from farefolio.functions.clock import timestamp_at_hour, explode_hours_of_day
from farefolio.models.backtest import Backtest
from farefolio.plans.calendar import build_date_spine
from farefolio.plans.cleaning import clean_trips
from farefolio.plans.demand import (
    SURGE_FACTOR,
    SURGE_MIN_TRIPS,
    count_hourly_pickups,
    filter_known_pickup_locations,
)
from farefolio.workspace import checkpoint, checkpoint_with_metrics

TREND_HALF_LIFE_DAYS = 21

# Shrinkage priors for the daily profile, hour-of-week and trend adjustments. Each is the number of
# expected pickups at which a location's own history has the same weight as the broader estimate.
DAILY_PROFILE_PRIOR = 5
HOUR_PRIOR = 100
TREND_PRIOR = 400


def backtest_demand(trips: DataFrame) -> Backtest:
    """Backtest the forecast on the last seven covered days against a previous-week baseline."""
    predictions_df = _with_forecast(_build_hour_of_week_history(trips)).select(
        "pulocationid",
        timestamp_at_hour(col("test_day"), col("hour")).alias("hour_start"),
        "actual_trips",
        "forecast_trips",
        "week_before_trips",
    )
    return Backtest(predictions_df, _root_mean_squared_errors)


def _build_hour_of_week_history(trips: DataFrame) -> DataFrame:
    """Aggregate pickups into all 168 hours of the week for each location with training data.

    Hourly training counts are capped at the surge threshold, as one-off surges are not predictive.
    """
    dates_df, date_metrics = checkpoint_with_metrics(
        build_date_spine(trips), last=F.max("day")
    )
    age_days = datediff(lit(date_metrics["last"]).cast("date"), "day")
    is_train = age_days >= 7
    recency_weight = when(
        is_train, F.pow(0.5, age_days / TREND_HALF_LIFE_DAYS)
    ).otherwise(0)
    dates_df = dates_df.withColumn("weekday", weekday("day"))
    weekday_stats_df = dates_df.groupBy("weekday").agg(
        count_if(is_train).alias("past_days"),
        F.sum(recency_weight).alias("recent_days"),
        F.max("day").alias("test_day"),
    )

    key_cols = ["pulocationid", "weekday", "hour"]
    trip_count = col("trips")
    train_trips = when(is_train, col("trips")).otherwise(0)
    leave_one_out_mean = (
        F.sum(train_trips).over(Window.partitionBy(*key_cols)) - train_trips
    ) / (col("past_days") - 1)
    capped_trips = col("ordinary")
    metric_exprs = {
        "past_trips": capped_trips,
        "recent_trips": capped_trips * recency_weight,
        "week_before_trips": when(age_days.between(7, 13), trip_count),
        "actual_trips": when(~is_train, trip_count),
    }
    history_df = checkpoint(
        count_hourly_pickups(
            filter_known_pickup_locations(clean_trips(trips)), "pulocationid"
        )
        .join(dates_df.join(weekday_stats_df, "weekday"), "day")
        .withColumn(
            "ordinary",
            least(train_trips, leave_one_out_mean * SURGE_FACTOR + SURGE_MIN_TRIPS),
        )
        .groupBy(*key_cols)
        .agg(*(F.sum(expr).alias(name) for name, expr in metric_exprs.items()))
    )
    return (
        history_df.filter(col("past_trips") > 0)
        .select("pulocationid")
        .distinct()
        .withColumn("weekday", explode(sequence(lit(0), lit(6))))
        .withColumn("hour", explode_hours_of_day())
        .join(history_df, key_cols, "left")
        .fillna(0, list(metric_exprs))
        .join(weekday_stats_df, "weekday")
    )


def _with_forecast(hourly_df: DataFrame) -> DataFrame:
    """Add ``forecast_trips`` using only the training period.

    Each location's estimate starts as its share of the citywide weekly profile, then is adjusted
    for its daily profile, hour of week, and recent citywide and local trends. Adjustments shrink
    toward 1, so low-volume locations follow the city and high-volume ones their own history.
    """
    city_hour_window = Window.partitionBy("weekday", "hour")
    location_window = Window.partitionBy("pulocationid")
    daily_profile_window = Window.partitionBy(
        "pulocationid", col("weekday") >= 5, "hour"
    )
    train_trips = col("past_trips")
    expected = col("expected")
    mean_recency_weight = col("recent_days") / col("past_days")

    def sum_by_location(column: Column | str) -> Column:
        return F.sum(column).over(location_window)

    def smoothed_ratio(observed: Column, predicted: Column, prior: int) -> Column:
        return (observed + prior) / (predicted + prior)

    hourly_df = hourly_df.withColumns(
        {
            "city": F.sum(train_trips).over(city_hour_window),
            "city_recent": F.sum("recent_trips").over(city_hour_window),
        }
    ).withColumn(
        "expected",
        col("city") * (sum_by_location(train_trips) / sum_by_location("city")),
    )
    for factor in (
        smoothed_ratio(
            F.sum(train_trips).over(daily_profile_window),
            F.sum(expected).over(daily_profile_window),
            DAILY_PROFILE_PRIOR,
        ),
        smoothed_ratio(train_trips, expected, HOUR_PRIOR),
        smoothed_ratio(
            sum_by_location("city_recent"),
            sum_by_location(col("city") * mean_recency_weight),
            1,
        ),
        smoothed_ratio(
            sum_by_location("recent_trips"),
            sum_by_location(expected * mean_recency_weight),
            TREND_PRIOR,
        ),
    ):
        hourly_df = hourly_df.withColumn("expected", expected * factor)
    return hourly_df.withColumn("forecast_trips", expected / col("past_days"))


def _root_mean_squared_errors(week: DataFrame) -> DataFrame:
    def rmse(prediction_col: str) -> Column:
        return sqrt(avg(F.pow(col(prediction_col) - col("actual_trips"), 2)))

    return week.agg(
        count("*").alias("held_out"),
        F.sum("actual_trips").alias("actual_total"),
        F.sum("forecast_trips").alias("forecast_total"),
        rmse("forecast_trips").alias("model_rmse"),
        rmse("week_before_trips").alias("baseline_rmse"),
    )
