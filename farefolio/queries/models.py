"""Model queries. Predictive models also log their holdout metrics and write them as CSV."""

from pyspark.sql import DataFrame, SparkSession

from farefolio.models import (
    anomalies,
    demand_forecast,
    duration,
    fare,
    rhythms,
    tipping,
)
from farefolio.queries.inputs import read_clean_trips
from farefolio.sources.parquet import read_table
from farefolio.workspace import new_scratch_path


def fare_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted fares for the latest month's trips, based on distance, locations and time."""
    backtest = fare.backtest_fares(read_table(spark, data_dir, "trips"))
    return backtest.report(new_scratch_path(spark, "fare-backtest"))


def fare_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tariff's base fare, per-mile rate and per-minute rate, fitted to the clean trips."""
    return fare.fare_rate_fit(read_clean_trips(spark, data_dir))


def duration_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted durations for the latest month's trips, based on route, time and weather."""
    trips = read_table(spark, data_dir, "trips")
    weather = read_table(spark, data_dir, "weather")
    backtest = duration.backtest_durations(trips, weather)
    return backtest.report(new_scratch_path(spark, "duration-backtest"))


def tip_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted tip probability for each card trip in the latest month."""
    backtest = tipping.backtest_tipping(read_table(spark, data_dir, "trips"))
    return backtest.report(new_scratch_path(spark, "tipping-backtest"))


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and actual hourly pickups per location for the last week of data."""
    backtest = demand_forecast.backtest_demand(read_table(spark, data_dir, "trips"))
    return backtest.report(new_scratch_path(spark, "demand-backtest")).drop(
        "week_before_trips"
    )


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations clustered by daily demand profile, such as commuter, office and nightlife areas."""
    return rhythms.zone_demand_clusters(read_clean_trips(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with an anomalous fare, duration, distance or tip, with a rank and reason."""
    return anomalies.suspicious_trips(read_clean_trips(spark, data_dir))
