"""Weather enrichment for trips and hourly demand."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from farefolio.operators.joins import asof_join
from farefolio.plans.calendar import clock_hours
from farefolio.plans.demand import count_hourly_pickups
from farefolio.schema import PICKUP_TIME

MAX_REPORT_AGE_HOURS = 3


def with_weather(
    df: DataFrame, weather: DataFrame, time: str = PICKUP_TIME
) -> DataFrame:
    """Add ``report_id``, ``temp_c`` and ``precip_mm`` from the latest report at or before ``time``.

    A correction supersedes the earlier report with the same timestamp. All three columns are null
    if there is no report in the preceding ``MAX_REPORT_AGE_HOURS``.
    """
    return asof_join(
        df,
        weather.select("observed_at", "report_id", "temp_c", "precip_mm"),
        fact_time=time,
        reading_time="observed_at",
        max_age_hours=MAX_REPORT_AGE_HOURS,
        tie_break="report_id",
    ).drop("observed_at")


def sky() -> Column:
    """Classify the ``with_weather`` columns as ``dry``, ``rain``, ``snow`` or ``unknown``."""
    return (
        when(isnull("precip_mm"), "unknown")
        .when(col("precip_mm") <= 0, "dry")
        .when(col("temp_c") <= 0, "snow")
        .otherwise("rain")
        .alias("sky")
    )


def trips_with_weather(clean_trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each trip's pickup time, location, distance and fare with the weather at pickup."""
    trips = clean_trips.select(
        PICKUP_TIME, "pulocationid", "trip_distance", "fare_amount"
    )
    return with_weather(trips, weather)


def demand_by_weather(
    clean_trips: DataFrame, date_spine: DataFrame, weather: DataFrame
) -> DataFrame:
    """Compute mean hourly pickups by hour of day and weather condition at the start of the hour."""
    trip_count = coalesce(F.sum("trips"), lit(0))
    return (
        with_weather(clock_hours(date_spine), weather, "hour_start")
        .join(count_hourly_pickups(clean_trips), ["day", "hour"], "left")
        .groupBy(sky(), col("hour").alias("hour_of_day"))
        .agg(
            count("*").alias("hours"),
            trip_count.alias("trips"),
            (trip_count / count("*")).alias("trips_per_hour"),
        )
    )
