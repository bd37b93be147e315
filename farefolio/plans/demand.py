"""Reports on demand over time, based on cleaned trips and a spine from ``build_date_spine``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    hour,
    isnotnull,
    lit,
    month,
    rank,
    to_date,
    unix_date,
    weekday,
    year,
)

from farefolio.functions.clock import (
    timestamp_at_hour,
    explode_hours_of_day,
    weekday_name,
)
from farefolio.functions.money import percent
from farefolio.functions.trips import pickup_hour, pickup_month, pickup_weekday
from farefolio.operators.intervals import compute_daily_peak_concurrency
from farefolio.operators.top_k import top_k_per_group
from farefolio.plans.zones import with_zone
from farefolio.schema import DROPOFF_TIME, PICKUP_TIME

SURGE_FACTOR = 3
SURGE_MIN_TRIPS = 5


def count_hourly_pickups(cleaned_trips: DataFrame, *keys: str) -> DataFrame:
    """Return pickup counts as ``(*keys, day, hour, trips)``, omitting hours without pickups."""
    return cleaned_trips.groupBy(
        *keys, to_date(PICKUP_TIME).alias("day"), hour(PICKUP_TIME).alias("hour")
    ).agg(count("*").alias("trips"))


def filter_known_pickup_locations(cleaned_trips: DataFrame) -> DataFrame:
    """Return the trips with a non-null pickup location."""
    return cleaned_trips.filter(isnotnull("pulocationid"))


def get_top_locations(trip_counts: DataFrame, keys: list[str], limit: int) -> DataFrame:
    """Return each group's top locations by ``trips``, with ``position``. The lowest id wins ties."""
    return top_k_per_group(trip_counts, keys, [desc("trips"), "pulocationid"], limit)


def weekday_hour_demand(cleaned_trips: DataFrame, date_spine: DataFrame) -> DataFrame:
    """Compute mean pickups for each of the 168 hours of the week, per occurrence of the weekday."""
    total_trips = coalesce(F.sum("trips"), lit(0))
    return (
        date_spine.withColumn("hour", explode_hours_of_day())
        .join(count_hourly_pickups(cleaned_trips), ["day", "hour"], "left")
        .groupBy(
            weekday_name(weekday("day")).alias("pickup_day"),
            col("hour").alias("pickup_hour"),
        )
        .agg(
            total_trips.alias("trips"),
            count("*").alias("days"),
            (total_trips / count("*")).alias("avg_trips"),
        )
    )


def daily_demand_trend(cleaned_trips: DataFrame, date_spine: DataFrame) -> DataFrame:
    """Compute daily trips and fares, with a 7-day moving average and week-over-week trip change."""
    daily_totals = cleaned_trips.groupBy(to_date(PICKUP_TIME).alias("day")).agg(
        count("*").alias("trips"), F.sum("fare_amount").alias("fare_total")
    )
    # An unpartitioned window is safe here: there is one row per day regardless of trip volume.
    date_window = Window.orderBy(unix_date("day"))
    prev_week_trips = F.max("trips").over(date_window.rangeBetween(-7, -7))
    return (
        date_spine.join(daily_totals, "day", "left")
        .fillna(0, ["trips", "fare_total"])
        .select(
            col("day").alias("pickup_date"),
            "trips",
            "fare_total",
            avg("trips").over(date_window.rangeBetween(-6, 0)).alias("avg_trips_7d"),
            percent(col("trips") - prev_week_trips, prev_week_trips).alias(
                "week_change_pct"
            ),
        )
    )


def monthly_zone_trend(cleaned_trips: DataFrame) -> DataFrame:
    """Compute each location's monthly trip count, share, rank and month-over-month change."""
    trip_count = col("trips")
    month_window = Window.partitionBy("pickup_month")
    month_index = year("pickup_month") * 12 + month("pickup_month")
    prev_month_trips = F.max(trip_count).over(
        Window.partitionBy("pulocationid").orderBy(month_index).rangeBetween(-1, -1)
    )
    return (
        filter_known_pickup_locations(cleaned_trips)
        .groupBy(pickup_month(), "pulocationid")
        .agg(count("*").alias("trips"))
        .withColumns(
            {
                "share_pct": percent(trip_count, F.sum(trip_count).over(month_window)),
                "month_rank": rank().over(month_window.orderBy(trip_count.desc())),
                "change_pct": percent(trip_count - prev_month_trips, prev_month_trips),
            }
        )
    )


def top_zones_by_hour(
    cleaned_trips: DataFrame, zones: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the busiest pickup locations for each hour of the week."""
    trip_counts = (
        filter_known_pickup_locations(cleaned_trips)
        .groupBy(pickup_weekday(), pickup_hour(), "pulocationid")
        .agg(count("*").alias("trips"))
    )
    top_locations = get_top_locations(trip_counts, ["weekday", "pickup_hour"], limit)
    return with_zone(top_locations, zones).select(
        weekday_name(col("weekday")).alias("pickup_day"),
        "pickup_hour",
        "position",
        "pulocationid",
        "zone",
        "trips",
    )


def demand_surges(
    cleaned_trips: DataFrame,
    date_spine: DataFrame,
    factor: int = SURGE_FACTOR,
    min_trips: int = SURGE_MIN_TRIPS,
) -> DataFrame:
    """Find the hours in which a location's pickups exceeded ``factor`` times its baseline.

    The baseline is the mean for the same hour on all other dates with the same weekday. Hours
    without pickups are included through the day count, so zero-count rows are never materialized.
    """
    calendar = date_spine.withColumn("weekday", weekday("day")).withColumn(
        "other_days", count("*").over(Window.partitionBy("weekday")) - 1
    )
    trip_count = col("trips")
    other_trips = col("other_trips")
    other_days = col("other_days")
    baseline_window = Window.partitionBy("pulocationid", "weekday", "hour")
    return (
        count_hourly_pickups(
            filter_known_pickup_locations(cleaned_trips), "pulocationid"
        )
        .join(calendar, "day")
        .withColumn("other_trips", F.sum(trip_count).over(baseline_window) - trip_count)
        .filter(
            (trip_count >= min_trips) & (trip_count * other_days > other_trips * factor)
        )
        .select(
            "pulocationid",
            timestamp_at_hour(col("day"), col("hour")).alias("hour_start"),
            trip_count,
            (other_trips / other_days).alias("usual_trips"),
        )
    )


def trips_under_way(cleaned_trips: DataFrame, date_spine: DataFrame) -> DataFrame:
    """Return each day's peak concurrent trip count (the required fleet size) and its timestamp."""
    return compute_daily_peak_concurrency(
        cleaned_trips, PICKUP_TIME, DROPOFF_TIME, date_spine
    ).toDF("service_date", "peak_trips", "peak_at")
