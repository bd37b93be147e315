"""Origin-destination flows and travel times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    stack,
    when,
    window,
)

from farefolio.functions.money import percent
from farefolio.functions.trips import (
    MAX_PLAUSIBLE_MINUTES,
    has_route,
    is_weekend,
    pickup_hour,
    trip_minutes,
)
from farefolio.operators.joins import lookup_join
from farefolio.operators.ranks import (
    quantile,
    quantile_ranks,
    find_runs_at_ranks,
    value_count,
)
from farefolio.plans.zones import with_pickup_borough, with_zone
from farefolio.schema import DROPOFF_TIME, PICKUP_TIME, ROUTE_COLUMNS

AIRPORT = "Airport"
MAX_PLAUSIBLE_MPH = 100


def zone_flows(cleaned_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each route's trip count, mean fare, mean distance and share of its origin's trips."""
    routes = (
        cleaned_trips.filter(has_route())
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            count("*").alias("trips"),
            avg("fare_amount").alias("avg_fare"),
            avg("trip_distance").alias("avg_distance"),
        )
        .withColumn(
            "from_origin", F.sum("trips").over(Window.partitionBy("pulocationid"))
        )
    )
    for location_col, zone_col in zip(ROUTE_COLUMNS, ("pickup_zone", "dropoff_zone")):
        routes = (
            with_zone(routes, zones, location_col)
            .drop("borough")
            .withColumnRenamed("zone", zone_col)
        )
    return routes.select(
        *ROUTE_COLUMNS,
        "pickup_zone",
        "dropoff_zone",
        "trips",
        (col("trips") / col("from_origin")).alias("origin_share"),
        "avg_fare",
        "avg_distance",
    )


def explode_trip_endpoints(cleaned_trips: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot pickups and dropoffs into ``(departs, locationid, hour_of_day, *keep_cols)`` rows.

    Endpoints with a null location are dropped.
    """
    pickup = (lit(True), "pulocationid", F.hour(PICKUP_TIME))
    dropoff = (lit(False), "dolocationid", F.hour(DROPOFF_TIME))
    endpoints = stack(lit(2), *pickup, *dropoff).alias(
        "departs", "locationid", "hour_of_day"
    )
    return cleaned_trips.select(endpoints, *keep_cols).filter(isnotnull("locationid"))


def zone_net_flow(cleaned_trips: DataFrame) -> DataFrame:
    """Compute dropoffs minus pickups per location and hour of day to show cab surplus or shortage."""
    is_pickup = col("departs")
    return (
        explode_trip_endpoints(cleaned_trips)
        .groupBy("locationid", "hour_of_day")
        .agg(
            count_if(is_pickup).alias("pickups"), count_if(~is_pickup).alias("dropoffs")
        )
        .withColumn("net_inflow", col("dropoffs") - col("pickups"))
    )


def airport_traffic(cleaned_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips, passengers, fares and distances by airport, direction and hour of day."""
    airports = zones.filter(col("service_zone") == AIRPORT).select("locationid", "zone")
    endpoints = explode_trip_endpoints(
        cleaned_trips, "passenger_count", "fare_amount", "trip_distance"
    )
    direction = when(col("departs"), "from").otherwise("to").alias("direction")
    return (
        lookup_join(endpoints, airports, ["locationid"], "inner")
        .groupBy("locationid", direction, "hour_of_day", "zone")
        .agg(
            count("*").alias("trips"),
            F.sum("passenger_count").alias("passengers"),
            avg("fare_amount").alias("avg_fare"),
            avg("trip_distance").alias("avg_distance"),
        )
    )


def route_travel_times(cleaned_trips: DataFrame, bucket_hours: int = 6) -> DataFrame:
    """Compute the exact median and p90 duration in minutes per route and pickup hour bucket."""
    hour = F.hour(PICKUP_TIME)
    keys = [*ROUTE_COLUMNS, "from_hour"]
    durations = cleaned_trips.filter(has_route()).select(
        *ROUTE_COLUMNS, (hour - hour % bucket_hours).alias("from_hour"), trip_minutes()
    )
    return (
        find_runs_at_ranks(
            durations, keys, "minutes", [*quantile_ranks(0.5), *quantile_ranks(0.9)]
        )
        .groupBy(*keys)
        .agg(
            value_count().alias("trips"),
            quantile(0.5).alias("median_minutes"),
            quantile(0.9).alias("p90_minutes"),
        )
    )


def traffic_speed(
    cleaned_trips: DataFrame,
    zones: DataFrame,
    max_minutes: float = MAX_PLAUSIBLE_MINUTES,
    max_mph: float = MAX_PLAUSIBLE_MPH,
) -> DataFrame:
    """Compute trip counts and average speed in mph by pickup borough, weekend flag and hour.

    Speed is total miles divided by total hours, so trips are weighted by duration. Trips that have
    zero duration or exceed either limit are treated as meter faults. They count toward both
    ``trips`` and ``implausible_trips`` but are excluded from the speed, which is null if no
    plausible trips remain.
    """
    minutes = col("minutes")
    miles = col("trip_distance")
    is_plausible = (
        (minutes <= max_minutes) & (miles * 60 <= max_mph * minutes) & (minutes > 0)
    )
    location_totals = (
        cleaned_trips.withColumn("minutes", trip_minutes())
        .groupBy("pulocationid", is_weekend(), pickup_hour())
        .agg(
            count("*").alias("trips"),
            count_if(~is_plausible).alias("implausible_trips"),
            F.sum(when(is_plausible, miles)).alias("miles"),
            F.sum(when(is_plausible, minutes)).alias("minutes"),
        )
    )
    return (
        with_pickup_borough(location_totals, zones)
        .groupBy("borough", "is_weekend", "pickup_hour")
        .agg(
            *(F.sum(name).alias(name) for name in ("trips", "implausible_trips")),
            (F.sum("miles") / F.sum(minutes) * 60).alias("mph"),
        )
    )


def shared_ride_potential(
    cleaned_trips: DataFrame, slot_minutes: int = 10, seats: int = 4
) -> DataFrame:
    """Compute cabs saved per hour of day by pooling solo riders with the same route and time slot.

    Riders are counted per slot and route rather than matched pairwise, so busy routes add no
    extra cost.
    """
    slot = window(PICKUP_TIME, f"{slot_minutes} minutes").start.alias("slot")
    rider_count = col("count")
    cabs_saved = F.sum(rider_count - ceil(rider_count / seats))
    return (
        cleaned_trips.filter(has_route() & (col("passenger_count") == 1))
        .groupBy(slot, *ROUTE_COLUMNS)
        .count()
        .groupBy(F.hour("slot").alias("pickup_hour"))
        .agg(
            F.sum(rider_count).alias("lone_trips"),
            cabs_saved.alias("cabs_saved"),
            percent(cabs_saved, F.sum(rider_count)).alias("saved_pct"),
        )
    )
