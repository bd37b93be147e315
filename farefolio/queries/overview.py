"""The standard reports on clean trips."""

from pyspark.sql import DataFrame, SparkSession

from farefolio.plans import overview
from farefolio.plans.overview import TripOverview
from farefolio.queries.inputs import read_clean_trips
from farefolio.queries.sql_terms import CLEAN_CTE
from farefolio.schema import DROPOFF_TIME, PICKUP_TIME
from farefolio.sources.parquet import read_table


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand by hour of day."""
    return TripOverview.of(read_clean_trips(spark, data_dir)).trips_by_hour()


TRIPS_BY_HOUR_SQL = (
    f"WITH {CLEAN_CTE} SELECT pickup_hour, count(*) AS trips FROM clean GROUP BY ALL"
)


def trips_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand by weekday, Monday first."""
    return TripOverview.of(read_clean_trips(spark, data_dir)).trips_by_day()


TRIPS_BY_DAY_SQL = f"""
WITH {CLEAN_CTE}
SELECT pickup_day, count(*) AS trips, isodow(pickup_date) AS day_order FROM clean GROUP BY ALL
"""


def trips_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip counts for every pickup location, with zone and borough names."""
    zones = read_table(spark, data_dir, "zones")
    return TripOverview.of(read_clean_trips(spark, data_dir)).trips_by_zone(zones)


TRIPS_BY_ZONE_SQL = f"""
WITH {CLEAN_CTE}
SELECT pulocationid, coalesce(zone, 'Unknown') AS zone, borough, count(*) AS trips
FROM clean LEFT JOIN zones ON pulocationid = locationid
GROUP BY ALL
"""


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest pickup locations, with zone and borough names."""
    zones = read_table(spark, data_dir, "zones")
    return TripOverview.of(read_clean_trips(spark, data_dir)).top_pickup_zones(zones)


TOP_PICKUP_ZONES_SQL = (
    f"{TRIPS_BY_ZONE_SQL} ORDER BY trips DESC, pulocationid NULLS LAST LIMIT 10"
)


def avg_fare_distance_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean fare and distance by hour of day."""
    return TripOverview.of(
        read_clean_trips(spark, data_dir)
    ).avg_fare_distance_by_hour()


AVG_FARE_DISTANCE_BY_HOUR_SQL = f"""
WITH {CLEAN_CTE}
SELECT pickup_hour, round(avg(fare_amount), 2) AS avg_fare,
       round(avg(trip_distance), 2) AS avg_distance
FROM clean GROUP BY ALL
"""


def payment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number and percentage of trips per payment method."""
    return TripOverview.of(read_clean_trips(spark, data_dir)).payment_distribution()


PAYMENT_DISTRIBUTION_SQL = f"""
WITH {CLEAN_CTE}
SELECT payment, count(*) AS trips, round(100 * count(*) / (SELECT count(*) FROM clean), 2) AS pct
FROM clean GROUP BY payment
"""


def tip_pct_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean tip percentage per payment method."""
    return TripOverview.of(read_clean_trips(spark, data_dir)).tip_pct_by_payment()


TIP_PCT_BY_PAYMENT_SQL = f"""
WITH {CLEAN_CTE}
SELECT payment, round(avg(tip_pct), 2) AS avg_tip_pct, count(*) AS trips FROM clean GROUP BY ALL
"""


def tip_pct_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean tip percentage of card trips by hour of day."""
    return TripOverview.of(read_clean_trips(spark, data_dir)).tip_pct_by_hour()


TIP_PCT_BY_HOUR_SQL = f"""
WITH {CLEAN_CTE}
SELECT pickup_hour, round(avg(tip_pct), 2) AS avg_tip_pct
FROM clean WHERE payment_type = 1 GROUP BY ALL
"""


def enriched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips enriched with hour, weekday, payment name, tip percentage and pickup zone."""
    zones = read_table(spark, data_dir, "zones")
    return overview.enriched_trips(read_clean_trips(spark, data_dir), zones)


ENRICHED_TRIPS_SQL = f"""
WITH {CLEAN_CTE}
SELECT {PICKUP_TIME}, {DROPOFF_TIME}, pulocationid, payment_type, fare_amount, tip_amount,
       pickup_hour, pickup_day, payment, tip_pct, coalesce(zone, 'Unknown') AS zone, borough
FROM clean LEFT JOIN zones ON pulocationid = locationid
"""
