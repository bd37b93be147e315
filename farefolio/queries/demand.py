"""Queries for trip demand over time and by weather condition."""

from pyspark.sql import DataFrame, SparkSession

from farefolio.plans import demand, weather
from farefolio.queries.inputs import read_clean_trips, read_clean_trips_and_days
from farefolio.queries.sql_terms import CALENDAR_CTE, CLEAN_CTE
from farefolio.schema import DROPOFF_TIME, PICKUP_TIME
from farefolio.sources.parquet import read_table

_LATEST_REPORTS_CTE = """
final_reports AS (
    FROM weather QUALIFY report_id = max(report_id) OVER (PARTITION BY observed_at)
)"""


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean demand for each hour of the week, normalized by how often each weekday occurs."""
    return demand.weekday_hour_demand(*read_clean_trips_and_days(spark, data_dir))


WEEKDAY_HOUR_DEMAND_SQL = f"""
WITH {CLEAN_CTE}, {CALENDAR_CTE}
SELECT strftime(hour_start, '%a') AS pickup_day, hour(hour_start) AS pickup_hour,
       count({PICKUP_TIME}) AS trips, count(DISTINCT hour_start) AS days,
       count({PICKUP_TIME}) / count(DISTINCT hour_start) AS avg_trips
FROM clock_hours LEFT JOIN clean ON date_trunc('hour', {PICKUP_TIME}) = hour_start
GROUP BY 1, 2
"""


def daily_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily fare revenue and trip counts, with a 7-day moving average and week-over-week change."""
    return demand.daily_demand_trend(*read_clean_trips_and_days(spark, data_dir))


DAILY_DEMAND_TREND_SQL = f"""
WITH {CLEAN_CTE}, {CALENDAR_CTE},
daily AS (
    SELECT day, count(pickup_date) AS trips, coalesce(sum(fare_amount), 0) AS fare_total
    FROM calendar LEFT JOIN clean ON pickup_date = day GROUP BY day
)
SELECT day AS pickup_date, trips, fare_total,
       (SELECT avg(past.trips) FROM daily AS past WHERE today.day - past.day BETWEEN 0 AND 6)
           AS avg_trips_7d,
       (SELECT 100 * (today.trips - past.trips) / past.trips FROM daily AS past
        WHERE past.day = today.day - 7 AND past.trips > 0) AS week_change_pct
FROM daily AS today
"""


def monthly_zone_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change in demand per pickup location."""
    return demand.monthly_zone_trend(read_clean_trips(spark, data_dir))


MONTHLY_ZONE_TREND_SQL = f"""
WITH {CLEAN_CTE},
monthly AS (
    SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS pickup_month, pulocationid,
           count(*) AS trips
    FROM clean WHERE pulocationid IS NOT NULL GROUP BY ALL
)
SELECT this.*,
       100 * this.trips / sum(this.trips) OVER (PARTITION BY this.pickup_month) AS share_pct,
       rank() OVER (PARTITION BY this.pickup_month ORDER BY this.trips DESC) AS month_rank,
       100 * (this.trips - past.trips) / past.trips AS change_pct
FROM monthly AS this
LEFT JOIN monthly AS past
  ON past.pulocationid = this.pulocationid
 AND past.pickup_month + INTERVAL 1 MONTH = this.pickup_month
"""


def top_zones_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest pickup locations for each hour of the week."""
    zones = read_table(spark, data_dir, "zones")
    return demand.top_zones_by_hour(read_clean_trips(spark, data_dir), zones)


TOP_ZONES_BY_HOUR_SQL = f"""
WITH {CLEAN_CTE}
SELECT pickup_day, pickup_hour,
       row_number() OVER (PARTITION BY pickup_day, pickup_hour ORDER BY count(*) DESC, pulocationid)
           AS position,
       pulocationid, coalesce(any_value(zone), 'Unknown') AS zone, count(*) AS trips
FROM clean LEFT JOIN zones ON pulocationid = locationid
WHERE pulocationid IS NOT NULL
GROUP BY pickup_day, pickup_hour, pulocationid
QUALIFY position <= 10
"""


def demand_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a location's pickups far exceeded its baseline for that hour of the week."""
    return demand.demand_surges(*read_clean_trips_and_days(spark, data_dir))


DEMAND_SURGES_SQL = f"""
WITH {CLEAN_CTE}, {CALENDAR_CTE},
hourly AS (
    SELECT pulocationid, hour_start, count(*) AS trips
    FROM clean JOIN clock_hours ON date_trunc('hour', {PICKUP_TIME}) = hour_start
    WHERE pulocationid IS NOT NULL GROUP BY ALL
)
SELECT this.*, avg(coalesce(other.trips, 0)) AS usual_trips
FROM hourly AS this
JOIN clock_hours AS alike
  ON strftime(alike.hour_start, '%a %H') = strftime(this.hour_start, '%a %H')
 AND alike.hour_start <> this.hour_start
LEFT JOIN hourly AS other
  ON other.pulocationid = this.pulocationid AND other.hour_start = alike.hour_start
WHERE this.trips >= 5
GROUP BY this.pulocationid, this.hour_start, this.trips
HAVING this.trips * count(*) > 3 * sum(coalesce(other.trips, 0))
"""


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak concurrent trips per day (the minimum fleet size), and the time of the peak."""
    return demand.trips_under_way(*read_clean_trips_and_days(spark, data_dir))


TRIPS_UNDER_WAY_SQL = f"""
WITH {CLEAN_CTE}, {CALENDAR_CTE},
instants AS (
    SELECT day, {PICKUP_TIME} AS instant FROM clean JOIN calendar ON pickup_date = day
    UNION SELECT day, CAST(day AS TIMESTAMP) FROM calendar
),
levels AS (
    SELECT day, instant, count({PICKUP_TIME}) AS under_way
    FROM instants LEFT JOIN clean ON {PICKUP_TIME} <= instant AND instant < {DROPOFF_TIME}
    GROUP BY ALL
)
SELECT day AS service_date, under_way AS peak_trips, instant AS peak_at
FROM levels QUALIFY row_number() OVER (PARTITION BY day ORDER BY under_way DESC, instant) = 1
"""


def trips_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips joined to the latest weather report as of their pickup time."""
    reports = read_table(spark, data_dir, "weather")
    return weather.trips_with_weather(read_clean_trips(spark, data_dir), reports)


TRIPS_WITH_WEATHER_SQL = f"""
WITH {CLEAN_CTE}, {_LATEST_REPORTS_CTE}
SELECT {PICKUP_TIME}, pulocationid, trip_distance, fare_amount,
       weather.report_id, weather.temp_c, weather.precip_mm
FROM clean
ASOF LEFT JOIN final_reports AS latest ON {PICKUP_TIME} >= latest.observed_at
LEFT JOIN weather
  ON weather.report_id = latest.report_id AND {PICKUP_TIME} <= weather.observed_at + INTERVAL 3 HOUR
"""


def demand_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand in dry, rainy and snowy weather."""
    reports = read_table(spark, data_dir, "weather")
    return weather.demand_by_weather(
        *read_clean_trips_and_days(spark, data_dir), reports
    )


DEMAND_BY_WEATHER_SQL = f"""
WITH {CLEAN_CTE}, {CALENDAR_CTE}, {_LATEST_REPORTS_CTE}
SELECT CASE WHEN precip_mm IS NULL OR hour_start > observed_at + INTERVAL 3 HOUR THEN 'unknown'
            WHEN precip_mm <= 0 THEN 'dry' WHEN temp_c <= 0 THEN 'snow' ELSE 'rain' END AS sky,
       hour(hour_start) AS hour_of_day, count(DISTINCT hour_start) AS hours,
       count({PICKUP_TIME}) AS trips, count({PICKUP_TIME}) / count(DISTINCT hour_start) AS trips_per_hour
FROM clock_hours
ASOF LEFT JOIN final_reports ON hour_start >= observed_at
LEFT JOIN clean ON date_trunc('hour', {PICKUP_TIME}) = hour_start
GROUP BY ALL
"""
