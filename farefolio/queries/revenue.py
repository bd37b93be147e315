"""Fare revenue and tip analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from farefolio.jobs.publish import publish_revenue_cube
from farefolio.plans import revenue
from farefolio.queries.inputs import read_clean_trips
from farefolio.queries.sql_terms import CLEAN_CTE, IS_CLEAN_SQL, to_cents_sql
from farefolio.schema import DROPOFF_TIME, PICKUP_TIME
from farefolio.sources.parquet import read_table
from farefolio.workspace import new_scratch_path


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``revenue_cube`` table of trips, fares and tips by month, borough and payment."""
    trips = read_table(spark, data_dir, "trips")
    zones = read_table(spark, data_dir, "zones")
    return publish_revenue_cube(trips, zones, new_scratch_path(spark, "revenue-cube"))


REVENUE_CUBE_SQL = f"""
WITH {CLEAN_CTE},
named AS (
    SELECT strftime(pickup_date, '%Y-%m') AS pickup_month, coalesce(borough, 'Unknown') AS borough,
           payment, fare_amount, coalesce(tip_amount, 0) AS tip
    FROM clean LEFT JOIN zones ON pulocationid = locationid
)
SELECT pickup_month, borough, payment, count(*) AS trips,
       sum(fare_amount) AS fare_total, sum(tip) AS tip_total
FROM named GROUP BY CUBE (pickup_month, borough, payment) HAVING count(*) > 0
"""


def net_fare_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly fare revenue net of duplicate records and reversed charges."""
    return revenue.net_fare_income(read_table(spark, data_dir, "trips"))


_CHARGE_KEY_SQL = f"vendorid, {PICKUP_TIME}, {DROPOFF_TIME}, pulocationid, dolocationid, abs(fare) AS amount"

NET_FARE_INCOME_SQL = f"""
WITH records AS (SELECT * EXCLUDE (file_month), {to_cents_sql("fare_amount")} AS fare FROM trips),
single AS (SELECT DISTINCT * FROM records),
stages AS (
    SELECT 'gross' AS stage, {_CHARGE_KEY_SQL} FROM records WHERE {IS_CLEAN_SQL}
    UNION ALL SELECT 'single', {_CHARGE_KEY_SQL} FROM single WHERE {IS_CLEAN_SQL}
    UNION ALL (SELECT 'net', {_CHARGE_KEY_SQL} FROM single WHERE {IS_CLEAN_SQL}
               EXCEPT ALL SELECT 'net', {_CHARGE_KEY_SQL} FROM single WHERE fare < 0)
)
SELECT pickup_month, gross AS gross_cents, gross - single AS repeated_cents,
       single - net AS reversed_cents, net AS net_cents
FROM (
    SELECT CAST(date_trunc('month', {PICKUP_TIME}) AS DATE) AS pickup_month,
           CAST(sum(if(stage = 'gross', amount, 0)) AS BIGINT) AS gross,
           CAST(sum(if(stage = 'single', amount, 0)) AS BIGINT) AS single,
           CAST(sum(if(stage = 'net', amount, 0)) AS BIGINT) AS net
    FROM stages GROUP BY ALL
)
"""


def robust_tip_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier-robust card tip statistics by hour, with the mean for comparison."""
    return revenue.robust_tip_by_hour(read_clean_trips(spark, data_dir))


ROBUST_TIP_BY_HOUR_SQL = f"""
WITH {CLEAN_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY pickup_hour ORDER BY tip_pct) AS place,
           count(*) OVER (PARTITION BY pickup_hour) AS size
    FROM clean WHERE payment_type = 1 AND tip_amount IS NOT NULL
)
SELECT pickup_hour, count(*) AS trips, avg(tip_pct) AS mean_pct, median(tip_pct) AS median_pct,
       avg(tip_pct) FILTER (place > size // 100 AND place <= size - size // 100) AS trimmed_pct,
       100 * sum(tip_amount) / sum(fare_amount) AS pooled_pct
FROM ranked GROUP BY pickup_hour
"""


def tip_share_of_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of card tips as a percentage of the pre-tip total, by borough."""
    zones = read_table(spark, data_dir, "zones")
    return revenue.tip_share_of_bill(read_clean_trips(spark, data_dir), zones)


TIP_SHARE_OF_BILL_SQL = f"""
WITH {CLEAN_CTE},
bills AS (
    SELECT coalesce(borough, 'Unknown') AS borough, {to_cents_sql("tip_amount")} AS tip,
           {to_cents_sql("total_amount")} - tip AS bill
    FROM clean LEFT JOIN zones ON pulocationid = locationid WHERE payment_type = 1
)
SELECT borough, least(100 * tip // bill // 5 * 5, 50) AS tip_band, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY borough) AS share
FROM bills WHERE tip >= 0 AND bill > 0 GROUP BY 1, 2
"""


def fare_sigma_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly mean fare and distance, sigma-clipping fare per mile to drop meter errors."""
    return revenue.fare_sigma_clipping(read_clean_trips(spark, data_dir))
