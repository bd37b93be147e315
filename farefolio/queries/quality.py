"""Data quality checks for the published trip files and the live feed."""

from pyspark.sql import DataFrame, SparkSession

from farefolio.plans import feed, quality
from farefolio.queries.inputs import read_clean_trips
from farefolio.queries.sql_terms import (
    CLEAN_CTE,
    CURRENT_TRIPS_CTE,
    IS_CLEAN_SQL,
    to_cents_sql,
)
from farefolio.schema import CHARGE_COLUMNS, DROPOFF_TIME, PICKUP_TIME
from farefolio.sources.parquet import read_table


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure (counts, range, mean) per monthly file to detect drift in raw data."""
    return quality.column_statistics(read_table(spark, data_dir, "trips"))


COLUMN_STATISTICS_SQL = " UNION ALL ".join(f"""
    SELECT file_month, '{name}' AS measure, count({name}) AS filled,
           count(*) FILTER ({name} = 0) AS zeros, count(*) FILTER ({name} < 0) AS negatives,
           min({name}) AS min_value, max({name}) AS max_value, avg({name}) AS mean_value
    FROM trips GROUP BY file_month
    """ for name in quality.MEASURE_COLUMNS)


def quality_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each data quality rule by vendor and monthly file."""
    return quality.quality_by_vendor(read_table(spark, data_dir, "trips"))


QUALITY_BY_VENDOR_SQL = f"""
SELECT file_month, vendorid, count(*) AS trips,
       count(*) FILTER ((fare_amount > 0) IS NOT TRUE) AS bad_fare,
       count(*) FILTER ((trip_distance > 0) IS NOT TRUE) AS bad_distance,
       count(*) FILTER ((passenger_count > 0) IS NOT TRUE) AS bad_passengers,
       count(*) FILTER (({DROPOFF_TIME} >= {PICKUP_TIME}) IS NOT TRUE) AS bad_times,
       count(*) FILTER ({IS_CLEAN_SQL}) AS clean_trips,
       count(*) FILTER (last_day({PICKUP_TIME}) <> last_day(file_month)) AS out_of_month
FROM trips GROUP BY ALL
"""


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trip records within and across monthly files."""
    return quality.duplicate_trips(read_table(spark, data_dir, "trips"))


DUPLICATE_TRIPS_SQL = """
SELECT * EXCLUDE (file_month), count(*) AS copies,
       min(file_month) AS first_file_month, max(file_month) AS last_file_month
FROM trips GROUP BY ALL HAVING count(*) > 1
"""


def reversed_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match negative fares to the charges they reverse. Cleaning does not remove those charges."""
    return quality.reversed_fares(read_table(spark, data_dir, "trips"))


REVERSED_FARES_SQL = f"""
SELECT *, fare_cents * least(reversals, charges) AS cancelled_cents
FROM (
    SELECT vendorid, {PICKUP_TIME}, {DROPOFF_TIME}, pulocationid, dolocationid, abs(fare) AS fare_cents,
           count(*) FILTER (fare < 0) AS reversals, count(*) FILTER (fare > 0) AS charges
    FROM (SELECT *, {to_cents_sql("fare_amount")} AS fare FROM trips)
    GROUP BY ALL
)
WHERE reversals > 0
"""


def total_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trip totals against the sum of their charges, by vendor and monthly file."""
    return quality.total_amount_check(read_table(spark, data_dir, "trips"))


_CHARGES_SUM_SQL = " + ".join(
    f"coalesce({to_cents_sql(name)}, 0)" for name in CHARGE_COLUMNS
)

TOTAL_AMOUNT_CHECK_SQL = f"""
SELECT file_month, vendorid, count(*) AS trips,
       count(*) FILTER (gap > 0) AS total_too_high, count(*) FILTER (gap < 0) AS total_too_low,
       CAST(sum(gap) AS BIGINT) AS net_gap_cents, CAST(sum(abs(gap)) AS BIGINT) AS abs_gap_cents
FROM (SELECT *, {to_cents_sql("total_amount")} - ({_CHARGES_SUM_SQL}) AS gap FROM trips)
WHERE total_amount IS NOT NULL
GROUP BY ALL
"""


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean trips whose fare is an outlier for their route, using the interquartile range."""
    return quality.fare_outliers(read_clean_trips(spark, data_dir))


FARE_OUTLIERS_SQL = f"""
WITH {CLEAN_CTE},
fares AS (SELECT *, {to_cents_sql("fare_amount")} AS fare FROM clean),
quartiles AS (
    SELECT pulocationid, dolocationid,
           list(fare ORDER BY fare)[CAST(ceil(count(*) / 4) AS BIGINT)] AS q1_cents,
           list(fare ORDER BY fare)[CAST(ceil(3 * count(*) / 4) AS BIGINT)] AS q3_cents
    FROM fares GROUP BY ALL
)
SELECT {PICKUP_TIME}, pulocationid, dolocationid, trip_distance, fare_amount, q1_cents, q3_cents
FROM fares JOIN quartiles USING (pulocationid, dolocationid)
WHERE greatest(fare - q3_cents, q1_cents - fare) > 3 * (q3_cents - q1_cents)
"""


def monthly_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure file-to-file drift in pickup hour, location, payment type and passenger count."""
    return quality.monthly_mix_drift(read_table(spark, data_dir, "trips"))


MONTHLY_MIX_DRIFT_SQL = f"""
WITH features AS (
    SELECT file_month,
           unnest(['pickup_hour', 'pulocationid', 'payment_type', 'passenger_count']) AS feature,
           unnest([hour({PICKUP_TIME}), pulocationid, payment_type, passenger_count]) AS value
    FROM trips
),
counts AS MATERIALIZED (SELECT *, count(*) AS trips FROM features GROUP BY ALL),
files AS MATERIALIZED (
    SELECT file_month, count(*) AS size,
           lag(file_month) OVER (ORDER BY file_month) AS previous_month,
           lag(count(*)) OVER (ORDER BY file_month) AS previous_size
    FROM trips GROUP BY file_month
),
moves AS (
    SELECT files.file_month, feature, previous_month,
           sum(if(counts.file_month = files.file_month, trips, 0)) / size
           - sum(if(counts.file_month = previous_month, trips, 0)) / previous_size AS move
    FROM files JOIN counts ON counts.file_month BETWEEN previous_month AND files.file_month
    GROUP BY files.file_month, feature, previous_month, value, size, previous_size
)
SELECT file_month, feature, previous_month, sum(abs(move)) / 2 AS drift FROM moves GROUP BY ALL
"""


def late_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pickup month's completeness after each file, to show when its data is final."""
    return quality.late_publication(read_table(spark, data_dir, "trips"))


LATE_PUBLICATION_SQL = f"""
WITH dated AS (
    SELECT CAST(date_trunc('month', {PICKUP_TIME}) AS DATE) AS pickup_month, file_month
    FROM trips WHERE {PICKUP_TIME} IS NOT NULL
)
SELECT pickup_month, file_month, count(*) AS trips,
       date_diff('month', pickup_month, file_month) AS months_late,
       (SELECT 100 * avg(CAST(other.file_month <= this.file_month AS INTEGER))
        FROM dated AS other WHERE other.pickup_month = this.pickup_month) AS complete_pct
FROM dated AS this GROUP BY pickup_month, file_month
"""


def unlisted_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip location IDs missing from the zone lookup, which reports show as unknown."""
    trips = read_table(spark, data_dir, "trips")
    zones = read_table(spark, data_dir, "zones")
    return quality.unlisted_locations(trips, zones)


UNLISTED_LOCATIONS_SQL = """
SELECT locationid, count(*) FILTER (side = 'pulocationid') AS pickups,
       count(*) FILTER (side = 'dolocationid') AS dropoffs,
       min(file_month) AS first_file_month, max(file_month) AS last_file_month
FROM (UNPIVOT trips ON pulocationid, dolocationid INTO NAME side VALUE locationid)
WHERE locationid NOT IN (SELECT locationid FROM zones)
GROUP BY locationid
"""


def feed_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late, duplicate and out-of-order messages to tune the streams' allowed lateness."""
    return feed.feed_delay_profile(read_table(spark, data_dir, "trip_feed"))


FEED_DELAY_PROFILE_SQL = """
SELECT CAST(received_at AS DATE) AS received_date,
       count(*) AS deliveries,
       count(DISTINCT message_id) AS messages,
       count(DISTINCT message_id) FILTER (delay > 7200) AS late_messages,
       max(delay) AS max_delay_seconds,
       count(DISTINCT message_id) FILTER (overtaken) AS out_of_order
FROM (
    SELECT *, (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS delay,
           EXISTS (FROM trip_feed AS other
                   WHERE other.trip_id = this.trip_id AND other.revision > this.revision
                     AND other.received_at < this.received_at) AS overtaken
    FROM trip_feed AS this
)
GROUP BY ALL
"""


def feed_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the live feed against the published files and return the mismatched trips."""
    return feed.feed_file_reconciliation(
        read_table(spark, data_dir, "trip_feed"), read_table(spark, data_dir, "trips")
    )


FEED_FILE_RECONCILIATION_SQL = f"""
WITH {CURRENT_TRIPS_CTE}
SELECT {PICKUP_TIME}, {DROPOFF_TIME}, pulocationid, dolocationid, {to_cents_sql("fare_amount")} AS fare_cents,
       count(message_id) AS feed_rows, count(file_month) AS file_rows
FROM (FROM current_trips UNION ALL BY NAME FROM trips)
WHERE {PICKUP_TIME} BETWEEN (SELECT min({PICKUP_TIME}) FROM current_trips)
                   AND (SELECT max({PICKUP_TIME}) FROM current_trips)
GROUP BY ALL HAVING feed_rows <> file_rows
"""
