"""Queries that profile and clean the raw trips."""

from pyspark.sql import DataFrame, SparkSession

from farefolio.operators import profile
from farefolio.plans import cleaning
from farefolio.queries.sql_terms import IS_CLEAN_SQL, OUTCOME_SQL
from farefolio.schema import DROPOFF_TIME, PICKUP_TIME, TRIP_COLUMNS
from farefolio.sources.parquet import read_table


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The schema and row count of the raw trips."""
    return profile.profile_table(read_table(spark, data_dir, "trips"))


TABLE_PROFILE_SQL = """
SELECT column_name AS "column",
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(column_type) END AS type,
       (SELECT count(*) FROM trips) AS rows
FROM (DESCRIBE trips)
"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts for each column of the raw trips."""
    return profile.null_counts(read_table(spark, data_dir, "trips").drop("file_month"))


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS "column", count(*) - count({name}) AS nulls FROM trips"""
    for name in TRIP_COLUMNS
)


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip counts per combination of null columns, to help identify a common cause."""
    return profile.count_null_patterns(
        read_table(spark, data_dir, "trips").drop("file_month")
    )


_NULL_COLUMN_NAMES_SQL = ", ".join(
    f"if({name} IS NULL, '{name}', NULL)" for name in TRIP_COLUMNS
)

NULL_PATTERNS_SQL = f"""
SELECT concat_ws(',', {_NULL_COLUMN_NAMES_SQL}) AS null_columns, count(*) AS rows FROM trips GROUP BY ALL
"""


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a positive fare, distance and passenger count, and a dropoff at or after pickup."""
    return cleaning.clean_trips(read_table(spark, data_dir, "trips"))


CLEAN_TRIPS_SQL = f"SELECT * FROM trips WHERE {IS_CLEAN_SQL}"


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips rejected by cleaning, each labeled with the first rule it fails."""
    return cleaning.rejected_trips(read_table(spark, data_dir, "trips"))


REJECTED_TRIPS_SQL = (
    f"SELECT *, {OUTCOME_SQL} AS outcome FROM trips WHERE outcome <> 'clean'"
)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts before and after cleaning, and failures per rule (nulls do not count as failures)."""
    return cleaning.cleaning_report(read_table(spark, data_dir, "trips"))


CLEANING_REPORT_SQL = f"""
UNPIVOT (
    SELECT count(*) AS rows_before,
           count(*) FILTER (fare_amount <= 0) AS "fare_amount <= 0 (or null)",
           count(*) FILTER (fare_amount > 0 AND trip_distance <= 0)
               AS "trip_distance <= 0 (or null)",
           count(*) FILTER (fare_amount > 0 AND trip_distance > 0 AND passenger_count <= 0)
               AS "passenger_count <= 0 (or null)",
           count(*) FILTER (fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0
                            AND {DROPOFF_TIME} < {PICKUP_TIME})
               AS "dropoff earlier than pickup (or null times)",
           count(*) FILTER ({IS_CLEAN_SQL}) AS rows_after
    FROM trips
) ON COLUMNS(*) INTO NAME step VALUE "rows"
"""


def cleaning_report_reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reconciled cleaning report that attributes every rejected trip to its first failed rule."""
    return cleaning.cleaning_report(
        read_table(spark, data_dir, "trips"), charge_nulls=True
    )


CLEANING_REPORT_RECONCILED_SQL = f"""
UNPIVOT (
    SELECT count(*) AS rows_before,
           count(*) FILTER (outcome = 'fare') AS "fare_amount <= 0 (or null)",
           count(*) FILTER (outcome = 'distance') AS "trip_distance <= 0 (or null)",
           count(*) FILTER (outcome = 'passengers') AS "passenger_count <= 0 (or null)",
           count(*) FILTER (outcome = 'times') AS "dropoff earlier than pickup (or null times)",
           count(*) FILTER (outcome = 'clean') AS rows_after
    FROM (SELECT {OUTCOME_SQL} AS outcome FROM trips)
) ON COLUMNS(*) INTO NAME step VALUE "rows"
"""


def removal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number and percentage of trips removed by cleaning."""
    return cleaning.removal_summary(read_table(spark, data_dir, "trips"))


REMOVAL_SUMMARY_SQL = f"""
SELECT count(*) FILTER (({IS_CLEAN_SQL}) IS NOT TRUE) AS rows_removed,
       round(100 * rows_removed / nullif(count(*), 0), 1) AS pct_removed
FROM trips
"""
