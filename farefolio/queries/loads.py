"""Jobs that load, merge and extract monthly files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farefolio.jobs.monthly_load import TripWarehouse
from farefolio.jobs.sample import run_month_extract
from farefolio.jobs.summaries import DailyZoneSummary
from farefolio.queries.sql_terms import CLEAN_CTE, IS_CLEAN_SQL
from farefolio.schema import PICKUP_TIME
from farefolio.sources.parquet import read_table, table_path
from farefolio.workspace import new_scratch_path

DEFAULT_MONTH = date(2024, 1, 1)


def monthly_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the trip and quarantine tables after running the monthly load."""
    warehouse = TripWarehouse(spark, new_scratch_path(spark, "trip-warehouse"))
    warehouse.load(table_path(data_dir, "trips"))
    return warehouse.contents()


MONTHLY_LOAD_JOB_SQL = f"""
SELECT file_month, CAST(date_trunc('month', {PICKUP_TIME}) AS DATE) AS pickup_month,
       count(*) FILTER ({IS_CLEAN_SQL}) AS loaded, count(*) - loaded AS quarantined
FROM trips GROUP BY 1, 2
"""


def monthly_report_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily metrics per pickup location, merged file by file, including late-arriving trips."""
    summary = DailyZoneSummary(spark, new_scratch_path(spark, "daily-summary"))
    summary.merge(read_table(spark, data_dir, "trips"), one_by_one=True)
    return summary.read()


MONTHLY_REPORT_MERGE_SQL = f"""
WITH {CLEAN_CTE}
SELECT pickup_date, pulocationid, count(*) AS trips, avg(fare_amount) AS avg_fare,
       avg(trip_distance) AS avg_distance, max(file_month) AS last_file_month
FROM clean GROUP BY ALL
"""


def month_extract(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """One calendar month of raw trips, extracted from the trips table and written as Parquet."""
    trips_path = table_path(data_dir, "trips")
    return run_month_extract(
        spark, trips_path, new_scratch_path(spark, "extract"), month
    )


MONTH_EXTRACT_SQL = (
    f"FROM trips WHERE date_trunc('month', {PICKUP_TIME}) = DATE '{DEFAULT_MONTH}'"
)
