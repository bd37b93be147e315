"""Shared input readers for the queries."""

from pyspark.sql import DataFrame, SparkSession

from farefolio.plans.calendar import build_date_spine
from farefolio.plans.cleaning import clean_trips
from farefolio.sources.parquet import read_table


def read_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trips that pass the standard validation rules."""
    return clean_trips(read_table(spark, data_dir, "trips"))


def read_clean_trips_and_days(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the clean trips and a date spine of the days covered by the monthly files."""
    trips = read_table(spark, data_dir, "trips")
    return clean_trips(trips), build_date_spine(trips)
