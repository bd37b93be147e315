"""Create small development datasets: a monthly extract, or a sample with a cleaned zone lookup."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farefolio.jobs.zone_lookup import write_clean_lookup
from farefolio.operators.sampling import exact_sample
from farefolio.plans.samples import filter_by_pickup_month
from farefolio.sources.csv import read_zone_lookup
from farefolio.sources.parquet import write_parquet


def run_month_extract(
    spark: SparkSession, trips_path: str, output_dir: str, month: date
) -> DataFrame:
    """Write the raw trips picked up in ``month`` as Parquet and return them."""
    extract = filter_by_pickup_month(spark.read.parquet(trips_path), month)
    return write_parquet(extract, f"{output_dir}/trips")


def run_sample(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    output_dir: str,
    month: date,
    size: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Write a reproducible sample of a month's raw trips and a cleaned lookup; return the sample.

    Output goes to ``trips/`` (Parquet) and ``zones/`` (CSV) under ``output_dir``. Both inputs are
    opened before any write, so a missing input leaves existing output unchanged.
    """
    trips = spark.read.parquet(trips_path)
    zones = read_zone_lookup(spark, zones_path)
    sample = exact_sample(filter_by_pickup_month(trips, month), size, seed).drop(
        "weight"
    )
    write_clean_lookup(zones, f"{output_dir}/zones")
    return write_parquet(sample, f"{output_dir}/trips")
