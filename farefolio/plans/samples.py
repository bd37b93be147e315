"""Extracts and samples of raw trips."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from farefolio.operators.sampling import exact_sample
from farefolio.plans.zones import with_pickup_borough
from farefolio.schema import PICKUP_TIME


def filter_by_pickup_range(trips: DataFrame, start: date, end: date) -> DataFrame:
    """Return trips with a pickup time in ``[start, end)``, regardless of source file."""
    # Cast the bounds to the column's type so predicate pushdown can skip row groups.
    start_ts, end_ts = (
        lit(day).cast(trips.schema[PICKUP_TIME].dataType) for day in (start, end)
    )
    return trips.filter((col(PICKUP_TIME) >= start_ts) & (col(PICKUP_TIME) < end_ts))


def filter_by_pickup_month(trips: DataFrame, month: date) -> DataFrame:
    """Return trips picked up in the calendar month that contains ``month``."""
    next_month = date(month.year + month.month // 12, month.month % 12 + 1, 1)
    return filter_by_pickup_range(trips, month.replace(day=1), next_month)


def stratified_sample(
    trips: DataFrame, zones: DataFrame, sample_size: int = 100, seed: int = 42
) -> DataFrame:
    """Sample ``sample_size`` trips per file and pickup borough, weighted to represent all trips."""
    trips_with_borough = with_pickup_borough(trips, zones, skewed=True)
    return exact_sample(
        trips_with_borough, sample_size, seed, ["file_month", "borough"]
    )
