"""Approximate statistics for trip archives too large to sort or count exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    sequence,
    when,
)

from farefolio.functions.money import percent
from farefolio.functions.trips import paid_by_card, pickup_hour, tip_pct
from farefolio.operators.sampling import bernoulli_sample
from farefolio.operators.sketches import approx_quantiles

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_fare_quantiles(cleaned_trips: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of fare, distance and card tip percentage per hour of day."""
    metrics = cleaned_trips.select(
        pickup_hour(),
        "fare_amount",
        "trip_distance",
        when(paid_by_card(), tip_pct()).alias("tip_pct"),
    )
    estimates = approx_quantiles(
        metrics, ["pickup_hour"], metrics.columns[1:], QUANTILES
    )
    return estimates.withColumnRenamed("filled", "trips")


def estimate_rolling_distinct_routes(
    sketches: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate distinct routes per day and over the trailing ``window_days`` from daily sketches."""
    is_current_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(date_add("pickup_date", "age").alias("pickup_date"))
        .agg(
            F.max(when(is_current_day, col("trips"))).alias("trips"),
            F.max(when(is_current_day, hll_sketch_estimate("routes"))).alias(
                "routes_day"
            ),
            hll_sketch_estimate(hll_union_agg("routes")).alias(
                f"routes_{window_days}d"
            ),
        )
        .filter(isnotnull("trips"))
    )


def estimate_distinct_routes_between(
    sketches: DataFrame, start_date: str, end_date: str
) -> DataFrame:
    """Count trips and estimate distinct routes in an inclusive date range from daily sketches."""
    return sketches.filter(col("pickup_date").between(start_date, end_date)).agg(
        coalesce(F.sum("trips"), lit(0)).alias("trips"),
        hll_sketch_estimate(hll_union_agg("routes")).alias("routes"),
    )


def sampled_hourly_report(
    cleaned_trips: DataFrame, downsample_factor: int = 10, seed: int = 42
) -> DataFrame:
    """Estimate trips and card share for all 24 hours from a random sample of a Parquet scan."""
    hours = cleaned_trips.sparkSession.range(24, numPartitions=1).select(
        col("id").cast("int").alias("pickup_hour")
    )
    sample_counts = (
        bernoulli_sample(cleaned_trips, 1 / downsample_factor, seed)
        .groupBy(pickup_hour())
        .agg(count("*").alias("trips"), count_if(paid_by_card()).alias("card_trips"))
    )
    trip_count = coalesce("trips", lit(0))
    return hours.join(sample_counts, "pickup_hour", "left").select(
        "pickup_hour",
        trip_count.alias("sampled_trips"),
        (trip_count * downsample_factor).alias("est_trips"),
        percent(col("card_trips"), trip_count).alias("est_card_pct"),
    )
