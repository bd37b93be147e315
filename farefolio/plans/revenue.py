"""Fare and tip analysis beyond the standard reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_format,
    expr,
    least,
    lit,
    try_divide,
    when,
)

from farefolio.functions.money import to_cents, percent, integer_divide
from farefolio.functions.trips import (
    has_recorded_tip,
    paid_by_card,
    payment_name,
    pickup_hour,
    pickup_month,
    tip_pct,
)
from farefolio.operators import ranks
from farefolio.operators.clipping import sigma_clip
from farefolio.plans.cleaning import is_clean
from farefolio.plans.zones import with_pickup_borough
from farefolio.schema import DROPOFF_TIME, PICKUP_TIME, ROUTE_COLUMNS, TRIP_COLUMNS
from farefolio.workspace import checkpoint

TIP_BAND_WIDTH = 5
MAX_TIP_BAND = 50


def revenue_cube(clean_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Cube trips, fares and tips by month, borough and payment. A null dimension marks a subtotal.

    Trips are pre-aggregated by their raw codes, so the lookups and the cube's 8x row expansion
    apply only to the aggregates.
    """
    totals = clean_trips.groupBy(pickup_month(), "pulocationid", "payment_type").agg(
        count("*").alias("trips"),
        F.sum("fare_amount").alias("fare_total"),
        coalesce(F.sum("tip_amount"), lit(0.0)).alias("tip_total"),
    )
    return (
        with_pickup_borough(totals, zones)
        .withColumns(
            {
                "pickup_month": date_format("pickup_month", "yyyy-MM"),
                "payment": payment_name(),
            }
        )
        .cube("pickup_month", "borough", "payment")
        .agg(
            *(F.sum(name).alias(name) for name in ("trips", "fare_total", "tip_total"))
        )
    )


def net_fare_income(trips: DataFrame) -> DataFrame:
    """Sum clean fares in cents per pickup month, net of duplicates and reversals.

    Cleaning keeps duplicate records, and drops reversals but not the charges they cancel, so
    reports overstate revenue. Here records are deduplicated, and each distinct reversal then
    cancels one distinct clean charge with the same vendor, timestamps, route and amount.
    """
    fare_cents = to_cents("fare_amount")
    is_charge = is_clean()
    amount = col("amount")
    trip_key = ("vendorid", PICKUP_TIME, DROPOFF_TIME, *ROUTE_COLUMNS)
    return (
        trips.filter(is_charge | (fare_cents < 0))
        # The next two groupings both include the trip key, so they share this one shuffle.
        .repartition(*trip_key)
        .groupBy(*TRIP_COLUMNS)
        .agg(count("*").alias("copies"))
        .groupBy(*trip_key, F.abs(fare_cents).alias("amount"))
        .agg(
            F.sum(when(is_charge, col("copies"))).alias("published"),
            count_if(is_charge).alias("charges"),
            count_if(fare_cents < 0).alias("reversals"),
        )
        .filter(col("charges") > 0)
        .groupBy(pickup_month())
        .agg(
            F.sum(amount * col("published")).alias("gross_cents"),
            F.sum(amount * (col("published") - col("charges"))).alias("repeated_cents"),
            F.sum(amount * least("charges", "reversals")).alias("reversed_cents"),
        )
        .withColumn("net_cents", expr("gross_cents - repeated_cents - reversed_cents"))
    )


def robust_tip_by_hour(clean_trips: DataFrame) -> DataFrame:
    """Compute hourly card tip percentage as a mean, exact median, 1% trimmed mean and ratio of sums.

    A large tip on a one-cent fare can skew an hour's mean; the other statistics are robust to it.
    """
    tip_histogram = checkpoint(
        clean_trips.filter(has_recorded_tip())
        .groupBy(pickup_hour(), tip_pct())
        .agg(
            count("*").alias("trips"),
            F.sum("tip_amount").alias("tips"),
            F.sum("fare_amount").alias("fares"),
        )
    )
    basic_stats = tip_histogram.groupBy("pickup_hour").agg(
        F.sum("trips").alias("trips"),
        (F.sum(col("tip_pct") * col("trips")) / F.sum("trips")).alias("mean_pct"),
        percent(F.sum("tips"), F.sum("fares")).alias("pooled_pct"),
    )

    trim_count = integer_divide(ranks.group_size(), 100)
    trim_bounds = (trim_count + 1, ranks.group_size() - trim_count)
    target_ranks = [*trim_bounds, *ranks.quantile_ranks(0.5)]
    runs = ranks.find_runs_at_ranks(
        tip_histogram,
        ["pickup_hour"],
        "tip_pct",
        target_ranks,
        "trips",
        whole_groups=True,
    )
    robust_stats = runs.groupBy("pickup_hour").agg(
        ranks.quantile(0.5).alias("median_pct"),
        ranks.mean_between(*trim_bounds).alias("trimmed_pct"),
    )
    return basic_stats.join(robust_stats, "pickup_hour").select(
        "pickup_hour", "trips", "mean_pct", "median_pct", "trimmed_pct", "pooled_pct"
    )


def tip_share_of_bill(clean_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build a per-borough histogram of card tips as a percentage of the pre-tip total."""
    tip, bill = col("tip"), col("bill")
    band = integer_divide(tip * 100, bill * TIP_BAND_WIDTH) * TIP_BAND_WIDTH
    counts_by_location = (
        clean_trips.filter(paid_by_card())
        .withColumn("tip", to_cents("tip_amount"))
        .withColumn("bill", to_cents("total_amount") - tip)
        .filter((tip >= 0) & (bill > 0))
        .groupBy(
            "pulocationid", least(band, lit(MAX_TIP_BAND)).cast("int").alias("tip_band")
        )
        .count()
    )
    return (
        with_pickup_borough(counts_by_location, zones)
        .groupBy("borough", "tip_band")
        .agg(F.sum("count").alias("trips"))
        .withColumn(
            "share", col("trips") / F.sum("trips").over(Window.partitionBy("borough"))
        )
    )


def fare_sigma_clipping(clean_trips: DataFrame, num_stddevs: float = 3) -> DataFrame:
    """Compute hourly mean fare and distance after removing fare-per-mile outliers by sigma clipping."""
    measure_cols = ["fare_amount", "trip_distance"]
    rates = clean_trips.select(
        pickup_hour(),
        (col("fare_amount") / col("trip_distance")).alias("rate"),
        *measure_cols
    )
    inlier_count, inlier_fare_sum, inlier_distance_sum = (
        F.sum(when(col("kept"), col(name)).otherwise(0))
        for name in ["rows", *measure_cols]
    )
    return (
        sigma_clip(rates, "pickup_hour", 24, "rate", measure_cols, num_stddevs)
        .groupBy("pickup_hour")
        .agg(
            F.sum("rows").alias("trips"),
            inlier_count.alias("kept"),
            try_divide(inlier_fare_sum, inlier_count).alias("avg_fare"),
            try_divide(inlier_distance_sum, inlier_count).alias("avg_distance"),
        )
    )
