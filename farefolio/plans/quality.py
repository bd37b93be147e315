"""Data quality audits of the raw trip files, covering issues the cleaning report does not explain."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hour,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    months_between,
    stack,
    trunc,
)

from farefolio.functions.money import to_cents, cents_or_zero, percent
from farefolio.functions.trips import has_route, pickup_month
from farefolio.operators.duplicates import find_duplicate_groups
from farefolio.operators.joins import lookup_join, split_by_bloom_filter
from farefolio.operators.profile import summarize_measures
from farefolio.operators.ranks import nearest_rank, compute_order_statistics
from farefolio.operators.rules import passes_all_rules
from farefolio.plans.cleaning import trip_rules
from farefolio.schema import (
    CHARGE_COLUMNS,
    DROPOFF_TIME,
    PICKUP_TIME,
    ROUTE_COLUMNS,
    TRIP_COLUMNS,
)

MEASURE_COLUMNS = ("passenger_count", "trip_distance", *CHARGE_COLUMNS, "total_amount")
DRIFT_FEATURES = ("pickup_hour", "pulocationid", "payment_type", "passenger_count")


def column_statistics(trips: DataFrame) -> DataFrame:
    """Compute counts, range and mean of each measure column per monthly file."""
    return summarize_measures(trips, ["file_month"], MEASURE_COLUMNS)


def quality_by_vendor(trips: DataFrame) -> DataFrame:
    """Count violations of each rule per file and vendor. A trip may violate several rules."""
    rules = trip_rules()
    return trips.groupBy("file_month", "vendorid").agg(
        count("*").alias("trips"),
        *(count_if(rule.unmet).alias(f"bad_{rule.name}") for rule in rules),
        count_if(passes_all_rules(rules)).alias("clean_trips"),
        count_if(pickup_month() != trunc("file_month", "month")).alias("out_of_month"),
    )


def duplicate_trips(trips: DataFrame) -> DataFrame:
    """Find duplicate records, with their occurrence count and first and last file month."""
    return find_duplicate_groups(
        trips,
        TRIP_COLUMNS,
        F.min("file_month").alias("first_file_month"),
        F.max("file_month").alias("last_file_month"),
    )


def reversed_fares(trips: DataFrame) -> DataFrame:
    """Count reversals (negative fares) and the charges they cancel, which cleaning does not remove.

    Both are counted in one aggregation by trip key and absolute fare. This avoids joining reversals
    to charges, so heavily duplicated trips cause no fan-out. A Bloom filter built from the
    reversals drops charges that definitely have no match before the shuffle.
    """
    fare = col("fare")
    trip_key = ["vendorid", PICKUP_TIME, DROPOFF_TIME, *ROUTE_COLUMNS]
    candidates, _ = split_by_bloom_filter(
        trips, trips.filter(col("fare_amount") < 0), trip_key
    )
    return (
        candidates.withColumn("fare", to_cents("fare_amount"))
        .filter(fare != 0)
        .groupBy(*trip_key, F.abs(fare).alias("fare_cents"))
        .agg(count_if(fare < 0).alias("reversals"), count_if(fare > 0).alias("charges"))
        .filter(col("reversals") > 0)
        .withColumn(
            "cancelled_cents", col("fare_cents") * least("reversals", "charges")
        )
    )


def total_amount_check(trips: DataFrame) -> DataFrame:
    """Reconcile ``total_amount`` against the sum of the itemized charges, per file and vendor."""
    charges_cents = reduce(operator.add, map(cents_or_zero, CHARGE_COLUMNS))
    diff_cents = col("gap")
    return (
        trips.filter(isnotnull("total_amount"))
        .withColumn("gap", to_cents("total_amount") - charges_cents)
        .groupBy("file_month", "vendorid")
        .agg(
            count("*").alias("trips"),
            count_if(diff_cents > 0).alias("total_too_high"),
            count_if(diff_cents < 0).alias("total_too_low"),
            F.sum(diff_cents).alias("net_gap_cents"),
            F.sum(F.abs(diff_cents)).alias("abs_gap_cents"),
        )
    )


def fare_outliers(clean_trips: DataFrame, iqr_multiplier: float = 3) -> DataFrame:
    """Find trips with a fare more than ``iqr_multiplier`` IQRs below their route's Q1 or above Q3."""
    fares = clean_trips.filter(has_route()).select(
        PICKUP_TIME,
        *ROUTE_COLUMNS,
        "trip_distance",
        "fare_amount",
        to_cents("fare_amount").alias("fare"),
    )
    quartiles = compute_order_statistics(
        fares,
        ROUTE_COLUMNS,
        "fare",
        {"q1_cents": nearest_rank(1, 4), "q3_cents": nearest_rank(3, 4)},
    ).drop("values")
    q1, q3 = col("q1_cents"), col("q3_cents")
    margin = (q3 - q1) * iqr_multiplier
    return (
        lookup_join(fares, quartiles, ROUTE_COLUMNS, "inner")
        .filter(~col("fare").between(q1 - margin, q3 + margin))
        .drop("fare")
    )


def monthly_mix_drift(trips: DataFrame) -> DataFrame:
    """Measure each feature's distribution drift from the previous monthly file, from 0 to 1.

    Drift is the total variation distance. Each value's share is emitted as positive for its own
    file and negative for the next, so a sum gives the difference without an outer join.
    """
    # An unpartitioned window is safe here: there is only one row per monthly file.
    file_window = Window.orderBy("file_month")
    file_totals = (
        trips.groupBy("file_month")
        .agg(count("*").alias("file_rows"))
        .withColumn("earlier", lag("file_month").over(file_window))
        .withColumn("later", lead("file_month").over(file_window))
    )
    value_counts = (
        trips.withColumn("pickup_hour", hour(PICKUP_TIME))
        .unpivot("file_month", list(DRIFT_FEATURES), "feature", "value")
        .groupBy("file_month", "feature", "value")
        .count()
    )
    share = col("count") / col("file_rows")
    signed_shares = stack(
        lit(2), "file_month", "earlier", share, "later", "file_month", -share
    )
    group_cols = ["file_month", "feature", "previous_month"]
    return (
        value_counts.join(file_totals, "file_month")
        .select(
            "feature",
            "value",
            signed_shares.alias("file_month", "previous_month", "share"),
        )
        .dropna(subset=["file_month", "previous_month"])
        .groupBy(*group_cols, "value")
        .agg(F.abs(F.sum("share")).alias("moved"))
        .groupBy(*group_cols)
        .agg(least(F.sum("moved") / 2, lit(1.0)).alias("drift"))
    )


def late_publication(trips: DataFrame) -> DataFrame:
    """Count trips per pickup month and file, with publication lag and cumulative completeness."""
    window = Window.partitionBy("pickup_month")
    trip_count = col("trips")
    months_late = months_between(trunc("file_month", "month"), "pickup_month").cast(
        "int"
    )
    complete_pct = percent(
        F.sum(trip_count).over(window.orderBy("file_month")),
        F.sum(trip_count).over(window),
    )
    return (
        trips.filter(isnotnull(PICKUP_TIME))
        .groupBy(pickup_month(), "file_month")
        .agg(count("*").alias("trips"))
        .withColumns({"months_late": months_late, "complete_pct": complete_pct})
    )


def unlisted_locations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Find trip location IDs missing from the zone lookup, with their counts and file month range."""
    endpoints = stack(lit(2), "pulocationid", lit(True), "dolocationid", lit(False))
    return (
        trips.select(endpoints.alias("locationid", "departs"), "file_month")
        .filter(isnotnull("locationid"))
        .groupBy("locationid")
        .agg(
            count_if("departs").alias("pickups"),
            count_if(~col("departs")).alias("dropoffs"),
            F.min("file_month").alias("first_file_month"),
            F.max("file_month").alias("last_file_month"),
        )
        .join(zones, "locationid", "left_anti")
    )
