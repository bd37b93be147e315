"""Trip validation rules and reports on rejected records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, isnotnull

from farefolio.functions.money import percent
from farefolio.operators.profile import unpivot_aggregates
from farefolio.operators.rules import (
    ValidationRule,
    first_failed_rule,
    funnel_count_aggregates,
    passes_all_rules,
)
from farefolio.schema import DROPOFF_TIME, PICKUP_TIME


def trip_rules() -> list[ValidationRule]:
    """Return the default validation rules, in the order used to attribute rejections.

    Only impossible records are rejected. Outliers, duplicates and zero-duration trips pass.
    """
    return [
        ValidationRule("fare", "fare_amount <= 0 (or null)", expr("fare_amount > 0")),
        ValidationRule(
            "distance", "trip_distance <= 0 (or null)", expr("trip_distance > 0")
        ),
        ValidationRule(
            "passengers", "passenger_count <= 0 (or null)", expr("passenger_count > 0")
        ),
        ValidationRule(
            "times",
            "dropoff earlier than pickup (or null times)",
            expr(f"{DROPOFF_TIME} >= {PICKUP_TIME}"),
        ),
    ]


def is_clean() -> Column:
    """Return a predicate that is true if a trip passes the default rules, else false or null."""
    return passes_all_rules(trip_rules())


def clean_trips(
    trips: DataFrame, rules: Sequence[ValidationRule] | None = None
) -> DataFrame:
    """Return the trips that pass every rule, with their values unchanged."""
    return trips.filter(passes_all_rules(rules or trip_rules()))


def rejected_trips(
    trips: DataFrame, rules: Sequence[ValidationRule] | None = None
) -> DataFrame:
    """Return the invalid trips with their original values and first failed rule as ``outcome``."""
    labeled_trips = trips.withColumn(
        "outcome", first_failed_rule(rules or trip_rules())
    )
    return labeled_trips.filter(isnotnull("outcome"))


def cleaning_report(
    trips: DataFrame,
    rules: Sequence[ValidationRule] | None = None,
    charge_nulls: bool = False,
) -> DataFrame:
    """Return ``(step, rows)`` counts for the input, each rule's rejections in order, and the output.

    Trips rejected because of a null are not attributed to any rule unless ``charge_nulls`` is set.
    Set it to make the counts reconcile.
    """
    count_exprs = funnel_count_aggregates(rules or trip_rules(), charge_nulls)
    return unpivot_aggregates(trips, count_exprs, "step", "rows")


def removal_summary(
    trips: DataFrame, rules: Sequence[ValidationRule] | None = None
) -> DataFrame:
    """Return one row with the count of rejected trips and their percentage to one decimal place."""
    removed_count = count("*") - count_if(passes_all_rules(rules or trip_rules()))
    return trips.agg(
        removed_count.alias("rows_removed"),
        F.round(percent(removed_count, count("*")), 1).alias("pct_removed"),
    )
