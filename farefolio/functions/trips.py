"""Row-level trip expressions. Derived columns are aliased to their standard names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    hour,
    isnotnull,
    lit,
    map_from_arrays,
    to_date,
    try_divide,
    try_element_at,
    weekday,
)

from farefolio.functions.clock import month_start, seconds_between, weekday_name
from farefolio.schema import DROPOFF_TIME, PICKUP_TIME

# Labels for the published payment_type codes.
PAYMENT_NAMES = {
    0: "Flex fare",
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
DEFAULT_PAYMENT_NAME = "Other"
CARD_PAYMENT = 1

# Values above these thresholds are treated as meter errors.
MAX_PLAUSIBLE_MILES = 100
MAX_PLAUSIBLE_MINUTES = 180


def pickup_hour() -> Column:
    """Return the wall-clock pickup hour, 0 to 23."""
    return hour(PICKUP_TIME).alias("pickup_hour")


def pickup_weekday() -> Column:
    """Return the pickup weekday number (0 = Monday), a cheaper grouping key than its name."""
    return weekday(PICKUP_TIME).alias("weekday")


def pickup_day() -> Column:
    """Return the pickup weekday name, ``Mon`` to ``Sun``."""
    return weekday_name(weekday(PICKUP_TIME)).alias("pickup_day")


def is_weekend() -> Column:
    """Return whether the pickup is on a Saturday or Sunday."""
    return (weekday(PICKUP_TIME) >= 5).alias("is_weekend")


def pickup_date() -> Column:
    """Return the pickup date."""
    return to_date(PICKUP_TIME).alias("pickup_date")


def pickup_month() -> Column:
    """Return the first day of the pickup month."""
    return month_start(PICKUP_TIME).alias("pickup_month")


def trip_minutes() -> Column:
    """Return the trip duration in minutes, including the fractional part."""
    return (seconds_between(PICKUP_TIME, DROPOFF_TIME) / 60).alias("minutes")


def payment_name() -> Column:
    """Return the payment method name, or ``Other`` for unmapped or null codes."""
    codes = lit(list(PAYMENT_NAMES)).cast("array<bigint>")
    names_by_code = map_from_arrays(codes, lit(list(PAYMENT_NAMES.values())))
    mapped_name = try_element_at(names_by_code, col("payment_type").try_cast("bigint"))
    return coalesce(mapped_name, lit(DEFAULT_PAYMENT_NAME)).alias("payment")


def tip_pct() -> Column:
    """Return the tip as a percentage of the fare; null if the tip is null or the fare is zero."""
    return (try_divide("tip_amount", "fare_amount") * 100).alias("tip_pct")


def paid_by_card() -> Column:
    """Return whether the trip was paid by card. The meter only records tips for card payments."""
    return col("payment_type") == CARD_PAYMENT


def has_recorded_tip() -> Column:
    """Return whether the trip was paid by card and has a non-null (possibly zero) tip."""
    return paid_by_card() & isnotnull("tip_amount")


def has_route() -> Column:
    """Return whether the pickup and dropoff locations are both non-null."""
    return isnotnull("pulocationid") & isnotnull("dolocationid")
