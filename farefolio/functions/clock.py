"""Wall-clock date and time arithmetic.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert ``timestamp_ntz`` values through the
session time zone, which shifts them around DST transitions. These functions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    get,
    lit,
    make_dt_interval,
    sequence,
    to_date,
    trunc,
    unix_date,
)

# Weekday labels, Monday first.
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MICROS_PER_SECOND = 1_000_000


def weekday_name(weekday: Column) -> Column:
    """Return the English label for a weekday number (0 = Monday), regardless of locale."""
    return get(lit(list(WEEKDAYS)), weekday)


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(timestamp), "month")


def explode_hours_of_day() -> Column:
    """Generate one row for each hour from 0 to 23."""
    return explode(sequence(lit(0), lit(23)))


def hours(num_hours: Column | int) -> Column:
    """Return an interval of ``num_hours`` hours."""
    return make_dt_interval(hours=lit(num_hours))


def timestamp_at_hour(day: Column, hour: Column | int) -> Column:
    """Return the start of ``hour`` on ``day`` as a ``timestamp_ntz``."""
    return day.cast("timestamp_ntz") + hours(hour)


def epoch_hours(timestamp: Column | str) -> Column:
    """Return wall-clock hours since the Unix epoch, for use as a join or partition key."""
    return unix_date(to_date(timestamp)).cast("bigint") * 24 + F.hour(timestamp)


def epoch_micros(timestamp_col: str) -> Column:
    """Convert a timestamp column to wall-clock microseconds since the Unix epoch."""
    elapsed = col(timestamp_col).cast("timestamp_ntz") - expr(
        "TIMESTAMP_NTZ '1970-01-01'"
    )
    return (elapsed.cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the seconds between two timestamp columns, including the fractional part."""
    return (col(end_col) - col(start_col)).cast("decimal(18,6)").cast("double")
