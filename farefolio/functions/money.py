"""Exact currency arithmetic and safe division."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    floor,
    lit,
    signum,
    try_divide,
)

# Slightly above 100 to offset floating-point error: 1.005 is stored as a double just below the
# half cent, but must still round up.
_CENTS_PER_DOLLAR = 100.00000000000003


def to_cents(dollars: Column | str) -> Column:
    """Convert dollars to integer cents, rounding half away from zero.

    Uses plain arithmetic because ``round`` allocates a BigDecimal for every value.
    """
    return signum(dollars).cast("bigint") * floor(
        F.abs(dollars) * _CENTS_PER_DOLLAR + 0.5
    )


def cents_or_zero(dollars: Column | str) -> Column:
    """Convert dollars to integer cents, treating null as zero."""
    return coalesce(to_cents(dollars), lit(0))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero or null."""
    return try_divide(part * 100.0, total)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return call_function("div", dividend, lit(divisor))
