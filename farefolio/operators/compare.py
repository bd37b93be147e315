"""Table comparison and row count reconciliation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit


def find_count_mismatches(
    df: DataFrame, keys: Sequence[str], is_left: Column
) -> DataFrame:
    """Return keys whose row counts differ between sides, with ``left_count`` and ``right_count``.

    Both sides are counted in one aggregation, which avoids a join and makes matching null-safe.
    """
    return (
        df.groupBy(*keys)
        .agg(
            count_if(is_left).alias("left_count"),
            count_if(~is_left).alias("right_count"),
        )
        .filter(col("left_count") != col("right_count"))
    )


def table_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return rows whose occurrence counts differ between two tables with the same columns."""
    lhs = left.withColumn("_left", lit(True))
    rhs = right.withColumn("_left", lit(False))
    return find_count_mismatches(lhs.unionByName(rhs), left.columns, col("_left"))
