"""Select the top K rows per group.

Spark pushes a row number limit into each task before the shuffle, so a large group is never
shuffled in full to a single partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, keys, order_by, 1, "_position").drop("_position")
