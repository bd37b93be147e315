"""Exact per-group order statistics that avoid sorting a whole group in one task.

Spark's ``percentile`` and a plain ranking window both shuffle a whole group to one task. This
module first counts rows per distinct value, then sums the counts into narrow value ranges, called
blocks. The block totals identify the few blocks containing the requested ranks, and only those
are sorted.
"""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    rint,
    signum,
    spark_partition_id,
    try_divide,
    when,
)

from farefolio.functions.money import integer_divide
from farefolio.operators.joins import null_safe_join
from farefolio.schema import quoted
from farefolio.workspace import checkpoint

# A task sorts either a group's blocks or one block's values, so both counts should be small. At
# 0.1% width, values up to a million need 14,000 blocks and the full double range needs 1.5 million.
BLOCKS_PER_LOG_UNIT = 1024


def find_runs_at_ranks(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Iterable[Column],
    frequency: str | None = None,
    whole_groups: bool = False,
) -> DataFrame:
    """Return the runs of equal non-null values around the given ascending ranks in each group.

    ``ranks`` are 1-based and may reference ``group_size()``. The optional ``frequency`` column
    gives the number of values each row represents. Group the result by ``keys`` and aggregate with
    ``value_count``, ``value_at`` or ``quantile``. ``mean_between`` requires ``whole_groups``, which
    includes each remaining block as a single unsorted run.
    """
    run_size = col("_size")
    value_counts_df = (
        rows.filter(isnotnull(value_col))
        .groupBy(*keys, col(value_col).alias("_value"))
        .agg((F.sum(frequency) if frequency else count("*")).alias("_size"))
        .withColumns(
            {
                "_block": _block("_value"),
                "_sum": col("_value").cast("double") * run_size,
            }
        )
    )

    group_window = Window.partitionBy(*keys)
    block_size = col("_block_size")
    rank_conditions = [
        _is_rank_in_range(rank, col("_block_before"), block_size) for rank in ranks
    ]
    blocks_df = (
        value_counts_df.groupBy(*keys, "_block")
        .agg(F.sum(run_size).alias("_block_size"), F.sum("_sum").alias("_block_sum"))
        .withColumn(
            "_block_before",
            F.sum(block_size).over(group_window.orderBy("_block")) - block_size,
        )
        .withColumn("_group_size", F.sum(block_size).over(group_window))
        .withColumn("_wanted", reduce(operator.or_, rank_conditions))
    )
    if not whole_groups:
        blocks_df = blocks_df.filter("_wanted")

    block_window = Window.partitionBy(*keys, "_block").orderBy("_value")
    values_df = value_counts_df.withColumn("_wanted", lit(True))
    how = "left" if whole_groups else "inner"
    return (
        null_safe_join(blocks_df, values_df, [*keys, "_block", "_wanted"], how)
        .withColumn("_size", coalesce(run_size, block_size))
        .withColumn("_sum", coalesce("_sum", "_block_sum"))
        .withColumn(
            "_before",
            col("_block_before") + F.sum(run_size).over(block_window) - run_size,
        )
    )


def compute_order_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Column],
    frequency: str | None = None,
) -> DataFrame:
    """Return each group's value count (``values``) and the value at each named rank."""
    runs_df = find_runs_at_ranks(rows, keys, value_col, ranks.values(), frequency)
    return runs_df.groupBy(*keys).agg(
        value_count().alias("values"),
        *(value_at(rank).alias(name) for name, rank in ranks.items())
    )


def with_rank(rows: DataFrame, value_col: str) -> DataFrame:
    """Add a global ``rank`` column: 1 plus the number of rows with a greater ``value_col``.

    Rows are range-partitioned roughly evenly, ranked within each partition, and offset by the row
    count of the preceding partitions. Ties may span partitions and all get the rank of the first
    occurrence. Null values get a null rank.
    """
    descending = desc(value_col)
    local_rank = col("_local_rank")
    partitioned_df = checkpoint(
        checkpoint(rows.withColumn("_serial", monotonically_increasing_id()))
        .repartitionByRange(descending, "_serial")
        .withColumn("_range", spark_partition_id())
        .withColumn(
            "_local_rank",
            F.rank().over(Window.partitionBy("_range").orderBy(descending)),
        )
    )
    # These windows and the broadcast are small: one row per range partition.
    range_window = Window.orderBy("_range")
    range_size = col("size")
    offset = col("_before")
    min_value_rank = F.min(offset + col("last")).over(Window.partitionBy("lowest"))
    offsets_df = (
        partitioned_df.groupBy("_range")
        .agg(
            count("*").alias("size"),
            F.min(value_col).alias("lowest"),
            F.max(local_rank).alias("last"),
        )
        .withColumn("_before", F.sum(range_size).over(range_window) - range_size)
        .withColumn("lowest_rank", min_value_rank)
        .select(
            "_range",
            offset,
            lag("lowest").over(range_window).alias("_carried"),
            lag("lowest_rank").over(range_window).alias("_carried_rank"),
        )
    )
    boundary_tie_rank = when(col(value_col) == col("_carried"), col("_carried_rank"))
    rank = boundary_tie_rank.when(isnotnull(value_col), offset + local_rank).alias(
        "rank"
    )
    return partitioned_df.join(broadcast(offsets_df), "_range").select(
        *map(quoted, rows.columns), rank
    )


def group_size() -> Column:
    """Return the group size column, for use in rank expressions."""
    return col("_group_size")


def nearest_rank(numerator: int, denominator: int) -> Column:
    """Return the rank ``ceil(n * numerator / denominator)`` in a group of ``n`` values."""
    return integer_divide(group_size() * numerator + (denominator - 1), denominator)


def quantile_ranks(probability: float) -> tuple[Column, Column]:
    """Return the two ranks that ``quantile(probability)`` interpolates between."""
    position = (group_size() - 1) * probability
    return floor(position) + 1, ceil(position) + 1


def value_count() -> Column:
    """Return an aggregate for the number of values in the group."""
    return F.max(group_size())


def value_at(rank: Column) -> Column:
    """Return an aggregate for the value at a rank previously passed to ``find_runs_at_ranks``."""
    return F.max(
        when(_is_rank_in_range(rank, col("_before"), col("_size")), col("_value"))
    )


def quantile(probability: float) -> Column:
    """Return an aggregate that interpolates linearly at 0-based index ``probability * (n - 1)``."""
    low, high = map(value_at, quantile_ranks(probability))
    fraction = ((value_count() - 1) * probability) % 1
    return low + (high - low) * fraction


def mean_between(first: Column, last: Column) -> Column:
    """Return an aggregate for the mean of the values ranked ``first`` to ``last``, inclusive.

    Each bound must be the group's first or last rank, or a rank passed to ``find_runs_at_ranks``.
    """
    offset = col("_before")
    run_size = col("_size")
    overlap = least(offset + run_size, last) - greatest(offset, first - 1)
    included_count = when(overlap > 0, overlap)
    return try_divide(
        F.sum(col("_sum") * (included_count / run_size)), F.sum(included_count)
    )


def _is_rank_in_range(rank: Column, offset: Column, size: Column) -> Column:
    return (rank - offset).between(1, size)


def _block(value_col: str) -> Column:
    """Map a value to a monotonically non-decreasing, log-scale block number."""
    return signum(value_col) * rint(log1p(F.abs(value_col)) * BLOCKS_PER_LOG_UNIT)
