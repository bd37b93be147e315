"""Salted joins that attach a per-key value to every row when the keys may be heavily skewed.

Each row is salted with a hash of selected columns. A map-side aggregate records the salts each key
uses, the key's value is replicated for only those salts, and the join is on key and salt. Hot keys
are split across ``SALT_BUCKETS`` buckets, which adaptive query execution can split further, while
rare keys avoid unnecessary replication.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from farefolio.operators.joins import checkpoint_and_check_broadcast

# Each salt bucket takes one bit of a 64-bit mask.
SALT_BUCKETS = 64


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add per-``key`` aggregates to each row, dropping null keys and groups that fail ``having``.

    Unlike a window function, this does not shuffle a whole group to one task. ``df`` is read twice.
    """
    salted_df = _with_salt(df, salt_cols)
    groups_df = _aggregate_with_salt_mask(
        salted_df, key, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return _salted_join(
        salted_df,
        groups_df if having is None else groups_df.filter(having),
        key,
        "inner",
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join a flat lookup table that has one row per ``key`` and may be as large as ``df``.

    The lookup table's size is checked first: it is broadcast if small, otherwise the join is salted.
    """
    lookup_df, can_broadcast = checkpoint_and_check_broadcast(lookup_df)
    if can_broadcast:
        return df.join(broadcast(lookup_df), key, "left")
    salted_df = _with_salt(df, salt_cols)
    return _salted_join(
        salted_df,
        _aggregate_with_salt_mask(salted_df, key).join(lookup_df, key),
        key,
        "left",
    )


def _with_salt(df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "_lane", pmod(xxhash64(*salt_cols), lit(SALT_BUCKETS)).cast("int")
    )


def _aggregate_with_salt_mask(
    salted_df: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    return salted_df.groupBy(key).agg(
        F.expr("bit_or(shiftleft(1L, _lane))").alias("_lanes"), *aggregates
    )


def _salted_join(
    salted_df: DataFrame, groups_df: DataFrame, key: str, how: str
) -> DataFrame:
    replicated_df = (
        groups_df.withColumn("_lane", explode(sequence(lit(0), lit(SALT_BUCKETS - 1))))
        .filter(getbit("_lanes", "_lane") == 1)
        .drop("_lanes")
    )
    return salted_df.join(replicated_df, [key, "_lane"], how).drop("_lane")
