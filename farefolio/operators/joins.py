"""Join strategies for large, skewed fact tables and lookup tables."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lead,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from farefolio.functions.clock import epoch_hours, hours
from farefolio.operators.top_k import first_per_group
from farefolio.schema import quoted
from farefolio.workspace import checkpoint_with_metrics

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
SALTS = 32
# Maximum Bloom filter size in 64-bit words. This gives a 16 MB broadcast with a false positive
# rate of 1% at five million keys. At fifty million keys, most non-matching rows pass.
FILTER_WORDS = 2**20


def checkpoint_and_check_broadcast(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint a table with a flat schema and report whether it is small enough to broadcast."""
    row_bytes = lit(8 * (len(rows.columns) + 1))
    for name, sql_type in rows.dtypes:
        if "<" in sql_type:
            raise TypeError(f"Cannot measure the nested column {name}: {sql_type}")
        if sql_type in ("string", "binary"):
            row_bytes += coalesce(octet_length(quoted(name)), lit(0))
    checkpointed_df, metrics = checkpoint_with_metrics(rows, size=F.sum(row_bytes))
    return checkpointed_df, fits_broadcast(metrics["size"] or 0)


def fits_broadcast(size_in_bytes: int) -> bool:
    """Return whether a table of this size is within the broadcast limit."""
    return size_in_bytes <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and add a broadcast hint if the measured size is within the limit."""
    checkpointed_df, can_broadcast = checkpoint_and_check_broadcast(rows)
    return broadcast(checkpointed_df) if can_broadcast else checkpointed_df


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Enrich ``facts_df`` with ``lookup_df`` using a left or inner equi-join on ``keys``.

    The lookup table is measured first. A small one is broadcast to avoid shuffling the facts.
    A large one is replicated once per salt, which spreads each hot key over many tasks.
    The salt is a hash of the row, so partitioning is deterministic across task retries.
    """
    lookup_df, can_broadcast = checkpoint_and_check_broadcast(lookup_df)
    if not can_broadcast:
        facts_df = facts_df.withColumn(
            "_salt", pmod(F.hash(*map(quoted, facts_df.columns)), lit(SALTS))
        )
        lookup_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), lit(SALTS - 1)))
        )
        keys = [*keys, "_salt"]

    aliases = {key: f"_lookup_{key}" for key in keys}
    lookup_df = lookup_df.withColumnsRenamed(aliases)
    join_conditions = [col(key) == col(alias) for key, alias in aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    joined_df = facts_df.join(
        broadcast(lookup_df) if can_broadcast else lookup_df,
        reduce(operator.and_, join_conditions),
        how,
    )
    return joined_df.drop("_salt", *aliases.values())


def split_by_bloom_filter(
    rows: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``keys`` may be in ``build_df`` and definite non-matches.

    The Bloom filter has a bounded size, so ``rows`` is never shuffled, regardless of the number of
    keys in ``build_df``. Key columns must have the same types on both sides.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 18), lit(FILTER_WORDS))
    one = lit(1).cast("long")
    bit_positions = (shiftright(key_hash, shift) % 64 for shift in (0, 6, 12))
    bitmask = reduce(
        lambda left, right: left.bitwiseOR(right),
        (
            call_function("shiftleft", one, position.cast("int"))
            for position in bit_positions
        ),
    )
    bloom_df = build_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    probed_df = rows.join(broadcast(bloom_df), word_index == col("_word"), "left")
    may_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed_df.filter(may_match).drop(*bloom_df.columns), probed_df.filter(
        ~may_match
    ).drop(*bloom_df.columns)


def bloom_filter_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join, shuffling only the wide ``rows`` that may have a match.

    The join keys of ``other_df`` are scanned twice.
    """
    candidates_df, unmatched_df = split_by_bloom_filter(rows, other_df, keys)
    joined_df = candidates_df.join(other_df, list(keys), how)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how == "left"
        else joined_df
    )


def asof_join(
    facts_df: DataFrame,
    readings_df: DataFrame,
    *,
    fact_time: str,
    reading_time: str,
    max_age_hours: int,
    tie_break: str,
) -> DataFrame:
    """Join each fact to the latest reading at or before its timestamp, within ``max_age_hours``.

    Readings with the same timestamp are deduplicated by highest ``tie_break``. Unmatched facts get
    nulls. Each reading is exploded into the hourly buckets it can match, along with the time the
    next reading supersedes it. This yields an equi-join in which each fact matches at most one
    row, so the facts need no sorting or deduplication.
    """
    reading_ts = col(reading_time)
    fact_ts = col(fact_time)
    expires_at = reading_ts + hours(max_age_hours)
    hour_window = Window.partitionBy("_hour").orderBy(reading_time)
    hourly_readings_df = (
        first_per_group(readings_df, [reading_time], [desc(tie_break)])
        .withColumn(
            "_hour", explode(sequence(epoch_hours(reading_ts), epoch_hours(expires_at)))
        )
        .withColumn("_replaced_at", lead(reading_time).over(hour_window))
    )
    is_effective = fact_ts.between(reading_ts, expires_at) & (
        isnull("_replaced_at") | (fact_ts < col("_replaced_at"))
    )
    keyed_df = facts_df.withColumn("_hour", epoch_hours(fact_ts))
    return lookup_join(
        keyed_df, hourly_readings_df, ["_hour"], condition=is_effective
    ).drop("_hour", "_replaced_at")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def build_range_filter(rows: DataFrame, column: str) -> Column:
    """Build a predicate for the min/max range of ``column`` in ``rows``, plus nulls if present.

    The bounds are computed eagerly and inlined as literals to allow predicate pushdown.
    """
    # Collect the bounds as strings to avoid time zone conversion.
    min_value, max_value, has_null = rows.agg(
        F.min(column).cast("string"),
        F.max(column).cast("string"),
        bool_or(isnull(column)),
    ).first()
    sql_type = rows.schema[column].dataType
    in_range = col(column).between(
        lit(min_value).cast(sql_type), lit(max_value).cast(sql_type)
    )
    return in_range | isnull(column) if has_null else in_range
