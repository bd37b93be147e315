"""Duplicate detection for large tables with wide rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, xxhash64, zeroifnull

from farefolio.operators.joins import split_by_bloom_filter
from farefolio.workspace import checkpoint_with_metrics

# Target number of wide rows per aggregation task, regardless of the duplicate rate.
ROWS_PER_TASK = 250_000


def find_duplicate_groups(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the duplicated ``keys`` with their row count (``copies``) and ``aggregates``.

    Grouping by nearly unique keys would hold a task's entire input in memory. Instead, key hashes
    are counted first, and only rows whose hash may be duplicated are grouped by the actual keys.
    The result is exact, since a hash collision only adds a candidate. Null keys compare equal.

    Candidates are repartitioned before aggregation, with a partition count based on their number.
    Hot keys that would overload a partition are instead partially aggregated map-side.
    ``df`` is scanned twice, or three times if there are hot keys.
    """
    copies, hash_cols = col("copies"), ["_digest"]
    hashed_df = df.withColumn("_digest", xxhash64(*keys))
    count = F.count("*").alias("copies")

    def aggregate_duplicates(subset_df: DataFrame) -> DataFrame:
        groups_df = subset_df.groupBy(*hash_cols, *keys).agg(count, *aggregates)
        return groups_df.filter(copies > 1).drop(*hash_cols)

    dup_hashes_df, metrics = checkpoint_with_metrics(
        hashed_df.groupBy(*hash_cols).agg(count).filter(copies > 1),
        crowded_keys=count_if(copies > ROWS_PER_TASK),
        other_rows=zeroifnull(F.sum(when(copies <= ROWS_PER_TASK, copies))),
    )
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(num_cores, math.ceil(metrics["other_rows"] / ROWS_PER_TASK))
    candidates_df, _ = split_by_bloom_filter(hashed_df, dup_hashes_df, hash_cols)
    if not metrics["crowded_keys"]:
        return aggregate_duplicates(
            candidates_df.repartition(num_partitions, *hash_cols)
        )
    hot_df, other_df = split_by_bloom_filter(
        candidates_df, dup_hashes_df.filter(copies > ROWS_PER_TASK), hash_cols
    )
    return aggregate_duplicates(other_df.repartition(num_partitions, *hash_cols)).union(
        aggregate_duplicates(hot_df)
    )
