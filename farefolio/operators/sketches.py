"""Single-pass, bounded-memory estimates built on Spark's sketch aggregates.

Each task builds its own sketch. Sketches are merged in two stages through a fixed number of shards,
so no single task has to read a sketch for every input split of a very large table.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from farefolio.operators.profile import build_label_map
from farefolio.schema import quoted

NUM_MERGE_SHARDS = 256

# 2**14 slots give distinct counts a standard error below 1%.
DISTINCT_SKETCH_LG_K = 14

# With this many items per level, a quantile's rank has a standard error of about 0.01%.
QUANTILE_SKETCH_K = 4096

# With m slots, a frequent-items sketch tracks 0.75 * m items with error at most total * 3.5 / m.
_FREQUENT_ITEMS_LOAD_FACTOR = 0.75
_FREQUENT_ITEMS_ERROR_FACTOR = 3.5


def merge_shard_id() -> Column:
    """Return the ID of the shard that the current partition's sketch is merged into."""
    return (spark_partition_id() % NUM_MERGE_SHARDS).alias("shard")


def distinct_sketch(*columns: str) -> Column:
    """Return a HyperLogLog sketch aggregate over distinct combinations of non-null ``columns``."""
    return hll_sketch_agg(xxhash64(*columns), DISTINCT_SKETCH_LG_K)


def estimate_column_cardinalities(df: DataFrame) -> DataFrame:
    """Return ``(column_name, filled, approx_distinct)`` for every column.

    Theta sketches retain the smallest hashes seen. The estimate is exact for small sets and
    depends only on the set of values, not on their order, duplicates or partitioning.
    """

    def build_summary(name: str, sql_type: str) -> Column:
        # The sketch accepts these numeric types directly. Hash everything else, because it skips
        # empty strings and does not support other types.
        is_numeric = sql_type in ("bigint", "double")
        item = col(name) if is_numeric else when(isnotnull(name), xxhash64(name))
        return struct(
            count(name).alias("filled"),
            theta_sketch_agg(item, DISTINCT_SKETCH_LG_K).alias("sketch"),
        )

    summaries = {
        name: build_summary(quoted(name), sql_type) for name, sql_type in df.dtypes
    }
    # An all-null row leaves counts unchanged but ensures an empty table yields zero counts.
    null_row_df = df.sparkSession.range(1, numPartitions=1).select()
    merged_sketch = theta_union_agg("summary.sketch", DISTINCT_SKETCH_LG_K)
    return (
        df.unionByName(null_row_df, allowMissingColumns=True)
        .groupBy(merge_shard_id())
        .agg(build_label_map(summaries).alias("summaries"))
        .select(explode("summaries").alias("column_name", "summary"))
        .groupBy("column_name")
        .agg(
            F.sum("summary.filled").alias("filled"),
            theta_sketch_estimate(merged_sketch).alias("approx_distinct"),
        )
    )


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Estimate named quantiles of each measure's non-null values using KLL sketches.

    Returns ``(*keys, measure, filled, *probabilities)``. Each quantile is a value present in the
    data, and results for small groups are exact.
    """

    def build_summary(name: str) -> Column:
        return struct(
            count(name).alias("filled"),
            kll_sketch_agg_double(name, QUANTILE_SKETCH_K).alias("sketch"),
        )

    merged_sketch = kll_merge_agg_double("summary.sketch", QUANTILE_SKETCH_K)
    quantiles = kll_sketch_get_quantile_double(
        merged_sketch, lit(list(probabilities.values()))
    )
    return (
        df.groupBy(*keys, merge_shard_id())
        .agg(
            build_label_map(
                {name: build_summary(quoted(name)) for name in measures}
            ).alias("summaries")
        )
        .select(*keys, explode("summaries").alias("measure", "summary"))
        .filter(col("summary.filled") > 0)
        .groupBy(*keys, "measure")
        .agg(
            F.sum("summary.filled").alias("filled"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def approx_frequent_items(
    df: DataFrame, item_col: str, min_share: float, max_error: float
) -> DataFrame:
    """Find the items that make up at least ``min_share`` of all non-null values.

    Returns ``(item_col, approx_count, total)``. Counts are never underestimated and are
    overestimated by at most ``max_error * total``. There are therefore no false negatives, and no
    item with a share below ``min_share - max_error`` is reported.
    """
    if not 0 < max_error < min_share:
        raise ValueError("max_error must lie between 0 and min_share")
    num_slots = 2 ** math.ceil(math.log2(_FREQUENT_ITEMS_ERROR_FACTOR / max_error))
    max_items_tracked = int(num_slots * _FREQUENT_ITEMS_LOAD_FACTOR)
    max_frequent_items = min(math.ceil(1 / (min_share - max_error)), max_items_tracked)
    return (
        df.filter(isnotnull(item_col))
        .groupBy(merge_shard_id())
        .agg(
            expr(
                f"approx_top_k_accumulate({quoted(item_col)}, {max_items_tracked})"
            ).alias("sketch"),
            count("*").alias("total"),
        )
        .groupBy(lit(True).alias("whole_table"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("total").alias("total"),
        )
        .select(
            inline(expr(f"approx_top_k_estimate(sketch, {max_frequent_items})")),
            "total",
        )
        .toDF(item_col, "approx_count", "total")
        .filter(col("approx_count") / col("total") >= min_share)
    )
