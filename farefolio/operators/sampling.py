"""Deterministic sampling."""

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from farefolio.functions.money import integer_divide
from farefolio.operators.joins import lookup_join
from farefolio.schema import quoted

BUCKETS_PER_DRAW = 64
MAX_BUCKETS = 1 << 20


def exact_sample(
    df: DataFrame, size: int, seed: int, strata: Sequence[str] = ()
) -> DataFrame:
    """Sample ``size`` rows per stratum without replacement, keeping smaller strata in full.

    All rows in a stratum are equally likely, and duplicate rows are separate candidates. The sample
    depends only on the data and the seed, not on row order or partitioning. The result has an
    extra ``weight`` column: the number of input rows each sampled row represents. The ``strata``
    columns must not contain nulls.

    Uses systematic sampling over a random order defined by a seeded hash, without a global sort.
    A first pass counts rows in a fixed number of hash buckets to find those that contain a sampled
    position. A second pass shuffles only those buckets.
    """
    if size < 1:
        raise ValueError(f"The sample size must be positive, not {size}")
    columns = [quoted(name) for name in df.columns]
    bucket_keys = [*strata, "_bucket"]
    hashed_df = df.withColumn("_hash", xxhash64(lit(seed), *columns)).withColumn(
        "_bucket", pmod("_hash", lit(min(size * BUCKETS_PER_DRAW, MAX_BUCKETS)))
    )

    population = col("_population")
    sample_size = least(population, lit(size))
    offset = lit(random.Random(seed).getrandbits(62)) % population

    def count_samples_up_to(position: Column) -> Column:
        return integer_divide(
            position.cast("decimal(19,0)") * sample_size + offset, population
        )

    rows_before = col("_before")
    num_samples = count_samples_up_to(rows_before + col("_rows")) - count_samples_up_to(
        rows_before
    )

    stratum_window = Window.partitionBy(*strata)
    sampled_buckets_df = (
        hashed_df.groupBy(*bucket_keys)
        .agg(count("*").alias("_rows"))
        .withColumn(
            "_before",
            F.sum("_rows").over(stratum_window.orderBy("_bucket")) - col("_rows"),
        )
        .withColumn("_population", F.sum("_rows").over(stratum_window))
        .filter(num_samples > 0)
        .drop("_rows")
    )

    bucket_window = Window.partitionBy(*bucket_keys).orderBy("_hash", *columns)
    return (
        lookup_join(hashed_df, sampled_buckets_df, bucket_keys, "inner")
        .groupBy("_hash", "_bucket", "_before", "_population", *columns)
        .agg(count("*").alias("_rows"))
        .withColumn(
            "_before", rows_before + F.sum("_rows").over(bucket_window) - col("_rows")
        )
        .select(
            *columns,
            explode(
                array_repeat(population / sample_size, num_samples.cast("int"))
            ).alias("weight"),
        )
    )


def bernoulli_sample(scan_df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each row of a Parquet scan independently with probability ``fraction``.

    Selection uses a hash of the row's position in its file. Unlike ``DataFrame.sample``, this is
    reproducible across cluster sizes, even when the files are split differently.
    """
    row_id_cols = ("_metadata.file_name", "_metadata.file_size", "_metadata.row_index")
    row_hash = shiftrightunsigned(xxhash64(lit(seed), *row_id_cols), 11)
    return scan_df.filter(row_hash < int(fraction * 2**53))
