"""Repartitioning helpers for compute-heavy work on small inputs."""

from pyspark.sql import DataFrame

from farefolio.sources.filesystem import file_size

# Typical Parquet row group size. Scans are split at row group boundaries.
ROW_GROUP_BYTES = 128 * 1024 * 1024


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether the input files of ``df`` are too few and too small to use every core."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    files = [] if df.isStreaming else df.inputFiles()
    if not 0 < len(files) < num_cores:
        return False
    return sum(file_size(spark, file) for file in files) < num_cores * ROW_GROUP_BYTES


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if it is underpartitioned; otherwise return it as is."""
    if is_underpartitioned(df):
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df
