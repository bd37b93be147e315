"""Batch and streaming I/O for Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit
from pyspark.sql.types import StructType

from farefolio.sources.filesystem import check_safe_to_overwrite, exists, is_file

# Approximate micro-batch input size per cluster core when processing a backlog.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024
# By default Spark ignores files modified more than a week before the newest file seen.
UNLIMITED_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    """Return the table path ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    struct_type = StructType.fromDDL(schema)
    return spark.range(1).limit(0).select(inline(array(lit(None).cast(struct_type))))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in ``schema``, or return an empty DataFrame if ``path`` does not exist."""
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(*StructType.fromDDL(schema).names)
    )


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``rows`` and return a DataFrame that reads the written files."""
    check_safe_to_overwrite(rows, path)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_partitions(rows: DataFrame, path: str, *partition_columns: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_columns).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files at ``path`` with an explicit schema.

    Micro-batches are sized to the cluster, or limited to ``files_per_batch`` files if given.
    Files are read regardless of age, so a backfill can preserve its modification times.
    """
    if is_file(spark, path):
        # The file source only accepts directories and globs, so match the file with a glob.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    reader = spark.readStream.schema(schema).option("maxFileAge", UNLIMITED_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)
