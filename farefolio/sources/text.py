"""Readers for plain-text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    raise_error,
    replace,
    split,
    when,
)

from farefolio.functions.text import normalize_text
from farefolio.sources.filesystem import read_first_bytes

# A Parquet file starts with its magic number, followed by the first field of a page or footer.
PARQUET_MAGIC_PREFIX = "PAR1\x15"


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether the first file at ``path`` is Parquet, based on its magic bytes."""
    files = spark.read.text(path, recursiveFileLookup=True).inputFiles()
    magic_bytes = PARQUET_MAGIC_PREFIX.encode()
    return (
        bool(files)
        and read_first_bytes(spark, min(files), len(magic_bytes)) == magic_bytes
    )


def read_text_files(spark: SparkSession, path: str, by_line: bool = False) -> DataFrame:
    """Read each UTF-8 file as a ``(path, text)`` row, with the BOM removed and LF line endings.

    Directories are read recursively. Empty files produce no rows and Parquet files raise an error.
    With ``by_line``, return one row per line instead, so large files can be split across tasks.
    """
    file_path = col("_metadata.file_path")
    parquet_error = raise_error(concat(file_path, lit(" is a Parquet file, not text")))
    text = when(col("value").startswith(PARQUET_MAGIC_PREFIX), parquet_error)
    return spark.read.text(
        path, wholetext=not by_line, recursiveFileLookup=True
    ).select(
        file_path.alias("path"), text.otherwise(normalize_text("value")).alias("text")
    )


def list_empty_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(path, text)`` rows for zero-byte files, which Spark lists but never scans."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    listing = replace(lit("\n".join(files_df.inputFiles())), lit(":///"), lit(":/"))
    listed = spark.range(1).select(explode(split(listing, "\n")).alias("path"))
    scanned = files_df.select(col("_metadata.file_path").alias("path"))
    return (
        listed.filter("path != ''")
        .join(scanned, "path", "anti")
        .withColumn("text", lit(""))
    )
