"""Readers for the published monthly trip files, with schema drift handling."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    isnull,
    lit,
    raise_error,
    regexp_substr,
)

from farefolio.schema import TRIP_TYPES, TRIPS_SCHEMA
from farefolio.sources.filesystem import exists, group_by_schema, is_file
from farefolio.sources.parquet import create_empty_df


def list_files_by_month(
    spark: SparkSession, path: str, target_month: date | None = None
) -> dict[date, list[str]]:
    """Map each ``file_month``, or just ``target_month``, to its Parquet files at ``path``."""
    df = _read_file_months(spark, path)
    month = coalesce("file_month", _parse_month_from_filename())
    if target_month is not None:
        # The first filter can be pushed down to the scan to skip row groups.
        df = df.filter(isnull("file_month") | (col("file_month") == target_month))
        df = df.filter(month == target_month)
    month_files = df.select(month.alias("file_month"), "_metadata.file_path").distinct()
    return dict(
        month_files.groupBy("file_month").agg(collect_list("file_path")).collect()
    )


def read_monthly_files(
    spark: SparkSession,
    path: str,
    files: Collection[str] | None = None,
    complete: bool = False,
) -> DataFrame:
    """Read the trip columns and ``file_month`` from Parquet at ``path``, or only from ``files``.

    Files with different schemas are read separately and cast to the canonical types. Missing
    columns are filled with nulls, or raise ``ValueError`` if ``complete`` is set. For files without
    a ``file_month`` column, the month is parsed from names like ``trips_2024-01.parquet``.
    """
    is_dir = exists(spark, path) and not is_file(spark, path)
    options = {"basePath": path} if is_dir else {}
    uris = _read_file_months(spark, path).inputFiles() if files is None else files
    trips = create_empty_df(spark, TRIPS_SCHEMA)
    for file_group in group_by_schema(spark, uris):
        df = spark.read.options(**options).parquet(*file_group)
        columns = set(map(str.lower, df.columns))
        if complete and (
            missing := [name for name in TRIP_TYPES if name not in columns]
        ):
            raise ValueError(
                f"{file_group[0]} lacks these columns: {', '.join(missing)}"
            )
        casts = [
            col(name).cast(dtype)
            for name, dtype in TRIP_TYPES.items()
            if name in columns
        ]
        month = (
            col("file_month").cast("date")
            if "file_month" in columns
            else _parse_month_from_filename()
        )
        normalized_df = df.select(*casts, month.alias("file_month"))
        trips = trips.unionByName(normalized_df, allowMissingColumns=True)
    return trips


def _read_file_months(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("file_month date").parquet(path)


def _parse_month_from_filename() -> Column:
    filename = col("_metadata.file_name")
    month = regexp_substr(filename, lit(r"\d{4}-\d\d")).try_cast("date")
    error = raise_error(
        concat(lit("No file_month in the rows or the name of "), filename)
    )
    return coalesce(month, error)
