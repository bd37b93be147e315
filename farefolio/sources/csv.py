"""CSV I/O in the standard dialect: embedded quotes doubled, backslashes and spaces preserved."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, to_csv

from farefolio.schema import ZONES_SCHEMA
from farefolio.sources.filesystem import check_safe_to_overwrite

# Header row of the published zone lookup CSV.
ZONE_HEADER = ("LocationID", "Borough", "Zone", "service_zone")

_WRITE_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV with a header. Empty fields, quoted or not, are read as null.

    Types are inferred in an extra pass unless a ``schema`` is given. The read fails if a header or
    record does not match the schema. Quoted fields may span lines, so each file is read by one task.
    """
    return spark.read.csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        header=True,
        escape='"',
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup CSV using ``ZONES_SCHEMA``."""
    return read_csv(spark, path, ZONES_SCHEMA)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV with a header and minimal quoting, overwriting any previous output.

    Nulls and empty strings are both written as empty fields.
    """
    check_safe_to_overwrite(rows, path)
    rows.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path, header=True)


def write_report(report: DataFrame, path: str) -> None:
    """Write a small report as a single CSV file in the directory ``path``, preserving row order."""
    write_csv(report.coalesce(1), path)


def csv_line(*columns: str) -> Column:
    """Serialize ``columns`` as a CSV record in ``write_csv`` format, without the line ending."""
    return to_csv(struct(*columns), _WRITE_OPTIONS)
