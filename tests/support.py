"""Test data builders and assertion helpers. All rows built here are synthetic."""

import json
import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from farefolio.schema import (
    BOOKS_SCHEMA,
    DROPOFF_TIME,
    FEED_SCHEMA,
    PICKUP_TIME,
    TRIP_COLUMNS,
    TRIPS_SCHEMA,
    ZONES_SCHEMA,
)

SCHEMAS = {
    "trips": TRIPS_SCHEMA,
    "zones": ZONES_SCHEMA,
    "zone_files": "released_on date, csv_text string",
    "books": BOOKS_SCHEMA,
    "trip_feed": FEED_SCHEMA,
    "weather": "report_id bigint, observed_at timestamp_ntz, temp_c double, precip_mm double",
    "documents": "doc_id bigint, text string, lang string",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_trip(
    pickup: datetime | str = "2024-01-01 08:00", minutes: float = 10, **overrides
) -> dict:
    """Build a valid trip record and apply ``overrides``."""
    start = at(pickup) if isinstance(pickup, str) else pickup
    return {
        "vendorid": 1,
        PICKUP_TIME: start,
        DROPOFF_TIME: start + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 13.5,
        "congestion_surcharge": 0.0,
        "airport_fee": 0.0,
        "file_month": date(start.year, start.month, 1),
    } | overrides


def make_message(
    message_id: int, trip_id: int | None, trip: dict | None = None, **overrides
) -> dict:
    """Build a trip's first feed message, received 10s after dropoff, and apply ``overrides``."""
    trip = trip or make_trip()
    sent_at = trip[DROPOFF_TIME] or at("2024-03-10 12:00")
    return {
        "message_id": message_id,
        "trip_id": trip_id,
        "revision": 1,
        "voided": False,
        "sent_at": sent_at,
        "received_at": sent_at + timedelta(seconds=10),
        "payload": json.dumps(
            {name: trip[name] for name in TRIP_COLUMNS}, default=datetime.isoformat
        ),
    } | overrides


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    fields = dict(field.split() for field in schema.split(","))
    records = [
        row if isinstance(row, Mapping) else dict(zip(fields, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema((name, _ARROW_TYPES[sql_type]) for name, sql_type in fields.items()),
    )


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_trips_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, TRIPS_SCHEMA, rows)


def write_tables(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all tables to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_duckdb_query(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run SQL in DuckDB against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.execute(sql)


def collect_tuples(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    actual_rows = sorted(collect_tuples(df), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_duckdb_query(data_dir, sql)
    assert df.columns == [column[0] for column in expected.description]
    assert_same_rows(df, expected.fetchall())


def csv_text(folder: Path) -> str:
    """Return the contents of the only CSV file in ``folder``."""
    (part_file,) = folder.glob("*.csv")
    return part_file.read_bytes().decode()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _row_sort_key(row: tuple) -> list:
    rounded = (
        float(f"{value:.8g}") if isinstance(value, float) else value for value in row
    )
    return [(value is None, value) for value in rounded]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
