"""Queries over the zone lookup and its CSV releases."""

from pyspark.sql import DataFrame, SparkSession

from farefolio.functions.csv_text import MISSING_VALUE_TOKENS
from farefolio.jobs.zone_lookup import (
    ZoneLookupTable,
    load_releases,
    write_clean_lookup,
)
from farefolio.plans.zones import build_lookup_history, with_zone_history
from farefolio.queries.inputs import read_clean_trips
from farefolio.queries.sql_terms import CLEAN_CTE
from farefolio.schema import DROPOFF_TIME, PICKUP_TIME
from farefolio.sources.csv import csv_line
from farefolio.sources.parquet import read_table
from farefolio.workspace import checkpoint, new_scratch_path

_RECORDS_CTE = r"""
release_lines AS (
    SELECT released_on, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (SELECT released_on, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM zone_files)
),
split_lines AS (
    SELECT *, [nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
               FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM release_lines WHERE line_no > 1
),
records AS (
    SELECT released_on, line_no, TRY_CAST(fields[1] AS BIGINT) AS locationid,
           fields[2] AS borough, fields[3] AS zone, fields[4] AS service_zone
    FROM split_lines WHERE len(fields) = 4 AND regexp_full_match(fields[1], '[+-]?\d+')
)"""


def zone_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lookup's raw CSV releases into typed rows, quarantining malformed lines."""
    zone_files = read_table(spark, data_dir, "zone_files")
    return load_releases(zone_files, new_scratch_path(spark, "broken-zone-lines")).drop(
        "line_no"
    )


ZONE_CSV_LOAD_SQL = f"WITH {_RECORDS_CTE} SELECT * EXCLUDE (line_no) FROM records"


def normalize_zone_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the lookup as minimally quoted CSV, with missing-value tokens as empty fields."""
    zones = read_table(spark, data_dir, "zones")
    normalized_df = write_clean_lookup(zones, new_scratch_path(spark, "tidy-zones"))
    return normalized_df.withColumn("csv_line", csv_line(*normalized_df.columns))


NORMALIZE_ZONE_CSV_SQL = rf"""
WITH tidy AS (
    SELECT locationid,
           [if(t IN {MISSING_VALUE_TOKENS}, NULL, t)
            FOR t IN [borough, zone, service_zone]] AS texts
    FROM zones
)
SELECT locationid, texts[1] AS borough, texts[2] AS zone, texts[3] AS service_zone,
       locationid || ',' || array_to_string(
           [if(regexp_matches(t, '[,"\r\n]'), '"' || replace(t, '"', '""') || '"', coalesce(t, ''))
            FOR t IN texts], ',') AS csv_line
FROM tidy
"""


def zone_lookup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each location's names for point-in-time joins with trips."""
    zones = read_table(spark, data_dir, "zones")
    return build_lookup_history(zones, read_table(spark, data_dir, "zone_files"))


ZONE_LOOKUP_HISTORY_SQL = f"""
WITH {_RECORDS_CTE},
versions AS (
    FROM zones
    UNION ALL BY NAME
    (FROM records QUALIFY line_no = max(line_no) OVER (PARTITION BY released_on, locationid))
),
changes AS (
    FROM versions
    QUALIFY [borough, zone, service_zone] IS DISTINCT FROM lag([borough, zone, service_zone])
        OVER (PARTITION BY locationid ORDER BY released_on NULLS FIRST)
)
SELECT locationid, borough, zone, service_zone, released_on AS valid_from,
       lead(released_on) OVER (PARTITION BY locationid ORDER BY released_on NULLS FIRST)
           AS valid_until
FROM changes
"""


def trips_with_zone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich clean trips with zone names as of their pickup and dropoff dates."""
    history = checkpoint(zone_lookup_history(spark, data_dir))
    return with_zone_history(read_clean_trips(spark, data_dir), history)


TRIPS_WITH_ZONE_HISTORY_SQL = f"""
WITH {CLEAN_CTE},
history AS (
    SELECT *, coalesce(valid_from, DATE '0001-01-01') AS since FROM ({ZONE_LOOKUP_HISTORY_SQL})
)
SELECT {PICKUP_TIME}, {DROPOFF_TIME}, pulocationid, dolocationid,
       coalesce(origin.zone, 'Unknown') AS pickup_zone, origin.borough AS pickup_borough,
       coalesce(goal.zone, 'Unknown') AS dropoff_zone, goal.borough AS dropoff_borough
FROM clean
ASOF LEFT JOIN history AS origin ON origin.locationid = pulocationid AND pickup_date >= origin.since
ASOF LEFT JOIN history AS goal ON goal.locationid = dolocationid AND {DROPOFF_TIME}::DATE >= goal.since
"""


def zone_lookup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert later releases into the lookup table and return it with last-changed dates."""
    lookup = ZoneLookupTable(spark, new_scratch_path(spark, "zone-lookup"))
    lookup.update(
        read_table(spark, data_dir, "zones"), read_table(spark, data_dir, "zone_files")
    )
    return lookup.read()


ZONE_LOOKUP_UPSERT_SQL = f"""
SELECT locationid, borough, zone, service_zone, valid_from AS changed_on
FROM ({ZONE_LOOKUP_HISTORY_SQL}) WHERE valid_until IS NULL
"""
