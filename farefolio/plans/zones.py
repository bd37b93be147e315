"""Zone lookup joins, and parsing and cleaning of the lookup's CSV releases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    posexplode,
    split,
    struct,
    to_date,
    when,
)

from farefolio.functions.csv_text import nullify_missing, parse_csv_fields
from farefolio.operators.joins import lookup_join
from farefolio.operators.top_k import first_per_group
from farefolio.schema import DROPOFF_TIME, PICKUP_TIME, ROUTE_COLUMNS, ZONE_TEXT_COLUMNS

UNKNOWN = "Unknown"


def with_zone(
    df: DataFrame,
    zones: DataFrame,
    location_col: str = "pulocationid",
    skewed: bool = False,
) -> DataFrame:
    """Add the ``zone`` and ``borough`` for ``location_col``. A missing zone defaults to ``Unknown``.

    Set ``skewed`` for trip-level data, where one location may account for a large share of rows.
    For aggregated data, Spark's default size-based join strategy is sufficient.
    """
    lookup = zones.select(col("locationid").alias(location_col), "zone", "borough")
    joined = (
        lookup_join(df, lookup, [location_col])
        if skewed
        else df.join(lookup, location_col, "left")
    )
    return joined.select(
        *df.columns, coalesce("zone", lit(UNKNOWN)).alias("zone"), "borough"
    )


def with_pickup_borough(
    df: DataFrame, zones: DataFrame, skewed: bool = False
) -> DataFrame:
    """Add the pickup ``borough`` as a grouping key. A missing borough defaults to ``Unknown``."""
    return with_zone(df, zones, skewed=skewed).drop("zone").fillna(UNKNOWN, ["borough"])


def tidy_zones(zones: DataFrame) -> DataFrame:
    """Replace missing-value tokens in the zone lookup, such as ``N/A``, with null."""
    return zones.select(
        "locationid",
        *(nullify_missing(col(name)).alias(name) for name in ZONE_TEXT_COLUMNS),
    )


def release_lines(zone_files: DataFrame) -> DataFrame:
    """Split each release into numbered, parsed lines, skipping the header and empty lines.

    A valid record has exactly four fields, the first an integer. Malformed lines get a null
    ``locationid``.
    """
    id_field, *text_fields = parse_csv_fields("line", 1 + len(ZONE_TEXT_COLUMNS))
    return (
        zone_files.select(
            "released_on",
            posexplode(split("csv_text", r"\r?\n")).alias("index", "line"),
        )
        .filter((col("index") > 0) & (col("line") != ""))
        .select(
            "released_on",
            (col("index") + 1).alias("line_no"),
            "line",
            when(id_field.rlike(r"\A[+-]?\d+\z"), id_field.try_cast("bigint")).alias(
                "locationid"
            ),
            *(field.alias(name) for field, name in zip(text_fields, ZONE_TEXT_COLUMNS)),
        )
    )


def parse_release_records(lines: DataFrame) -> DataFrame:
    """Return the valid, typed records from ``release_lines``, including duplicates."""
    return lines.filter(isnotnull("locationid")).drop("line")


def broken_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines from ``release_lines``, with their release date and line number."""
    return lines.filter(isnull("locationid")).select("released_on", "line_no", "line")


def build_lookup_history(zones: DataFrame, zone_files: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each location's attributes, versioned by release date.

    ``valid_from`` is null for the version in ``zones``; ``valid_until`` is null for the current one.
    """
    records = parse_release_records(release_lines(zone_files))
    deduplicated = first_per_group(
        records, ["locationid", "released_on"], [desc("line_no")]
    )
    version_window = Window.partitionBy("locationid").orderBy(
        asc_nulls_first("released_on")
    )
    attributes = struct(*ZONE_TEXT_COLUMNS)
    return (
        zones.unionByName(deduplicated, allowMissingColumns=True)
        .withColumn(
            "unchanged", attributes.eqNullSafe(lag(attributes).over(version_window))
        )
        .filter("NOT unchanged")
        .select(
            "locationid",
            *ZONE_TEXT_COLUMNS,
            col("released_on").alias("valid_from"),
            lead("released_on").over(version_window).alias("valid_until"),
        )
    )


def with_zone_history(clean_trips: DataFrame, history: DataFrame) -> DataFrame:
    """Return trip times and locations with the zone and borough as of the pickup and dropoff dates.

    ``history`` is the output of ``build_lookup_history``. The zone defaults to ``Unknown`` if the
    point-in-time join finds no version, or the version's zone is null.
    """
    trips = clean_trips.select(PICKUP_TIME, DROPOFF_TIME, *ROUTE_COLUMNS)
    for prefix, time_col, location_col in zip(
        ("pickup", "dropoff"), (PICKUP_TIME, DROPOFF_TIME), ROUTE_COLUMNS
    ):
        event_date = to_date(time_col)
        has_started = isnull("valid_from") | (col("valid_from") <= event_date)
        has_not_expired = isnull("valid_until") | (event_date < col("valid_until"))
        versions = history.withColumnRenamed("locationid", location_col)
        trips = lookup_join(
            trips, versions, [location_col], "left", has_started & has_not_expired
        ).select(
            *trips.columns,
            coalesce("zone", lit(UNKNOWN)).alias(f"{prefix}_zone"),
            col("borough").alias(f"{prefix}_borough"),
        )
    return trips
