"""End-to-end trip analysis: profile, clean, and write nine CSV reports."""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from farefolio.operators.profile import build_label_map, null_count_aggregates
from farefolio.operators.rules import funnel_count_aggregates
from farefolio.plans.cleaning import clean_trips, trip_rules
from farefolio.plans.overview import TripOverview
from farefolio.sources.csv import read_zone_lookup, write_report
from farefolio.workspace import checkpoint, run_concurrently

log = logging.getLogger(__name__)

# Grouping column for each report on clean trips.
GROUP_COLUMNS = {
    "trips_by_hour": "pickup_hour",
    "trips_by_day": "pickup_day",
    "top_pickup_zones": "PULocationID",
    "avg_fare_distance_by_hour": "pickup_hour",
    "payment_distribution": "payment",
    "tip_pct_by_payment": "payment",
    "tip_pct_by_hour": "pickup_hour",
}
_REPORT_COLUMNS = (
    "zone",
    "borough",
    "trips",
    "pct",
    "avg_fare",
    "avg_distance",
    "avg_tip_pct",
)


def run_trip_report(
    spark: SparkSession, trips_path: str, zones_path: str, output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite ``<output_dir>/<name>/`` with each report and return the reports by name.

    Reads trips from Parquet and the zone lookup from CSV, and logs the schema and raw row count.
    Trips are scanned twice: once unfiltered, for the null counts and the cleaning report, and once
    with cleaning applied, for the aggregates shared by the other seven reports.
    """
    trips = spark.read.parquet(trips_path)
    zones = read_zone_lookup(spark, zones_path)
    profile, overview = run_concurrently(
        spark,
        [
            partial(_profile_raw_trips, trips),
            partial(TripOverview.condensed, clean_trips(trips)),
        ],
    )
    log.info("Schema of %s:\n%s", trips_path, trips.schema.treeString())
    log.info("Raw trips: %d", profile.first()["funnel"]["rows_before"])

    top_zones = overview.top_pickup_zones(zones)
    reports = {
        "null_counts": profile.select(explode("nulls").alias("column", "nulls")),
        "cleaning_report": profile.select(explode("funnel").alias("step", "rows")),
        "trips_by_hour": overview.trips_by_hour(),
        "trips_by_day": overview.trips_by_day().drop("day_order"),
        "top_pickup_zones": top_zones.toDF("PULocationID", "Zone", "Borough", "trips"),
        "avg_fare_distance_by_hour": overview.avg_fare_distance_by_hour(),
        "payment_distribution": overview.payment_distribution(),
        "tip_pct_by_payment": overview.tip_pct_by_payment(),
        "tip_pct_by_hour": overview.tip_pct_by_hour(),
    }
    writes = [
        partial(write_report, df, f"{output_dir}/{name}")
        for name, df in reports.items()
    ]
    run_concurrently(spark, writes)
    return reports


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the seven reports on clean trips, with one row per ``report`` and group ``label``."""
    labelled_reports = (
        reports[name].withColumns(
            {"report": lit(name), "label": col(group_col).cast("string")}
        )
        for name, group_col in GROUP_COLUMNS.items()
    )
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled_reports
    )
    return combined.select("report", "label", *_REPORT_COLUMNS)


def _profile_raw_trips(trips: DataFrame) -> DataFrame:
    nulls = null_count_aggregates(trips.drop("file_month").columns)
    funnel = funnel_count_aggregates(trip_rules())
    return checkpoint(
        trips.agg(
            build_label_map(nulls).alias("nulls"),
            build_label_map(funnel).alias("funnel"),
        )
    )
