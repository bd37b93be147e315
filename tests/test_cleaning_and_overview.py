"""Test the cleaning rules and standard reports against hand-computed results for ten trips."""

import pytest
from pyspark.sql.functions import col

from farefolio.operators.profile import null_counts
from farefolio.operators.rules import ValidationRule
from farefolio.plans.cleaning import (
    clean_trips,
    cleaning_report,
    rejected_trips,
    removal_summary,
)
from farefolio.plans.overview import TripOverview
from farefolio.schema import DROPOFF_TIME, ZONES_SCHEMA
from tests.support import make_df, make_trip, make_trips_df, collect_tuples

VALID_TRIPS = [
    make_trip("2024-01-01 08:00", 20, tip_amount=5.0),
    make_trip(
        "2024-01-01 08:30", 0, fare_amount=40.0, trip_distance=6.0, tip_amount=4.0
    ),
    make_trip(
        "2024-01-07 23:50", 20, fare_amount=20.0, trip_distance=3.0, tip_amount=0.0
    )
    | {"pulocationid": 2, "payment_type": 2},
    make_trip("2024-01-31 23:59", fare_amount=30.0, trip_distance=5.0, tip_amount=3.0)
    | {"pulocationid": 999, "payment_type": 9},
    make_trip("2024-02-01 00:00", fare_amount=8.0, trip_distance=1.0, tip_amount=None)
    | {"pulocationid": None, "payment_type": None},
]
INVALID_TRIPS = [
    make_trip(fare_amount=0.0, trip_distance=0.0, passenger_count=None),
    make_trip(fare_amount=None, trip_distance=0.0),
    make_trip(passenger_count=None),
    make_trip() | {DROPOFF_TIME: None},
    make_trip(minutes=-9),
]


@pytest.fixture(scope="module")
def trips(spark):
    return make_trips_df(spark, VALID_TRIPS + INVALID_TRIPS)


@pytest.fixture(scope="module", params=[TripOverview.of, TripOverview.condensed])
def overview(request, trips):
    return request.param(clean_trips(trips))


def test_cleaning_keeps_valid_trips_unchanged(trips):
    assert collect_tuples(clean_trips(clean_trips(trips))) == [
        tuple(row.values()) for row in VALID_TRIPS
    ]


def test_rejected_trips_report_first_failed_rule(trips):
    outcomes = [row.outcome for row in rejected_trips(trips).collect()]
    assert outcomes == ["fare", "fare", "passengers", "times", "times"]


def test_rows_rejected_for_nulls_are_excluded_from_all_rule_counts(trips):
    assert collect_tuples(cleaning_report(trips)) == [
        ("rows_before", 10),
        ("fare_amount <= 0 (or null)", 1),
        ("trip_distance <= 0 (or null)", 0),
        ("passenger_count <= 0 (or null)", 0),
        ("dropoff earlier than pickup (or null times)", 1),
        ("rows_after", 5),
    ]


def test_report_totals_reconcile_when_nulls_are_counted(trips):
    report_df = cleaning_report(trips, charge_nulls=True)
    assert [row.rows for row in report_df.collect()] == [10, 2, 0, 1, 2, 5]
    assert collect_tuples(removal_summary(trips)) == [(5, 50.0)]


def test_cleaning_report_accepts_custom_rules(trips):
    rules = [ValidationRule("cheap", "fare over 25", col("fare_amount") <= 25)]
    assert collect_tuples(cleaning_report(trips, rules)) == [
        ("rows_before", 10),
        ("fare over 25", 2),
        ("rows_after", 7),
    ]


def test_null_counts_exclude_nan_and_empty_strings(spark):
    df = make_df(spark, "x double, y string", [(float("nan"), ""), (None, "N/A")])
    assert collect_tuples(null_counts(df.toDF("a.b", "c`d"))) == [
        ("a.b", 1),
        ("c`d", 0),
    ]


def test_hourly_and_weekday_reports_are_sorted_and_omit_empty_groups(overview):
    assert collect_tuples(overview.trips_by_hour()) == [(0, 1), (8, 2), (23, 2)]
    assert collect_tuples(overview.trips_by_day()) == [
        ("Mon", 2, 1),
        ("Wed", 1, 3),
        ("Thu", 1, 4),
        ("Sun", 1, 7),
    ]
    assert collect_tuples(overview.avg_fare_distance_by_hour()) == [
        (0, 8, 1),
        (8, 25, 4),
        (23, 25, 4),
    ]


def test_unknown_and_null_payment_codes_map_to_other(overview):
    assert collect_tuples(overview.payment_distribution()) == [
        ("Credit card", 2, 40.0),
        ("Other", 2, 40.0),
        ("Cash", 1, 20.0),
    ]


def test_tip_percentage_is_a_mean_of_ratios(overview):
    assert collect_tuples(overview.tip_pct_by_hour()) == [(8, 30.0)]
    assert collect_tuples(overview.tip_pct_by_payment()) == [
        ("Credit card", 30.0, 2),
        ("Other", 10.0, 2),
        ("Cash", 0.0, 1),
    ]


def test_top_zones_break_ties_by_id_with_nulls_last(spark, overview):
    zones_df = make_df(
        spark,
        ZONES_SCHEMA,
        [(1, "North", "Harbour", "Core"), (2, "South", None, "Core")],
    )
    assert collect_tuples(overview.top_pickup_zones(zones_df, limit=3)) == [
        (1, "Harbour", "North", 2),
        (2, "Unknown", "South", 1),
        (999, "Unknown", None, 1),
    ]
