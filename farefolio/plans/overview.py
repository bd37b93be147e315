"""Standard reports on demand, fares, payment and tipping."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    grouping,
    isnotnull,
    lit,
    try_divide,
)

from farefolio.functions.clock import weekday_name
from farefolio.functions.money import percent
from farefolio.functions.trips import (
    paid_by_card,
    payment_name,
    pickup_day,
    pickup_hour,
    pickup_weekday,
    tip_pct,
)
from farefolio.plans.zones import with_zone
from farefolio.schema import DROPOFF_TIME, PICKUP_TIME
from farefolio.workspace import checkpoint

_TOTAL_COLUMNS = ("trips", "fare_amount", "trip_distance", "tip_pct", "tips")
_TIME_GROUP_KEYS = ("pickup_hour", "weekday", "payment_type")


@dataclass(frozen=True)
class TripOverview:
    """Standard reports over cleaned trips.

    The reports use additive metrics, so the same logic runs on individual trips or on the
    pre-aggregated totals built by ``condensed``.
    """

    time_totals: DataFrame
    place_totals: DataFrame

    @classmethod
    def of(cls, cleaned_trips: DataFrame) -> "TripOverview":
        """Create a lazy overview in which each report scans only the columns it needs."""
        trip_metrics = _select_trip_metrics(cleaned_trips)
        return cls(trip_metrics, trip_metrics)

    @classmethod
    def condensed(cls, cleaned_trips: DataFrame) -> "TripOverview":
        """Eagerly pre-aggregate trips in one scan into a few thousand rows shared by all reports."""
        totals = checkpoint(
            _select_trip_metrics(cleaned_trips)
            .groupingSets(
                [_TIME_GROUP_KEYS, ["pulocationid"]], *_TIME_GROUP_KEYS, "pulocationid"
            )
            .agg(
                (grouping("pulocationid") == 0).alias("by_place"),
                *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
            )
        )
        return cls(totals.filter("NOT by_place"), totals.filter("by_place"))

    def trips_by_hour(self) -> DataFrame:
        """Count trips per hour of day, sorted by hour."""
        return _sort_small_report(
            self.time_totals.groupBy("pickup_hour").agg(_total_trips()), "pickup_hour"
        )

    def trips_by_day(self) -> DataFrame:
        """Count trips per weekday, Monday first, without adjusting for how often each one occurs."""
        weekday = col("weekday")
        trip_counts = self.time_totals.groupBy(weekday).agg(_total_trips())
        return _sort_small_report(trip_counts, weekday).select(
            weekday_name(weekday).alias("pickup_day"),
            "trips",
            (weekday + 1).alias("day_order"),
        )

    def trips_by_zone(self, zones: DataFrame) -> DataFrame:
        """Count trips per pickup location. Locations with the same name are counted separately."""
        trip_counts = self.place_totals.groupBy("pulocationid").agg(_total_trips())
        return with_zone(trip_counts, zones).select(
            "pulocationid", "zone", "borough", "trips"
        )

    def top_pickup_zones(self, zones: DataFrame, limit: int = 10) -> DataFrame:
        """Return the busiest pickup locations, breaking ties by lowest id."""
        order_by = [desc("trips"), asc_nulls_last("pulocationid")]
        return self.trips_by_zone(zones).orderBy(*order_by).limit(limit)

    def avg_fare_distance_by_hour(self) -> DataFrame:
        """Compute the mean fare and distance per hour of day, including outliers."""
        hourly_means = self.time_totals.groupBy("pickup_hour").agg(
            _mean_from_totals("fare_amount", "trips").alias("avg_fare"),
            _mean_from_totals("trip_distance", "trips").alias("avg_distance"),
        )
        return _sort_small_report(hourly_means, "pickup_hour")

    def payment_distribution(self) -> DataFrame:
        """Compute the count and percentage of trips per payment method, most used first."""
        trip_counts = self.time_totals.groupBy(payment_name()).agg(_total_trips())
        # An unpartitioned window is safe here: there is one row per payment name, eight at most.
        total_trips = F.sum("trips").over(Window.partitionBy())
        shares = trip_counts.withColumn(
            "pct", F.round(percent(col("trips"), total_trips), 2)
        )
        return _sort_small_report(shares, desc("trips"), "payment")

    def tip_pct_by_payment(self) -> DataFrame:
        """Compute the mean per-trip tip percentage by payment method, most used first."""
        tip_stats = self.time_totals.groupBy(payment_name()).agg(
            _avg_tip_pct(), _total_trips()
        )
        return _sort_small_report(tip_stats, desc("trips"), "payment")

    def tip_pct_by_hour(self) -> DataFrame:
        """Compute the mean per-trip tip percentage for card payments by hour of day."""
        tip_stats = (
            self.time_totals.filter(paid_by_card())
            .groupBy("pickup_hour")
            .agg(_avg_tip_pct())
        )
        return _sort_small_report(tip_stats, "pickup_hour")


def enriched_trips(cleaned_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Enrich cleaned trips with hour, weekday, payment name, tip percentage and pickup zone."""
    trip_details = cleaned_trips.select(
        PICKUP_TIME,
        DROPOFF_TIME,
        "pulocationid",
        "payment_type",
        "fare_amount",
        "tip_amount",
        pickup_hour(),
        pickup_day(),
        payment_name(),
        tip_pct(),
    )
    return with_zone(trip_details, zones, skewed=True)


def _select_trip_metrics(cleaned_trips: DataFrame) -> DataFrame:
    return cleaned_trips.select(
        pickup_hour(),
        pickup_weekday(),
        "payment_type",
        "pulocationid",
        lit(1).alias("trips"),
        "fare_amount",
        "trip_distance",
        tip_pct(),
        isnotnull(tip_pct()).cast("int").alias("tips"),
    )


def _total_trips() -> Column:
    return F.sum("trips").alias("trips")


def _mean_from_totals(total_col: str, count_col: str) -> Column:
    return F.round(try_divide(F.sum(total_col), F.sum(count_col)), 2)


def _avg_tip_pct() -> Column:
    return _mean_from_totals("tip_pct", "tips").alias("avg_tip_pct")


def _sort_small_report(report: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort a report of at most 24 rows, avoiding the sampling pass of a global sort."""
    return report.repartition(1).sortWithinPartitions(*order_by)
