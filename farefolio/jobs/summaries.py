"""Summary tables updated incrementally from monthly files."""

from abc import ABC, abstractmethod
from datetime import date
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    count,
    explode,
    flatten,
    hll_union_agg,
)

from farefolio.functions.trips import has_route, pickup_date
from farefolio.operators.sketches import distinct_sketch
from farefolio.plans.cleaning import clean_trips
from farefolio.schema import ROUTE_COLUMNS
from farefolio.sources.keyed_table import KeyedTable
from farefolio.workspace import checkpoint


class IncrementalSummary(ABC):
    """Base class for clean-trip aggregates that merge new deliveries without rereading old ones.

    Each row lists the deliveries it includes. Aggregates and merge state are therefore written
    together, so a failure or rerun cannot double-count a delivery.
    """

    keys: ClassVar[tuple[str, ...]]
    schema: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, folder, f"{self.schema}, file_months array<date>", self.keys
        )

    @abstractmethod
    def summarize(self, clean_df: DataFrame) -> DataFrame:
        """Aggregate clean trips by ``file_month`` and key."""

    @abstractmethod
    def combine(self) -> list[Column]:
        """Return the expressions that merge partial aggregates into a single row."""

    def merge(self, deliveries: DataFrame, one_by_one: bool = False) -> list[date]:
        """Merge the deliveries not yet in the summary and return their months.

        Deliveries are read in one pass. With ``one_by_one``, each is committed separately so that
        progress survives a failure; otherwise they are committed together.
        """
        month_col = col("file_month")
        pending = deliveries.filter(
            ~month_col.isin(self.merged_months()) | month_col.isNull()
        )
        # Id integer widths vary by publisher; cast to bigint for consistent stored keys and hashes.
        pending = pending.withColumns(
            {name: col(name).cast("bigint") for name in ROUTE_COLUMNS}
        )
        aggregates = checkpoint(self.summarize(clean_trips(pending)))
        months = _collect_months(aggregates)
        if one_by_one:
            for month in months:
                self._store(aggregates.filter(month_col == month))
        elif months:
            self._store(aggregates)
        return months

    def merged_months(self) -> list[date]:
        """Return the file months already merged into the summary."""
        months_df = self.table.read().select(explode("file_months").alias("file_month"))
        return _collect_months(months_df)

    def read(self) -> DataFrame:
        """Read the current summary."""
        return self.table.read().drop("file_months")

    def _store(self, aggregates: DataFrame) -> None:
        version = self.table.latest_version()
        merged = (
            aggregates.withColumn("file_months", array("file_month"))
            .drop("file_month")
            .unionByName(self.table.lookup(aggregates.select(*self.keys), version))
            .groupBy(*self.keys)
            .agg(
                *self.combine(),
                flatten(collect_list("file_months")).alias("file_months"),
            )
        )
        self.table.upsert(merged, version + 1)


class DailyZoneSummary(IncrementalSummary):
    """Daily metrics per pickup location, stored as sums so late-arriving trips merge exactly."""

    keys = ("pickup_date", "pulocationid")
    schema = "pickup_date date, pulocationid bigint, trips bigint, fares double, miles double"

    def summarize(self, clean_df: DataFrame) -> DataFrame:
        return clean_df.groupBy("file_month", pickup_date(), "pulocationid").agg(
            count("*").alias("trips"),
            F.sum("fare_amount").alias("fares"),
            F.sum("trip_distance").alias("miles"),
        )

    def combine(self) -> list[Column]:
        return [F.sum(name).alias(name) for name in ("trips", "fares", "miles")]

    def read(self) -> DataFrame:
        """Return trip count, mean fare and distance, and latest file month per day and location."""
        return self.table.read().select(
            *self.keys,
            "trips",
            (col("fares") / col("trips")).alias("avg_fare"),
            (col("miles") / col("trips")).alias("avg_distance"),
            array_max("file_months").alias("last_file_month"),
        )


class DailyRouteSketches(IncrementalSummary):
    """Daily HyperLogLog sketches of distinct routes, up to about 16 KB each.

    ``estimate_rolling_distinct_routes`` and ``estimate_distinct_routes_between`` can query any
    date range using only these sketches.
    """

    keys = ("pickup_date",)
    schema = "pickup_date date, trips bigint, routes binary"

    def summarize(self, clean_df: DataFrame) -> DataFrame:
        return (
            clean_df.filter(has_route())
            .groupBy("file_month", pickup_date())
            .agg(
                count("*").alias("trips"),
                distinct_sketch(*ROUTE_COLUMNS).alias("routes"),
            )
        )

    def combine(self) -> list[Column]:
        return [F.sum("trips").alias("trips"), hll_union_agg("routes").alias("routes")]


def _collect_months(df: DataFrame) -> list[date]:
    months = [month for (month,) in df.select("file_month").distinct().collect()]
    if None in months:
        raise ValueError("Every delivered row needs a file_month")
    return sorted(months)
