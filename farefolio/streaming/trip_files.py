"""Streaming jobs over incoming trip files. No watermark is used, so late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, lit, when

from farefolio.functions.trips import paid_by_card, pickup_hour, tip_pct
from farefolio.operators.rules import first_failed_rule
from farefolio.plans.cleaning import clean_trips, rejected_trips, trip_rules
from farefolio.plans.demand import get_top_locations, filter_known_pickup_locations
from farefolio.plans.zones import with_zone
from farefolio.schema import PICKUP_TIME, TRIPS_SCHEMA
from farefolio.sources.keyed_table import KeyedTable
from farefolio.sources.parquet import read_or_empty, write_parquet
from farefolio.streaming.job import StreamJob
from farefolio.workspace import cached, run_concurrently

_REPORT_SCHEMA = "pickup_hour int, trips bigint, avg_fare double, avg_distance double, avg_tip_pct double"
_TOP_ZONES_SCHEMA = "window_start timestamp_ntz, position int, pulocationid bigint, zone string, trips bigint"


class TripCleaningJob(StreamJob):
    """Appends rows to ``clean/`` or ``quarantine/`` and maintains running counts per outcome."""

    input_schema = TRIPS_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "file_month date, outcome string, trips bigint"
        self.counts = KeyedTable(
            spark, f"{folder}/counts", schema, ["file_month", "outcome"]
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        outcome = coalesce(first_failed_rule(trip_rules()), lit("clean")).alias(
            "outcome"
        )
        increments = batch_df.groupBy("file_month", outcome).agg(
            count("*").alias("trips")
        )
        clean_df = clean_trips(batch_df)
        rejected_df = rejected_trips(batch_df)
        run_concurrently(
            batch_df.sparkSession,
            [
                lambda: write_parquet(
                    clean_df, f"{self.folder}/clean/batch={batch_id}"
                ),
                lambda: write_parquet(
                    rejected_df, f"{self.folder}/quarantine/batch={batch_id}"
                ),
                lambda: self.counts.add(increments, batch_id),
            ],
        )

    def clean(self) -> DataFrame:
        """Return the clean rows written so far."""
        return read_or_empty(self.spark, f"{self.folder}/clean", TRIPS_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the rows rejected so far, with their first failed rule as ``outcome``."""
        schema = f"{TRIPS_SCHEMA}, outcome string"
        return read_or_empty(self.spark, f"{self.folder}/quarantine", schema)

    def result(self) -> DataFrame:
        """Return row counts per file month and outcome."""
        return self.counts.read()


class HourlyReportJob(StreamJob):
    """Maintains trip counts and average fare, distance and card tip percentage per hour of day."""

    input_schema = TRIPS_SCHEMA
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.report = KeyedTable(
            spark, f"{folder}/report", _REPORT_SCHEMA, ["pickup_hour"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            clean_trips(stream_df)
            .groupBy(pickup_hour())
            .agg(
                count("*").alias("trips"),
                avg("fare_amount").alias("avg_fare"),
                avg("trip_distance").alias("avg_distance"),
                avg(when(paid_by_card(), tip_pct())).alias("avg_tip_pct"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.report.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return the hourly metrics over all clean trips processed so far."""
        return self.report.read()


class TopZonesJob(StreamJob):
    """Maintains the top pickup locations per one-hour window, sliding every 30 minutes.

    The state holds one count per window and location, so it grows with the time range rather than
    trip volume. Counts only increase, so a window's new top locations must come from its previous
    top locations or those updated in the current batch.
    """

    input_schema = TRIPS_SCHEMA
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, zones: DataFrame, limit: int = 10
    ):
        super().__init__(spark, folder)
        self.zones = zones
        self.limit = limit
        self.board = KeyedTable(
            spark, f"{folder}/board", _TOP_ZONES_SCHEMA, ["window_start", "position"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        window = F.window(PICKUP_TIME, "1 hour", "30 minutes")
        return (
            filter_known_pickup_locations(clean_trips(stream_df))
            .groupBy(window.start.alias("window_start"), "pulocationid")
            .agg(count("*").alias("trips"))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            previous_top = self.board.lookup(
                batch_df.select("window_start").distinct(), batch_id - 1
            )
            unchanged_df = previous_top.join(
                batch_df, ["window_start", "pulocationid"], "left_anti"
            )
            candidates = batch_df.unionByName(unchanged_df.select(*batch_df.columns))
            ranked_df = get_top_locations(candidates, ["window_start"], self.limit)
            self.board.upsert(with_zone(ranked_df, self.zones), batch_id)

    def result(self) -> DataFrame:
        """Return the top pickup locations for every window so far."""
        return self.board.read()
