"""Streaming jobs that maintain current trip state and revenue totals across corrections and voids.

The latest message per trip is kept in Spark's state store, which supports point lookups by trip
ID. Batch cost therefore scales with the changes, regardless of history size or ID distribution.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, lit, struct, when

from farefolio.functions.money import to_cents, cents_or_zero
from farefolio.functions.trips import pickup_date
from farefolio.plans.cleaning import is_clean
from farefolio.plans.feed import PRECEDENCE_COLUMNS, filter_valid_messages
from farefolio.schema import FEED_SCHEMA, TRIP_COLUMNS, TRIP_FIELDS_DDL
from farefolio.sources.daily_log import DailyLog
from farefolio.sources.feed import parse_messages
from farefolio.sources.keyed_table import KeyedTable
from farefolio.streaming.job import StreamJob
from farefolio.workspace import cached, run_concurrently

_GROUP_KEYS = ("pickup_date", "payment_type")
_AMOUNT_COLUMNS = ("trips", "fare_cents", "tip_cents")
_REVENUE_SCHEMA = "pickup_date date, payment_type bigint, trips bigint, fare_cents bigint, tip_cents bigint"


class TripUpsertJob(StreamJob):
    """Upserts the latest message for each trip into a table.

    A void deletes its trip from the table but remains in the state as a tombstone, so a
    late-arriving lower revision cannot reinsert the trip.
    """

    input_schema = FEED_SCHEMA
    output_mode = "update"
    parses_text = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"trip_id bigint, revision int, message_id bigint, {TRIP_FIELDS_DDL}"
        self.trips = KeyedTable(spark, f"{folder}/trips", schema, ["trip_id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        by_trip = filter_valid_messages(parse_messages(stream_df)).groupBy("trip_id")
        return by_trip.agg(_latest_message_struct("voided", *TRIP_COLUMNS)).select(
            "trip_id", "current.*"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.trips.upsert(batch_df, batch_id, delete_when=col("voided"))

    def result(self) -> DataFrame:
        """Return the latest version of each trip that is not voided."""
        return self.trips.read()


class DailyRevenueJob(StreamJob):
    """Maintains revenue totals per pickup date and payment type.

    A ledger partitioned by pickup date holds a signed entry for every change to a trip's amounts.
    Each batch appends the deltas between its trips' current amounts and their existing entries. The
    state tracks which dates may hold those entries, so only those partitions are read. Amounts are
    integer cents, so reversals cancel exactly.
    """

    input_schema = FEED_SCHEMA
    output_mode = "update"
    parses_text = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        ledger_schema = f"trip_id bigint, {_REVENUE_SCHEMA}"
        self.ledger = DailyLog(
            spark, f"{folder}/ledger", ledger_schema, ["trip_id"], "pickup_date"
        )
        self.totals = KeyedTable(
            spark, f"{folder}/totals", _REVENUE_SCHEMA, _GROUP_KEYS
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        revenue = struct(
            pickup_date(),
            "payment_type",
            lit(1).cast("bigint").alias("trips"),
            to_cents("fare_amount").alias("fare_cents"),
            cents_or_zero("tip_amount").alias("tip_cents"),
        )
        return (
            filter_valid_messages(parse_messages(stream_df))
            .withColumn("takings", when(is_clean(), revenue))
            .groupBy("trip_id")
            .agg(
                _latest_message_struct("takings"),
                count("*").alias("messages"),
                collect_set("takings.pickup_date").alias("dates"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        sum_exprs = [F.sum(name).alias(name) for name in _AMOUNT_COLUMNS]
        with cached(batch_df):
            current_amounts = batch_df.select("trip_id", "current.takings.*").filter(
                "trips > 0"
            )
            deltas = (
                current_amounts.unionByName(self._reversals(batch_df, batch_id))
                .groupBy("trip_id", *_GROUP_KEYS)
                .agg(*sum_exprs)
                .filter(" OR ".join(f"{name} != 0" for name in _AMOUNT_COLUMNS))
            )
            with cached(deltas) as entries:
                increments = entries.groupBy(*_GROUP_KEYS).agg(*sum_exprs)
                writes = [
                    lambda: self.ledger.append(entries, batch_id),
                    lambda: self.totals.add(increments, batch_id, col("trips") == 0),
                ]
                run_concurrently(batch_df.sparkSession, writes)

    def result(self) -> DataFrame:
        """Return the revenue totals for trips whose latest version is clean."""
        return self.totals.read()

    def _reversals(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return negated prior entries for the batch's trips. Single-message trips have none."""
        updated_trips = batch_df.filter("messages > 1")
        keys_df = updated_trips.select("trip_id", explode("dates").alias("pickup_date"))
        entries = self.ledger.earlier(keys_df, batch_id).join(
            keys_df, keys_df.columns, "semi"
        )
        return entries.withColumns({name: -col(name) for name in _AMOUNT_COLUMNS})


def _latest_message_struct(*columns: str) -> Column:
    """Aggregate ``columns`` of the highest-precedence message into a struct named ``current``."""
    return F.max(struct(*PRECEDENCE_COLUMNS, *columns)).alias("current")
