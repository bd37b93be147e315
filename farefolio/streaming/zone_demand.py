"""Streaming pickup counts per location in 15-minute tumbling windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when, window

from farefolio.functions.clock import hours
from farefolio.plans.cleaning import clean_trips
from farefolio.plans.feed import LATE_THRESHOLD_HOURS
from farefolio.schema import FEED_SCHEMA, PICKUP_TIME
from farefolio.sources.daily_log import DailyLog
from farefolio.sources.feed import parse_messages
from farefolio.sources.keyed_table import KeyedTable
from farefolio.streaming.job import StreamJob
from farefolio.workspace import cached, run_concurrently

WINDOW_DURATION = "15 minutes"

_GROUP_KEYS = ("window_start", "pulocationid")
_KEY_FIELDS_DDL = "window_start timestamp_ntz, pulocationid bigint"


class ZoneDemandJob(StreamJob):
    """Counts distinct first-revision trips per window and location, and logs ``late`` messages.

    Lateness is based on each message's pickup and receipt times, not a watermark. A watermark
    depends on earlier arrivals, so a replay with different batching would drop different messages.
    """

    input_schema = FEED_SCHEMA
    parses_text = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.late = DailyLog(
            spark, f"{folder}/late", FEED_SCHEMA, ["message_id"], "received_at"
        )
        self.counted = DailyLog(
            spark,
            f"{folder}/counted",
            f"{_KEY_FIELDS_DDL}, trip_id bigint",
            [*_GROUP_KEYS, "trip_id"],
            "window_start",
        )
        self.counts = KeyedTable(
            spark, f"{folder}/counts", f"{_KEY_FIELDS_DDL}, trips bigint", _GROUP_KEYS
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        first_revisions = stream_df.filter(
            "revision = 1 AND trip_id IS NOT NULL AND NOT voided"
        )
        is_late = col("received_at") > col(PICKUP_TIME) + hours(LATE_THRESHOLD_HOURS)
        return clean_trips(parse_messages(first_revisions)).select(
            *stream_df.drop("payload").columns,
            when(is_late, col("payload")).alias("payload"),
            is_late.alias("is_late"),
            window(PICKUP_TIME, WINDOW_DURATION).start.alias("window_start"),
            "pulocationid",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        late_df = batch_df.filter("is_late")
        on_time_df = batch_df.filter("NOT is_late")
        with cached(batch_df), cached(
            self.counted.unseen(on_time_df, batch_id)
        ) as new_trips:
            increments = new_trips.groupBy(*_GROUP_KEYS).agg(count("*").alias("trips"))
            run_concurrently(
                batch_df.sparkSession,
                [
                    lambda: self.counts.add(increments, batch_id),
                    lambda: self.counted.append(new_trips, batch_id),
                    lambda: self.late.append_unseen(late_df, batch_id),
                ],
            )

    def result(self) -> DataFrame:
        """Return the counts for every window so far, including windows that are still open."""
        return self.counts.read()
