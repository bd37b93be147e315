"""Streaming ingestion of trip feed messages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from farefolio.plans.cleaning import is_clean
from farefolio.schema import FEED_SCHEMA, TRIP_COLUMNS, TRIP_FIELDS_DDL
from farefolio.sources.daily_log import DailyLog
from farefolio.sources.feed import parse_messages
from farefolio.streaming.job import StreamJob
from farefolio.workspace import cached, run_concurrently

_MESSAGE_SCHEMA = "message_id bigint, trip_id bigint, revision int, received_at timestamp_ntz, status string"


class FeedIngestJob(StreamJob):
    """Routes deduplicated messages to ``trips``, ``voids`` or ``quarantine`` (with raw payload)."""

    input_schema = FEED_SCHEMA
    parses_text = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        make_log = partial(DailyLog, spark, keys=["message_id"], time="received_at")
        self.trips = make_log(
            f"{folder}/trips", f"{_MESSAGE_SCHEMA}, {TRIP_FIELDS_DDL}"
        )
        self.voids = make_log(f"{folder}/voids", _MESSAGE_SCHEMA)
        self.quarantine = make_log(
            f"{folder}/quarantine",
            f"{_MESSAGE_SCHEMA}, {TRIP_FIELDS_DDL}, payload string",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        status = (
            when(col("voided"), "void")
            .when(~col("readable"), "unreadable")
            .when(is_clean(), "clean")
            .otherwise("rejected")
        )
        messages = parse_messages(stream_df).withColumn("status", status)
        return messages.withColumn(
            "payload", when(col("status") != "clean", col("payload"))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        statuses_by_log = {
            self.trips: ["clean"],
            self.voids: ["void"],
            self.quarantine: ["unreadable", "rejected"],
        }
        with cached(batch_df):
            writes = [
                partial(
                    log.append_unseen,
                    batch_df.filter(col("status").isin(statuses)),
                    batch_id,
                )
                for log, statuses in statuses_by_log.items()
            ]
            run_concurrently(batch_df.sparkSession, writes)

    def result(self) -> DataFrame:
        """Return every message with its status and, if its payload was parsed, its trip columns."""
        return (
            self.trips.read()
            .unionByName(self.voids.read(), allowMissingColumns=True)
            .unionByName(self.quarantine.read(), allowMissingColumns=True)
            .select("message_id", "trip_id", "revision", "status", *TRIP_COLUMNS)
        )
