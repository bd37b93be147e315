"""Batch analyses of the live trip feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    least,
    lit,
    shiftright,
    stack,
    to_date,
)

from farefolio.functions.clock import seconds_between
from farefolio.functions.money import to_cents
from farefolio.operators.compare import table_diff
from farefolio.operators.joins import build_range_filter
from farefolio.operators.top_k import first_per_group
from farefolio.schema import DROPOFF_TIME, PICKUP_TIME, ROUTE_COLUMNS
from farefolio.sources.feed import parse_messages
from farefolio.workspace import checkpoint, checkpoint_with_metrics

LATE_THRESHOLD_HOURS = 2

# Among messages for the same trip, the one that sorts highest by these columns takes precedence.
PRECEDENCE_COLUMNS = ("revision", "message_id")


def filter_valid_messages(parsed_messages: DataFrame) -> DataFrame:
    """Return the messages that have a trip id and are either voids or readable trip reports."""
    return parsed_messages.filter(
        isnotnull("trip_id") & (col("voided") | col("readable"))
    )


def get_latest_messages(parsed_messages: DataFrame) -> DataFrame:
    """Return the latest valid message for each trip, which may be a void."""
    return first_per_group(
        filter_valid_messages(parsed_messages),
        ["trip_id"],
        list(map(desc, PRECEDENCE_COLUMNS)),
    )


def feed_file_reconciliation(feed: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the trips whose row counts differ between the feed and the published files.

    The files have no trip id, so trips are matched on timestamps, locations and fare. Only the
    pickup time range covered by the feed is read from the files.
    """
    match_keys = [
        PICKUP_TIME,
        DROPOFF_TIME,
        *ROUTE_COLUMNS,
        to_cents("fare_amount").alias("fare_cents"),
    ]
    feed_trips = checkpoint(
        get_latest_messages(parse_messages(feed))
        .filter(~col("voided") & isnotnull(PICKUP_TIME))
        .select(*match_keys)
    )
    published_trips = trips.filter(build_range_filter(feed_trips, PICKUP_TIME)).select(
        *match_keys
    )
    return table_diff(feed_trips, published_trips).withColumnsRenamed(
        {"left_count": "feed_rows", "right_count": "file_rows"}
    )


def feed_delay_profile(feed: DataFrame) -> DataFrame:
    """Summarize duplicate, late and out-of-order messages by date received.

    A message is out of order if it arrives after a higher revision of the same trip.
    """
    messages, revision_metrics = checkpoint_with_metrics(
        feed.groupBy("message_id", "trip_id", "revision", "sent_at", "received_at").agg(
            count("*").alias("deliveries")
        ),
        lowest=F.min("revision"),
    )
    superseded_times = _get_superseded_times(messages, lit(revision_metrics["lowest"]))
    return (
        messages.filter(isnotnull("trip_id"))
        .join(superseded_times, ["trip_id", "revision"], "left")
        .unionByName(messages.filter(isnull("trip_id")), allowMissingColumns=True)
        .withColumn("delay", seconds_between("sent_at", "received_at"))
        .groupBy(to_date("received_at").alias("received_date"))
        .agg(
            F.sum("deliveries").alias("deliveries"),
            count("*").alias("messages"),
            count_if(col("delay") > LATE_THRESHOLD_HOURS * 3600).alias("late_messages"),
            F.max("delay").alias("max_delay_seconds"),
            count_if(col("overtaken_at") < col("received_at")).alias("out_of_order"),
        )
    )


def _get_superseded_times(messages: DataFrame, min_revision: Column) -> DataFrame:
    """Return ``(trip_id, revision, overtaken_at)``, the earliest arrival of a higher revision.

    Most messages have the minimum revision and cannot supersede anything, so they are filtered out.
    The timestamp is a running minimum over each trip's revisions in descending order. It is
    computed within blocks of 65,536 revision numbers and then across blocks, which bounds the
    window partition size even for heavily skewed trip ids.
    """
    with_min_revision = stack(
        lit(2), "revision", "received_at", min_revision, lit(None)
    )
    revisions = (
        messages.filter(isnotnull("trip_id") & (col("revision") > min_revision))
        .select("trip_id", with_min_revision.alias("revision", "received_at"))
        .groupBy("trip_id", "revision")
        .agg(F.min("received_at").alias("first_at"))
        .withColumn("block", shiftright("revision", 16))
    )
    preceding_rows = (Window.unboundedPreceding, -1)
    cross_block_window = Window.partitionBy("trip_id").orderBy(desc("block"))
    in_block_window = Window.partitionBy("trip_id", "block").orderBy(desc("revision"))
    cross_block_mins = (
        revisions.groupBy("trip_id", "block")
        .agg(F.min("first_at").alias("carried"))
        .withColumn(
            "carried",
            F.min("carried").over(cross_block_window.rowsBetween(*preceding_rows)),
        )
        .filter(isnotnull("carried"))
    )
    in_block_min = F.min("first_at").over(in_block_window.rowsBetween(*preceding_rows))
    return revisions.join(cross_block_mins, ["trip_id", "block"], "left").select(
        "trip_id", "revision", least(in_block_min, "carried").alias("overtaken_at")
    )
