"""Queries that run a streaming job until it has processed all available files of a table."""

from pyspark.sql import DataFrame, SparkSession

from farefolio.models.fare import FareModel
from farefolio.queries.sql_terms import (
    BOOK_WORDS_CTE,
    CLEAN_CTE,
    CURRENT_TRIPS_CTE,
    IS_CLEAN_SQL,
    MESSAGES_CTE,
    OUTCOME_SQL,
    to_cents_sql,
)
from farefolio.schema import PICKUP_TIME, TRIP_COLUMNS
from farefolio.sources.parquet import read_table, table_path
from farefolio.streaming.fare_scoring import FareScoringJob, get_training_trips
from farefolio.streaming.feed_ingest import FeedIngestJob
from farefolio.streaming.trip_files import HourlyReportJob, TopZonesJob, TripCleaningJob
from farefolio.streaming.trip_state import DailyRevenueJob, TripUpsertJob
from farefolio.streaming.word_counts import WordCountsJob
from farefolio.streaming.zone_demand import ZoneDemandJob
from farefolio.workspace import new_scratch_path


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and deduplicate feed messages, and classify them as clean trips, voids or rejects."""
    job = FeedIngestJob(spark, new_scratch_path(spark, "feed-ingest"))
    return job.catch_up(table_path(data_dir, "trip_feed"))


STREAM_FEED_INGEST_SQL = f"""
WITH {MESSAGES_CTE}
SELECT message_id, trip_id, revision,
       CASE WHEN voided THEN 'void' WHEN NOT readable THEN 'unreadable'
            WHEN {IS_CLEAN_SQL} THEN 'clean' ELSE 'rejected' END AS status,
       {", ".join(TRIP_COLUMNS)}
FROM messages
"""


def stream_trip_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each trip's current state by upserting streamed trips, corrections and voids."""
    job = TripUpsertJob(spark, new_scratch_path(spark, "trip-upsert"))
    return job.catch_up(table_path(data_dir, "trip_feed"))


STREAM_TRIP_UPSERT_SQL = f"""
WITH {CURRENT_TRIPS_CTE}
SELECT trip_id, revision, message_id, {", ".join(TRIP_COLUMNS)} FROM current_trips
"""


def stream_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per location in 15-minute windows, excluding late-arriving messages."""
    job = ZoneDemandJob(spark, new_scratch_path(spark, "zone-demand"))
    return job.catch_up(table_path(data_dir, "trip_feed"))


STREAM_ZONE_DEMAND_SQL = f"""
WITH {MESSAGES_CTE}
SELECT time_bucket(INTERVAL 15 MINUTE, {PICKUP_TIME}) AS window_start, pulocationid,
       count(DISTINCT trip_id) AS trips
FROM messages
WHERE revision = 1 AND trip_id IS NOT NULL AND NOT voided AND {IS_CLEAN_SQL}
  AND received_at <= {PICKUP_TIME} + INTERVAL 2 HOUR
GROUP BY ALL
"""


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily revenue per payment type, retracting amounts on corrections and voids."""
    job = DailyRevenueJob(spark, new_scratch_path(spark, "daily-revenue"))
    return job.catch_up(table_path(data_dir, "trip_feed"))


STREAM_DAILY_REVENUE_SQL = f"""
WITH {CURRENT_TRIPS_CTE}
SELECT CAST({PICKUP_TIME} AS DATE) AS pickup_date, payment_type, count(*) AS trips,
       CAST(sum({to_cents_sql("fare_amount")}) AS BIGINT) AS fare_cents,
       CAST(sum(coalesce({to_cents_sql("tip_amount")}, 0)) AS BIGINT) AS tip_cents
FROM current_trips WHERE {IS_CLEAN_SQL} GROUP BY ALL
"""


def stream_trip_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming trip files, quarantine invalid rows and keep running counts per rule."""
    job = TripCleaningJob(spark, new_scratch_path(spark, "trip-cleaning"))
    return job.catch_up(table_path(data_dir, "trips"))


STREAM_TRIP_CLEANING_SQL = f"""
SELECT file_month, {OUTCOME_SQL} AS outcome, count(*) AS trips FROM trips GROUP BY ALL
"""


def stream_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update hourly demand, fare and tip metrics as trips arrive."""
    job = HourlyReportJob(spark, new_scratch_path(spark, "hourly-report"))
    return job.catch_up(table_path(data_dir, "trips"))


STREAM_HOURLY_REPORT_SQL = f"""
WITH {CLEAN_CTE}
SELECT pickup_hour, count(*) AS trips, avg(fare_amount) AS avg_fare,
       avg(trip_distance) AS avg_distance, avg(tip_pct) FILTER (payment_type = 1) AS avg_tip_pct
FROM clean GROUP BY ALL
"""


def stream_top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten busiest pickup locations over a one-hour sliding window."""
    job = TopZonesJob(
        spark,
        new_scratch_path(spark, "top-zones"),
        read_table(spark, data_dir, "zones"),
    )
    return job.catch_up(table_path(data_dir, "trips"))


STREAM_TOP_ZONES_SQL = f"""
WITH {CLEAN_CTE},
windowed AS (
    SELECT time_bucket(INTERVAL 30 MINUTE, {PICKUP_TIME}) - to_minutes(unnest([0, 30])) AS window_start,
           pulocationid
    FROM clean WHERE pulocationid IS NOT NULL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, pulocationid)
           AS position,
       pulocationid, coalesce(any_value(zone), 'Unknown') AS zone, count(*) AS trips
FROM windowed LEFT JOIN zones ON pulocationid = locationid
GROUP BY window_start, pulocationid QUALIFY position <= 10
"""


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update word counts and document frequencies as book files arrive."""
    job = WordCountsJob(spark, new_scratch_path(spark, "word-counts"))
    return job.catch_up(table_path(data_dir, "books"))


STREAM_WORD_COUNTS_SQL = f"""
WITH {BOOK_WORDS_CTE}
SELECT word, count(*) AS count, count(DISTINCT file_id) AS files FROM book_words GROUP BY word
"""


def stream_fare_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fare model on historical trips and score live trips to detect anomalous fares."""
    job_dir = new_scratch_path(spark, "fare-scoring")
    trips = read_table(spark, data_dir, "trips")
    feed = read_table(spark, data_dir, "trip_feed")
    FareModel.fit(get_training_trips(trips, feed)).save(spark, f"{job_dir}/model")
    return FareScoringJob(spark, job_dir, f"{job_dir}/model").catch_up(
        table_path(data_dir, "trip_feed")
    )
