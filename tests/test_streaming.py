"""Tests that streaming jobs match batch results regardless of arrival order, batching and restarts."""

import os
import random
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import day, median

from farefolio.models.fare import FareModel
from farefolio.plans.cleaning import clean_trips, rejected_trips
from farefolio.queries import streams
from farefolio.queries.inputs import read_clean_trips
from farefolio.queries.sql_terms import IS_CLEAN_SQL, MESSAGES_CTE
from farefolio.schema import PICKUP_TIME
from farefolio.sources.feed import parse_messages
from farefolio.sources.parquet import read_table, stream_parquet
from farefolio.streaming.fare_scoring import FareScoringJob, get_training_trips
from farefolio.streaming.feed_ingest import FeedIngestJob
from farefolio.streaming.trip_files import HourlyReportJob, TopZonesJob, TripCleaningJob
from farefolio.streaming.trip_state import DailyRevenueJob, TripUpsertJob
from farefolio.streaming.word_counts import WordCountsJob
from farefolio.streaming.zone_demand import ZoneDemandJob
from tests import awkward
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    make_message,
    make_trip,
    collect_tuples,
    write_tables,
)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_input_file(inbox, job, rows, days_old=0):
    file = inbox / f"part-{len(list(inbox.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(job.input_schema, rows), file)
    os.utime(file, (time.time() - days_old * 86_400,) * 2)


@pytest.fixture
def run_roughly(spark, tmp_path, inbox):
    """Run a job over shuffled rows in four micro-batches, failing once after writing the second.

    The last file arrives after the failure, with a modification time over a year before the others.
    """

    def run(job_class, rows, *job_args):
        class FailingJob(job_class):
            def write_batch(self, batch, batch_id):
                super().write_batch(batch, batch_id)
                if batch_id == 1:
                    raise RuntimeError("stopped before the commit")

        shuffled = random.Random(9).sample(rows, len(rows))
        for part in range(3):
            write_input_file(inbox, job_class, shuffled[part::4])
        with pytest.raises(StreamingQueryException, match="stopped before the commit"):
            FailingJob(spark, str(tmp_path / "out"), *job_args).catch_up(
                str(inbox), files_per_batch=1
            )
        write_input_file(inbox, job_class, shuffled[3::4], days_old=400)
        job = job_class(spark, str(tmp_path / "out"), *job_args)
        job.catch_up(str(inbox), files_per_batch=1)
        return job

    return run


@pytest.mark.parametrize(
    ("job_class", "table", "sql"),
    [
        (TripUpsertJob, "trip_feed", streams.STREAM_TRIP_UPSERT_SQL),
        (DailyRevenueJob, "trip_feed", streams.STREAM_DAILY_REVENUE_SQL),
        (HourlyReportJob, "trips", streams.STREAM_HOURLY_REPORT_SQL),
        (WordCountsJob, "books", streams.STREAM_WORD_COUNTS_SQL),
    ],
    ids=["trip_upsert", "daily_revenue", "hourly_report", "word_counts"],
)
def test_output_table_matches_sql(run_roughly, awkward_dir, job_class, table, sql):
    assert_matches_sql(
        run_roughly(job_class, awkward.tables()[table]).result(), awkward_dir, sql
    )


def test_feed_ingest(run_roughly, awkward_dir):
    job = run_roughly(FeedIngestJob, awkward.generate_feed_messages())
    assert_matches_sql(job.result(), awkward_dir, streams.STREAM_FEED_INGEST_SQL)
    quarantine_sql = f"""
    SELECT DISTINCT message_id, status, payload
    FROM ({streams.STREAM_FEED_INGEST_SQL}) JOIN trip_feed USING (message_id)
    WHERE status IN ('unreadable', 'rejected')
    """
    quarantined = job.quarantine.read().select("message_id", "status", "payload")
    assert_matches_sql(quarantined, awkward_dir, quarantine_sql)


def test_zone_demand(run_roughly, awkward_dir):
    job = run_roughly(ZoneDemandJob, awkward.generate_feed_messages())
    assert_matches_sql(job.result(), awkward_dir, streams.STREAM_ZONE_DEMAND_SQL)
    late_messages_sql = f"""
    WITH {MESSAGES_CTE}
    SELECT DISTINCT * FROM trip_feed WHERE revision = 1 AND trip_id IS NOT NULL AND message_id IN (
        SELECT message_id FROM messages
        WHERE {IS_CLEAN_SQL} AND received_at > {PICKUP_TIME} + INTERVAL 2 HOUR)
    """
    assert_matches_sql(job.late.read(), awkward_dir, late_messages_sql)


def test_trip_cleaning(spark, run_roughly, awkward_dir):
    job = run_roughly(TripCleaningJob, awkward.trips())
    trips = read_table(spark, awkward_dir, "trips")
    assert_matches_sql(job.result(), awkward_dir, streams.STREAM_TRIP_CLEANING_SQL)
    assert_same_rows(job.clean(), collect_tuples(clean_trips(trips)))
    assert_same_rows(job.quarantine(), collect_tuples(rejected_trips(trips)))


def test_top_zones_limits_result_to_top_n(spark, run_roughly, awkward_dir):
    job = run_roughly(
        TopZonesJob, awkward.trips(), read_table(spark, awkward_dir, "zones"), 3
    )
    top_three_sql = f"FROM ({streams.STREAM_TOP_ZONES_SQL}) WHERE position <= 3"
    assert_matches_sql(job.result(), awkward_dir, top_three_sql)


def test_fare_scoring(spark, run_roughly, awkward_dir, tmp_path):
    model = FareModel.fit(read_clean_trips(spark, awkward_dir))
    model.save(spark, str(tmp_path / "model"))
    job = run_roughly(
        FareScoringJob, awkward.generate_feed_messages(), str(tmp_path / "model")
    )
    messages = parse_messages(read_table(spark, awkward_dir, "trip_feed").distinct())
    batch_predictions = model.predict(clean_trips(messages)).select(
        *job.result().columns
    )
    assert_same_rows(job.result(), collect_tuples(batch_predictions))


def test_streaming_predictions_halve_baseline_error(spark, medium_dir):
    predictions = streams.stream_fare_scoring(spark, medium_dir).toPandas()
    trips = read_table(spark, medium_dir, "trips")
    feed = read_table(spark, medium_dir, "trip_feed")
    median_fare, latest_pickup = (
        get_training_trips(trips, feed)
        .agg(median("fare_amount"), F.max(PICKUP_TIME))
        .first()
    )
    assert latest_pickup.date() < feed.agg(F.min("received_at")).first()[0].date()
    mae = (predictions.fare_amount - predictions.predicted_fare).abs().mean()
    assert mae <= (predictions.fare_amount - median_fare).abs().mean() / 2


def test_streaming_predictions_are_null_without_training_data(
    spark, tmp_path, empty_dir
):
    data_dir = write_tables(
        tmp_path, trips=[make_trip()], trip_feed=[make_message(1, 1)]
    )
    assert collect_tuples(streams.stream_fare_scoring(spark, data_dir)) == [
        (1, 10.0, None)
    ]
    assert streams.stream_fare_scoring(spark, empty_dir).isEmpty()


def test_daily_revenue_updates_when_trip_is_corrected_voided_and_restored(
    spark, tmp_path, inbox
):
    job = DailyRevenueJob(spark, str(tmp_path / "out"))
    steps = [
        (make_message(1, 7), [(1, 1, 1000, 200)]),
        (
            make_message(2, 7, make_trip(payment_type=2, tip_amount=None), revision=2),
            [(2, 1, 1000, 0)],
        ),
        (make_message(3, 7, revision=4, voided=True), []),
        (make_message(4, 7, revision=3), []),
        (
            make_message(5, 7, make_trip(fare_amount=12.5), revision=5),
            [(1, 1, 1250, 200)],
        ),
    ]
    for message, expected_revenue in steps:
        write_input_file(inbox, job, [message])
        assert (
            collect_tuples(job.catch_up(str(inbox)).drop("pickup_date"))
            == expected_revenue
        )


def test_micro_batch_does_not_read_unaffected_date_partitions(spark, tmp_path, inbox):
    jobs = TripUpsertJob(spark, f"{tmp_path}/upsert"), DailyRevenueJob(
        spark, f"{tmp_path}/revenue"
    )
    write_input_file(
        inbox,
        TripUpsertJob,
        [
            make_message(1, 1),
            make_message(2, 5, make_trip("2024-02-01")),
            make_message(3, 9),
        ],
    )
    for job in jobs:
        job.catch_up(str(inbox))
    unread_patterns = [
        "upsert/trips/*/*.parquet",
        "revenue/ledger/day=2024-01-01/*/*.parquet",
    ]
    for files in (list(tmp_path.glob(pattern)) for pattern in unread_patterns):
        # Corrupt these files so that any micro-batch that reads them fails.
        assert files and all(file.write_text("not Parquet") for file in files)

    write_input_file(
        inbox,
        TripUpsertJob,
        [make_message(4, 5, make_trip("2024-02-03"), revision=2), make_message(5, 6)],
    )
    for job in jobs:
        job.catch_up(str(inbox))
    assert_same_rows(
        jobs[1].result().select(day("pickup_date"), "trips"), [(1, 3), (3, 1)]
    )


def test_job_runs_with_interval_trigger_and_preserves_session_conf(
    spark, tmp_path, inbox
):
    job = HourlyReportJob(spark, str(tmp_path / "out"))
    original_conf = spark.conf.getAll
    write_input_file(inbox, job, [make_trip()])
    query = job.start(
        stream_parquet(spark, str(inbox), job.input_schema), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert collect_tuples(job.result()) == [(8, 1, 10.0, 2.0, 20.0)]
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf
