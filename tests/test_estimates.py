"""Test that sketch and sample estimates stay within their stated error bounds."""

import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, when

from farefolio.jobs.summaries import DailyRouteSketches
from farefolio.operators.sketches import (
    approx_quantiles,
    estimate_column_cardinalities,
    approx_frequent_items,
)
from farefolio.plans import samples
from farefolio.plans.estimates import estimate_distinct_routes_between
from farefolio.queries import estimates
from farefolio.queries.sql_terms import CLEAN_CTE, IS_CONTENT_WORD_SQL
from farefolio.schema import TRIP_COLUMNS
from farefolio.sources.parquet import read_table
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    make_trip,
    make_trips_df,
    collect_tuples,
)

DOCUMENT_WORDS_SQL = """
SELECT lang, unnest(regexp_extract_all(lower(text), '[a-z'']+')) AS word FROM documents
"""


@pytest.fixture(params=["medium", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_quantiles_are_input_values_within_rank_error(spark, data_dir):
    sql = f"""
    WITH {CLEAN_CTE}
    SELECT pickup_hour, measure, list(value)
    FROM (UNPIVOT (SELECT pickup_hour, fare_amount, trip_distance,
                          if(payment_type = 1, tip_pct, NULL) AS tip_pct FROM clean)
          ON fare_amount, trip_distance, tip_pct INTO NAME measure VALUE value)
    GROUP BY ALL
    """
    groups = {
        (hour, name): values
        for hour, name, values in run_duckdb_query(data_dir, sql).fetchall()
    }
    rows = estimates.approx_fare_quantiles(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        values = sorted(groups[row.pickup_hour, row.measure])
        assert row.trips == len(values)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            rank = values.index(estimate)
            tolerance = 0.001 * row.trips + 1
            assert (
                rank + 1 - tolerance
                <= quantile * row.trips
                <= rank + values.count(estimate) + tolerance
            )


def test_quantiles_when_input_exceeds_sketch_capacity(spark):
    num_rows = 3_000_000
    quantiles = {"median": 0.5, "tail": 0.99}
    ranks_df = spark.range(num_rows, numPartitions=12).selectExpr(
        f"double(id * 1000003 % {num_rows}) AS rank"
    )
    (actual,) = approx_quantiles(ranks_df, [], ["rank"], quantiles).collect()
    assert actual.filled == num_rows
    for name, quantile in quantiles.items():
        assert actual[name] == pytest.approx(quantile * num_rows, abs=0.001 * num_rows)


def test_column_cardinalities(spark, data_dir):
    stats_by_column = {
        name: stats
        for name, *stats in collect_tuples(
            estimates.approx_column_cardinality(spark, data_dir)
        )
    }
    assert set(stats_by_column) == set(TRIP_COLUMNS)
    for name, actual in stats_by_column.items():
        sql = f"SELECT count({name}), count(DISTINCT {name}) FROM trips"
        ((non_null_count, distinct_count),) = run_duckdb_query(data_dir, sql).fetchall()
        assert actual == [non_null_count, approx_count(distinct_count)]


def test_cardinality_does_not_depend_on_duplicates_or_partitioning(spark):
    df = spark.range(200_000, numPartitions=1)
    (baseline,) = estimate_column_cardinalities(df).collect()
    (duplicated,) = estimate_column_cardinalities(df.union(df).repartition(5)).collect()
    assert (
        duplicated.approx_distinct == baseline.approx_distinct == approx_count(200_000)
    )


def test_distinct_routes_per_day_and_week(spark, data_dir):
    sql = f"""
    WITH {CLEAN_CTE},
    served AS (SELECT pickup_date AS day, pulocationid || '>' || dolocationid AS route FROM clean)
    SELECT this.day, count(*) FILTER (past.day = this.day),
           count(DISTINCT route) FILTER (past.day = this.day), count(DISTINCT route)
    FROM (SELECT DISTINCT day FROM served WHERE route IS NOT NULL) AS this
    JOIN served AS past ON this.day - past.day BETWEEN 0 AND 6 AND route IS NOT NULL
    GROUP BY 1 ORDER BY 1
    """
    assert sorted(
        collect_tuples(estimates.approx_distinct_routes(spark, data_dir))
    ) == [
        (day, trip_count, approx_count(daily), approx_count(weekly))
        for day, trip_count, daily, weekly in run_duckdb_query(data_dir, sql).fetchall()
    ]


def test_stored_sketches_merge_late_trips_idempotently_and_support_range_queries(
    spark, tmp_path
):
    def make_trip_to(destination, day, **overrides):
        return make_trip(f"2024-01-{day} 08:00", dolocationid=destination, **overrides)

    january = [
        make_trip_to(1, "01"),
        make_trip_to(2, "01"),
        make_trip_to(3, "02"),
        make_trip_to(5, "09"),
    ]
    february = [
        make_trip_to(zone_id, "02", file_month=date(2024, 2, 1)) for zone_id in (2, 4)
    ]
    sketches = DailyRouteSketches(spark, str(tmp_path))
    for batch in (january, february, february):
        sketches.merge(make_trips_df(spark, batch))
    assert collect_tuples(
        estimate_distinct_routes_between(sketches.read(), "2024-01-01", "2024-01-08")
    ) == [(5, 4)]


def test_vocabulary_per_language_and_overall(spark, data_dir):
    words = run_duckdb_query(data_dir, DOCUMENT_WORDS_SQL).fetchall()
    groups = {(None, True): [word for _, word in words]}
    for (language,) in run_duckdb_query(
        data_dir, "SELECT DISTINCT lang FROM documents"
    ).fetchall():
        groups[language, False] = [word for lang, word in words if lang == language]
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(estimates.approx_corpus_stats(spark, data_dir))
    }
    assert actual == {
        key: (len(group), approx_count(len(set(group))))
        for key, group in groups.items()
    }


def assert_frequent_items(rows, counts: Counter):
    total = counts.total()
    assert {item for item, count in counts.items() if count >= 0.001 * total} <= {
        r[0] for r in rows
    }
    for item, estimate, reported_total in rows:
        assert counts[item] >= 0.0009 * total
        assert abs(estimate - counts[item]) <= 0.0001 * total
        assert reported_total == total


def test_frequent_words(spark, data_dir):
    words = run_duckdb_query(
        data_dir, f"SELECT word FROM ({DOCUMENT_WORDS_SQL}) WHERE {IS_CONTENT_WORD_SQL}"
    ).fetchall()
    actual = collect_tuples(estimates.approx_frequent_words(spark, data_dir))
    assert_frequent_items(actual, Counter(word for (word,) in words))


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    num_rows, id_col = 1_000_000, col("id")
    item_col = (
        when(id_col % 1000 < 50, id_col % 1000)
        .when(id_col % 1150 == 99, -1)
        .otherwise(id_col)
    )
    items_df = spark.range(num_rows, numPartitions=6).select(
        item_col.cast("string").alias("item")
    )
    counts = Counter(dict(collect_tuples(items_df.groupBy("item").count())))
    actual = collect_tuples(approx_frequent_items(items_df, "item", 0.001, 0.0001))
    assert len(actual) == 50
    assert_frequent_items(actual, counts)


def test_sampled_hourly_report_is_within_sampling_error(spark, data_dir):
    sql = f"""
    WITH {CLEAN_CTE}
    SELECT pickup_hour, count(*), 100 * count(*) FILTER (payment_type = 1) / count(*)
    FROM clean GROUP BY 1
    """
    exact_by_hour = {
        hour: stats for hour, *stats in run_duckdb_query(data_dir, sql).fetchall()
    }
    rows = collect_tuples(estimates.sampled_hourly_report(spark, data_dir))
    assert sorted(row[0] for row in rows) == list(range(24))
    for hour, sample_size, estimate, card_pct in rows:
        trip_count, true_pct = exact_by_hour.get(hour, (0, None))
        assert (
            estimate
            == 10 * sample_size
            == pytest.approx(trip_count, abs=15 * math.sqrt(trip_count) + 30)
        )
        assert card_pct == (
            pytest.approx(true_pct, abs=250 / math.sqrt(sample_size))
            if sample_size
            else None
        )


def test_sampled_hourly_report_does_not_depend_on_file_splits(
    spark, small_dir, tmp_path
):
    read_table(spark, small_dir, "trips").repartition(6).write.parquet(
        f"{tmp_path}/trips.parquet"
    )
    multi_split_rows = collect_tuples(
        estimates.sampled_hourly_report(spark, str(tmp_path))
    )
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    try:
        assert_same_rows(
            estimates.sampled_hourly_report(spark, str(tmp_path)), multi_split_rows
        )
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_stratified_sample_covers_and_weights_every_stratum(spark, data_dir):
    sql = """
    SELECT trips.*, coalesce(borough, 'Unknown')
    FROM trips LEFT JOIN zones ON pulocationid = locationid
    """
    population = run_duckdb_query(data_dir, sql).fetchall()
    sample = collect_tuples(estimates.stratified_sample(spark, data_dir))
    assert Counter(row[:-1] for row in sample) <= Counter(population)
    stratum_sizes = Counter(row[-2:] for row in population)
    assert Counter(row[-3:] for row in sample) == {
        (*stratum, size / min(size, 100)): min(size, 100)
        for stratum, size in stratum_sizes.items()
    }

    def get_morning_fraction(rows, stratum):
        pickups = [row[1] for row in rows if row[19:21] == stratum]
        return sum(pickup is not None and pickup.hour < 12 for pickup in pickups) / len(
            pickups
        )

    for stratum in stratum_sizes:
        assert (
            abs(
                get_morning_fraction(sample, stratum)
                - get_morning_fraction(population, stratum)
            )
            <= 0.25
        )


def test_stratified_sample_does_not_depend_on_row_order(spark, small_dir):
    trips_df = read_table(spark, small_dir, "trips")
    zones_df = read_table(spark, small_dir, "zones")
    reordered_sample_df = samples.stratified_sample(
        trips_df.repartition(5, "fare_amount"), zones_df
    )
    assert_same_rows(
        reordered_sample_df,
        collect_tuples(samples.stratified_sample(trips_df, zones_df)),
    )
