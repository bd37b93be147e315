"""Tests comparing generic operators with brute-force reference implementations."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, time, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, count, floor, least, lit, spark_partition_id

from farefolio.operators import joins, ranks
from farefolio.operators.clipping import sigma_clip
from farefolio.operators.compare import table_diff
from farefolio.operators.intervals import compute_daily_peak_concurrency
from farefolio.operators.joins import asof_join, lookup_join
from farefolio.operators.sampling import exact_sample
from farefolio.queries.revenue import fare_sigma_clipping
from farefolio.queries.sql_terms import CLEAN_CTE
from farefolio.workspace import checkpoint
from tests.support import (
    assert_same_rows,
    at,
    run_duckdb_query,
    make_df,
    get_physical_plan,
    collect_tuples,
)


def test_order_statistics_match_a_full_sort(spark):
    rng = random.Random(1)
    groups = {
        None: [rng.gauss(0, 1000) for _ in range(500)],
        1: [20 + rng.random() / 1000 for _ in range(333)],
        2: [float(rng.randrange(-2, 3)) for _ in range(1000)],
        3: [7.0],
        4: [-1e300, 1e-300],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    trim_count = floor(ranks.group_size() / 10)
    q3_rank = ranks.nearest_rank(3, 4)
    first_rank = trim_count + 1
    last_rank = ranks.group_size() - trim_count
    runs_df = ranks.find_runs_at_ranks(
        make_df(spark, "key int, value double", rows).repartition(5),
        ["key"],
        "value",
        [q3_rank, first_rank, last_rank, *ranks.quantile_ranks(0.9)],
        whole_groups=True,
    )
    result_df = runs_df.groupBy("key").agg(
        ranks.value_count(),
        ranks.value_at(q3_rank),
        ranks.quantile(0.9),
        ranks.mean_between(first_rank, last_rank),
    )
    expected = []
    for key, values in groups.items():
        sorted_values, size = sorted(values), len(values)
        trimmed_mean = statistics.mean(sorted_values[size // 10 : size - size // 10])
        third_quartile = sorted_values[math.ceil(3 * size / 4) - 1]
        expected.append(
            (key, size, third_quartile, float(np.quantile(values, 0.9)), trimmed_mean)
        )
    assert_same_rows(result_df, expected)


def test_rank_lookup_sorts_only_a_small_subset_of_a_skewed_group(spark):
    df = spark.range(1, 1_000_001).withColumn("key", lit(1))
    median_rank = ranks.nearest_rank(1, 2)
    runs_df = ranks.find_runs_at_ranks(df, ["key"], "id", [median_rank])
    ((median, sorted_count),) = collect_tuples(
        runs_df.agg(ranks.value_at(median_rank), count("*"))
    )
    assert median == 500_000
    assert sorted_count < 600


@pytest.mark.usefixtures("no_broadcasts")
def test_salting_spreads_skewed_key_across_partitions(spark):
    facts_df = spark.range(2_000_000).withColumn("key", least("id", lit(1)))
    joined_df = lookup_join(
        facts_df, make_df(spark, "key bigint, name string", [(1, "hot")]), ["key"]
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2_000_000
    assert max(partition_sizes) < 1_000_000


def test_rank_counts_greater_values(spark):
    rng = random.Random(2)
    values = [round(rng.gauss(0, 30), 1) for _ in range(400)]
    ranked_df = ranks.with_rank(make_df(spark, "value double", zip(values)), "value")
    assert_same_rows(
        ranked_df,
        [(value, 1 + sum(other > value for other in values)) for value in values],
    )


@pytest.mark.parametrize("copies", [1, 300_000, 1_000_000])
def test_rank_uses_balanced_ranges_for_close_or_tied_values(spark, monkeypatch, copies):
    checkpoints = []

    def checkpoint_spy(df):
        checkpoints.append(checkpoint(df))
        return checkpoints[-1]

    monkeypatch.setattr(ranks, "checkpoint", checkpoint_spy)
    step = floor(col("id") / copies)
    values_df = spark.range(1_000_000).withColumn("value", 100 - step / 1e6)
    correctly_ranked_df = ranks.with_rank(values_df, "value").filter(
        col("rank") == step * copies + 1
    )
    assert correctly_ranked_df.count() == 1_000_000
    assert (
        max(
            size
            for _, size in collect_tuples(checkpoints[-1].groupBy("_range").count())
        )
        < 300_000
    )


@pytest.mark.parametrize("words", [1, joins.FILTER_WORDS])
def test_bloom_filter_join_is_exact_regardless_of_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    left_df = make_df(spark, "key bigint", zip([*range(-500, 500), None]))
    names = {key: str(key) for key in range(0, 900, 3)}
    right_df = make_df(
        spark, "key bigint, name string", [*names.items(), (None, "null")]
    )
    expected = [(key, names.get(key)) for (key,) in collect_tuples(left_df)]
    assert_same_rows(
        joins.bloom_filter_join(left_df, right_df, ["key"], "left"), expected
    )
    assert joins.split_by_bloom_filter(left_df, right_df, ["key"])[0].count() == (
        1001 if words == 1 else 168
    )


def test_daily_peak_concurrency_matches_brute_force(spark):
    rng = random.Random(3)
    starts = [
        at("2024-03-08 22:00") + timedelta(minutes=3 * rng.randrange(900))
        for _ in range(300)
    ]
    intervals = [
        (start, start + timedelta(minutes=rng.choice([0, 3, 30, 1500])))
        for start in starts
    ]
    days = [date(2024, 3, day) for day in (7, 9, 10, 11, 14)]
    expected = []
    for day in days:
        timestamps = sorted(
            {datetime.combine(day, time()), *(s for s in starts if s.date() == day)}
        )
        concurrency = [
            sum(start <= ts < end for start, end in intervals) for ts in timestamps
        ]
        expected.append(
            (day, max(concurrency), timestamps[concurrency.index(max(concurrency))])
        )
    intervals_df = make_df(
        spark, "opens timestamp_ntz, closes timestamp_ntz", intervals
    )
    result_df = compute_daily_peak_concurrency(
        intervals_df, "opens", "closes", make_df(spark, "day date", zip(days))
    )
    assert_same_rows(result_df, expected)


def test_asof_join_has_inclusive_bounds_and_breaks_ties_by_highest_id(spark):
    readings = [
        (1, at("2024-01-01 10:30")),
        (2, at("2024-01-01 10:30")),
        (0, at("2024-01-01 10:45")),
    ]
    expected = [
        (at("2024-01-01 10:29:59.999999"), None),
        (at("2024-01-01 10:30"), 2),
        (at("2024-01-01 10:45"), 0),
        (at("2024-01-01 13:45"), 0),
        (at("2024-01-01 13:45:00.000001"), None),
        (None, None),
    ]
    joined_df = asof_join(
        make_df(spark, "moment timestamp_ntz", expected),
        make_df(spark, "id int, taken timestamp_ntz", readings),
        fact_time="moment",
        reading_time="taken",
        max_age_hours=3,
        tie_break="id",
    )
    assert_same_rows(joined_df.drop("taken"), expected)


def test_lookup_join_broadcasts_only_below_size_threshold(spark, monkeypatch):
    monkeypatch.setattr("farefolio.operators.joins.BROADCAST_LIMIT_BYTES", 1000)
    facts_df = spark.range(100).withColumn("key", lit(1))
    for name, expect_salted in (("short", False), ("long" * 1000, True)):
        joined_df = lookup_join(
            facts_df, make_df(spark, "key int, name string", [(1, name)]), ["key"]
        )
        assert ("_salt" in get_physical_plan(joined_df)) == expect_salted
        assert_same_rows(joined_df, [(index, 1, name) for index in range(100)])


def test_table_diff_counts_duplicates_and_is_null_safe(spark):
    left_df = make_df(
        spark, "word string, n int", [("a", 1), ("a", 1), (None, 2), ("b", None)]
    )
    right_df = make_df(spark, "word string, n int", [("a", 1), (None, 2), ("c", 3)])
    assert_same_rows(
        table_diff(left_df, right_df),
        [("a", 1, 2, 1), ("b", None, 1, 0), ("c", 3, 0, 1)],
    )


def clipped(values: list[float]) -> list[float]:
    """Return the values retained by iterative 3-sigma clipping, using exact arithmetic."""
    exact_values = [Fraction(value) for value in values]
    while True:
        mean, variance = statistics.mean(exact_values), statistics.pvariance(
            exact_values
        )
        inliers = [
            value for value in exact_values if (value - mean) ** 2 <= 9 * variance
        ]
        if len(inliers) == len(exact_values):
            return [float(value) for value in inliers]
        exact_values = inliers


def test_sigma_clipping_matches_exact_arithmetic(spark):
    rng = random.Random(4)
    groups = [
        [rng.paretovariate(1.5) for _ in range(400)],
        [0.1] * 77,
        [0.3] * 9 + [7.1],
        [0.3] * 10 + [7.1],
        [1e9 + rng.gauss(0, 0.001) for _ in range(300)] + [1e9 + 0.02],
        [rng.gauss(5, 1) for _ in range(300)] + [9.5, 1e14],
    ]
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    result_df = sigma_clip(
        make_df(spark, "key int, value double", rows), "key", 8, "value"
    )
    expected = Counter(
        (key, value) for key, values in enumerate(groups) for value in clipped(values)
    )
    assert {
        (row.key, row.value): row.rows for row in result_df.filter("kept").collect()
    } == expected


def test_clipped_fares_match_exact_arithmetic(spark, any_dir):
    trips_by_hour = defaultdict(list)
    sql = f"WITH {CLEAN_CTE} SELECT pickup_hour, fare_amount, trip_distance FROM clean"
    for hour, fare, miles in run_duckdb_query(any_dir, sql).fetchall():
        trips_by_hour[hour].append((fare, miles))
    expected = []
    for hour, trips in trips_by_hour.items():
        inlier_rates = set(clipped([fare / miles for fare, miles in trips]))
        inliers = [
            (fare, miles) for fare, miles in trips if fare / miles in inlier_rates
        ]
        expected.append(
            (hour, len(trips), len(inliers), *map(statistics.mean, zip(*inliers)))
        )
    assert_same_rows(fare_sigma_clipping(spark, any_dir), expected)


class TestExactSample:
    ROWS = [(0, None)] * 3000 + [(index, index % 2) for index in range(1, 6001)]

    @staticmethod
    def draw(df, size, seed=42) -> Counter:
        return Counter(collect_tuples(exact_sample(df, size, seed).drop("weight")))

    @pytest.fixture
    def rows(self, spark):
        return make_df(spark, "id int, odd int", self.ROWS)

    def test_duplicate_rows_are_sampled_individually(self, rows):
        sample = self.draw(rows, 900)
        assert sample.total() == 900
        assert sample <= Counter(self.ROWS)
        assert sample[0, None] == pytest.approx(300, abs=45)
        assert sum(odd == 1 for _, odd in sample) == pytest.approx(300, abs=45)

    def test_sample_depends_on_seed_not_row_order_or_partitioning(self, spark, rows):
        reordered_df = make_df(spark, "id int, odd int", self.ROWS[::-1]).repartition(7)
        assert (
            self.draw(reordered_df, 20)
            == self.draw(rows, 20)
            != self.draw(rows, 20, seed=1)
        )

    def test_returns_all_rows_when_size_exceeds_population(self, rows):
        assert self.draw(rows, 9001) == Counter(self.ROWS)

    def test_size_must_be_positive(self, rows):
        with pytest.raises(ValueError, match="positive"):
            exact_sample(rows, 0, 42)
