"""Test that duplicate trip detection is exact and keeps per-task row counts small."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from farefolio.queries.quality import DUPLICATE_TRIPS_SQL, duplicate_trips
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    make_trip,
    collect_tuples,
    write_tables,
)

MARCH = date(2024, 3, 1)


def test_only_candidate_duplicates_are_grouped_by_all_columns(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, trips=[make_trip(), make_trip(), make_trip(extra=1.0)]
    )
    plan = get_physical_plan(duplicate_trips(spark, data_dir))
    aggregate_input_plan = plan.partition("FileScan")[0].rpartition("HashAggregate")[2]
    assert re.search(
        r"(?s)Exchange hashpartitioning.*Filter.*_bits", aggregate_input_plan
    )


@pytest.mark.parametrize("rows_per_task", [1, 3, 1000])
def test_duplicate_counts_are_exact_across_group_and_task_sizes(
    spark, tmp_path, monkeypatch, rows_per_task
):
    monkeypatch.setattr("farefolio.operators.duplicates.ROWS_PER_TASK", rows_per_task)
    # Spark's hash functions skip nulls, so the distinct trips on each of the next two lines collide.
    trips = [make_trip(extra=None, mta_tax=0.5), make_trip(extra=0.5, mta_tax=None)]
    trips += [
        make_trip(extra=None, mta_tax=1.0),
        make_trip(extra=1.0, mta_tax=None),
    ] * 2
    trips += [
        make_trip(vendorid=2, extra=0.0),
        make_trip(vendorid=2, extra=-0.0, file_month=MARCH),
    ]
    trips += [dict.fromkeys(make_trip()) | {"file_month": MARCH}] * 3
    trips += [make_trip()] * 50 + [
        make_trip(file_month=MARCH),
        make_trip(store_and_fwd_flag="n"),
    ]
    data_dir = write_tables(tmp_path, trips=trips)
    duplicates_df = duplicate_trips(spark, data_dir)
    assert_matches_sql(duplicates_df, data_dir, DUPLICATE_TRIPS_SQL)
    assert sorted(collect_tuples(duplicates_df.select("copies"))) == [
        (2,),
        (2,),
        (2,),
        (3,),
        (51,),
    ]


def test_fully_duplicated_file_is_aggregated_across_more_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("farefolio.operators.duplicates.ROWS_PER_TASK", 100)
    trips = [make_trip(minutes=minutes) for minutes in range(2000)]
    data_dir = write_tables(
        tmp_path, trips=trips + [row | {"file_month": MARCH} for row in trips]
    )
    duplicates_df = duplicate_trips(spark, data_dir).withColumn(
        "task", spark_partition_id()
    )
    task_row_counts = dict(
        collect_tuples(duplicates_df.groupBy("task").sum("copies"))
    ).values()
    assert sum(task_row_counts) == 4000 and max(task_row_counts) < 200
