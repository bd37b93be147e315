"""Tests for batch job outputs, idempotent reruns and failure recovery."""

import logging
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from farefolio.jobs import monthly_load
from farefolio.jobs.book_folder import load_book_folder
from farefolio.jobs.monthly_load import TripWarehouse
from farefolio.jobs.sample import run_month_extract, run_sample
from farefolio.jobs.summaries import DailyZoneSummary
from farefolio.jobs.trip_report import run_trip_report
from farefolio.jobs.word_frequency import run_word_frequency
from farefolio.jobs.zone_lookup import ZoneLookupTable, read_quarantined_lines
from farefolio.queries import loads, revenue, zones
from farefolio.schema import DROPOFF_TIME, PICKUP_TIME, TRIP_FIELDS_DDL
from farefolio.sources.keyed_table import KeyedTable
from farefolio.sources.parquet import read_table
from tests.awkward import FILE_MONTHS
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    csv_text,
    run_duckdb_query,
    make_trip,
    make_trips_df,
    collect_tuples,
    write_tables,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def fail_on_nth_call(monkeypatch, target, name, call_number):
    """Patch ``target.name`` to raise instead of running on call ``call_number``."""
    original, calls = getattr(target, name), []

    def failing_wrapper(*args, **kwargs):
        calls.append(args)
        if len(calls) == call_number:
            raise SimulatedJobFailure
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, failing_wrapper)


@pytest.fixture
def lookup_csv(tmp_path):
    path = tmp_path / "lookup.csv"
    path.write_text(
        '\ufeff"LocationID","Borough","Zone","service_zone"\r\n'
        '1,"North","Quay, ""Old""","N/A"\r\n2,"South","Docks"," N/A"\r\n'
    )
    return str(path)


def test_trip_report_overwrites_output_with_nine_sorted_reports(
    spark, tmp_path, lookup_csv, caplog
):
    rows = [
        make_trip("2024-01-02 09:00", payment_type=2, tip_amount=0.0, pulocationid=7),
        make_trip("2024-01-01 23:00", fare_amount=20.0),
        make_trip("2024-01-01 23:30"),
        make_trip(passenger_count=None),
    ]
    for name, input_rows in (("earlier", [make_trip()]), ("later", rows)):
        source_df = (
            make_trips_df(spark, input_rows)
            .drop("file_month")
            .withColumns(
                {
                    "PULocationID": col("pulocationid").cast("int"),
                    PICKUP_TIME: col(PICKUP_TIME).cast("timestamp"),
                    DROPOFF_TIME: col(DROPOFF_TIME).cast("timestamp"),
                }
            )
        )
        source_df.write.parquet(str(tmp_path / name))
        with caplog.at_level(logging.INFO, "farefolio"):
            run_trip_report(
                spark, str(tmp_path / name), lookup_csv, str(tmp_path / "new/out")
            )

    reports = {
        path.name: csv_text(path).splitlines()
        for path in (tmp_path / "new/out").iterdir()
    }
    nulls = reports.pop("null_counts")
    cleaning = reports.pop("cleaning_report")
    assert (len(nulls), nulls[0], nulls[4]) == (20, "column,nulls", "passenger_count,1")
    assert (cleaning[0], cleaning[1], cleaning[6]) == (
        "step,rows",
        "rows_before,4",
        "rows_after,3",
    )
    assert reports == {
        "trips_by_hour": ["pickup_hour,trips", "9,1", "23,2"],
        "trips_by_day": ["pickup_day,trips", "Mon,2", "Tue,1"],
        "top_pickup_zones": [
            "PULocationID,Zone,Borough,trips",
            '1,"Quay, ""Old""",North,2',
            "7,Unknown,,1",
        ],
        "avg_fare_distance_by_hour": [
            "pickup_hour,avg_fare,avg_distance",
            "9,10.0,2.0",
            "23,15.0,2.0",
        ],
        "payment_distribution": [
            "payment,trips,pct",
            "Credit card,2,66.67",
            "Cash,1,33.33",
        ],
        "tip_pct_by_payment": [
            "payment,avg_tip_pct,trips",
            "Credit card,15.0,2",
            "Cash,0.0,1",
        ],
        "tip_pct_by_hour": ["pickup_hour,avg_tip_pct", "23,15.0"],
    }
    assert "Raw trips: 4" in caplog.text and "PULocationID: integer" in caplog.text


def test_word_frequency_reads_text_files(spark, tmp_path, caplog):
    input_dir = tmp_path / "shelf"
    input_dir.mkdir()
    (input_dir / "a.txt").write_text(
        "\ufeffhead *** START OF A ***\r\nThe yak, the ox\r\n*** END OF A ***"
    )
    (input_dir / "b.txt").write_text("Yak x emu")
    with caplog.at_level(logging.INFO, "farefolio"):
        run_word_frequency(spark, str(input_dir / "b.txt"), str(tmp_path / "out"))
        ranking_df = run_word_frequency(
            spark, str(input_dir), str(tmp_path / "out"), limit=2
        )
    assert collect_tuples(ranking_df) == [("yak", 2, 1, 5, 7), ("emu", 1, 2, 5, 7)]
    assert csv_text(tmp_path / "out/top_words") == "word,count\nyak,2\nemu,1\n"
    assert "5 distinct words, 7 in total" in caplog.text


def test_word_frequency_line_mode_matches_whole_file_mode(spark, tmp_path):
    (tmp_path / "a.txt").write_text("Yak ox\r\n\nthe yak\rox yak")
    for by_line in (False, True):
        ranking_df = run_word_frequency(
            spark, f"{tmp_path}/a.txt", str(tmp_path), by_line=by_line
        )
        assert collect_tuples(ranking_df) == [("yak", 3, 1, 3, 6), ("ox", 2, 2, 3, 6)]


def test_word_frequency_line_mode_rejects_files_with_boilerplate(spark, tmp_path):
    (tmp_path / "a.txt").write_text(
        "licence\n*** START OF\nA ***\nyak\n***END OF A ***\nlicence"
    )
    with pytest.raises(ValueError, match="a.txt has a header and a footer"):
        run_word_frequency(spark, f"{tmp_path}/a.txt", str(tmp_path), by_line=True)


def test_word_frequency_detects_parquet_by_file_content(spark, tmp_path):
    spark.sql("SELECT 'Yak yak' AS text").write.parquet(f"{tmp_path}/books")
    (tmp_path / "notes.parquet").write_text("PAR1 yak")
    for name, expected in (("books", ("yak", 2)), ("notes.parquet", ("par", 1))):
        assert (
            run_word_frequency(spark, f"{tmp_path}/{name}", str(tmp_path)).first()[:2]
            == expected
        )
    (tmp_path / "books/a.txt").write_text("yak")
    with pytest.raises(Exception, match="is a Parquet file, not text"):
        run_word_frequency(spark, f"{tmp_path}/books", str(tmp_path))


def test_load_book_folder_overwrites_table_with_one_row_per_file(spark, tmp_path):
    files = {
        "1.txt": ("\ufeff\ufeff É\r\n\r\x85😀\n", 1, "\ufeff É\n\n\x85😀\n"),
        "-2.txt": ("no break", -2, "no break"),
        "shelf 9/book-3.txt": ("no break", 3, "no break"),
        "shelf 9/4.txt": ("", 4, ""),
        "5": ("\ufeff", 5, ""),
        "nameless.txt": (" ", None, " "),
    }
    (tmp_path / "in/shelf 9").mkdir(parents=True)
    for name, (content, _, _) in files.items():
        (tmp_path / "in" / name).write_bytes(content.encode())
    assert load_book_folder(spark, f"{tmp_path}/in/shelf 9", str(tmp_path)).count() == 2
    books_df = load_book_folder(spark, f"{tmp_path}/in", str(tmp_path))
    assert_same_rows(books_df, [row[1:] for row in files.values()])


def test_sample_is_representative_subset_of_month(
    spark, medium_dir, tmp_path, lookup_csv
):
    trips_path = f"{medium_dir}/trips.parquet"
    run_sample(spark, trips_path, lookup_csv, str(tmp_path), FEBRUARY, size=5)
    result_df = run_sample(spark, trips_path, lookup_csv, str(tmp_path), JANUARY)
    assert (
        spark.read.parquet(f"{tmp_path}/trips").schema
        == spark.read.parquet(trips_path).schema
    )

    sample = collect_tuples(result_df)
    population = run_duckdb_query(medium_dir, loads.MONTH_EXTRACT_SQL).fetchall()
    assert len(sample) == 1000 and Counter(sample) <= Counter(population)
    for key_fn in (
        lambda r: r[1].date(),
        lambda r: r[1].hour,
        lambda r: r[7],
        lambda r: r[9],
    ):
        sample_counts, population_counts = Counter(map(key_fn, sample)), Counter(
            map(key_fn, population)
        )
        assert all(
            abs(sample_counts[key] / 1000 - n / len(population)) <= 0.07
            for key, n in population_counts.items()
        )
    assert csv_text(tmp_path / "zones").splitlines() == [
        "LocationID,Borough,Zone,service_zone",
        '1,North,"Quay, ""Old""",',
        "2,South,Docks, N/A",
    ]


@pytest.mark.parametrize("missing", [0, 1])
def test_sample_writes_nothing_if_an_input_is_missing(
    spark, small_dir, tmp_path, lookup_csv, missing
):
    inputs = [f"{small_dir}/trips.parquet", lookup_csv]
    inputs[missing] = str(tmp_path / "nowhere")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_sample(spark, *inputs, str(tmp_path / "out"), JANUARY)
    assert not (tmp_path / "out").exists()


def test_month_extract_does_not_overwrite_input_or_unrelated_files(spark, tmp_path):
    make_trips_df(spark, [make_trip()]).write.parquet(f"{tmp_path}/trips")
    with pytest.raises(FileExistsError, match="is an input"):
        run_month_extract(spark, f"{tmp_path}/trips", str(tmp_path), FEBRUARY)
    unrelated_file = tmp_path / "out/trips/notes.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.touch()
    with pytest.raises(FileExistsError, match="not an earlier output"):
        run_month_extract(spark, f"{tmp_path}/trips", f"{tmp_path}/out", FEBRUARY)
    assert (
        unrelated_file.exists() and spark.read.parquet(f"{tmp_path}/trips").count() == 1
    )


class TestMonthlyLoad:
    @pytest.fixture
    def warehouse(self, spark, tmp_path):
        return TripWarehouse(spark, str(tmp_path))

    def test_load_is_idempotent_and_order_independent(self, awkward_dir, warehouse):
        trips_path = f"{awkward_dir}/trips.parquet"
        assert warehouse.load(trips_path, FILE_MONTHS[2]) == [FILE_MONTHS[2]]
        assert warehouse.load(trips_path) == list(FILE_MONTHS[:2])
        assert warehouse.load(trips_path, FILE_MONTHS[0]) == [FILE_MONTHS[0]]
        assert warehouse.load(trips_path) == []
        assert_matches_sql(
            warehouse.contents(), awkward_dir, loads.MONTHLY_LOAD_JOB_SQL
        )
        combined_df = (
            warehouse.trips()
            .drop("pickup_month")
            .union(warehouse.quarantine().drop("outcome"))
        )
        assert_matches_sql(combined_df, awkward_dir, "FROM trips")

    @pytest.mark.parametrize(
        "call", [("create_marker", 2), ("replace_partitions", 2), ("create_marker", 5)]
    )
    def test_load_resumes_after_failure(
        self, awkward_dir, warehouse, monkeypatch, call
    ):
        trips_path = f"{awkward_dir}/trips.parquet"
        fail_on_nth_call(monkeypatch, monthly_load, *call)
        with pytest.raises(SimulatedJobFailure):
            warehouse.load(trips_path)
        warehouse.load(trips_path)
        assert_matches_sql(
            warehouse.contents(), awkward_dir, loads.MONTHLY_LOAD_JOB_SQL
        )

    def test_resumed_reload_overwrites_only_its_file_month(
        self, tmp_path, warehouse, monkeypatch
    ):
        late_trip = make_trip("2024-01-31 23:00", file_month=FEBRUARY)
        original_dir = write_tables(
            tmp_path / "first",
            trips=[make_trip(), late_trip, late_trip | {"fare_amount": 0.0}],
        )
        corrected_dir = write_tables(
            tmp_path / "corrected", trips=[make_trip("2024-02-01 23:00")]
        )
        warehouse.load(f"{original_dir}/trips.parquet")
        fail_on_nth_call(monkeypatch, monthly_load, "rejected_trips", 1)
        with pytest.raises(SimulatedJobFailure):
            warehouse.load(f"{corrected_dir}/trips.parquet", FEBRUARY)
        assert warehouse.load(f"{corrected_dir}/trips.parquet") == [FEBRUARY]
        assert_same_rows(
            warehouse.contents(), [(JANUARY, JANUARY, 1, 0), (FEBRUARY, FEBRUARY, 1, 0)]
        )

    def test_infers_missing_file_month_from_file_name(self, tmp_path, warehouse):
        source_table = make_arrow_table(TRIP_FIELDS_DDL, [make_trip()])
        for name in ("trips_2024-02.parquet", "undated.parquet"):
            pq.write_table(source_table, tmp_path / name)
        assert warehouse.load(f"{tmp_path}/trips_2024-02.parquet") == [FEBRUARY]
        with pytest.raises(Exception, match="No file_month .* undated"):
            warehouse.load(f"{tmp_path}/undated.parquet")
        assert_same_rows(warehouse.contents(), [(FEBRUARY, JANUARY, 1, 0)])

    def test_rejects_input_with_missing_column_or_month(
        self, spark, tmp_path, warehouse
    ):
        input_dir = str(tmp_path / "in box")
        make_trips_df(spark, [make_trip()]).write.parquet(input_dir)
        make_trips_df(spark, [make_trip("2024-02-01")]).drop("mta_tax").write.parquet(
            input_dir, "append"
        )
        with pytest.raises(ValueError, match="lacks these columns: mta_tax"):
            warehouse.load(input_dir)
        with pytest.raises(ValueError, match="no delivery"):
            warehouse.load(input_dir, date(2024, 3, 1))
        assert warehouse.contents().isEmpty()
        assert warehouse.load(input_dir, JANUARY) == [JANUARY]
        with pytest.raises(FileExistsError, match="is an input"):
            warehouse.load(warehouse.trips_path, JANUARY)

    def test_rejects_batch_if_any_file_is_missing_a_column(self, tmp_path, warehouse):
        full_table = make_arrow_table(TRIP_FIELDS_DDL, [make_trip()])
        for part, table in zip(
            "abc", (full_table, full_table.drop_columns("tip_amount"), full_table)
        ):
            pq.write_table(table, tmp_path / f"2024-01-{part}.parquet")
        with pytest.raises(
            ValueError, match="01-b.parquet lacks these columns: tip_amount"
        ):
            warehouse.load(f"{tmp_path}/*.parquet")
        assert warehouse.contents().isEmpty()

    def test_loads_months_with_different_numeric_types_from_one_directory(
        self, spark, tmp_path
    ):
        warehouse = TripWarehouse(spark, f"{tmp_path}/out")
        rows = [make_trip(), make_trip("2024-02-01")]
        types = {"pulocationid": "int", "passenger_count": "double"}
        make_trips_df(spark, rows[:1]).write.parquet(f"{tmp_path}/in")
        casts = {name: col(name).cast(dtype) for name, dtype in types.items()}
        make_trips_df(spark, rows[1:]).withColumns(casts).write.parquet(
            f"{tmp_path}/in", "append"
        )
        assert warehouse.load(f"{tmp_path}/in") == [JANUARY, FEBRUARY]
        assert warehouse.load(f"{tmp_path}/in", JANUARY) == [JANUARY]
        assert_same_rows(
            warehouse.trips().drop("pickup_month"),
            collect_tuples(make_trips_df(spark, rows)),
        )

    def test_single_month_load_prunes_other_partitions(
        self, spark, tmp_path, warehouse
    ):
        make_trips_df(spark, [make_trip()]).write.partitionBy("file_month").parquet(
            f"{tmp_path}/in"
        )
        corrupt_file = tmp_path / "in/file_month=2024-02-01/part-0.parquet"
        corrupt_file.parent.mkdir()
        corrupt_file.write_text("made unreadable for the test")
        assert warehouse.load(f"{tmp_path}/in", JANUARY) == [JANUARY]
        assert collect_tuples(warehouse.contents()) == [(JANUARY, JANUARY, 1, 0)]

    def test_writes_out_of_month_trips_to_one_file_per_partition(
        self, tmp_path, warehouse
    ):
        rows = [
            make_trip("2024-02-05"),
            make_trip("2024-01-31"),
            make_trip("2009-01-01"),
        ]
        for part in range(16):
            pq.write_table(
                make_arrow_table(TRIP_FIELDS_DDL, rows),
                tmp_path / f"2024-02_{part}.parquet",
            )
        warehouse.load(f"{tmp_path}/*.parquet")
        for month in ("2024-01-01", "2009-01-01"):
            assert (
                len(list(tmp_path.glob(f"trips/*/pickup_month={month}/*.parquet"))) == 1
            )


def test_summary_merge_is_order_independent_idempotent_and_resumable(
    spark, awkward_dir, tmp_path, monkeypatch
):
    trips_df = read_table(spark, awkward_dir, "trips")
    summary = DailyZoneSummary(spark, str(tmp_path))
    assert summary.merge(trips_df.filter(col("file_month") == FILE_MONTHS[2])) == [
        FILE_MONTHS[2]
    ]
    fail_on_nth_call(monkeypatch, KeyedTable, "upsert", 2)
    with pytest.raises(SimulatedJobFailure):
        summary.merge(trips_df, one_by_one=True)
    assert summary.merge(trips_df) == [FILE_MONTHS[1]]
    assert summary.merge(trips_df) == []
    assert_matches_sql(summary.read(), awkward_dir, loads.MONTHLY_REPORT_MERGE_SQL)


def test_lookup_upsert_resumes_and_quarantines_malformed_lines(
    spark, awkward_dir, tmp_path, monkeypatch
):
    inputs = read_table(spark, awkward_dir, "zones"), read_table(
        spark, awkward_dir, "zone_files"
    )
    lookup = ZoneLookupTable(spark, str(tmp_path))
    fail_on_nth_call(monkeypatch, KeyedTable, "upsert", 3)
    with pytest.raises(SimulatedJobFailure):
        lookup.update(*inputs)
    assert FEBRUARY not in lookup.update(*inputs)
    lookup.update(*inputs)
    assert_matches_sql(lookup.read(), awkward_dir, zones.ZONE_LOOKUP_UPSERT_SQL)
    malformed_lines = [
        "tbd,South,New,Outer",
        "9,South",
        ",South,New,Outer",
        "9,South,New, Upper,Outer",
    ]
    assert_same_rows(
        read_quarantined_lines(spark, lookup.quarantine_path),
        [
            *(
                (FEBRUARY, line_number, line)
                for line_number, line in enumerate(malformed_lines, start=6)
            ),
            (date(2024, 3, 1), 7, "1.5,South,Half,Outer"),
        ],
    )


def test_revenue_cube_is_queryable_by_name_and_replaced_on_rerun(
    spark, small_dir, awkward_dir
):
    revenue.revenue_cube(spark, small_dir)
    revenue.revenue_cube(spark, awkward_dir)
    assert_matches_sql(
        spark.sql("SELECT * FROM revenue_cube"), awkward_dir, revenue.REVENUE_CUBE_SQL
    )
