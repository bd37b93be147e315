"""Tests for parsing JSON payloads, CSV and monetary amounts. Malformed inputs are synthetic."""

import csv
import io
import random

import pytest

from farefolio.functions.csv_text import parse_csv_fields
from farefolio.functions.money import to_cents
from farefolio.schema import FEED_SCHEMA, PICKUP_TIME, TRIP_COLUMNS
from farefolio.sources.csv import csv_line, read_csv, read_zone_lookup, write_csv
from farefolio.sources.feed import parse_messages
from tests.support import (
    csv_text,
    make_df,
    make_message,
    get_physical_plan,
    make_trip,
    collect_tuples,
)

VALID_PAYLOADS = [
    "{}",
    ' {"fare_amount": 7, "passenger_count": null, "store_and_fwd_flag": null}\n',
    '{"meter_log": {"fare_amount": "x"}, "corrupt": "x", "_seal": [1], "FARE_AMOUNT": "x"}',
    '{"store_and_fwd_flag": "1", "tpep_pickup_datetime": "2024-03-10T02:30:00"}',
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "7",
    "meter offline",
    '[{"vendorid": 1}]',
    '{"vendorid": 1',
    '{"vendorid": 1} and more',
    '{"vendorid": 1}{"vendorid": 2}',
    '{"vendorid": 1},{"vendorid": 2}',
    '{"vendorid": 1}],"x":[1',
    '{"vendorid": 1}],"complete":true} junk',
    '{"vendorid": 1},{"_seal":"0"}]} junk',
    '1],"trips":[{"vendorid": 1}',
    "{'vendorid': 1}",
    '{"passenger_count": 1.5}',
    '{"passenger_count": "1"}',
    '{"passenger_count": true}',
    '{"passenger_count": 99999999999999999999}',
    '{"fare_amount": "9.5"}',
    '{"fare_amount": "NaN"}',
    '{"fare_amount": 1e999}',
    '{"store_and_fwd_flag": 1}',
    '{"store_and_fwd_flag": ["N"]}',
    '{"tpep_pickup_datetime": 2024}',
    '{"tpep_pickup_datetime": "2024-06-17"}',
    '{"tpep_pickup_datetime": "2024-02-30T10:00:00"}',
    '{"tpep_pickup_datetime": "2024-06-17T10:00:00+02:00"}',
]


def parse_feed_rows(spark, messages):
    return parse_messages(make_df(spark, FEED_SCHEMA, messages))


def test_only_objects_with_well_typed_fields_are_readable(spark):
    rows = parse_feed_rows(
        spark,
        [
            make_message(1, 1, payload=payload)
            for payload in VALID_PAYLOADS + MALFORMED_PAYLOADS
        ],
    ).collect()
    assert [row.payload for row in rows if row.readable] == VALID_PAYLOADS
    assert all(
        row[name] is None for row in rows if not row.readable for name in TRIP_COLUMNS
    )


def test_payload_is_parsed_into_trip_columns_unless_voided(spark):
    trip = make_trip("2024-03-10 02:30:00.25", tip_amount=None)
    parsed_df = parse_feed_rows(
        spark, [make_message(1, 1, trip), make_message(2, 1, trip, voided=True)]
    )
    trip_row, voided_row = collect_tuples(parsed_df.select(*TRIP_COLUMNS))
    assert trip_row == tuple(trip[name] for name in TRIP_COLUMNS)
    assert set(voided_row) == {None}


def test_filters_do_not_duplicate_payload_parsing_or_validation(spark, awkward_dir):
    parsed_df = parse_messages(spark.read.parquet(f"{awkward_dir}/trip_feed.parquet"))
    plan = get_physical_plan(
        parsed_df.filter(f"readable AND fare_amount > 0 AND {PICKUP_TIME} IS NOT NULL")
    )
    assert plan.count("from_json") == plan.count("schemaOfVariant") == 1


def test_parse_csv_fields_handles_quoted_and_unquoted_values(spark):
    rng = random.Random(5)
    records = [
        ["".join(rng.choices('a ,"\\é#', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(200)
    ]
    lines = []
    for record in records:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(record)
        lines.append((buffer.getvalue(),))
    actual = collect_tuples(
        make_df(spark, "line string", lines).select(*parse_csv_fields("line", 3))
    )
    assert actual == [tuple(field or None for field in record) for record in records]


def test_parse_csv_fields_returns_nulls_for_malformed_lines(spark):
    lines = [("1,a",), ("1,a,b,c",), ('1,"a,b',), ('1,"a"b,c',)]
    actual = collect_tuples(
        make_df(spark, "line string", lines).select(*parse_csv_fields("line", 3))
    )
    assert set(actual) == {(None, None, None)}


def test_csv_round_trip_preserves_strings_and_reads_empty_as_null(spark, tmp_path):
    texts = [" x ", 'a"b,c', "back\\", "two\nlines", "cr\r\nlf", "N/A", "", None]
    df = make_df(spark, "id int, text string", enumerate(texts)).coalesce(1)
    write_csv(df, str(tmp_path / "out"))
    reloaded_df = read_csv(spark, str(tmp_path / "out"))
    assert reloaded_df.dtypes == df.dtypes
    assert collect_tuples(reloaded_df) == [
        (index, text or None) for index, text in enumerate(texts)
    ]


def test_csv_line_matches_write_csv_output(spark, tmp_path):
    df = make_df(
        spark, "id int, text string", enumerate([" x ", 'a"b', "c\\", "d,e", "", None])
    )
    write_csv(df.coalesce(1), str(tmp_path / "out"))
    expected = ["0, x ", '1,"a""b"', "2,c\\", '3,"d,e"', "4,", "5,"]
    assert csv_text(tmp_path / "out").splitlines() == ["id,text", *expected]
    assert [row[0] for row in df.select(csv_line("id", "text")).collect()] == expected


def test_zone_lookup_reads_quoted_empty_field_as_null(spark, tmp_path):
    (tmp_path / "zones.csv").write_text(
        'LocationID,Borough,Zone,service_zone\n1,,"",N/A\n'
    )
    assert collect_tuples(read_zone_lookup(spark, str(tmp_path))) == [
        (1, None, None, "N/A")
    ]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (
            "LocationID,Borough,Zone,service_zone\ntbd,North,Quay,Core\n",
            "MALFORMED_RECORD",
        ),
        (
            "LocationID,Zone,Borough,service_zone\n1,Quay,North,Core\n",
            "header does not conform",
        ),
    ],
)
def test_zone_lookup_rejects_malformed_csv(spark, tmp_path, content, complaint):
    (tmp_path / "zones.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_zone_lookup(spark, str(tmp_path)).collect()


def test_to_cents_rounds_half_away_from_zero(spark):
    thousandths = [*range(-3000, 3000), 123_456_785, 999_999_999_994]
    amounts_df = make_df(
        spark, "amount double", [(value / 1000,) for value in thousandths]
    )
    expected = [
        ((abs(value) + 5) // 10 * (1 if value > 0 else -1),) for value in thousandths
    ]
    assert collect_tuples(amounts_df.select(to_cents("amount"))) == expected
