import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from farefolio.sources.keyed_table import KeyedTable
from tests.support import assert_same_rows, make_df

SCHEMA = "key int, value bigint"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])


def test_new_table_is_empty(table):
    assert table.latest_version() == -1
    assert table.read().columns == ["key", "value"]
    assert table.read().isEmpty()


def test_upserts_deletes_and_replays_match_reference_dict(spark, table, monkeypatch):
    monkeypatch.setattr("farefolio.sources.keyed_table.FOLD_EVERY", 3)
    rng = random.Random(8)
    expected = {}
    for version in range(13):
        changes = {key: rng.randrange(4) for key in rng.sample([None, *range(8)], 4)}
        for _ in range(rng.choice([1, 2])):
            table.upsert(
                make_df(spark, SCHEMA, changes.items()), version, col("value") == 0
            )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_same_rows(table.read(), expected.items())

    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert active_dirs == {"version-8", "version-11", "version-12"}
    expired_dirs = {Path(folder).name for folder in table.expired_folders()}
    assert expired_dirs == {f"version-{version}" for version in range(13)} - active_dirs


def test_lookup_returns_requested_keys_as_of_version(spark, table):
    table.upsert(make_df(spark, SCHEMA, [(None, 1), (1, 1), (2, 1), (3, 1)]), 0)
    table.upsert(make_df(spark, SCHEMA, [(1, 2)]), 1)
    keys_df = make_df(spark, "key int", [(None,), (1,), (1,), (3,)])
    assert_same_rows(table.lookup(keys_df, 0), [(None, 1), (1, 1), (3, 1)])
    assert_same_rows(table.lookup(keys_df, 1), [(None, 1), (1, 2), (3, 1)])


def test_add_is_idempotent_per_version(spark, table):
    increments_df = make_df(spark, SCHEMA, [(None, 5), (1, 2)])
    for version in (0, 0, 1, 1):
        table.add(increments_df, version)
    assert_same_rows(table.read(), [(None, 10), (1, 4)])


def test_failed_write_leaves_table_unchanged(spark, table):
    table.upsert(make_df(spark, SCHEMA, [(1, 1)]), 0)
    failing_df = spark.range(4).selectExpr(
        "int(id) AS key", "bigint(assert_true(id < 3)) AS value"
    )
    with pytest.raises(Exception, match="is not true"):
        table.upsert(failing_df, 1)
    assert table.latest_version() == 0
    assert_same_rows(table.read(), [(1, 1)])


def test_upsert_rejects_out_of_sequence_versions(spark, table):
    df = make_df(spark, SCHEMA, [(1, 1)])
    table.upsert(df, 0)
    table.upsert(df, 1)
    for version in (0, 3):
        with pytest.raises(ValueError, match="cannot write"):
            table.upsert(df, version)
