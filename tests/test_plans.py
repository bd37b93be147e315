"""Tests that physical plans are suitable for large inputs."""

import re
from datetime import date
from types import SimpleNamespace

import pytest

from farefolio.operators.partitioning import spread
from farefolio.queries.catalog import discover_queries
from farefolio.sources.parquet import read_table
from farefolio.workspace import (
    CHECKPOINT_DIR_KEY,
    checkpoint,
    new_scratch_path,
    get_shared_dir,
)
from tests.support import get_physical_plan


@pytest.fixture
def plan_of(spark, small_dir):
    return lambda name: get_physical_plan(
        discover_queries()[name].run(spark, small_dir)
    )


def test_only_small_inputs_are_repartitioned(spark, small_dir, monkeypatch):
    books = read_table(spark, small_dir, "books")
    assert spread(books).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    monkeypatch.setattr("farefolio.operators.partitioning.ROW_GROUP_BYTES", 1)
    assert spread(books) is books


def test_intermediate_results_use_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session._jsparkSession.sessionState().conf().setConfString(
        CHECKPOINT_DIR_KEY, str(tmp_path)
    )
    assert checkpoint(session.range(3)).count() == 3
    assert list(tmp_path.glob("*/rdd-*"))
    assert str(tmp_path) in new_scratch_path(session, "output")


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
