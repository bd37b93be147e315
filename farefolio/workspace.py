"""Helpers for keeping intermediate results in shared storage, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar
from urllib.parse import unquote, urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from farefolio.sources.parquet import write_parquet

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A single-machine session without that setting gets a temporary folder. On a cluster a missing
    setting is an error, because executors could not read each other's local disks.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and urlparse(configured_dir).path.strip("/") not in unquote(
        current_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="farefolio-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating its lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` as Parquet, so the optimizer has accurate size statistics.

    A regular checkpoint inherits its plan's size estimate. In an iterative self-join, each
    iteration squares that estimate until computing it dominates planning time.
    """
    return write_parquet(rows, new_scratch_path(rows.sparkSession, "scratch"))


def release_shuffle_files(spark: SparkSession) -> None:
    """Trigger a JVM garbage collection so Spark can clean up unreferenced shuffle files.

    Spark only detects them during garbage collection, which it otherwise forces every 30 minutes.
    """
    spark._jvm.System.gc()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute global aggregates over the checkpoint.

    An ``Observation`` would avoid the second pass, but in Spark 4.1 using one leaves the session
    unserializable, which breaks every MLlib classifier fitted in it afterwards.
    """
    checkpointed_df = checkpoint(rows)
    (values,) = checkpointed_df.agg(*metrics.values()).collect()
    return checkpointed_df, dict(zip(metrics, values))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block.

    The cache is materialized eagerly so that concurrent actions do not each recompute the rows.
    """
    rows.persist()
    try:
        rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small jobs do not wait on each other."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(inherit_job_group(action)) for action in actions]
        return [future.result() for future in futures]
