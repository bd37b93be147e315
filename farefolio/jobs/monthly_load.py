"""Scheduled incremental load of monthly files into the trip and quarantine tables."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from farefolio.functions.trips import pickup_month
from farefolio.plans.cleaning import clean_trips, rejected_trips
from farefolio.schema import TRIPS_SCHEMA
from farefolio.sources.filesystem import (
    check_not_input,
    list_child_names,
    create_marker,
)
from farefolio.sources.monthly_files import list_files_by_month, read_monthly_files
from farefolio.sources.parquet import read_or_empty, replace_partitions
from farefolio.workspace import run_concurrently

log = logging.getLogger(__name__)


class TripWarehouse:
    """Stores clean trips in ``trips/`` and rejected rows in ``quarantine/``.

    A delivery is the set of rows for one ``file_month`` and has its own partition in each table.
    Trips are subpartitioned by pickup month, so late-arriving rows never overwrite data from other
    deliveries. ``journal/`` records when each load starts and completes, and an interrupted load
    is retried on the next run.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.trips_path = f"{folder}/trips"
        self.quarantine_path = f"{folder}/quarantine"
        self.journal_path = f"{folder}/journal"

    def load(self, deliveries_path: str, month: date | None = None) -> list[date]:
        """Load or reload the delivery for ``month``, or all pending deliveries if it is omitted.

        Returns the months loaded. Nothing is written if any of their files is missing a column.
        Other files are only read to determine their month. New deliveries are written in one batch.
        """
        pending_files = self._due_files(deliveries_path, month)
        months = sorted(pending_files)
        files = set().union(*pending_files.values())
        deliveries = read_monthly_files(
            self.spark, deliveries_path, files, complete=True
        )
        check_not_input(deliveries, self.trips_path)
        check_not_input(deliveries, self.quarantine_path)

        new_months = [
            file_month for file_month in months if not self._journal(file_month)
        ]
        for file_month in sorted(set(months) - set(new_months)):
            with self._journalled([file_month]):
                self._replace(
                    deliveries.filter(col("file_month") == file_month), file_month
                )
        if new_months:
            with self._journalled(new_months):
                self._add(deliveries.filter(col("file_month").isin(new_months)))
        log.info("Loaded deliveries: %s", ", ".join(map(str, months)) or "none")
        return months

    def trips(self) -> DataFrame:
        """Read the clean trips, including ``pickup_month``."""
        return read_or_empty(
            self.spark, self.trips_path, f"{TRIPS_SCHEMA}, pickup_month date"
        )

    def quarantine(self) -> DataFrame:
        """Read the rejected rows, with the first failed rule in ``outcome``."""
        return read_or_empty(
            self.spark, self.quarantine_path, f"{TRIPS_SCHEMA}, outcome string"
        )

    def contents(self) -> DataFrame:
        """Count loaded and quarantined rows by delivery and pickup month."""
        loaded = self.trips().select(
            "file_month", "pickup_month", lit(True).alias("clean")
        )
        quarantined = self.quarantine().select("file_month", pickup_month(), lit(False))
        return (
            loaded.union(quarantined)
            .groupBy("file_month", "pickup_month")
            .agg(
                count_if("clean").alias("loaded"),
                count_if(~col("clean")).alias("quarantined"),
            )
        )

    def _due_files(
        self, path: str, requested_month: date | None
    ) -> dict[date, list[str]]:
        files = list_files_by_month(self.spark, path, requested_month)
        if requested_month is None:
            return {
                month: files[month]
                for month in files
                if self._journal(month)[-1:] != ["done"]
            }
        if not files:
            raise ValueError(f"There is no delivery for {requested_month}")
        return files

    def _add(self, rows: DataFrame) -> None:
        clean_df = _clean_trips_by_month(rows)
        writes = [
            lambda: replace_partitions(
                clean_df, self.trips_path, "file_month", "pickup_month"
            ),
            lambda: replace_partitions(
                rejected_trips(rows), self.quarantine_path, "file_month"
            ),
        ]
        run_concurrently(self.spark, writes)

    def _replace(self, rows: DataFrame, month: date) -> None:
        """Fully overwrite the delivery's partitions so that no stale pickup months remain."""
        writer = (
            _clean_trips_by_month(rows)
            .drop("file_month")
            .write.partitionBy("pickup_month")
        )
        writer.parquet(_folder(self.trips_path, month), "overwrite")
        rejected_df = rejected_trips(rows).drop("file_month")
        rejected_df.write.parquet(_folder(self.quarantine_path, month), "overwrite")

    @contextmanager
    def _journalled(self, months: list[date]) -> Iterator[None]:
        self._note(months, "begun")
        yield
        self._note(months, "done")

    def _note(self, months: list[date], event: str) -> None:
        for month in months:
            seq_num = len(self._journal(month))
            create_marker(
                self.spark, f"{self.journal_path}/{month}/{seq_num:06d}-{event}"
            )

    def _journal(self, month: date) -> list[str]:
        """Return the journal events for a delivery, oldest first."""
        entries = sorted(list_child_names(self.spark, f"{self.journal_path}/{month}"))
        return [entry.partition("-")[2] for entry in entries]


def _folder(table_path: str, month: date) -> str:
    return f"{table_path}/file_month={month.isoformat()}"


def _clean_trips_by_month(rows: DataFrame) -> DataFrame:
    """Return the clean trips with a ``pickup_month`` column.

    Every task has a few rows from other months and would write a small file for each such month.
    To avoid this, only those out-of-month rows are rebalanced.
    """
    df = clean_trips(rows).select("*", pickup_month())
    out_of_month = "pickup_month != file_month"
    rebalanced_df = df.filter(out_of_month).hint(
        "rebalance", "file_month", "pickup_month"
    )
    return df.filter(f"NOT {out_of_month}").union(rebalanced_df)
