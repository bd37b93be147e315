"""Fault-tolerant, idempotent upserts and deletes on plain Parquet."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from farefolio.operators.joins import null_safe_join, build_range_filter
from farefolio.operators.top_k import first_per_group
from farefolio.sources.filesystem import list_child_names, exists
from farefolio.sources.parquet import create_empty_df
from farefolio.workspace import cached

# Compaction interval: every 8th version merges the previous 7, every 64th the previous 63, etc.
FOLD_EVERY = 8

_VERSION_DIR_PATTERN = re.compile(r"version-(\d+)")


class KeyedTable:
    """A merge-on-read table with one row per key, stored as versioned directories of changes.

    Each update writes the changed rows to the next ``version-N`` directory, and reads take the
    latest record per key. Update cost therefore scales with the changes, not the table size. A
    version is committed only once Spark writes its ``_SUCCESS`` marker. The latest version may be
    overwritten, which happens when a stream replays a batch.

    Compaction keeps the number of directories to read logarithmic. Old versions are never removed
    here; see ``expired_folders``. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).names

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        max_version = max(self._present_versions(), default=-1)
        return max_version if self._is_complete(max_version) else max_version - 1

    def read(self) -> DataFrame:
        """Read the latest snapshot of the table."""
        return self._rows(self.latest_version())

    def lookup(self, keys_df: DataFrame, version: int) -> DataFrame:
        """Return the rows as of ``version`` that match ``keys_df``, a table of leading key columns.

        Files are sorted by key, so only row groups within the requested key range are read.
        ``keys_df`` is evaluated twice and should be cached.
        """
        return self._rows(version, keys_df)

    def upsert(
        self, df: DataFrame, version: int, delete_when: Column | None = None
    ) -> None:
        """Upsert ``df`` (one row per key) as ``version``; delete rows matching ``delete_when``."""
        if not self._is_complete(version - 1) or self._is_complete(version + 1):
            latest = self.latest_version()
            raise ValueError(
                f"{self.path} is at version {latest}; cannot write version {version}"
            )
        is_deleted = lit(False) if delete_when is None else delete_when.eqNullSafe(True)
        changes = df.select(
            *self.columns,
            is_deleted.alias("_deleted"),
            lit(version).cast("bigint").alias("_version"),
        )
        start_version = _first_compacted_version(version)
        if start_version < version:
            changes = self._newest(
                changes.unionByName(self._changes(start_version, version - 1))
            )
        if start_version == 0:
            changes = changes.filter(~col("_deleted"))
        (
            changes.sortWithinPartitions(*self.keys)
            .write.mode("overwrite")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(self._folder(version))
        )

    def add(
        self, increments: DataFrame, version: int, delete_when: Column | None = None
    ) -> None:
        """Add ``increments``, one row per key, to the totals stored before ``version``."""
        if version == 0:
            self.upsert(increments, version, delete_when)
            return
        sum_exprs = [
            F.sum(name).alias(name) for name in self.columns if name not in self.keys
        ]
        with cached(increments):
            previous_totals = self.lookup(increments.select(*self.keys), version - 1)
            totals = (
                increments.unionByName(previous_totals)
                .groupBy(*self.keys)
                .agg(*sum_exprs)
            )
            self.upsert(totals, version, delete_when)

    def expired_folders(self) -> list[str]:
        """List directories no longer needed by new readers or replays, for a retention job."""
        latest = self.latest_version()
        required = {
            *_get_covering_versions(0, latest),
            *_get_covering_versions(0, latest - 1),
        }
        unused = sorted(self._present_versions() - required)
        return [self._folder(version) for version in unused if version < latest]

    def _is_complete(self, version: int) -> bool:
        return version < 0 or exists(self.spark, f"{self._folder(version)}/_SUCCESS")

    def _present_versions(self) -> set[int]:
        matches = map(
            _VERSION_DIR_PATTERN.fullmatch, list_child_names(self.spark, self.path)
        )
        return {int(match[1]) for match in matches if match}

    def _rows(self, version: int, keys_df: DataFrame | None = None) -> DataFrame:
        if version < 0:
            return create_empty_df(self.spark, self.schema)
        changes = self._changes(0, version)
        if keys_df is not None:
            in_range_df = changes.filter(build_range_filter(keys_df, self.keys[0]))
            changes = null_safe_join(in_range_df, keys_df, keys_df.columns, "left_semi")
        if _first_compacted_version(version) > 0:
            changes = self._newest(changes).filter(~col("_deleted"))
        return changes.select(*self.columns)

    def _changes(self, start_version: int, end_version: int) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, _deleted boolean, _version bigint"
        )
        return reader.parquet(
            *map(self._folder, _get_covering_versions(start_version, end_version))
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        return first_per_group(changes, self.keys, [desc("_version")])

    def _folder(self, version: int) -> str:
        return f"{self.path}/version-{version}"


def _first_compacted_version(version: int) -> int:
    """Return the earliest version whose changes are compacted into ``version``."""
    span = 1
    while (version + 1) % (span * FOLD_EVERY) == 0:
        span *= FOLD_EVERY
    return version + 1 - span


def _get_covering_versions(start_version: int, end_version: int) -> list[int]:
    """Return the versions whose directories together cover the given inclusive version range."""
    versions = []
    while end_version >= start_version:
        versions.append(end_version)
        end_version = _first_compacted_version(end_version) - 1
    return versions
