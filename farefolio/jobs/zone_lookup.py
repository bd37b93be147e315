"""Clean and incrementally update the zone lookup."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, when

from farefolio.operators.top_k import first_per_group
from farefolio.plans.zones import (
    broken_lines,
    release_lines,
    parse_release_records,
    tidy_zones,
)
from farefolio.schema import ZONE_TEXT_COLUMNS, ZONES_SCHEMA
from farefolio.sources.csv import ZONE_HEADER, read_zone_lookup, write_csv
from farefolio.sources.keyed_table import KeyedTable
from farefolio.sources.parquet import read_or_empty, replace_partitions
from farefolio.workspace import checkpoint


def write_clean_lookup(zones: DataFrame, path: str) -> DataFrame:
    """Write the lookup as CSV with missing-value tokens blanked, then read it back."""
    write_csv(tidy_zones(zones).toDF(*ZONE_HEADER), path)
    return read_zone_lookup(zones.sparkSession, path)


def load_releases(zone_files: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse raw CSV releases into records, writing malformed lines to ``quarantine_path``."""
    lines = checkpoint(release_lines(zone_files))
    replace_partitions(broken_lines(lines), quarantine_path, "released_on")
    return parse_release_records(lines)


def read_quarantined_lines(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Read the malformed lines quarantined by ``load_releases``."""
    return read_or_empty(
        spark, quarantine_path, "released_on date, line_no int, line string"
    )


class ZoneLookupTable:
    """Zone lookup table maintained by upserting CSV releases, oldest first.

    A release inserts new ids, updates the text columns of existing ids and leaves omitted ids
    unchanged. Each row records the latest release that contained it, so the table itself provides
    the high-water mark for finding pending releases.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.quarantine_path = f"{folder}/broken_lines"
        schema = f"{ZONES_SCHEMA}, changed_on date, listed_on date"
        self.table = KeyedTable(spark, f"{folder}/lookup", schema, ["locationid"])

    def update(self, zones: DataFrame, zone_files: DataFrame) -> list[date]:
        """Apply pending releases and return their dates. The first run seeds from ``zones``."""
        if self.table.latest_version() < 0:
            null_date = lit(None).cast("date")
            self.table.upsert(
                zones.withColumns({"changed_on": null_date, "listed_on": null_date}), 0
            )
        watermark = self.table.read().agg(F.max("listed_on")).first()[0]
        pending = (
            zone_files.filter(col("released_on") > watermark)
            if watermark
            else zone_files
        )

        records = load_releases(pending, self.quarantine_path)
        release_dates = sorted(
            row.released_on for row in pending.select("released_on").collect()
        )
        for released_on in release_dates:
            self._apply(records.filter(col("released_on") == released_on))
        return release_dates

    def read(self) -> DataFrame:
        """Read the current lookup, with the latest release that inserted or changed each row."""
        return self.table.read().drop("listed_on")

    def _apply(self, release: DataFrame) -> None:
        attrs = struct(*ZONE_TEXT_COLUMNS)
        stored = self.table.read().select(
            "locationid", attrs.alias("stored_texts"), "changed_on"
        )
        unchanged = attrs.eqNullSafe(col("stored_texts"))
        changes = (
            first_per_group(release, ["locationid"], [desc("line_no")])
            .withColumnRenamed("released_on", "listed_on")
            .join(stored, "locationid", "left")
            .withColumn(
                "changed_on",
                when(unchanged, col("changed_on")).otherwise(col("listed_on")),
            )
        )
        self.table.upsert(changes, self.table.latest_version() + 1)
