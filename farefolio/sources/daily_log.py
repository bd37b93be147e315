"""An append-only streaming sink that deduplicates records, however late the duplicates arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date
from pyspark.sql.types import StructType

from farefolio.operators.joins import null_safe_join, build_range_filter
from farefolio.sources.filesystem import list_child_names
from farefolio.sources.parquet import create_empty_df, read_or_empty, replace_partitions


class DailyLog:
    """A Parquet dataset partitioned by ``day`` (derived from a timestamp column) and ``batch``.

    Streaming ``dropDuplicates`` must either keep unbounded state or, with a watermark, drop late
    rows. This log needs no state store. Duplicates match on every column, including the timestamp,
    so each batch is deduplicated only against the records logged for its own time range.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        time: str,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.time = time
        self.columns = StructType.fromDDL(schema).names

    def read(self) -> DataFrame:
        """Read all records in the log."""
        return read_or_empty(self.spark, self.path, self.schema)

    def earlier(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Read earlier batches' records for the days and time range of the cached ``batch_df``."""
        partition_paths = self._day_folders(batch_df)
        if not partition_paths:
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(f"{self.schema}, day date, batch bigint")
            .option("basePath", self.path)
            .parquet(*partition_paths)
            .filter((col("batch") < batch_id) & build_range_filter(batch_df, self.time))
            .select(*self.columns)
        )

    def unseen(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the distinct records in the cached ``batch_df`` not logged by an earlier batch."""
        distinct_df = batch_df.select(*self.columns).distinct()
        existing_df = self.earlier(batch_df, batch_id)
        return null_safe_join(
            distinct_df, existing_df.select(*self.keys), self.keys, "left_anti"
        )

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, overwriting any previous attempt at the same batch."""
        output_df = batch_df.withColumns(
            {"day": to_date(self.time), "batch": lit(batch_id)}
        )
        replace_partitions(output_df, self.path, "day", "batch")

    def append_unseen(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate the cached ``batch_df`` against the log and append the new records."""
        self.append(self.unseen(batch_df, batch_id), batch_id)

    def _day_folders(self, batch_df: DataFrame) -> list[str]:
        existing_partitions = set(list_child_names(self.spark, self.path))
        if not existing_partitions:
            return []
        days = batch_df.select(to_date(self.time).cast("string")).distinct().collect()
        return [
            f"{self.path}/day={day}"
            for (day,) in days
            if f"day={day}" in existing_partitions
        ]
