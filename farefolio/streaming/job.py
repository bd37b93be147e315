"""Base class and default configuration for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farefolio.operators.partitioning import is_underpartitioned
from farefolio.sources.parquet import stream_parquet

# Applied unless already set on the session. State is kept off-heap with changelog checkpointing,
# and small cached batches can be coalesced to avoid writing one file per shuffle partition.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


class StreamJob(ABC):
    """Base class for streaming jobs that store their outputs and checkpoint in one directory.

    On restart, Spark replays the unfinished batch with the same rows and batch ID. Every
    ``write_batch`` derives its output from that batch and the output of earlier batches, and writes
    it under the current batch ID. This makes batch writes idempotent.
    """

    input_schema: ClassVar[str]
    output_mode: ClassVar[str] = "append"
    parses_text: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations whose output is passed to ``write_batch``."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream matching ``input_schema``.

        ``every`` is the trigger interval. Without it, process all available data and stop.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.write_batch)
        )
        with _stream_defaults(self.spark):
            return writer.start()

    def catch_up(
        self, input_path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Process all new Parquet files at ``input_path`` and return ``result``."""
        self.start(self.read_files(input_path, files_per_batch)).awaitTermination()
        return self.result()

    def read_files(self, path: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the Parquet files at ``path`` as the job's input stream.

        Repartition if ``parses_text`` is set and there are too few files to use all cores.
        """
        stream_df = stream_parquet(self.spark, path, self.input_schema, files_per_batch)
        reader = self.spark.read.schema(self.input_schema)
        if self.parses_text and is_underpartitioned(reader.parquet(path)):
            return stream_df.repartition(self.spark.sparkContext.defaultParallelism)
        return stream_df


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the defaults so a query inherits them when it clones the session."""
    unset_keys = [key for key in STREAM_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STREAM_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
