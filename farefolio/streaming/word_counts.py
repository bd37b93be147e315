"""Streaming word counts over incoming book files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, count_if, explode, lit, stack

from farefolio.plans.books import body_words
from farefolio.schema import BOOKS_SCHEMA
from farefolio.sources.keyed_table import KeyedTable
from farefolio.streaming.job import StreamJob


class WordCountsJob(StreamJob):
    """Maintains each word's total count and the number of files that contain it."""

    input_schema = BOOKS_SCHEMA
    output_mode = "update"
    parses_text = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "word string, count bigint, files bigint"
        self.counts = KeyedTable(spark, f"{folder}/counts", schema, ["word"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Streaming does not support countDistinct, so count files from each file's distinct words.
        word_lists = stack(
            lit(2), "words", lit(False), array_distinct("words"), lit(True)
        )
        is_deduped = col("once_each")
        return (
            stream_df.select(body_words().alias("words"))
            .select(word_lists.alias("words", "once_each"))
            .select(explode("words").alias("word"), is_deduped)
            .groupBy("word")
            .agg(
                count_if(~is_deduped).alias("count"),
                count_if(is_deduped).alias("files"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return the word counts over all files processed so far."""
        return self.counts.read()
