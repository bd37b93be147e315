"""End-to-end word count: strip headers and footers, count words, and write the most frequent."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, col, greatest, lit, row_number

from farefolio.functions.text import END_MARKERS, START_MARKER_PREFIX
from farefolio.operators.words import (
    frequency_sort_order,
    get_top_content_words,
    vocabulary_aggregates,
)
from farefolio.plans.books import word_counts
from farefolio.sources.csv import write_report
from farefolio.sources.text import is_parquet, read_text_files
from farefolio.workspace import checkpoint_with_metrics

log = logging.getLogger(__name__)


def run_word_frequency(
    spark: SparkSession,
    books_path: str,
    output_dir: str,
    limit: int = 20,
    by_line: bool = False,
) -> DataFrame:
    """Write the top content words to ``<output_dir>/top_words/``, overwriting existing output.

    ``books_path`` is a Parquet table with a ``text`` column, or a file, directory or glob of UTF-8
    text. The format is detected from the content. Use ``by_line`` for files too large for one task.
    That mode cannot strip headers and footers, so it rejects files containing both markers.

    Returns the ranked words along with the vocabulary size and total word count before stop word
    removal. Both totals are also logged.
    """
    if is_parquet(spark, books_path):
        books = spark.read.parquet(books_path)
    else:
        books = read_text_files(spark, books_path, by_line)
        if by_line:
            _validate_no_markers(books)
    counts, totals = checkpoint_with_metrics(
        word_counts(books), **vocabulary_aggregates()
    )
    log.info(
        "%d distinct words, %d in total",
        totals["distinct_words"],
        totals["total_words"] or 0,
    )

    top_words = get_top_content_words(counts, limit)
    write_report(top_words, f"{output_dir}/top_words")
    # The unpartitioned window is safe because it only covers the top words.
    return top_words.select(
        "word",
        "count",
        row_number().over(Window.orderBy(*frequency_sort_order())).alias("position"),
        *(lit(total).cast("bigint").alias(name) for name, total in totals.items()),
    )


def _validate_no_markers(lines: DataFrame) -> None:
    text = col("text")
    has_start = bool_or(text.rlike(START_MARKER_PREFIX))
    has_end = bool_or(greatest(*map(text.contains, END_MARKERS)))
    files = lines.groupBy("path").agg((has_start & has_end).alias("marked"))
    if invalid := files.filter("marked").first():
        raise ValueError(
            f"{invalid.path} has a header and a footer, so it cannot be read by line"
        )
