"""Text extraction, tokenization and word counts for books stored as one file per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    get,
    lit,
    nullifzero,
    posexplode,
    size,
    sort_array,
    stack,
    struct,
    transform,
    when,
)

from farefolio.functions.text import (
    body,
    is_content_word,
    split_lines,
    normalize_text,
    words,
)
from farefolio.operators.compare import find_count_mismatches
from farefolio.operators.joins import bloom_filter_join
from farefolio.operators.partitioning import spread
from farefolio.operators.words import count_words, explode_words
from farefolio.workspace import checkpoint


def body_words() -> Column:
    """Return the words of a file's body in reading order."""
    return words(body("text"))


def strip_boilerplate(books: DataFrame) -> DataFrame:
    """Return ``(file_id, body)`` with the publisher's header and licence footer removed."""
    normalized = books.withColumn("text", normalize_text("text"))
    return normalized.select("file_id", body("text").alias("body"))


def book_lines(books: DataFrame) -> DataFrame:
    """Split each body into ``(file_id, line_no, line)`` rows with 1-based line numbers."""
    return _explode_with_position(
        strip_boilerplate(spread(books)), split_lines("body"), "line_no", "line"
    )


def book_tokens(books: DataFrame) -> DataFrame:
    """Tokenize each body into ``(file_id, position, word)`` rows with 1-based positions."""
    return _explode_with_position(spread(books), body_words(), "position", "word")


def word_counts(books: DataFrame) -> DataFrame:
    """Return ``(word, count)`` across all bodies, including stop words and duplicate books."""
    return count_words(books, body("text"))


def book_top_words(books: DataFrame, limit: int = 20) -> DataFrame:
    """Return each file's most frequent content words, vocabulary size and total word count.

    Each file is a single row, so counting needs no shuffle: the word array is sorted within the
    row and run-length encoded.
    """
    sorted_words = col("ordered")
    run_starts = col("starts")

    def get_run_start(word: Column, index: Column) -> Column:
        return when(~word.eqNullSafe(get(sorted_words, index - 1)), index)

    def encode_run(start: Column, run_index: Column) -> Column:
        end = coalesce(get(run_starts, run_index + 1), size(sorted_words))
        return struct(
            (start - end).alias("minus_count"), sorted_words[start].alias("word")
        )

    content_runs = F.filter(
        transform(run_starts, encode_run), lambda run: is_content_word(run.word)
    )
    top_runs = F.slice(sort_array(content_runs), 1, limit)
    return (
        spread(books)
        .select("file_id", sort_array(body_words()).alias("ordered"))
        .withColumn("starts", array_compact(transform(sorted_words, get_run_start)))
        .select("*", posexplode(top_runs).alias("place", "run"))
        .select(
            "file_id",
            (col("place") + 1).alias("position"),
            "run.word",
            (-col("run.minus_count")).cast("bigint").alias("count"),
            size(run_starts).cast("bigint").alias("distinct_words"),
            size(sorted_words).cast("bigint").alias("total_words"),
        )
    )


def count_diff(books: DataFrame) -> DataFrame:
    """Return the words whose counts differ between the first and last file of the same book.

    The two files are selected using only their ids, so no other text is shuffled or tokenized.
    """
    first_and_last = stack(lit(2), "first", lit(True), "last", lit(False))
    files_to_compare = checkpoint(
        books.groupBy("book_id")
        .agg(F.min("file_id").alias("first"), F.max("file_id").alias("last"))
        .filter(col("first") != col("last"))
        .select(first_and_last.alias("file_id", "is_first"))
    )
    occurrences = explode_words(
        bloom_filter_join(books, files_to_compare, ["file_id"]),
        body("text"),
        ["book_id", "is_first"],
    )
    mismatches = find_count_mismatches(
        occurrences, ["book_id", "word"], col("is_first")
    )
    return mismatches.withColumns(
        {
            count_col: nullifzero(count_col)
            for count_col in ("left_count", "right_count")
        }
    )


def _explode_with_position(
    books: DataFrame, array_col: Column, position_col: str, value_col: str
) -> DataFrame:
    exploded = books.select(
        "file_id", posexplode(array_col).alias(position_col, value_col)
    )
    return exploded.withColumn(position_col, col(position_col) + 1)
