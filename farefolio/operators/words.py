"""Tokenization and word counts for any DataFrame with a text column."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, count, desc, explode, lit

from farefolio.functions.money import percent
from farefolio.functions.text import (
    ASCII_WORD,
    STOP_WORDS,
    is_content_word,
    passages,
    words,
)
from farefolio.operators.partitioning import spread


def split_into_passages(
    df: DataFrame, text_col: Column | str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Split each text into one or more ``passage`` rows, retaining ``keep_cols``.

    This avoids holding all the words of a very long text in a single array, and lets a small
    dataset with one very large text use all cores.
    """
    full_texts = df.select(*keep_cols, coalesce(text_col, lit("")).alias("passage"))
    return spread(full_texts.withColumn("passage", explode(passages("passage"))))


def explode_words(
    df: DataFrame,
    text_col: Column | str,
    keep_cols: Sequence[str] = (),
    pattern: str = ASCII_WORD,
) -> DataFrame:
    """Return one row per occurrence of a lowercased ``word``, retaining ``keep_cols``."""
    word = explode(words("passage", pattern))
    return split_into_passages(df, text_col, keep_cols).select(
        *keep_cols, word.alias("word")
    )


def count_words(
    df: DataFrame,
    text_col: Column | str,
    group_cols: Sequence[str] = (),
    pattern: str = ASCII_WORD,
) -> DataFrame:
    """Return word counts as ``(*group_cols, word, count)``.

    Partial aggregation runs before the shuffle, so common words do not cause skew.
    """
    return (
        explode_words(df, text_col, group_cols, pattern)
        .groupBy(*group_cols, "word")
        .count()
    )


def vocabulary_aggregates() -> dict[str, Column]:
    """Return aggregates that compute ``distinct_words`` and ``total_words`` from word counts."""
    return {"distinct_words": count("*"), "total_words": F.sum("count")}


def compute_corpus_stats(word_counts: DataFrame) -> DataFrame:
    """Return the exact vocabulary size and total word count as a single row."""
    return word_counts.agg(
        *(expr.alias(name) for name, expr in vocabulary_aggregates().items())
    ).fillna(0)


def frequency_sort_order() -> list[Column]:
    """Return the sort order for ranking words: descending count, with ties broken by code point."""
    return [desc("count"), asc("word")]


def get_top_content_words(
    word_counts: DataFrame, limit: int = 20, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Return the most frequent words, excluding stop words and single characters."""
    content_counts = word_counts.filter(is_content_word(stop_words=stop_words))
    return content_counts.orderBy(*frequency_sort_order()).limit(limit)


def compute_vocabulary_coverage(word_counts: DataFrame) -> DataFrame:
    """Count the words occurring at least 1, 2, 4, 8 ... times and compute their share of the text.

    A threshold is omitted if no word's count falls between it and the next threshold.
    """
    min_count = F.expr("shiftleft(1L, length(bin(count)) - 1) AS min_count")
    agg_exprs = [expr.alias(name) for name, expr in vocabulary_aggregates().items()]
    # Unpartitioned windows are safe here: there is at most one row per power of two.
    cumulative_window = Window.orderBy(desc("min_count"))
    global_window = Window.partitionBy()
    occurrences = F.sum("total_words")
    return (
        word_counts.groupBy(min_count)
        .agg(*agg_exprs)
        .select(
            "min_count",
            F.sum("distinct_words").over(cumulative_window).alias("words"),
            percent(
                occurrences.over(cumulative_window), occurrences.over(global_window)
            ).alias("text_pct"),
        )
    )
