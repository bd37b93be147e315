"""Word statistics for a multilingual document corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from farefolio.functions.text import UNICODE_WORD, is_content_word, words
from farefolio.operators.sketches import (
    DISTINCT_SKETCH_LG_K,
    approx_frequent_items,
    merge_shard_id,
)
from farefolio.operators.top_k import top_k_per_group
from farefolio.operators.words import (
    frequency_sort_order,
    count_words,
    split_into_passages,
    get_top_content_words,
    explode_words,
)


def top_words(documents: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most frequent content words across all documents."""
    return get_top_content_words(count_words(documents, "text"), limit)


def top_words_by_language(documents: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most frequent content words per language, preserving accented letters."""
    content_counts = count_words(documents, "text", ["lang"], UNICODE_WORD).filter(
        is_content_word()
    )
    ranked = top_k_per_group(content_counts, ["lang"], frequency_sort_order(), limit)
    return ranked.select("lang", "position", "word", "count")


def approx_corpus_stats(documents: DataFrame) -> DataFrame:
    """Compute exact word totals and approximate vocabulary sizes, per language and overall.

    ``is_total`` marks the overall row. The aggregation shuffles only HyperLogLog sketches, and the
    overall sketch is the union of the per-language sketches.
    """
    sketches = (
        split_into_passages(documents, "text", ["lang"])
        .select("lang", explode_outer(words("passage")).alias("word"))
        .groupBy("lang", merge_shard_id())
        .agg(
            count("word").alias("words"),
            hll_sketch_agg("word", DISTINCT_SKETCH_LG_K).alias("sketch"),
        )
        .withColumn("is_total", explode(lit([False, True])))
    )
    default_total_row = documents.sparkSession.range(1, numPartitions=1).select(
        lit(True).alias("is_total"), lit(0).alias("words")
    )
    return (
        sketches.unionByName(default_total_row, allowMissingColumns=True)
        .groupBy(when(~col("is_total"), col("lang")).alias("lang"), "is_total")
        .agg(
            F.sum("words").alias("total_words"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct_words"),
        )
    )


def approx_frequent_words(
    documents: DataFrame, min_share: float = 0.001, max_error: float = 0.0001
) -> DataFrame:
    """Estimate which content words have a relative frequency of at least ``min_share``.

    This avoids computing a count for every distinct word.
    """
    content_words = explode_words(documents, "text").filter(is_content_word())
    frequent_words = approx_frequent_items(content_words, "word", min_share, max_error)
    return frequent_words.withColumnRenamed("total", "content_words")
