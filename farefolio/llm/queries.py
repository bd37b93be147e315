"""Corpus queries that run each operator with its production settings.

Each query takes a Spark session and a directory containing ``documents.parquet`` and, where needed,
``labels.parquet`` or ``benchmark.parquet``. Queries that can be expressed in plain SQL are followed
by a DuckDB reference query, and the tests compare the two results.
"""

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from farefolio.llm.decontamination import find_contamination
from farefolio.llm.fingerprints import fingerprint_documents
from farefolio.llm.jaccard_join import similarity_classes_with_counts
from farefolio.llm.language_id import identify_languages, train_language_model
from farefolio.llm.licenses import scan_licenses
from farefolio.llm.mixing import mix_sources, temperature_weights
from farefolio.llm.paragraph_dedup import find_repeated_paragraphs
from farefolio.llm.subwords import SubwordModel
from farefolio.llm.suffix_dedup import find_repeated_spans
from farefolio.llm.token_counts import count_tokens
from farefolio.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity_model
from farefolio.sources.parquet import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PASSAGE_WORDS = 51


def paragraph_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate paragraphs and return each document's remaining text and removal counts."""
    report = find_repeated_paragraphs(read_table(spark, data_dir, "documents"))
    return report.select(
        "doc_id",
        size("removed").cast("long").alias("n_removed"),
        (col("n_bytes") - octet_length("text")).alias("removed_bytes"),
        "text",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at Jaccard >= 0.75 on five-word shingles."""
    return similarity_classes_with_counts(
        read_table(spark, data_dir, "documents")
    ).drop("representative_id")


_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WHITESPACE_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+')"
)
_ALPHANUMERIC_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE
    words AS (SELECT doc_id, {_WHITESPACE_WORDS_SQL} AS w FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id,
            unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))])
                AS shingle
        FROM words WHERE len(w) > 0
    ),
    sizes AS (
        SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY ALL
    ),
    common AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ),
    links AS (
        SELECT one, other FROM common
        JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 75 * (a.n + b.n - shared)
    ),
    degrees AS (SELECT one AS doc_id, count(*) - 1 AS degree FROM links GROUP BY ALL),
    reach AS (
        SELECT doc_id, doc_id AS reached FROM sizes
        UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
    )
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, count(*) AS n_members,
    coalesce(degree, 0) AS n_links
FROM sizes JOIN reach USING (doc_id) LEFT JOIN degrees USING (doc_id) GROUP BY ALL
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = f"""
WITH
    words AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS w FROM documents),
    items AS (
        SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS_SQL} AS w, least(len(w), 10) AS n
        FROM benchmark
    ),
    windows AS (
        SELECT item, n, unnest([w[i:i + n - 1] FOR i IN range(1, len(w) - n + 2)]) AS run
        FROM items WHERE n > 0
    ),
    runs AS (
        SELECT doc_id, unnest(range(1, len(w) - n + 2)) AS start,
            unnest([w[i:i + n - 1] FOR i IN range(1, len(w) - n + 2)]) AS run
        FROM words, (SELECT DISTINCT n FROM windows)
    ),
    hits AS (
        SELECT doc_id, item, unnest(range(start, start + n)) AS word
        FROM runs JOIN windows USING (run)
    )
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM words) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources weighted by the square root of their size, with one row per sampled copy."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source")
    mix = mix_sources(documents, temperature_weights(documents))
    return mix.select("document.doc_id", "*").drop("document")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing all occurrences of repeated 400-byte substrings.

    A repeated passage of over 50 words is kept if it is shorter than 400 bytes. ``n_passages`` and
    ``passage_bytes`` cover all repeats of over 50 words, whether or not they are removed.
    """
    documents = read_table(spark, data_dir, "documents")
    report = find_repeated_spans(documents, keep_first=False, min_words=PASSAGE_WORDS)
    passage_bytes = aggregate(
        "passages", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return report.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        size("passages").cast("long").alias("n_passages"),
        passage_bytes.alias("passage_bytes"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Lempel-Ziv fingerprint of each document."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count byte-level BPE tokens per document and flag documents with more than 512.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(read_table(spark, data_dir, "documents"), path)
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions a license family and which notices it contains."""

    def format_labels(labels_col: str) -> Column:
        return array_join(sort_array(array_distinct(labels_col)), ",")

    scan = scan_licenses(read_table(spark, data_dir, "documents"))
    return scan.withColumn(
        "base", F.filter("matches", lambda match: match.is_base)
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("matches.label").alias("labels"),
        zeroifnull(array_max("matches.score")).alias("score"),
    )


# Covers only the ``document_licenses`` columns that do not depend on the templates.
LICENSE_MENTIONS_SQL = f"""
WITH
    words AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS w FROM documents),
    places AS (
        SELECT doc_id, unnest(range(len(w))) AS word, unnest([
            CASE
                WHEN w[i + 1:i + 2] = ['mit', 'license'] THEN 'mit'
                WHEN w[i + 1:i + 2] = ['apache', 'license'] THEN 'apache'
                WHEN w[i + 1:i + 3] = ['general', 'public', 'license'] THEN 'gpl'
            END FOR i IN range(len(w))
        ]) AS label
        FROM words
    )
SELECT doc_id, n_words, count(label) AS n_base, min(word) AS first_word, max(word) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(w) AS n_words FROM words)
LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id, n_words
"""


def toxicity_model(spark: SparkSession, data_dir: str) -> SubwordModel:
    """Train the toxicity model on ``data_dir``, holding out a third of the labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_in_fold(1, of=3))
    return train_toxicity_model(read_table(spark, data_dir, "documents"), train_labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic and flag scores of at least 0.7."""
    documents = read_table(spark, data_dir, "documents")
    return score_toxicity(documents, toxicity_model(spark, data_dir)).select(
        "doc_id",
        _in_fold(1, of=3).alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``crc32(doc_id) % of`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
