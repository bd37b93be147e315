"""Licence scanning with a positional inverted index of rare words, using only DataFrame operations.

The first pass computes the document frequency of each template word. Each template is then indexed
by its words with the highest inverse document frequency (IDF), along with their positions. In the
second pass, every index hit in a document yields a candidate alignment with a template. A candidate
matches if enough of the template's other words, weighted by IDF, occur at their relative positions
and all of its key phrases are present. Only one small row per document is shuffled.
"""

import json
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_intersect,
    array_join,
    array_prepend,
    array_size,
    assert_true,
    broadcast,
    col,
    collate,
    collect_list,
    collect_set,
    concat,
    count_if,
    desc,
    explode,
    forall,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    left,
    lit,
    log,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    replace,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from farefolio.llm.documents import with_document_key, explode_copies
from farefolio.llm.license_templates import BASE_PHRASES, TEMPLATES, Template
from farefolio.llm.words import ALPHANUMERIC
from farefolio.workspace import checkpoint

INDEXED_WORDS = 3
# A mention of a licence name is weaker evidence than a full licence notice.
MENTION_SCORE = 0.5
# The index is broadcast. It is a few dozen times the size of the templates.
MAX_TEMPLATE_BYTES = 1024 * 1024
# Enumerate the characters: Java regex matches those in one lookup, but tests ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not re.match(ALPHANUMERIC, chr(code))
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.7,
    slop: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all licence ``matches`` per row, ordered by position.

    Words are alphanumeric runs with A-Z lowercased, indexed from 0. Each match has the index
    ``word`` where its first key phrase starts, a ``label``, a ``score`` and an ``is_base`` flag.
    Every occurrence of one of the ``BASE_PHRASES`` is a base match. A template's score is the
    IDF-weighted fraction of its words that are found, which must be at least ``min_coverage``. Each
    word may be up to ``slop`` positions from where it is expected.

    A null or empty text has no words and no matches. Duplicate rows, and rows with a duplicate or
    null id, each get the matches for their own text.
    """
    ascii_templates = all(
        text.isascii() for text in [*BASE_PHRASES, *(t.text for t in templates)]
    )
    # Prepend an empty sentinel token, which never matches and is used to count input rows.
    # It also makes ``place`` the one-based position of a word in ``words``.
    tokens = (
        with_document_key(documents)
        .select(
            "doc_id", "text_id", _words(col("text"), ascii_templates).alias("words")
        )
        .select("*", posexplode(array_prepend("words", "")).alias("place", "word"))
    )
    index = _build_inverted_index(
        _build_template_table(documents.sparkSession, templates), tokens
    )

    is_sentinel = col("place") == 0
    candidates = tokens.join(broadcast(index), "word", "left")
    doc_matches = (
        _verify_alignments(
            candidates.filter(is_sentinel | isnotnull("label")), min_coverage, slop
        )
        .groupBy("doc_id", "text_id", "n_words")
        .agg(
            count_if(is_sentinel).alias("copies"), collect_set("match").alias("matches")
        )
        .withColumn("matches", sort_array("matches"))
        .withColumn("matches", _deduplicate_matches(col("matches")))
    )
    return explode_copies(doc_matches.drop("text_id"))


def _lowercase(text: Column, ascii_templates: bool) -> Column:
    """Lowercase A-Z. Set ``ascii_templates`` if only ASCII words will be searched for.

    Other letters can then be lowercased too, which is several times faster, as long as they remain
    non-ASCII. Only the Kelvin sign would not.
    """
    if not ascii_templates:
        return translate(text, string.ascii_uppercase, string.ascii_lowercase)
    text = replace(text, lit("\N{KELVIN SIGN}"), lit("\N{REPLACEMENT CHARACTER}"))
    # Without a collation the JVM locale would apply, and Turkish lowercases I to a dotless i.
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def _words(text: Column, ascii_templates: bool = False) -> Column:
    lowercased = _lowercase(text, ascii_templates)
    return regexp_extract_all(lowercased, lit(f"[^{_SEPARATORS}]+"), 0)


def _join_words(words: Column) -> Column:
    """Join words into a space-padded string so that phrases match on word boundaries."""
    return concat(lit(" "), array_join(words, " "), lit(" "))


def _count_words_before(padded_text: Column, phrase: Column) -> Column:
    """Count the words before the first occurrence of a space-padded phrase."""
    return (
        regexp_count(left(padded_text, F.position(phrase, padded_text)), lit(" ")) - 1
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    base_templates = [
        Template(label, phrase, (phrase,)) for phrase, label in BASE_PHRASES.items()
    ]
    templates_json = json.dumps(
        [
            {"template": i, "is_base": i < len(base_templates), **template._asdict()}
            for i, template in enumerate([*base_templates, *templates])
        ]
    )
    if len(templates_json) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"The templates of one scan may hold {MAX_TEMPLATE_BYTES} bytes at most"
        )
    fields = "template int, is_base boolean, label string, text string, key_phrases array<string>"
    has_phrases = forall(
        "key_phrases", lambda phrase: _join_words(col("wording")).contains(phrase)
    )
    is_valid = has_phrases & (size("key_phrases") > 0)
    error_message = concat("label", lit(" needs key phrases that are part of its text"))
    return (
        spark.range(1, numPartitions=1)
        .select(inline(from_json(lit(templates_json), f"array<struct<{fields}>>")))
        .withColumn("wording", _words(col("text")))
        .withColumn(
            "key_phrases",
            transform("key_phrases", lambda text: _join_words(_words(text))),
        )
        .filter(isnull(assert_true(is_valid, error_message)))
        .drop("text")
    )


def _build_inverted_index(templates: DataFrame, tokens: DataFrame) -> DataFrame:
    """Build ``(word, offset)`` postings for each template's rarest words, with the full template.

    The rarest word of the first key phrase is always indexed. Every match must contain that word,
    so indexing only rare words causes no false negatives.
    """
    postings = templates.select("*", posexplode("wording").alias("offset", "word"))
    vocabulary = postings.agg(collect_set("word")).first()[0]
    matched_terms = array_intersect(array_prepend("words", ""), lit(["", *vocabulary]))
    doc_frequencies = checkpoint(
        tokens.filter("place = 0")
        .select(explode(matched_terms).alias("word"))
        .groupBy("word")
        .count()
    )
    (num_documents,) = doc_frequencies.agg(zeroifnull(F.max("count"))).first()

    phrase = col("key_phrases")[0]
    in_phrase = (
        col("offset") - _count_words_before(_join_words(col("wording")), phrase)
    ).between(0, regexp_count(phrase, lit(" ")) - 2)
    template_window = Window.partitionBy("template")
    unbounded_window = template_window.orderBy("offset").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    idf_order = desc("idf"), "offset"
    return (
        postings.join(broadcast(doc_frequencies), "word", "left")
        .withColumn("idf", 1 + log((num_documents + 1) / (zeroifnull("count") + 1)))
        .withColumns(
            {
                "weights": collect_list("idf").over(unbounded_window),
                "rank": row_number().over(template_window.orderBy(*idf_order)),
                "rank_in_phrase": row_number().over(
                    template_window.orderBy(in_phrase.desc(), *idf_order)
                ),
            }
        )
        .filter((col("rank") <= INDEXED_WORDS) | (col("rank_in_phrase") == 1))
        .select(
            "word", "offset", "label", "is_base", "wording", "weights", "key_phrases"
        )
    )


def _verify_alignments(
    candidates: DataFrame, min_coverage: float, slop: int
) -> DataFrame:
    """Add a ``match`` column to each candidate alignment, null if verification fails.

    The document's ``words`` are first replaced by their count and the slice that the template
    spans, so the cost per candidate is independent of document length.
    """
    tolerance = when(col("is_base"), 0).otherwise(slop)
    start = col("place") - col("offset") - 1
    region_start = greatest(start - tolerance, lit(0))

    def slice_with_tolerance(
        words_col: str, position: Column, length: Column | int
    ) -> Column:
        slice_start = greatest(position - tolerance, lit(0))
        return F.slice(
            words_col,
            slice_start + 1,
            greatest(position + length + tolerance - slice_start, lit(0)),
        )

    def sum_weights(weights: Column) -> Column:
        return aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)

    def is_aligned(_: Column, offset: Column) -> Column:
        nearby_words = slice_with_tolerance("spanned", start - region_start + offset, 1)
        return array_contains(nearby_words, col("wording")[offset])

    region = col("region")
    coverage = col("coverage")
    match = struct(
        (
            region_start.cast("long")
            + _count_words_before(region, col("key_phrases")[0])
        ).alias("word"),
        "label",
        "is_base",
        when(col("is_base"), MENTION_SCORE).otherwise(coverage).alias("score"),
    )
    has_phrases = forall("key_phrases", lambda phrase: region.contains(phrase))
    matched_fraction = sum_weights(F.filter("weights", is_aligned)) / sum_weights(
        col("weights")
    )
    return (
        candidates.withColumn(
            "spanned", slice_with_tolerance("words", start, array_size("wording"))
        )
        .withColumn("n_words", size("words").cast("long"))
        .drop("words")
        .withColumn("region", _join_words(col("spanned")))
        .withColumn("coverage", when(has_phrases, matched_fraction))
        .withColumn("match", when(coverage >= min_coverage, match))
    )


def _deduplicate_matches(matches: Column) -> Column:
    """Deduplicate sorted matches that differ only in score, keeping the last (highest) one."""

    def is_last(match: Column, index: Column) -> Column:
        next_match = get(matches, index + 1)
        return ~match.dropFields("score").eqNullSafe(next_match.dropFields("score"))

    return F.filter(matches, is_last)
