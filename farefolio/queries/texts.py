"""Text processing and word frequency queries over books and documents."""

from pyspark.sql import DataFrame, SparkSession

from farefolio.jobs.word_frequency import run_word_frequency
from farefolio.operators import words
from farefolio.plans import books, documents
from farefolio.queries.sql_terms import BODIES_CTE, BOOK_WORDS_CTE, IS_CONTENT_WORD_SQL
from farefolio.sources.parquet import read_table, table_path
from farefolio.workspace import new_scratch_path


def strip_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the publisher's header and licence footer from each book file."""
    return books.strip_boilerplate(read_table(spark, data_dir, "books"))


STRIP_BOILERPLATE_SQL = f"WITH {BODIES_CTE} SELECT file_id, body FROM bodies"


def book_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each book's body into numbered lines."""
    return books.book_lines(read_table(spark, data_dir, "books"))


BOOK_LINES_SQL = rf"""
WITH {BODIES_CTE},
pieces AS (
    SELECT file_id,
           regexp_split_to_array(body, '[\n\v\f\x1C-\x1E\x85\x{{2028}}\x{{2029}}]') AS lines
    FROM bodies
)
SELECT file_id, line_no, line
FROM (SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line,
             len(lines) AS last_no FROM pieces)
WHERE line_no < last_no OR line <> ''
"""


def book_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each book's body into words with their positions."""
    return books.book_tokens(read_table(spark, data_dir, "books"))


BOOK_TOKENS_SQL = (
    f"WITH {BOOK_WORDS_CTE} SELECT file_id, position, word FROM book_words"
)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word across all books."""
    return books.word_counts(read_table(spark, data_dir, "books"))


WORD_COUNTS_SQL = f"WITH {BOOK_WORDS_CTE} SELECT word, count(*) AS count FROM book_words GROUP BY word"


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact vocabulary size and total word count across all books."""
    return words.compute_corpus_stats(word_counts(spark, data_dir))


CORPUS_STATS_SQL = f"""
WITH {BOOK_WORDS_CTE}
SELECT count(DISTINCT word) AS distinct_words, count(*) AS total_words FROM book_words
"""


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vocabulary size and corpus coverage at power-of-two word frequency thresholds."""
    return words.compute_vocabulary_coverage(word_counts(spark, data_dir))


VOCABULARY_COVERAGE_SQL = f"""
WITH counts AS ({WORD_COUNTS_SQL})
SELECT min_count, count(*) AS words, 100 * sum(count) / (SELECT sum(count) FROM counts) AS text_pct
FROM (SELECT 1::BIGINT << range AS min_count FROM range(62)) JOIN counts ON count >= min_count
GROUP BY min_count HAVING min(count) < 2 * min_count
"""


def word_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word count job: return the top 20 content words and totals, also written as CSV."""
    return run_word_frequency(
        spark, table_path(data_dir, "books"), new_scratch_path(spark, "top-words")
    )


WORD_FREQUENCY_JOB_SQL = f"""
WITH counts AS ({WORD_COUNTS_SQL})
SELECT *, row_number() OVER (ORDER BY count DESC, word) AS position,
       (SELECT count(*) FROM counts) AS distinct_words,
       (SELECT CAST(sum(count) AS BIGINT) FROM counts) AS total_words
FROM counts WHERE {IS_CONTENT_WORD_SQL} QUALIFY position <= 20
"""


def book_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's top 20 content words, vocabulary size and total word count."""
    return books.book_top_words(read_table(spark, data_dir, "books"))


BOOK_TOP_WORDS_SQL = f"""
WITH {BOOK_WORDS_CTE},
counts AS (SELECT file_id, word, count(*) AS count FROM book_words GROUP BY ALL),
totals AS (
    SELECT file_id, count(DISTINCT word) AS distinct_words, count(*) AS total_words
    FROM book_words GROUP BY file_id
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY count DESC, word) AS position,
       word, count, distinct_words, total_words
FROM counts JOIN totals USING (file_id) WHERE {IS_CONTENT_WORD_SQL} QUALIFY position <= 20
"""


def count_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words whose counts differ between the first and last copy of each book."""
    return books.count_diff(read_table(spark, data_dir, "books"))


COUNT_DIFF_SQL = f"""
WITH {BOOK_WORDS_CTE},
first_copies AS (
    SELECT book_id, word, count(*) AS left_count FROM book_words
    WHERE file_id IN (SELECT min(file_id) FROM books GROUP BY book_id) GROUP BY ALL
),
last_copies AS (
    SELECT book_id, word, count(*) AS right_count FROM book_words
    WHERE file_id IN (SELECT max(file_id) FROM books GROUP BY book_id) GROUP BY ALL
)
SELECT book_id, word, left_count, right_count
FROM first_copies FULL JOIN last_copies USING (book_id, word)
WHERE left_count IS DISTINCT FROM right_count
"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent content words across all documents."""
    return documents.top_words(read_table(spark, data_dir, "documents"))


TOP_WORDS_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(lower(text), '[a-z'']+')) AS word FROM documents)
WHERE {IS_CONTENT_WORD_SQL} GROUP BY word ORDER BY count DESC, word LIMIT 20
"""


def top_words_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words per language, using Unicode-aware tokenization."""
    return documents.top_words_by_language(read_table(spark, data_dir, "documents"))


TOP_WORDS_BY_LANGUAGE_SQL = rf"""
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, word) AS position,
       word, count(*) AS count
FROM (SELECT lang, unnest(regexp_extract_all(lower(text), '[\pL'']+')) AS word FROM documents)
WHERE {IS_CONTENT_WORD_SQL} GROUP BY lang, word QUALIFY position <= 20
"""
