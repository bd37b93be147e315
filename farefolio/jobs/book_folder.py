"""Load a directory of downloaded plain-text books into a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from farefolio.sources.parquet import write_parquet
from farefolio.sources.text import list_empty_text_files, read_text_files

# Captures the id at the end of the file stem: ``11.txt``, ``-11.txt``, ``book-11.txt``.
FILE_ID_PATTERN = r"((?:(?<=/)-)?\d+)[^\d/]*$"


def load_book_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    id_pattern: str = FILE_ID_PATTERN,
) -> DataFrame:
    """Overwrite ``<output_dir>/books/`` with one ``(file_id, text)`` row per file.

    ``text`` is the full file content, with any leading BOM stripped and line endings normalized
    to LF. Empty files produce an empty string. ``file_id`` is the first capture group of
    ``id_pattern`` in the file path, or null if there is no match.
    """
    texts = read_text_files(spark, input_dir).unionByName(
        list_empty_text_files(spark, input_dir)
    )
    file_id = regexp_extract("path", id_pattern, 1).try_cast("bigint")
    return write_parquet(
        texts.select(file_id.alias("file_id"), "text"), f"{output_dir}/books"
    )
