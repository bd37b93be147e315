"""Convert document tables between the caller's schema and the internal schema used by operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    length,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from farefolio.llm.tasks import limit_arrow_batch_size
from farefolio.operators.partitioning import spread

# Composite key used to identify and sort documents. Neither column is ever null.
DOCUMENT_KEY = ("sort_id", "text_id")
MAX_SORT_ID = 2**63 - 1


def with_document_key(documents_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, non-null ``text``, the ``DOCUMENT_KEY`` columns and the input ``row``.

    Nesting the input columns in the ``row`` struct avoids name collisions with an operator's own
    columns. Small inputs are repartitioned across all cores.
    """
    limit_arrow_batch_size(documents_df.sparkSession)
    doc_id = col("doc_id").cast("long")
    text = coalesce(col("text").cast("string"), lit(""))
    return spread(documents_df).select(
        doc_id.alias("doc_id"),
        text.alias("text"),
        coalesce(doc_id, lit(MAX_SORT_ID)).alias("sort_id"),
        xxhash64(text).alias("text_id"),
        struct("*").alias("row"),
    )


def replace_text(df: DataFrame, new_text: Column) -> DataFrame:
    """Restore the original rows from ``with_document_key`` output, replacing their ``text``.

    ``n_chars`` is recomputed if present. Rows with unchanged text are returned as is, including
    nulls. Rows that the change leaves empty or whitespace-only are dropped.
    """
    df = df.select("row", "text", new_text.alias("new_text"))
    updated_row = col("row").withField("text", col("new_text"))
    row_schema = df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        updated_row = updated_row.withField(
            "n_chars", length("new_text").cast(row_schema["n_chars"].dataType)
        )
    is_unchanged = col("new_text") == col("text")
    row = when(is_unchanged, col("row")).otherwise(updated_row)
    return df.select(
        inline(when(is_unchanged | col("new_text").rlike(r"\S"), array(row)))
    )


def explode_copies(df: DataFrame) -> DataFrame:
    """Replicate each row ``copies`` times and drop the ``copies`` column."""
    exploded_df = df.withColumn("copies", explode(sequence(lit(1), "copies")))
    return exploded_df.drop("copies")
