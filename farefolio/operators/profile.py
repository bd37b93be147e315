"""Table profiling. Each profile takes a single pass and unpivots only after aggregating."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnull,
    lit,
    map_from_arrays,
    struct,
    when,
)

from farefolio.schema import quoted


def build_label_map(values: Mapping[str, Column]) -> Column:
    """Build a label-to-value map column that preserves the input order when exploded."""
    return map_from_arrays(lit(list(values)), array(*values.values()))


def unpivot_aggregates(
    df: DataFrame, aggregates: Mapping[str, Column], label_col: str, value_col: str
) -> DataFrame:
    """Return one ``(label_col, value_col)`` row per global aggregate, in the order given."""
    aggregated_df = df.agg(build_label_map(aggregates).alias("figures"))
    return aggregated_df.select(explode("figures").alias(label_col, value_col))


def profile_table(df: DataFrame) -> DataFrame:
    """Return ``(column, type, rows)``: each column's name and type, and the table's row count."""
    column_types = build_label_map(
        {name: lit(sql_type) for name, sql_type in df.dtypes}
    )
    row_count_df = df.agg(count("*").alias("rows"))
    return row_count_df.select(explode(column_types).alias("column", "type"), "rows")


def null_count_aggregates(columns: Sequence[str]) -> dict[str, Column]:
    """Build a null-count aggregate expression for each column."""
    return {name: count_if(isnull(quoted(name))) for name in columns}


def null_counts(df: DataFrame) -> DataFrame:
    """``(column, nulls)`` in schema order. NaN and empty text are values, not nulls."""
    return unpivot_aggregates(df, null_count_aggregates(df.columns), "column", "nulls")


def count_null_patterns(df: DataFrame) -> DataFrame:
    """Return ``(null_columns, rows)``: the row count for each combination of null columns.

    ``null_columns`` is an empty string for rows without nulls.
    """
    null_col_names = [
        when(col(f"_{index}"), name) for index, name in enumerate(df.columns)
    ]
    null_flags = [
        isnull(quoted(name)).alias(f"_{index}") for index, name in enumerate(df.columns)
    ]
    counts_df = df.groupBy(*null_flags).agg(count("*").alias("rows"))
    return counts_df.select(
        concat_ws(",", *null_col_names).alias("null_columns"), "rows"
    )


def summarize_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute counts, min, max and mean per group for each numeric column in ``measures``."""

    def build_summary(name: str) -> Column:
        value = col(quoted(name)).cast("double")
        return struct(
            count(value).alias("filled"),
            count_if(value == 0).alias("zeros"),
            count_if(value < 0).alias("negatives"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
        )

    return (
        df.groupBy(*keys)
        .agg(
            build_label_map({name: build_summary(name) for name in measures}).alias(
                "measures"
            )
        )
        .select(*keys, explode("measures").alias("measure", "statistics"))
        .select(*keys, "measure", "statistics.*")
    )
