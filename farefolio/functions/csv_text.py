"""Strict single-line CSV parsing and missing-value handling."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, replace, when

# Strings that spreadsheet and DataFrame tools use to represent missing values.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Matches a double-quoted field (inner quotes doubled) or unquoted text up to the next comma.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|(?!")[^,]*+)'


def nullify_missing(text: Column) -> Column:
    """Replace exact matches of a missing-value token with null, leaving other values unchanged."""
    return when(~text.isin(*MISSING_VALUE_TOKENS), text)


def parse_csv_fields(line: Column | str, num_fields: int) -> list[Column]:
    """Parse a CSV line into unquoted fields, converting empty fields to null.

    All fields are null unless the line has exactly ``num_fields`` well-formed fields.
    ``from_csv`` is not used because it guesses how to interpret unclosed or unescaped quotes.
    """
    pattern = r"\A" + ",".join([_FIELD_PATTERN] * num_fields) + r"\z"
    return [
        _unquote(regexp_extract(line, pattern, group))
        for group in range(1, num_fields + 1)
    ]


def _unquote(field: Column) -> Column:
    unescaped = replace(regexp_extract(field, r'(?s)"(.*)"', 1), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unescaped).otherwise(field), lit(""))
