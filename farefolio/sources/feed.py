"""Parsing and validation of untrusted JSON payloads in taxi meter trip messages."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    md5,
    when,
)

from farefolio.schema import TRIP_TYPES, to_ddl


class _FieldParser(NamedTuple):
    """Strict parsing rules for a field. In the SQL templates, ``{field}`` is the parsed value."""

    parse_as: str
    convert: str = "{field}"
    check: str = "true"


_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"

# from_json is strict about numbers, but coerces any value to a string and most strings to timestamps.
_FIELD_PARSERS = {
    "bigint": _FieldParser("bigint"),
    "double": _FieldParser("double", check="abs({field}) < double('infinity')"),
    "string": _FieldParser(
        "variant",
        convert="try_cast({field} AS string)",
        check="schema_of_variant({field}) IN ('STRING', 'VOID')",
    ),
    "timestamp_ntz": _FieldParser(
        "string",
        convert="try_cast({field} AS timestamp_ntz)",
        check="{field} RLIKE r'{time_format}' AND try_cast({field} AS timestamp_ntz) IS NOT NULL",
    ),
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``readable`` and the parsed trip columns to a batch or stream of messages.

    A payload is readable if it is a single JSON object whose trip fields are absent, null or of
    the expected type; other fields are ignored. The trip columns are null if the payload is
    unreadable or the message is voided.
    """
    parsed_types, select_exprs = {}, []
    checks = ["_json.corrupt IS NULL", "size(_json.trips) = 3"]
    checks += [f"get(_json.trips, {index})._seal = _seal" for index in (0, 2)]
    for name, sql_type in TRIP_TYPES.items():
        parser = _FIELD_PARSERS[sql_type]
        field = f"_trip.{name}"
        check = parser.check.format(field=field, time_format=_TIMESTAMP_PATTERN)
        parsed_types[name] = parser.parse_as
        checks.append(f"({field} IS NULL OR {check})")
        select_exprs.append(
            f"if(voided, NULL, {parser.convert.format(field=field)}) AS {name}"
        )

    # from_json ignores anything after the first value, so wrap the payload in an array between two
    # sentinels. They contain the payload's own hash, so it cannot close the array and forge one.
    sentinel = concat(lit('{"_seal":"'), "_seal", lit('"}'))
    envelope = from_json(
        concat(
            lit('{"trips":['),
            sentinel,
            lit(","),
            "payload",
            lit(","),
            sentinel,
            lit("]}"),
        ),
        f"trips array<struct<{to_ddl(parsed_types)}, _seal string>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    return (
        messages.withColumn("_seal", md5("payload"))
        .withColumn("_json", _prevent_inlining(envelope))
        .withColumn("_trip", get("_json.trips", 1))
        .withColumn(
            "_trip", _prevent_inlining(when(F.expr(" AND ".join(checks)), col("_trip")))
        )
        .selectExpr(*messages.columns, "_trip IS NOT NULL AS readable", *select_exprs)
    )


def _prevent_inlining(expr: Column) -> Column:
    """Wrap ``expr`` in a one-row generator so the optimizer cannot inline it into later filters."""
    return explode(array(expr))
