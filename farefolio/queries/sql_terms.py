"""DuckDB SQL fragments, mostly CTEs, shared across queries."""

from farefolio.functions.text import STOP_WORDS
from farefolio.functions.trips import PAYMENT_NAMES
from farefolio.schema import DROPOFF_TIME, PICKUP_TIME, TRIP_TYPES


def to_cents_sql(amount: str) -> str:
    """Return a SQL expression that converts ``amount`` to integer cents."""
    return f"CAST(round(CAST({amount} AS DECIMAL(18, 6)) * 100) AS BIGINT)"


IS_CLEAN_SQL = f"fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0 AND {DROPOFF_TIME} >= {PICKUP_TIME}"

_PAYMENT_CASES_SQL = " ".join(
    f"WHEN {code} THEN '{name}'" for code, name in PAYMENT_NAMES.items()
)

CLEAN_CTE = f"""
clean AS (
    SELECT *,
           hour({PICKUP_TIME}) AS pickup_hour,
           strftime({PICKUP_TIME}, '%a') AS pickup_day,
           CAST({PICKUP_TIME} AS DATE) AS pickup_date,
           CASE payment_type {_PAYMENT_CASES_SQL} ELSE 'Other' END AS payment,
           tip_amount / fare_amount * 100 AS tip_pct,
           (epoch_us({DROPOFF_TIME}) - epoch_us({PICKUP_TIME})) / 60e6 AS minutes
    FROM trips
    WHERE {IS_CLEAN_SQL}
)"""

CALENDAR_CTE = """
calendar AS (
    SELECT unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT date_trunc('month', file_month) AS first_day FROM trips)
),
clock_hours AS (
    SELECT day + to_hours(unnest(range(24))) AS hour_start FROM calendar
)"""

OUTCOME_SQL = f"""
CASE WHEN (fare_amount > 0) IS NOT TRUE THEN 'fare'
     WHEN (trip_distance > 0) IS NOT TRUE THEN 'distance'
     WHEN (passenger_count > 0) IS NOT TRUE THEN 'passengers'
     WHEN ({DROPOFF_TIME} >= {PICKUP_TIME}) IS NOT TRUE THEN 'times'
     ELSE 'clean' END"""

BODIES_CTE = r"""
normalized AS (
    SELECT file_id, book_id,
           regexp_replace(regexp_replace(text, '^\x{FEFF}', ''), '\r\n?', chr(10), 'g') AS text
    FROM books
),
marked AS (
    SELECT *,
           length(regexp_extract(text, '(?s)^.*?\*\*\* ?START OF.*?\*\*\*')) AS header_length,
           length(regexp_extract(text, '(?s)^(.*?)\*\*\* ?END OF', 1)) AS footer_offset
    FROM normalized
),
bodies AS (
    SELECT file_id, book_id,
           CASE WHEN header_length > 0 AND regexp_matches(text, '\*\*\* ?END OF')
                THEN substring(text, header_length + 1, greatest(footer_offset - header_length, 0))
                ELSE text END AS body
    FROM marked
)"""

BOOK_WORDS_CTE = f"""{BODIES_CTE},
book_words AS (
    SELECT file_id, book_id, unnest(words) AS word, generate_subscripts(words, 1) AS position
    FROM (SELECT file_id, book_id, regexp_extract_all(lower(body), '[a-z'']+') AS words FROM bodies)
)"""

IS_CONTENT_WORD_SQL = f"length(word) > 1 AND word NOT IN {STOP_WORDS}"

_JSON_TYPES = {
    "bigint": "'BIGINT', 'UBIGINT'",
    "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "string": "'VARCHAR'",
    "timestamp_ntz": "'VARCHAR'",
}
_FIELD_CAST_EXPRS = {
    name: f"TRY_CAST((trip ->> '$.{name}') AS {sql_type.removesuffix('_ntz')})"
    for name, sql_type in TRIP_TYPES.items()
}
_FIELDS_VALID_SQL = " AND ".join(
    f"(coalesce(json_type(trip, '$.{name}'), 'NULL') = 'NULL' OR json_type(trip, '$.{name}')"
    f" IN ({_JSON_TYPES[TRIP_TYPES[name]]}) AND {cast_expr} IS NOT NULL)"
    for name, cast_expr in _FIELD_CAST_EXPRS.items()
)
_PARSED_FIELDS_SQL = ", ".join(
    f"CASE WHEN readable AND NOT voided THEN {cast_expr} END AS {name}"
    for name, cast_expr in _FIELD_CAST_EXPRS.items()
)

MESSAGES_CTE = f"""
payloads AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS trip FROM trip_feed
),
judged AS MATERIALIZED (
    SELECT *, (json_type(trip) = 'OBJECT' AND {_FIELDS_VALID_SQL}) IS TRUE AS readable FROM payloads
),
messages AS MATERIALIZED (
    SELECT DISTINCT message_id, trip_id, revision, voided, received_at, readable, {_PARSED_FIELDS_SQL}
    FROM judged
)"""

CURRENT_TRIPS_CTE = f"""{MESSAGES_CTE},
current_trips AS (
    SELECT * FROM messages
    WHERE trip_id IS NOT NULL AND (voided OR readable)
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY revision DESC, message_id DESC) = 1
        AND NOT voided
)"""
