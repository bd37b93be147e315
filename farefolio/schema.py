"""Column names and schemas of the input tables."""

from collections.abc import Mapping

PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"
ROUTE_COLUMNS = ("pulocationid", "dolocationid")

# Trip columns and their SQL types, in source file order.
TRIP_TYPES = {
    "vendorid": "bigint",
    PICKUP_TIME: "timestamp_ntz",
    DROPOFF_TIME: "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "ratecodeid": "bigint",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
}
TRIP_COLUMNS = tuple(TRIP_TYPES)

# The amounts that should add up to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items())


def quoted(name: str) -> str:
    """Quote a column name so that its dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


TRIP_FIELDS_DDL = to_ddl(TRIP_TYPES)
TRIPS_SCHEMA = f"{TRIP_FIELDS_DDL}, file_month date"
ZONES_SCHEMA = "locationid bigint, borough string, zone string, service_zone string"
ZONE_TEXT_COLUMNS = ("borough", "zone", "service_zone")
BOOKS_SCHEMA = "file_id bigint, book_id bigint, text string"
FEED_SCHEMA = (
    "message_id bigint, trip_id bigint, revision int, voided boolean, "
    "sent_at timestamp_ntz, received_at timestamp_ntz, payload string"
)
