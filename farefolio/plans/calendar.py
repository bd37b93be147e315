"""Date spine for the period covered by a set of monthly files.

Time series reports use this spine instead of the observed pickup dates, so days without trips
appear as zeros and a meter clock that is years off does not extend the report's date range.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, last_day, sequence, trunc

from farefolio.functions.clock import timestamp_at_hour, explode_hours_of_day


def build_date_spine(trips: DataFrame) -> DataFrame:
    """Return one ``day`` row for every date of the months in ``file_month``."""
    return (
        trips.select("file_month")
        .distinct()
        .select(trunc("file_month", "month").alias("month"))
        .distinct()
        .select(explode(sequence("month", last_day("month"))).alias("day"))
    )


def clock_hours(date_spine: DataFrame) -> DataFrame:
    """Expand each day into 24 rows, adding the ``hour`` of day and its ``hour_start`` timestamp."""
    return date_spine.withColumn("hour", explode_hours_of_day()).withColumn(
        "hour_start", timestamp_at_hour(col("day"), col("hour"))
    )
