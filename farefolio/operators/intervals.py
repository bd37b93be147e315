"""Concurrency of overlapping time intervals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    desc,
    floor,
    hour,
    lit,
    minute,
    stack,
    to_date,
)

from farefolio.operators.joins import lookup_join
from farefolio.operators.top_k import first_per_group
from farefolio.workspace import checkpoint

SLOT_MINUTES = 2


def compute_daily_peak_concurrency(
    intervals_df: DataFrame, start_col: str, end_col: str, days_df: DataFrame
) -> DataFrame:
    """Return ``(day, peak, peak_at)`` for each date in the ``day`` column of ``days_df``.

    ``peak`` is the day's maximum number of concurrent intervals, and ``peak_at`` is when it is
    first reached. Intervals are half-open: ``[start, end)``.

    Uses a sweep line: concurrency is a running sum of +1 at each start and -1 at each end, so cost
    is independent of interval length. To avoid sorting all events, a first pass counts them per
    time slot of a few minutes. This prunes most slots, and a second pass sorts the events within
    each remaining slot.
    """
    events_df = (
        intervals_df.select(
            stack(lit(2), start_col, lit(1), end_col, lit(-1)).alias("at", "change")
        )
        .withColumn("at", col("at").cast("timestamp_ntz"))
        .withColumn("day", to_date("at"))
        .withColumn("slot", floor((hour("at") * 60 + minute("at")) / SLOT_MINUTES))
    )
    slots_df = checkpoint(
        events_df.groupBy("day", "slot").agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("starts")
        )
    )

    # Concurrency is relative to the previous day's closing count, which is added at the end.
    slot_window = Window.partitionBy("day", "slot").orderBy("at")
    midnight_events_df = days_df.selectExpr(
        "day",
        "0 AS slot",
        "0 AS opening",
        "CAST(day AS timestamp_ntz) AS at",
        "0 AS change",
    )
    concurrency_df = (
        lookup_join(
            events_df, _find_candidate_peak_slots(slots_df), ["day", "slot"], "inner"
        )
        .unionByName(midnight_events_df)
        .groupBy("day", "slot", "opening", "at")
        .agg(F.sum("change").alias("change"))
        .withColumn("level", col("opening") + F.sum("change").over(slot_window))
    )
    return (
        first_per_group(concurrency_df, ["day"], [desc("level"), asc("at")])
        .join(_count_open_at_day_start(slots_df, days_df), "day")
        .selectExpr("day", "carried + level AS peak", "at AS peak_at")
    )


def _find_candidate_peak_slots(slots_df: DataFrame) -> DataFrame:
    """Return the slots that may contain the daily peak, with their opening concurrency.

    A slot's concurrency is at most its opening count plus its starts, and the peak is at least the
    highest closing count. The first slot is always kept, as it determines concurrency at midnight.
    """
    day_window = Window.partitionBy("day")
    return (
        slots_df.withColumn("closing", F.sum("change").over(day_window.orderBy("slot")))
        .withColumn("opening", col("closing") - col("change"))
        .withColumn("reached", F.max("closing").over(day_window))
        .filter("opening + starts >= reached OR slot = 0")
        .select("day", "slot", "opening")
    )


def _count_open_at_day_start(slots_df: DataFrame, days_df: DataFrame) -> DataFrame:
    """For each day in ``days_df``, count the intervals still open from the previous day."""
    # The unpartitioned window is safe: it has one row per day, regardless of the interval count.
    carryover = F.sum("change").over(Window.orderBy("day")) - col("change")
    return (
        slots_df.selectExpr("day", "change", "false AS wanted")
        .unionByName(days_df.selectExpr("day", "0 AS change", "true AS wanted"))
        .groupBy("day")
        .agg(F.sum("change").alias("change"), F.max("wanted").alias("wanted"))
        .withColumn("carried", carryover)
        .filter("wanted")
        .select("day", "carried")
    )
