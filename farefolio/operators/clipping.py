"""Sigma clipping: iteratively remove each group's outliers until convergence."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from farefolio.workspace import checkpoint

# Keep values exactly on a bound, even if floating-point error puts them slightly outside it.
_LIMIT_TOLERANCE = 1 + 1e-10
# Variance loses too much precision when centred over this many standard deviations from the mean.
_MAX_CENTRE_DRIFT = 100


@dataclass
class _ClipRange:
    """A group's current clipping bounds and the centre used to compute its moments."""

    low: float = -math.inf
    high: float = math.inf
    centre: float = 0.0
    settled: bool = False

    def tighten(self, moments: Row, sigmas: float) -> None:
        """Run one clipping iteration, given the moments of the values currently in range."""
        stddev = math.sqrt(
            max(moments.squared_drift - moments.drift * moments.drift, 0.0)
        )
        previous_centre, self.centre = self.centre, self.centre + moments.drift
        if moments.least == moments.most or not math.isfinite(stddev):
            self.settled = True
        elif (
            abs(moments.drift) <= _MAX_CENTRE_DRIFT * stddev
            or self.centre == previous_centre
        ):
            half_width = sigmas * stddev * _LIMIT_TOLERANCE
            self.low = max(self.low, self.centre - half_width)
            self.high = min(self.high, self.centre + half_width)
            self.settled = self.low <= moments.least and moments.most <= self.high


def sigma_clip(
    df: DataFrame,
    key: str,
    n_groups: int,
    value: str,
    sums: Sequence[str] = (),
    sigmas: float = 3,
) -> DataFrame:
    """Return ``(key, value, rows, *sums, kept)`` for each distinct value in each group.

    Values more than ``sigmas`` population standard deviations from the mean of the remaining
    values are clipped iteratively until convergence. ``key`` must be an integer column with values
    in ``[0, n_groups)``, such as the hour of day.

    The input is scanned once and pre-aggregated into counts per distinct value. A group's retained
    values always form a contiguous range, so each iteration only aggregates those counts into one
    row per unconverged group.
    """
    value_counts = checkpoint(
        df.groupBy(key, value).agg(
            count("*").alias("rows"), *(F.sum(name).alias(name) for name in sums)
        )
    )
    ranges = [_ClipRange() for _ in range(n_groups)]

    def lookup_sql(group_values: Iterable[float]) -> str:
        return f"CAST(split('{','.join(map(repr, group_values))}', ',') AS array<double>)[{key}]"

    def in_range() -> Column:
        low = lookup_sql(r.low for r in ranges)
        high = lookup_sql(r.high for r in ranges)
        return expr(f"{value} >= {low} AND {value} <= {high}")

    weight, deviation = col("rows"), col("drift")
    aggregates = [
        (F.sum(weight * deviation) / F.sum(weight)).alias("drift"),
        (F.sum(weight * deviation * deviation) / F.sum(weight)).alias("squared_drift"),
        F.min(value).alias("least"),
        F.max(value).alias("most"),
    ]
    active_groups = set(range(n_groups))
    while active_groups:
        centred_value = expr(f"{value} - {lookup_sql(r.centre for r in ranges)}")
        is_active = expr(
            f"{lookup_sql(float(i in active_groups) for i in range(n_groups))} > 0"
        )
        inliers = value_counts.filter(is_active & in_range()).withColumn(
            "drift", centred_value
        )
        active_groups = set()
        for moments in inliers.groupBy(key).agg(*aggregates).collect():
            clip_range = ranges[moments[key]]
            clip_range.tighten(moments, sigmas)
            if not clip_range.settled:
                active_groups.add(moments[key])
    return value_counts.withColumn("kept", in_range())
