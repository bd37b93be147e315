"""Anomaly detection for trips that pass all cleaning rules."""

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    hour,
    isnull,
    least,
    lit,
    log,
    log1p,
    log2,
    rint,
    signum,
    sqrt,
    stack,
    struct,
    xxhash64,
)

from farefolio.functions.trips import trip_minutes
from farefolio.operators.joins import lookup_join
from farefolio.operators.ranks import nearest_rank, compute_order_statistics, with_rank
from farefolio.schema import DROPOFF_TIME, PICKUP_TIME, ROUTE_COLUMNS
from farefolio.workspace import checkpoint

MIN_PEERS = 20
# Peer statistics use values quantized to this many steps per unit, so they pre-aggregate well.
_STEPS = 50
# Interdecile range of a normal distribution, in standard deviations.
_NORMAL_DECILE_RANGE = 2.563

_OUTPUT_COLUMNS = (
    PICKUP_TIME,
    DROPOFF_TIME,
    *ROUTE_COLUMNS,
    "ratecodeid",
    "payment_type",
    "trip_distance",
    "fare_amount",
    "tip_amount",
)


class AnomalyMetric(NamedTuple):
    """A log-scale metric and the grouping keys that define its peer groups.

    ``min_spread`` is a lower bound on the spread. It prevents inflated z-scores in groups with
    near-zero variance, such as flat-fare trips.
    """

    name: str
    measure: Column
    peers: list[Column | str]
    min_spread: float

    @property
    def peer_key(self) -> Column:
        return xxhash64(*(coalesce(key, lit(-1)) for key in self.peers))


def anomaly_metrics() -> list[AnomalyMetric]:
    """Return metrics for fare per mile, minutes per mile, route distance and tip-to-fare ratio."""
    miles = col("trip_distance")
    fare = col("fare_amount")
    distance_bucket = greatest(least(floor(log2(miles) * 2), lit(8)), lit(-4))
    tip_ratio = col("tip_amount") / fare
    return [
        AnomalyMetric("fare", log(fare / miles), ["ratecodeid", distance_bucket], 0.15),
        AnomalyMetric(
            "duration",
            log((trip_minutes() + 0.1) / miles),
            [distance_bucket, floor(hour(PICKUP_TIME) / 3)],
            0.25,
        ),
        AnomalyMetric("distance", log(miles), list(ROUTE_COLUMNS), 0.25),
        AnomalyMetric(
            "tip", signum(tip_ratio) * log1p(F.abs(tip_ratio)), ["payment_type"], 0.1
        ),
    ]


def anomaly_scores(cleaned_trips: DataFrame) -> DataFrame:
    """Return each trip with a robust z-score per metric, a ``score`` and a ``main_aspect``.

    ``score`` is the L2 norm of the z-scores, and ``main_aspect`` names the most extreme one.
    Z-scores are centred on the peer group's median and scaled by its spread, which is estimated
    from the interdecile range so that outliers do not inflate it. Trips in small peer groups fall
    back to global statistics.
    """
    metrics = anomaly_metrics()
    trip_metrics = cleaned_trips.select(
        *_OUTPUT_COLUMNS,
        *(metric.measure.alias(f"{metric.name}_measure") for metric in metrics),
        *(metric.peer_key.alias(f"{metric.name}_peers") for metric in metrics),
    )
    stats = _compute_peer_stats(trip_metrics, [metric.name for metric in metrics])
    global_stats = {
        row.aspect: row.asDict() for row in stats.filter(isnull("peers")).collect()
    }

    for index, metric in enumerate(metrics):
        name, min_spread = metric.name, lit(metric.min_spread)
        peer_stats = stats.filter(col("aspect") == index).select(
            col("peers").alias(f"{name}_peers"), "centre", "spread"
        )
        centre, spread = (
            coalesce(column, lit(global_stats.get(index, {}).get(column)))
            for column in ("centre", "spread")
        )
        z_score = (col(f"{name}_measure") - centre) / greatest(spread, min_spread)
        trip_metrics = (
            lookup_join(trip_metrics, peer_stats, [f"{name}_peers"])
            .withColumn(f"{name}_z", coalesce(z_score, lit(0.0)))
            .drop("centre", "spread")
        )

    z_scores = {metric.name: col(f"{metric.name}_z") for metric in metrics}
    magnitudes = [
        struct(F.abs(z), lit(name).alias("name")) for name, z in z_scores.items()
    ]
    return trip_metrics.select(
        sqrt(reduce(operator.add, (z * z for z in z_scores.values()))).alias("score"),
        greatest(*magnitudes)["name"].alias("main_aspect"),
        *_OUTPUT_COLUMNS,
        *z_scores.values(),
    )


def suspicious_trips(cleaned_trips: DataFrame, min_score: float = 5.0) -> DataFrame:
    """Return trips scoring above ``min_score`` with their ``rank``, highest score first."""
    anomalies = anomaly_scores(cleaned_trips).filter(col("score") > min_score)
    return (
        with_rank(anomalies, "score").select("rank", *anomalies.columns).orderBy("rank")
    )


def _compute_peer_stats(trip_metrics: DataFrame, names: list[str]) -> DataFrame:
    """Return ``(aspect, peers, centre, spread)`` for groups of at least ``MIN_PEERS`` values.

    Rows with null ``peers`` hold the global statistics.
    """
    exprs = []
    for index, name in enumerate(names):
        quantized = rint(col(f"{name}_measure") * _STEPS) / _STEPS
        exprs += [lit(index), f"{name}_peers", quantized]
    histograms = (
        trip_metrics.select(
            stack(lit(len(names)), *exprs).alias("aspect", "peers", "value")
        )
        .groupBy("aspect", "peers", "value")
        .count()
        .withColumn("peers", explode(array("peers", lit(None))))
    )
    deciles = compute_order_statistics(
        histograms,
        ["aspect", "peers"],
        "value",
        {
            "low": nearest_rank(1, 10),
            "centre": nearest_rank(1, 2),
            "high": nearest_rank(9, 10),
        },
        frequency="count",
    )
    spread = (col("high") - col("low")) / _NORMAL_DECILE_RANGE
    return checkpoint(
        deciles.filter(isnull("peers") | (col("values") >= MIN_PEERS)).select(
            "aspect", "peers", "centre", spread.alias("spread")
        )
    )
