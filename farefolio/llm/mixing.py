"""Mix sources to target weights with Pfair scheduling, using only DataFrame operations.

Each source's documents are shuffled, repeated as needed, and split into fixed-size blocks. For a
source of weight w, block j (zero-based) is released at slot floor(j / w) and is due before slot
ceil((j + 1) / w). Each slot is assigned to the released block with the earliest deadline. After any
t slots, each source's block count then differs from w * t by less than one (Baruah, Cohen, Plaxton
and Varvel, 1996).

With integer weights, the schedule is periodic and the period is their sum. Only one period is
computed slot by slot; each document's position is then derived with arithmetic and a join.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode_outer,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from farefolio.functions.money import integer_divide
from farefolio.operators.joins import null_safe_join
from farefolio.workspace import checkpoint

BLOCK_DOCUMENTS = 8
# Limit the cost of scheduling one period and the size of the broadcast quota and schedule tables.
MAX_SOURCES = 2_000
MAX_PERIOD = 100_000
# Rows are indexed in buckets of at most roughly this size, so no task sorts an entire source.
ROWS_PER_RANGE = 250_000
MIN_RANGES = 1024
# Repetitions of a document beyond this many epochs are generated by other tasks to avoid skew.
EPOCHS_PER_BATCH = 10_000

Weights = Mapping[str | None, int]


def temperature_weights(
    documents: DataFrame, exponent: float = 0.5, resolution: int = 1000
) -> dict[str | None, int]:
    """Compute weights proportional to each source's row count raised to ``exponent``.

    An exponent below 1 upsamples small sources. The weights are positive integers that sum to
    approximately ``resolution``. Null is treated as a regular source.
    """
    source_counts = (
        documents.groupBy(col("source").cast("string")).count().take(MAX_SOURCES + 1)
    )
    if len(source_counts) > MAX_SOURCES:
        raise ValueError(f"Group the documents into at most {MAX_SOURCES} sources")
    total = math.fsum(count**exponent for _, count in source_counts)
    return {
        source: max(1, round(resolution * count**exponent / total))
        for source, count in source_counts
    }


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    block_documents: int = BLOCK_DOCUMENTS,
    slots: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Interleave documents so that each ``source`` gets its target share of any range of blocks.

    ``weights`` are integers, and a source's share is its weight divided by their sum. The mix is
    ``slots`` blocks long and defaults to the combined size of the weighted sources. An exhausted
    source starts its next ``epoch`` within the same block, so only the final block can be partial,
    positions are contiguous, and the shares apply to documents as well as blocks.

    Returns one row per document occurrence, with its ``source``, the source's ``target_share``, the
    ``epoch``, the source's ``block`` with its ``release``, ``deadline`` and ``slot``, the
    ``position`` to sort the mix by, and the full input row as ``document``. An unused document,
    whose source has no weight or more rows than its quota, has one row with a null position.

    Null is treated as a regular source, and weights for sources without documents are ignored.
    Shares count rows, regardless of whether the text is null, empty or long. Duplicate rows count
    separately, and rows with a duplicate or null id are ordered by their remaining columns.
    """
    _validate_mix_args(weights, block_documents)
    source = col("source").cast("string")
    weighted_df = documents.filter(source.isin(list(weights)) | source.isNull())
    source_counts = dict(weighted_df.groupBy(source).count().collect())
    shares = _reduce_weights(
        {name: weights[name] for name in source_counts if weights.get(name)}
    )
    period = sum(shares.values()) or 1
    total_rows = (
        sum(source_counts[name] for name in shares)
        if slots is None
        else slots * block_documents
    )
    max_epochs = max(
        (total_rows * shares[name] / period / source_counts[name] for name in shares),
        default=0,
    )

    schedule_df = _build_period_schedule(documents.sparkSession, shares)
    quotas_df = _compute_quotas(schedule_df, period, total_rows, block_documents)
    indexed_df = null_safe_join(
        _with_shuffled_index(documents, seed), broadcast(quotas_df), ["source"], "left"
    )

    weight, block = col("weight"), col("block")
    sample_index = col("epoch") * col("source_size") + col("number")
    samples_df = (
        _explode_epochs(indexed_df, spread=max_epochs > EPOCHS_PER_BATCH)
        .withColumn("block", integer_divide(sample_index, block_documents))
        .withColumn("turn", block % weight)
    )
    slot = integer_divide(block, weight) * period + col("turn_slot")
    return null_safe_join(
        samples_df, broadcast(schedule_df), ["source", "turn"], "left"
    ).select(
        "source",
        (zeroifnull(weight) / period).alias("target_share"),
        "epoch",
        "block",
        _release_slot(block, weight, period).alias("release"),
        _deadline_slot(block, weight, period).alias("deadline"),
        slot.alias("slot"),
        (slot * block_documents + sample_index % block_documents).alias("position"),
        "document",
    )


def _validate_mix_args(weights: Weights, block_documents: int) -> None:
    if block_documents < 1:
        raise ValueError("A block must hold at least one document")
    if not all(isinstance(weight, int) and weight >= 0 for weight in weights.values()):
        raise ValueError("Weights must be whole numbers, such as parts per thousand")
    if len(weights) > MAX_SOURCES or sum(weights.values()) > MAX_PERIOD:
        raise ValueError(
            f"At most {MAX_SOURCES} weights may add up to at most {MAX_PERIOD}"
        )


def _reduce_weights(weights: Weights) -> dict[str | None, int]:
    """Divide the weights by their GCD to minimize the period, and sort them by source name."""
    divisor = math.gcd(*weights.values())
    names = sorted(weights, key=lambda name: (name is None, name))
    return {name: weights[name] // divisor for name in names}


def _release_slot(block: Column, weight: Column, period: int) -> Column:
    return integer_divide(block * period, weight)


def _deadline_slot(block: Column, weight: Column, period: int) -> Column:
    return integer_divide((block + 1) * period + weight - 1, weight)


def _build_period_schedule(spark: SparkSession, shares: Weights) -> DataFrame:
    """Build one period's schedule, mapping each ``source`` and ``turn`` to a ``turn_slot``.

    The accumulator holds the slots assigned to each source. Source order breaks deadline ties.
    """
    period = sum(shares.values())
    names = lit(list(shares)).cast("array<string>")
    weights = lit(list(shares.values())).cast("array<bigint>")

    def assign_slot(assignments: Column, slot: Column) -> Column:
        def get_priority(source_slots: Column, source_index: Column) -> Column:
            block = size(source_slots).cast("long")
            weight = weights[source_index]
            priority = (
                _deadline_slot(block, weight, period) * len(shares) + source_index
            )
            return when(_release_slot(block, weight, period) <= slot, priority)

        def update_assignments(acc: Column, selected_index: Column) -> Column:
            def append_if_selected(
                source_slots: Column, source_index: Column
            ) -> Column:
                return when(
                    source_index == selected_index, array_append(source_slots, slot)
                ).otherwise(source_slots)

            return transform(acc, append_if_selected)

        # Aggregating over a one-element array binds the index, so it is not recomputed per source.
        selected_index = array_min(transform(assignments, get_priority)) % len(shares)
        return aggregate(array(selected_index), assignments, update_assignments)

    all_slots = F.slice(sequence(lit(0), lit(period)), 1, period)
    empty_assignments = array_repeat(array(), len(shares)).cast("array<array<int>>")
    assignments = aggregate(all_slots, empty_assignments, assign_slot)
    return checkpoint(
        spark.range(1, numPartitions=1)
        .select(posexplode(assignments).alias("number", "slots"))
        .select(
            get(names, "number").alias("source"),
            posexplode("slots").alias("turn", "turn_slot"),
        )
    )


def _compute_quotas(
    schedule_df: DataFrame, period: int, total_rows: int, block_documents: int
) -> DataFrame:
    """Compute the ``weight`` of each ``source`` and its ``quota`` of the first ``total_rows``."""
    full_periods, remainder = divmod(total_rows, period * block_documents)
    remaining_rows = remainder - col("turn_slot").cast("long") * block_documents
    last_period_rows = least(greatest(remaining_rows, lit(0)), lit(block_documents))
    return schedule_df.groupBy("source").agg(
        F.count("*").alias("weight"),
        F.sum(full_periods * block_documents + last_period_rows).alias("quota"),
    )


def _explode_epochs(indexed_df: DataFrame, spread: bool) -> DataFrame:
    """Emit each row once per ``epoch`` within the quota, or once with a null epoch if it is unused.

    Epochs are generated in batches of ``EPOCHS_PER_BATCH``. With ``spread``, all batches after a
    document's first are repartitioned to avoid skew from a small, heavily weighted source.
    """
    row_index = col("number")
    quota = col("quota")
    epoch = col("epoch")
    last_epoch = integer_divide(quota - 1 - row_index, col("source_size"))
    batch_starts = when(
        row_index < quota, sequence(lit(0), last_epoch, lit(EPOCHS_PER_BATCH))
    )
    batches_df = indexed_df.withColumn("epoch", explode_outer(batch_starts))
    if spread:
        num_partitions = indexed_df.sparkSession.sparkContext.defaultParallelism
        later_batches_df = batches_df.filter(epoch > 0).repartition(
            num_partitions, "source", "number", "epoch"
        )
        batches_df = batches_df.filter(zeroifnull(epoch) == 0).union(later_batches_df)
    epochs = sequence(epoch, least(epoch + (EPOCHS_PER_BATCH - 1), last_epoch))
    return batches_df.withColumn("epoch", explode_outer(epochs))


def _with_shuffled_index(documents: DataFrame, seed: int) -> DataFrame:
    """Return each ``document`` with its ``source``, ``source_size`` and shuffled ``number``."""
    num_buckets = max(MIN_RANGES, documents.count() // ROWS_PER_RANGE)
    row_hash = xxhash64(to_json(struct("*")))
    shuffle_key = xxhash64(lit(seed), coalesce(col("doc_id").cast("long"), row_hash))
    bucketed_df = documents.select(
        col("source").cast("string").alias("source"),
        pmod(shuffle_key, lit(num_buckets)).alias("stretch"),
        shuffle_key.alias("draw"),
        row_hash.alias("tie_break"),
        struct("*").alias("document"),
    )
    source_window = Window.partitionBy("source")
    bucket_size = col("count")
    offsets_df = (
        bucketed_df.groupBy("source", "stretch")
        .count()
        .select(
            "source",
            "stretch",
            (
                F.sum(bucket_size).over(source_window.orderBy("stretch")) - bucket_size
            ).alias("before"),
            F.sum(bucket_size).over(source_window).alias("source_size"),
        )
    )
    # A struct join key matches null sources and lets the join reuse the window's partitioning.
    bucket_key = struct("source", "stretch").alias("place")
    bucket_window = Window.partitionBy("place").orderBy("draw", "tie_break")
    return (
        bucketed_df.select(bucket_key, "source", "draw", "tie_break", "document")
        .withColumn("rank", row_number().over(bucket_window))
        .join(offsets_df.select(bucket_key, "before", "source_size"), "place")
        .select(
            "source",
            "source_size",
            "document",
            expr("before + rank - 1").alias("number"),
        )
    )
