from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id

from farefolio.llm.mixing import mix_sources, temperature_weights
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, documents, make_edge_case_rows
from tests.support import get_physical_plan


def make_corpus_df(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(
        spark, [(n, "text", name) for n, name in enumerate(sources)], "source string"
    )


def earliest_deadline_first(shares, num_slots):
    """Return the source for each slot using sequential earliest-deadline-first scheduling."""
    counts, schedule = Counter(), []
    for slot in range(num_slots):
        released = [
            name
            for name in sorted(shares)
            if floor(counts[name] / shares[name]) <= slot
        ]
        schedule.append(
            min(released, key=lambda name: ceil((counts[name] + 1) / shares[name]))
        )
        counts[schedule[-1]] += 1
    return schedule


@pytest.mark.parametrize(
    "weights",
    [
        {"a": 10, "b": 1, "c": 1, "d": 1, "e": 1, "f": 1, "g": 1},
        {"a": 194, "b": 122, "c": 58, "d": 26, "e": 6, "f": 400, "g": 2},
    ],
)
def test_mix_meets_deadlines_and_stays_within_one_block_of_target_shares(
    spark, weights
):
    sizes = dict.fromkeys(weights, 120) | {"b": 1200}
    mix_df = mix_sources(make_corpus_df(spark, sizes), weights, block_documents=3)
    assert not any(
        op in get_physical_plan(mix_df)
        for op in ("Python", "InArrow", "SinglePartition")
    )
    rows = mix_df.collect()
    scheduled = sorted(
        (row for row in rows if row.position is not None), key=lambda row: row.position
    )
    assert [row.position for row in scheduled] == list(range(1920))
    assert len({row.document.doc_id for row in rows}) == 1920
    assert len({(row.document.doc_id, row.epoch) for row in rows}) == len(rows)
    assert all(row.release <= row.slot < row.deadline for row in scheduled)

    shares = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }
    expected_order = earliest_deadline_first(shares, 640)
    counts = Counter()
    assert [row.source for row in scheduled] == [
        name for name in expected_order for _ in range(3)
    ]
    for num_slots, source in enumerate(expected_order, 1):
        counts[source] += 1
        assert all(
            abs(counts[name] - share * num_slots) < 1 for name, share in shares.items()
        )


def test_maintains_document_shares_with_partial_blocks(spark):
    sizes = {"one": 1, "nine": 9, "many": 1003}
    weights = {"one": 2, "nine": 3, "many": 6}
    mix_df = mix_sources(make_corpus_df(spark, sizes), weights).dropna(
        subset="position"
    )
    scheduled = (
        mix_df.orderBy("position")
        .select("position", "source", "document.doc_id")
        .collect()
    )
    assert [row.position for row in scheduled] == list(range(1013))
    counts = Counter()
    for length, row in enumerate(scheduled, 1):
        counts[row.source] += 1
        assert all(
            abs(counts[name] - length * weight / 11) < 8
            for name, weight in weights.items()
        )
    repeat_counts = Counter(
        row.doc_id for row in scheduled if row.source == "nine"
    ).values()
    assert len(repeat_counts) == 9 and max(repeat_counts) - min(repeat_counts) <= 1


def test_heavily_upsampled_document_is_spread_across_tasks(spark):
    mix_df = mix_sources(
        make_corpus_df(spark, {"one": 1, "unused": 2}), {"one": 1}, slots=50_001
    )
    tasks_df = mix_df.withColumn("task", spark_partition_id()).filter(
        "position = epoch"
    )
    totals_df = tasks_df.agg(
        count_distinct("position"), F.max("position"), count_distinct("task")
    )
    position_count, max_position, task_count = totals_df.first()
    assert (position_count, max_position, mix_df.count()) == (
        400_008,
        400_007,
        400_010,
    ) and task_count > 1


def test_order_depends_on_seed_but_not_partitioning(spark):
    def get_order(df, seed):
        mix_df = mix_sources(df, {"a": 1, "b": 2}, slots=5, seed=seed).dropna(
            subset="position"
        )
        return [
            row.doc_id
            for row in mix_df.orderBy("position").select("document.doc_id").collect()
        ]

    df = make_corpus_df(spark, {"a": 50, "b": 50})
    baseline = get_order(df, 1)
    assert len(baseline) == 40 and baseline == get_order(
        df.repartition(5), 1
    ) != get_order(df, 2)


def test_handles_edge_case_rows_and_null_unweighted_and_missing_sources(spark):
    rows = [(*row, None) for row in make_edge_case_rows()] + [
        (1, "x", "unweighted"),
        (2, "y", "zero"),
    ]
    df = documents(spark, rows, "source string")
    actual = mix_sources(
        df, {None: 3, "zero": 0, "absent": 5}, block_documents=2
    ).collect()
    assert Counter(tuple(row.document) for row in actual) == Counter(
        (*row, *["mine"] * len(CONFLICTING_COLUMN_NAMES)) for row in rows
    )
    assert sorted(row.position for row in actual if row.source is None) == list(
        range(len(make_edge_case_rows()))
    )
    assert [(row.position, row.target_share) for row in actual if row.source] == [
        (None, 0)
    ] * 2


def test_temperature_weights_flatten_distribution_and_stay_positive(spark):
    df = make_corpus_df(spark, {"large": 900, None: 100, "tiny": 1})
    assert temperature_weights(df, resolution=41) == {"large": 30, None: 10, "tiny": 1}
    assert temperature_weights(df, exponent=1, resolution=10) == {
        "large": 9,
        None: 1,
        "tiny": 1,
    }


def test_handles_empty_input_and_rejects_fractional_weights(no_documents):
    assert mix_sources(no_documents, temperature_weights(no_documents)).isEmpty()
    with pytest.raises(ValueError, match="whole numbers"):
        mix_sources(no_documents, {"a": 0.5})
