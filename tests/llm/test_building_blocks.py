import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, floor, rpad, spark_partition_id, sqrt

from farefolio.llm import collisions
from farefolio.llm.arrays import flatten_bytes, mix64, runs, stable_sort_with_indices
from farefolio.llm.components import connected_components
from farefolio.llm.groups import join_lookup, with_group_totals
from farefolio.llm.spans import merge
from farefolio.llm.tasks import (
    BATCH_BYTES,
    limit_arrow_batch_size,
    map_groups,
    map_partitions,
    slice_batches,
)
from farefolio.llm.training import collect_labelled_sample
from farefolio.llm.words import ALPHANUMERIC, HashSets, build_shingle_sets, split_words
from tests.llm.corpus import (
    extract_alphanumeric_words,
    find_connected_components,
    shingle_set,
)
from tests.support import assert_same_rows, make_df, collect_tuples

TEXTS = st.lists(st.none() | st.text("aAb1 \t\n.\x00éİK😀 ", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_hashes_are_equal_only_for_equal_words(texts):
    words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    expected = [extract_alphanumeric_words(text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    all_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_sets_preserve_intersection_sizes(texts, width):
    values, sizes = build_shingle_sets(pa.array(texts, pa.string()), width)
    actual = [set(hashes) for hashes in np.split(values, np.cumsum(sizes))[:-1]]
    expected = [shingle_set(text, width) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@pytest.mark.parametrize("bits", [3, 62])
def test_sort_order_is_stable_for_narrow_and_wide_keys(bits):
    keys = np.random.default_rng(0).integers(0, 2**bits, 100).repeat(2)
    indices, sorted_keys = stable_sort_with_indices(keys)
    assert indices.tolist() == np.argsort(keys, kind="stable").tolist()
    assert sorted_keys.tolist() == sorted(keys)


def test_slice_batches_preserves_rows_and_limits_text_size():
    texts = ["x" * 300, None, "", "y" * 5000, *["z" * 100] * 30]
    batches = list(slice_batches([pa.record_batch({"text": texts})], limit=1000))
    assert sum((batch["text"].to_pylist() for batch in batches), []) == texts
    assert all(len(flatten_bytes(batch["text"][:-1])[0]) <= 1000 for batch in batches)


def test_spans_merge_within_rows_only():
    spans = np.array([(1, 0, 9), (0, 7, 9), (0, 0, 3), (0, 3, 5), (1, 2, 4)]).T
    assert np.transpose(merge(*spans)).tolist() == [[0, 0, 5], [0, 7, 9], [1, 0, 9]]


def test_arrow_batch_size_is_limited_for_long_texts(spark):
    def count_batch_rows(batches):
        return ({"rows": [len(batch)]} for batch in batches)

    limit_arrow_batch_size(spark)
    df = spark.range(200, numPartitions=1).select(rpad("id", 100_000, "x"))
    sizes = [
        n
        for (n,) in collect_tuples(map_partitions(df, count_batch_rows, "rows bigint"))
    ]
    assert sum(sizes) == 200 and max(sizes) <= BATCH_BYTES / 100_000 + 1


def test_map_groups_processes_each_complete_group_once(spark):
    def count_by_key(batch):
        starts, counts = runs(batch["key"].to_numpy())
        return {"key": batch["key"].take(starts), "size": counts}

    df = spark.range(400).select(floor(sqrt("id")).alias("key"))
    result_df = map_groups(
        df, ["key"], count_by_key, "key bigint, size bigint", limit=80
    )
    assert_same_rows(result_df, [(key, 2 * key + 1) for key in range(20)])


@pytest.mark.usefixtures("no_broadcasts")
def test_group_totals_spread_skewed_key_across_partitions(spark):
    df = spark.range(9000).selectExpr("id", "if(id % 3 > 0, id, 0) AS key")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        totals_df = with_group_totals(
            df, "key", ["id"], col("size") > 1, size=count("*")
        )
        partition_counts = Counter(
            collect_tuples(totals_df.select("size", spark_partition_id()))
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {size for size, _ in partition_counts} == {
        3000
    } and partition_counts.total() == 3000
    assert max(partition_counts.values()) < 1000

    lookup_df = make_df(
        spark, "key bigint, name string", [(0, "hot"), (1, "cold"), (-1, "unused")]
    )
    counts_df = join_lookup(df, lookup_df, "key", ["id"]).groupBy("name").count()
    assert_same_rows(counts_df, [("hot", 3000), ("cold", 1), (None, 5999)])


def test_connected_components_handles_chains_stars_and_random_edges(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(150)] + [
        (-1, -node) for node in range(2, 150)
    ]
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(120)] * 2
    actual = defaultdict(set)
    edges_df = make_df(spark, "left bigint, right bigint", edges)
    for node, component in collect_tuples(
        connected_components(edges_df, task_links=100)
    ):
        actual[component].add(node)
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert all(
        members == expected[component_id] for component_id, members in actual.items()
    )
    assert sum(map(len, actual.values())) == len(expected)


def test_nodes_sharing_a_signature_get_same_bucket_at_any_frequency(spark, monkeypatch):
    monkeypatch.setattr(collisions, "SHARD_SIGNATURES", 20)

    def compute_signatures(texts):
        numbers = [list(map(int, text.split())) for text in texts.to_pylist()]
        return HashSets(mix64(np.array(numbers).ravel()), np.full(len(texts), 4))

    rows = [
        (node, f"1 {1000 + node // 2} {2000 + node // 2} {3000 + node}")
        for node in range(600)
    ]
    df = make_df(spark, "node bigint, text string", rows * 2).repartition(5)
    shared = collect_tuples(
        collisions.find_shared_signatures(df, compute_signatures, shards=4)
    )
    buckets = defaultdict(set)
    for node, _, frequency, bucket in shared:
        buckets[frequency, bucket].add(node)
    assert sorted(
        (frequency, sorted(nodes)) for (frequency, _), nodes in buckets.items()
    ) == [
        *((2, [node, node + 1]) for node in range(0, 600, 2)),
        (collisions.CROWD, list(range(600))),
    ]


def test_training_sample_is_bounded_balanced_and_deterministic(spark):
    rows = [(f"text {i:04d}", "rare" if i < 100 else "common") for i in range(2000)]
    rows += [(None, "rare"), ("", "rare"), ("unlabelled", None), ("x" * 2000, "rare")]
    df = make_df(spark, "text string, label string", rows)
    sample = collect_labelled_sample(df, max_rows=120, max_bytes=900)
    assert len(sample) == 100 and 30 <= sample["label"].to_pylist().count("rare") <= 70
    assert (
        collect_labelled_sample(df.repartition(3), max_rows=100, max_bytes=1500)
        == sample
    )
