"""Self-join texts on their signatures to find the signatures shared by multiple texts.

There can be one signature per word, and most are unique. One row per signature would be several
times the size of the corpus, so tasks pack them into one binary block per shard and only expand
the shared ones into rows. Signatures are truncated before the shuffle. The resulting hash
collisions can add false-positive candidates, but never cause false negatives.

A signature shared by ``CROWD`` or more nodes is a hot key, and its count is capped. Overflow
entries bypass its shard, so a signature common to much of the corpus never lands in a single task.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farefolio.llm.arrays import to_binary_column, mix64, runs, stable_sort_with_indices
from farefolio.llm.tasks import Columns, map_partitions, slice_batches
from farefolio.llm.words import HashSets

CROWD = 32
MIN_SHARDS = 64
# Approximate number of signatures buffered per task on the map and reduce sides, respectively.
HELD_SIGNATURES = 1_000_000
SHARD_SIGNATURES = 2_000_000

_PARCELS = "route bigint, shard bigint, signatures binary, nodes binary"
_SHARED = "node bigint, signature bigint, holders int, bucket bigint"

Entries = tuple[np.ndarray, np.ndarray]


def shard_count(signatures: int) -> int:
    """Return the number of shards needed for an estimated signature count."""
    return max(MIN_SHARDS, signatures // SHARD_SIGNATURES)


def truncate_signatures(signatures: np.ndarray, shards: int) -> np.ndarray:
    """Truncate signatures to a shard ID plus 32 bits, as returned by ``find_shared_signatures``."""
    return (signatures % np.uint64(shards << 32)).view(np.int64)


def find_shared_signatures(
    texts_df: DataFrame, signature_fn: Callable[[pa.Array], HashSets], shards: int
) -> DataFrame:
    """Return a row for each ``node`` and each ``signature`` it shares with another node.

    The input has ``(node, text)`` rows. Rows with the same node must have the same text and are
    deduplicated. ``holders`` is the number of nodes with the signature, capped at ``CROWD``, and
    all of those nodes get the same ``bucket``. Non-hot signatures with identical node sets also
    share a bucket, so a pair of near-duplicates is not generated again for each signature.
    """

    def pack_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, previous_node = [], None
        for batch in slice_batches(batches):
            nodes = batch["node"].to_numpy()
            run_starts, _ = runs(nodes)
            run_starts = run_starts[nodes[run_starts] != previous_node]
            previous_node = nodes[-1]
            signatures, sizes = signature_fn(batch["text"].take(run_starts))
            buffer.append(
                (
                    truncate_signatures(signatures, shards),
                    np.repeat(nodes[run_starts], sizes),
                )
            )
            if _count_entries(buffer) >= HELD_SIGNATURES:
                yield from _pack_shards(*_drain_buffer(buffer))
        if buffer:
            yield from _pack_shards(*_drain_buffer(buffer))

    def find_collisions(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        blocks = (
            block for batch in slice_batches(batches) for block in batch.to_pylist()
        )
        for partition_key, group in groupby(blocks, itemgetter("route")):
            chunks = map(_unpack_shard, group)
            yield from (
                _find_shard_collisions(chunks)
                if partition_key >= 0
                else (_hot_signature_columns(*chunk) for chunk in chunks)
            )

    # Sorting makes duplicate nodes adjacent and keeps the blocks deterministic across task retries.
    sorted_df = texts_df.select("node", "text").sortWithinPartitions("node")
    blocks_df = map_partitions(sorted_df, pack_signatures, _PARCELS)
    return map_partitions(
        blocks_df.repartition("route").sortWithinPartitions("route"),
        find_collisions,
        _SHARED,
    )


def _count_entries(buffer: list[Entries]) -> int:
    return sum(len(nodes) for _, nodes in buffer)


def _drain_buffer(buffer: list[Entries]) -> Entries:
    signatures, nodes = map(np.concatenate, zip(*buffer))
    buffer.clear()
    return signatures, nodes


def _pack_shards(signatures: np.ndarray, nodes: np.ndarray) -> Iterator[Columns]:
    """Pack one block per shard. Overflow entries get separate blocks with salted partition keys."""
    order, sorted_signatures = stable_sort_with_indices(signatures)
    unique_indices, _ = runs(sorted_signatures, nodes[order])
    duplicate, regular, overflow = range(3)
    kinds = np.full(len(order), duplicate, np.int8)
    kinds[order[unique_indices]] = regular
    kinds[
        order[unique_indices[_overflow_indices(sorted_signatures[unique_indices])]]
    ] = overflow
    for kind in (regular, overflow):
        indices = np.flatnonzero(kinds == kind)
        order, shards = stable_sort_with_indices(signatures[indices] >> 32)
        starts, sizes = runs(shards)
        indices = indices[order]
        shards = shards[starts].astype(np.int64)
        yield {
            "route": (
                (nodes[indices[starts]] + shards) | -(2**63)
                if kind == overflow
                else shards
            ),
            "shard": shards,
            "signatures": to_binary_column(
                signatures[indices].astype(np.uint32), sizes
            ),
            "nodes": to_binary_column(nodes[indices], sizes),
        }


def _unpack_shard(parcel: dict) -> Entries:
    low_bits = np.frombuffer(parcel["signatures"], np.uint32)
    return low_bits + np.int64(parcel["shard"] << 32), np.frombuffer(
        parcel["nodes"], np.int64
    )


def _find_shard_collisions(chunks: Iterable[Entries]) -> Iterator[Columns]:
    """Yield one shard's shared signatures, flushing overflow entries whenever the buffer fills."""
    buffer = []
    num_buffered = 0
    flush_threshold = 2 * SHARD_SIGNATURES
    for chunk in chunks:
        buffer.append(chunk)
        num_buffered += len(chunk[0])
        if num_buffered > flush_threshold:
            signatures, nodes = _deduplicate_entries(*_drain_buffer(buffer))
            overflow = _overflow_indices(signatures)
            yield _hot_signature_columns(signatures[overflow], nodes[overflow])
            buffer.append((np.delete(signatures, overflow), np.delete(nodes, overflow)))
            num_buffered = _count_entries(buffer)
            flush_threshold = max(flush_threshold, 2 * num_buffered)

    signatures, nodes = _deduplicate_entries(*_drain_buffer(buffer))
    shared_indices = _duplicate_indices(signatures)
    signatures = signatures[shared_indices]
    nodes = nodes[shared_indices]
    starts, sizes = runs(signatures)
    node_set_hashes = np.add.reduceat(mix64(nodes), starts).view(np.int64)
    buckets = np.where(sizes < CROWD, node_set_hashes, signatures[starts])
    # Rows sorted by node compress much better in the next shuffle.
    node_order = np.argsort(nodes)
    yield {
        "node": nodes[node_order],
        "signature": signatures[node_order],
        "holders": np.repeat(np.minimum(sizes, CROWD), sizes)[node_order],
        "bucket": np.repeat(buckets, sizes)[node_order],
    }


def _hot_signature_columns(signatures: np.ndarray, nodes: np.ndarray) -> Columns:
    node_counts = np.full(len(nodes), CROWD)
    return {
        "node": nodes,
        "signature": signatures,
        "holders": node_counts,
        "bucket": signatures,
    }


def _deduplicate_entries(signatures: np.ndarray, nodes: np.ndarray) -> Entries:
    """Return the distinct ``(signature, node)`` entries, sorted by signature."""
    order, signatures = stable_sort_with_indices(signatures)
    signatures = signatures.view(np.int64)
    nodes = nodes[order]
    ties = _duplicate_indices(signatures)
    nodes[ties] = nodes[ties][np.lexsort((nodes[ties], signatures[ties]))]
    unique_indices, _ = runs(signatures, nodes)
    return signatures[unique_indices], nodes[unique_indices]


def _duplicate_indices(sorted_values: np.ndarray) -> np.ndarray:
    """Return the indices of all values that occur more than once in a sorted array."""
    equals_previous = np.zeros(len(sorted_values) + 1, bool)
    equals_previous[1:-1] = sorted_values[1:] == sorted_values[:-1]
    return np.flatnonzero(equals_previous[1:] | equals_previous[:-1])


def _overflow_indices(sorted_values: np.ndarray) -> np.ndarray:
    """Return the indices of each value's occurrences after the first ``CROWD``."""
    return CROWD + np.flatnonzero(sorted_values[CROWD:] == sorted_values[:-CROWD])
