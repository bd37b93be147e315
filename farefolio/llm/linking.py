"""Verify bucketed candidates by Jaccard similarity and cluster them into connected components.

Buckets are never self-joined. Texts are grouped into tiles of bounded size, and a task compares the
texts of a tile with one matrix product. For clustering, each text is first compared only with one
pivot per bucket, which resolves a cluster of near-duplicates of any size in linear time. A pivot's
neighbours are compared pairwise only if they still span several components, so no connection is
missed.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from farefolio.llm.arrays import mix64, parent_indices, runs
from farefolio.llm.components import connected_components, local_connected_components
from farefolio.llm.groups import join_lookup, with_group_totals
from farefolio.llm.tasks import Columns, map_groups
from farefolio.llm.words import HashSets, build_shingle_sets
from farefolio.operators.joins import split_by_bloom_filter
from farefolio.workspace import release_shuffle_files, checkpoint_to_parquet

# A tile is a pair of blocks. Each text counts as at least MIN_TEXT_BYTES to cap rows per block too.
BLOCK_BYTES = 1024 * 1024
MIN_TEXT_BYTES = 1024
MATRIX_CELLS = 4 * 1024 * 1024


class Similarity(NamedTuple):
    """Matching settings: the minimum Jaccard similarity and the number of words per shingle."""

    threshold: Fraction
    shingle_words: int

    @classmethod
    def of(cls, threshold: float, shingle_words: int) -> "Similarity":
        """Build validated settings, storing the threshold as a fraction so ties compare exactly."""
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "The threshold must be in (0, 1], and a shingle must have a word"
            )
        return cls(Fraction(threshold).limit_denominator(10**6), shingle_words)

    def reached(self, overlap: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Return whether ``overlap / total`` is at least the threshold."""
        return overlap * self.threshold.denominator >= total * self.threshold.numerator


def with_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each ``node`` to its row in ``texts``, which may contain duplicates.

    Only the requested texts are shuffled, each at most once per task.
    """
    prefiltered, _ = split_by_bloom_filter(texts, nodes, ["node"])
    return prefiltered.dropDuplicates(["node"]).join(nodes, "node")


def cluster_candidates(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``(node, component)`` for each node similar to another node in one of its buckets.

    ``candidates`` has one row per ``node``, with its ``text`` and its distinct ``buckets``. It is
    read several times.
    """
    pivot_pairs = _assign_pivots(candidates).filter("node != pivot")
    pivot_components = connected_components(
        _compute_tile_edges(_pivot_tiles(pivot_pairs), candidates, similarity)
    )

    neighbours = join_lookup(
        pivot_pairs.filter("has_peers"), pivot_components, "node", ["pivot"]
    )
    neighbours = join_lookup(
        neighbours, pivot_components.toDF("pivot", "pivot_component"), "pivot", ["node"]
    )
    label = coalesce("component", "node")
    labelled = neighbours.withColumns(
        {"label": label, "loose": label != coalesce("pivot_component", "pivot")}
    )
    additional_edges = _compute_tile_edges(
        _block_tiles(labelled), candidates, similarity
    )
    return connected_components(
        additional_edges.union(pivot_components.filter("node != component"))
    )


def find_similarity_edges(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Return edges ``left < right``, including all within a bucket. See ``cluster_candidates``."""
    singletons = _assign_pivots(candidates).withColumns(
        {"label": col("node"), "loose": lit(True)}
    )
    return _compute_tile_edges(
        _block_tiles(singletons), candidates, similarity, spanning=False
    ).distinct()


def count_neighbour_copies(
    members: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return partial ``(node, copies)`` counts that sum to the copies of each node's neighbours.

    ``members`` is the output of ``cluster_candidates`` with each node's own ``copies``. Edges never
    cross components, so each pair within a component is compared once. Counts are aggregated in the
    task without materializing edges as rows.
    """

    def kernel(batch: pa.RecordBatch) -> Columns:
        shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
        tile_ids, group_ids, copies = (
            batch[name].to_numpy() for name in ("tile", "camp", "copies")
        )
        totals = np.zeros(len(batch), np.int64)
        for left, right in _find_similar_row_pairs(
            shingle_sets, tile_ids, group_ids, similarity
        ):
            np.add.at(totals, left, copies[right])
            np.add.at(totals, right, copies[left])
        return {"node": batch["node"], "copies": totals}

    release_shuffle_files(members.sparkSession)
    with_sizes = members.join(
        candidates.select("node", octet_length("text").alias("size")), "node"
    )
    tile_texts = _class_tiles(checkpoint_to_parquet(with_sizes)).join(
        candidates.select("node", "text"), "node"
    )
    return map_groups(tile_texts, ["tile"], kernel, "node bigint, copies bigint")


def _assign_pivots(candidates: DataFrame) -> DataFrame:
    """Return one row per ``node`` and ``pivot``, where a bucket's pivot is its minimum node.

    Near-duplicates share hundreds of buckets, but those have only a few distinct pivots.
    """
    with_sizes = candidates.select(
        "node", octet_length("text").alias("size"), "buckets"
    )
    members = with_group_totals(
        with_sizes.select("node", "size", explode("buckets").alias("bucket")),
        "bucket",
        ["node"],
        having=col("members") > 1,
        members=count("*"),
        pivot=F.min("node"),
        blocks=_block_count(lit(True)),
    )
    return checkpoint_to_parquet(
        members.groupBy("pivot", "node", "size").agg(
            F.max("blocks").alias("blocks"), (F.max("members") > 2).alias("has_peers")
        )
    )


def _block_count(condition: Column) -> Column:
    """Return an aggregate for the number of blocks needed by the rows matching ``condition``."""
    total_bytes = F.sum(when(condition, greatest("size", lit(MIN_TEXT_BYTES))))
    return least(ceil(total_bytes / BLOCK_BYTES), count_if(condition))


def _pivot_tiles(pivot_pairs: DataFrame) -> DataFrame:
    """Build tiles that each contain one pivot and a block of its neighbours."""
    tile_id = xxhash64("pivot", pmod("node", "blocks")).alias("tile")
    endpoints = pivot_pairs.select(
        tile_id, posexplode(array("pivot", "node")).alias("camp", "node")
    )
    return endpoints.distinct().withColumn("label", col("node"))


def _block_tiles(neighbours: DataFrame) -> DataFrame:
    """Build tiles that pair each unmerged (``loose``) neighbour of a pivot with all the others."""
    unresolved = with_group_totals(
        neighbours.select("pivot", "node", "size", "label", "loose"),
        "pivot",
        ["node"],
        having=col("is_mixed"),
        is_mixed=F.min("label") != F.max("label"),
        loose_blocks=_block_count(col("loose")),
        settled_blocks=_block_count(~col("loose")),
    )
    unmerged_blocks = col("loose_blocks")
    merged_blocks = col("settled_blocks")
    block_id = when(col("loose"), pmod("node", unmerged_blocks)).otherwise(
        unmerged_blocks + pmod("node", merged_blocks)
    )
    num_partners = when(
        col("loose"), greatest(unmerged_blocks + merged_blocks, lit(2))
    ).otherwise(unmerged_blocks)
    tile_id = xxhash64(
        "pivot", least(block_id, "partner"), greatest(block_id, "partner")
    )
    return (
        unresolved.withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .filter(block_id != col("partner"))
        .select(tile_id.alias("tile"), col("label").alias("camp"), "node", "label")
    )


def _class_tiles(members: DataFrame) -> DataFrame:
    """Build tiles so that each pair of nodes in a ``component`` is compared exactly once."""
    with_blocks = with_group_totals(
        members, "component", ["node"], blocks=_block_count(lit(True))
    )
    paired = with_blocks.withColumn(
        "partner", explode(sequence(lit(0), col("blocks") - 1))
    )
    block_id = pmod("node", "blocks")
    tile_id = xxhash64(
        "component", least(block_id, "partner"), greatest(block_id, "partner")
    )
    group_id = when(block_id == col("partner"), col("node")).otherwise(block_id)
    return paired.select(
        tile_id.alias("tile"), group_id.alias("camp"), "node", "copies"
    )


def _compute_tile_edges(
    tiles: DataFrame,
    candidates: DataFrame,
    similarity: Similarity,
    spanning: bool = True,
) -> DataFrame:
    """Return ``label`` pairs of similar texts in the same ``tile`` but different groups (``camp``).

    With ``spanning``, each task returns only a spanning forest that connects the same labels.
    """

    def kernel(batch: pa.RecordBatch) -> Columns:
        shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
        tile_ids, group_ids, labels = (
            batch[name].to_numpy() for name in ("tile", "camp", "label")
        )
        pairs = np.hstack(
            [
                np.empty((2, 0), int),
                *_find_similar_row_pairs(shingle_sets, tile_ids, group_ids, similarity),
            ]
        )
        left, right = np.sort(labels[pairs], axis=0)
        if spanning:
            right, left = local_connected_components(left, right)
        return {"left": left[left != right], "right": right[left != right]}

    release_shuffle_files(tiles.sparkSession)
    tile_texts = tiles.join(candidates.select("node", "text"), "node")
    return map_groups(tile_texts, ["tile"], kernel, "left bigint, right bigint")


def _find_similar_row_pairs(
    shingle_sets: HashSets,
    tile_ids: np.ndarray,
    group_ids: np.ndarray,
    similarity: Similarity,
) -> Iterator[np.ndarray]:
    """Yield, per tile, the similar pairs of rows from different groups as a 2 x n index array.

    Only shingles that occur in several groups of a tile can contribute to an overlap. Rows with too
    few of them to reach the threshold are pruned, which removes texts that only share a passage.
    """
    row_idx = parent_indices(shingle_sets.sizes)
    tile_shingles = shingle_sets.values ^ mix64(tile_ids)[row_idx]
    order = np.argsort(tile_shingles)
    starts, run_lengths = runs(tile_shingles[order])
    groups = group_ids[row_idx[order]]
    is_cross_group = np.minimum.reduceat(groups, starts) != np.maximum.reduceat(
        groups, starts
    )
    keep_mask = np.empty(len(row_idx), bool)
    keep_mask[order] = np.repeat(is_cross_group, run_lengths)
    can_match = similarity.reached(
        np.bincount(row_idx[keep_mask], minlength=len(tile_ids)), shingle_sets.sizes
    )
    keep_mask &= can_match[row_idx]

    row_idx = row_idx[keep_mask]
    shingles = tile_shingles[keep_mask]
    for start, size in zip(*runs(tile_ids[row_idx])):
        rows, overlaps = _count_shared_shingles(
            row_idx[start : start + size], shingles[start : start + size]
        )
        sizes = shingle_sets.sizes[rows]
        groups = group_ids[rows]
        is_similar = similarity.reached(overlaps, sizes[:, None] + sizes - overlaps)
        yield rows[np.array(np.nonzero(is_similar & (groups[:, None] < groups)))]


def _count_shared_shingles(
    row_idx: np.ndarray, shingles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows and the matrix of their pairwise shingle overlap counts."""
    unique_rows, row_idx = np.unique(row_idx, return_inverse=True)
    unique_shingles, col_idx = np.unique(shingles, return_inverse=True)
    overlaps = np.zeros((len(unique_rows), len(unique_rows)), np.int64)
    chunk_width = min(len(unique_shingles), MATRIX_CELLS // len(unique_rows))
    for start in range(0, len(unique_shingles), chunk_width):
        in_chunk = (start <= col_idx) & (col_idx < start + chunk_width)
        matrix = np.zeros((len(unique_rows), chunk_width), np.float32)
        matrix[row_idx[in_chunk], col_idx[in_chunk] - start] = 1
        overlaps += (matrix @ matrix.T).astype(np.int32)
    return unique_rows, overlaps
