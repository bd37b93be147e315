"""PartEnum signatures: two sets that meet the Jaccard threshold always share at least one.

Sets are grouped into size bands, and each set gets signatures for every band that could contain the
smaller set of a similar pair. Each band partitions the shingle domain into parts, and each part
into ``CELLS`` cells. A signature hashes a set's shingles in all but one cell of a part (Arasu,
Ganti and Kaushik, 2006).

If another set is missing one signature of a part, the sets differ by at least one shingle in that
part. If it is missing all of them, they differ by at least two. Similar sets have a small Hamming
distance, which allows prefix filtering: each set emits only its rarest signatures, stopping once
missing them all would exceed the allowed distance. With a global frequency ordering, two similar
sets both emit the rarest signature they share.
"""

from typing import NamedTuple

import numpy as np

from farefolio.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
)
from farefolio.llm.linking import Similarity
from farefolio.llm.words import HashSets

CELLS = 3
# 0.5 parts per allowed difference would suffice if no cell were empty and all signatures were rare.
PARTS_PER_DIFFERENCE = 0.625
EXTRA_PARTS = 8


class Signings(NamedTuple):
    """PartEnum signatures for a batch of sets, with one entry per (set, size band) pair."""

    row: np.ndarray  # set index of each entry
    band: np.ndarray  # size band, covering sizes in (2**(band - 1), 2**band]
    allowed: (
        np.ndarray
    )  # maximum Hamming distance to a similar set with an entry in this band
    parts: np.ndarray
    signatures: (
        np.ndarray
    )  # one row per part of each entry, one column per omitted cell
    weights: np.ndarray  # shingle count per signature; empty signatures are never used

    @classmethod
    def of(cls, sets: HashSets, similarity: Similarity) -> "Signings":
        """Compute signatures for sets with values in ascending order. Empty sets have no entry."""
        numerator, denominator = similarity.threshold.as_integer_ratio()
        max_band = _size_band(sets.sizes)
        min_band = _size_band(-(-sets.sizes * numerator // denominator))
        band_counts = (max_band - min_band + 1) * (sets.sizes > 0)
        row = parent_indices(band_counts)
        band = concat_ranges(min_band, band_counts)
        size = sets.sizes[row]
        max_match_size = np.where(
            band == max_band[row], size * denominator // numerator, 1 << band
        )
        max_distance = (
            (size + max_match_size)
            * (denominator - numerator)
            // (denominator + numerator)
        )
        band_max_distance = (1 << band) * (denominator - numerator) // numerator
        num_parts = (band_max_distance * PARTS_PER_DIFFERENCE).astype(
            np.int64
        ) + EXTRA_PARTS

        values = sets.values[concat_ranges(sizes_to_offsets(sets.sizes)[row], size)]
        cell_indices = (values >> 32).view(np.int64) * np.repeat(
            CELLS * num_parts, size
        ) >> 32
        cell_indices += np.repeat(CELLS * sizes_to_offsets(num_parts)[:-1], size)
        starts, counts = runs(cell_indices)
        cell_hashes = np.zeros((num_parts.sum(), CELLS), np.uint64)
        cell_counts = np.zeros(cell_hashes.shape, np.int32)
        cell_hashes.put(cell_indices[starts], np.add.reduceat(values, starts))
        cell_counts.put(cell_indices[starts], counts)

        salts = (CELLS * np.repeat(band, num_parts)[:, None] + np.arange(CELLS)).view(
            np.uint64
        )
        signatures = mix64(_leave_one_out_sums(cell_hashes) + salts * GOLDEN_RATIO_64)
        return cls(
            row,
            band,
            max_distance,
            num_parts,
            signatures,
            _leave_one_out_sums(cell_counts),
        )

    def used(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-empty signatures and the entry index of each."""
        indices = np.flatnonzero(self.weights)
        return (
            self.signatures.take(indices),
            parent_indices(self.parts)[indices // CELLS],
        )

    def spare(self) -> np.ndarray:
        """Return each entry's slack: its maximum provable distance minus the allowed distance."""
        nonempty_counts = sum(column > 0 for column in self.weights.T)
        distance_bounds = np.minimum(nonempty_counts, 1) + (nonempty_counts == CELLS)
        return (
            np.add.reduceat(distance_bounds, sizes_to_offsets(self.parts)[:-1])
            - self.allowed
        )

    def offered(self, *sort_keys: np.ndarray) -> np.ndarray:
        """Return the indices of the ``used`` signatures that pass the prefix filter.

        ``sort_keys`` rank the rarest signatures first, and equal signatures must have equal keys
        across all sets. On a tie, the signature with more shingles is treated as rarer.
        """
        (signatures, entry_indices), is_nonempty = self.used(), self.weights > 0
        order = np.lexsort(
            (
                signatures,
                -self.weights[is_nonempty],
                *reversed(sort_keys),
                entry_indices,
            )
        )
        count = len(order)
        ranks = np.full(self.weights.shape, count)
        ranks.put(np.flatnonzero(is_nonempty)[order], np.arange(count))
        increments = np.bincount(
            np.concatenate([ranks.min(1), ranks.max(1)]), minlength=count
        )[:count]
        distance_bounds = sizes_to_offsets(increments)[:-1]
        starts, sizes = runs(entry_indices)
        return order[
            distance_bounds - np.repeat(distance_bounds[starts], sizes)
            <= self.allowed[entry_indices]
        ]


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(sizes, 1) - 1)[1].astype(np.int64)


def _leave_one_out_sums(cells: np.ndarray) -> np.ndarray:
    return sum(cells.T)[:, None] - cells
