"""Suffix array construction and longest previous factors (LPF) for a block of bytes.

The input may also consist of unsigned 32-bit codes, such as dictionary-encoded words.
"""

import numpy as np

from farefolio.llm.arrays import stable_sort_with_indices

# (width, ranks) pairs, where ranks[i] is the rank of the substring of that width at position i.
Levels = list[tuple[int, np.ndarray]]


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and source of each suffix's longest prefix match with an earlier suffix.

    Suffix i begins at ``data[starts[i]]``, and "earlier" means a lower i. Every suffix must have at
    least ``max_length`` bytes, and matches are capped at that length. No match gives a source of -1.

    Only two earlier suffixes need to be checked: the nearest one on each side in the suffix array
    (Crochemore and Ilie, 2008).
    """
    levels = _build_rank_levels(data, max_length)
    # Break ties in random order to keep the nearest-smaller-value search short.
    permutation = np.random.default_rng(0).permutation(len(starts))
    suffix_array = permutation[
        stable_sort_with_indices(levels[-1][1][starts[permutation]])[0]
    ]
    sorted_starts = starts[suffix_array]
    lcp = _common_prefix_lengths(levels, sorted_starts[:-1], sorted_starts[1:])

    prev_smaller, prev_lcp = _previous_smaller(suffix_array, lcp)
    next_smaller, next_lcp = (
        values[::-1] for values in _previous_smaller(suffix_array[::-1], lcp[::-1])
    )
    lpf = np.empty_like(prev_lcp)
    sources = np.empty_like(prev_smaller)
    lpf[suffix_array] = np.maximum(prev_lcp, next_lcp)
    sources[suffix_array] = np.where(prev_lcp >= next_lcp, prev_smaller, next_smaller)
    return lpf, np.where(lpf > 0, sources, -1)


def _build_rank_levels(data: np.ndarray, max_length: int) -> Levels:
    """Rank substrings by prefix doubling, packing as many ranks per key as fit with an index."""
    levels = [(1, data)]
    rank_count = int(data.max(initial=255)) + 1
    while (width := levels[-1][0]) < max_length:
        rank_bits = max(1, (rank_count - 1).bit_length())
        next_width = min(
            max_length, width * max(2, (64 - len(data).bit_length()) // rank_bits)
        )
        count = len(data) - next_width + 1
        keys = np.zeros(count, np.uint64)
        for offset in [*range(0, next_width - width, width), next_width - width]:
            keys <<= rank_bits
            keys |= levels[-1][1][offset : offset + count]
        order, keys = stable_sort_with_indices(keys)
        ranks = np.zeros(count, np.uint32)
        ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.uint32)
        levels.append((next_width, ranks))
        rank_count = int(ranks[order[-1]]) + 1
    return levels


def _common_prefix_lengths(
    levels: Levels, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each suffix pair's longest common prefix (LCP) length, capped at the widest level."""
    max_length, top_ranks = levels[-1]
    lengths = np.full(len(left), max_length, np.int32)
    mismatches = np.flatnonzero(top_ranks[left] != top_ranks[right])
    start = left[mismatches]
    position = start.copy()
    distance = right[mismatches] - start
    for (width, ranks), (next_width, _) in zip(levels[-2::-1], levels[::-1]):
        max_position = start + (max_length - width)
        for _ in range((next_width - 1) // width):
            probe = np.minimum(position, max_position)
            position += width * (ranks.take(probe) == ranks.take(probe + distance))
    lengths[mismatches] = position - start
    return lengths


def _previous_smaller(
    values: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's previous smaller value and the minimum ``lcp`` between the two.

    Uses pointer jumping: a pointer to a greater value is replaced by that value's own pointer. A
    search stops early once the minimum reaches 0, in which case its returned value is undefined.
    """
    pointers = np.arange(-1, len(values) - 1)
    min_lcp = np.insert(lcp, 0, 0)
    active = np.flatnonzero((values[:-1] > values[1:]) & (lcp > 0)) + 1
    while len(active):
        skipped = pointers[active]
        targets = pointers[skipped]
        new_lcp = np.minimum(min_lcp[active], min_lcp[skipped])
        pointers[active], min_lcp[active] = targets, new_lcp
        active = active[(values[targets] > values[active]) & (new_lcp > 0)]
    return values[pointers], min_lcp
