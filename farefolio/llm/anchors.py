"""Split texts into runs of sliding windows, keyed so that identical windows always share a key.

A window is ``length`` consecutive bytes. Its anchor (minimizer) is the minimum hash of the
``num_kmers`` overlapping substrings (k-mers) it contains. Adjacent windows usually share an anchor,
so a text splits into runs of about ``num_kmers / 2`` windows.

The input can also be 64-bit word hashes, in which case positions and sizes are measured in words.
"""

from typing import NamedTuple

import numpy as np

from farefolio.llm.arrays import (
    BYTE_MASKS,
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    mix64,
    rolling_extreme,
)

# Cap the run length, which would otherwise be unbounded for repetitive text.
MAX_RUN_WINDOWS = 4096


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor."""

    row: np.ndarray
    start: np.ndarray  # offset of the first window within its text
    size: np.ndarray  # bytes from the start of the first window to the end of the last
    anchor: np.ndarray
    recurs: (
        np.ndarray
    )  # whether the anchor occurs at multiple positions, possibly within this run


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, num_kmers: int
) -> AnchorRuns:
    """Return anchor runs that cover each window of the texts at ``offsets`` exactly once."""
    # Pad so that every byte starts a window. Windows that cross a text boundary are dropped below.
    padded = np.concatenate([data, np.zeros(length, data.dtype)])
    hashes = _rolling_hashes(padded, length - num_kmers + 1)
    anchors = rolling_extreme(np.minimum, hashes, num_kmers)
    minimizers = hashes[
        rolling_extreme(np.maximum, np.pad(anchors, num_kmers - 1), num_kmers) == hashes
    ]
    unique_anchors, anchor_counts = np.unique(minimizers, return_counts=True)

    window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_boundary = np.ones(len(anchors), bool)
    is_boundary[1:] = anchors[1:] != anchors[:-1]
    is_boundary[offsets] = is_boundary[window_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    for long_run in np.flatnonzero(np.diff(boundaries) > MAX_RUN_WINDOWS):
        is_boundary[
            boundaries[long_run] : boundaries[long_run + 1] : MAX_RUN_WINDOWS
        ] = True
    boundaries = np.flatnonzero(is_boundary)

    starts = boundaries[:-1]
    window_counts = np.diff(boundaries)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = starts < window_ends[rows]
    rows, starts, run_anchors = (
        rows[in_bounds],
        starts[in_bounds],
        anchors[starts[in_bounds]],
    )
    is_repeated = anchor_counts[np.searchsorted(unique_anchors, run_anchors)] > 1
    sizes = window_counts[in_bounds] + length - 1
    return AnchorRuns(
        rows, starts - offsets[rows], sizes, run_anchors.view(np.int64), is_repeated
    )


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` bytes or words."""
    hashes, current_width = data, 1
    if data.dtype == np.uint8:
        current_width = min(width, 8)
        hashes = (
            sliding_uint64_view(data)[: len(data) - current_width + 1]
            & BYTE_MASKS[current_width]
        )
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] * GOLDEN_RATIO_64
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return mix64(hashes)
