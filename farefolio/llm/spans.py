"""Utilities for merging per-row half-open spans ``[start, end)`` and removing them from text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from farefolio.llm.arrays import (
    to_binary_column,
    flatten_bytes,
    to_list_column,
    parent_indices,
    concat_ranges,
)
from farefolio.llm.tasks import Columns, kernel_column

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

FlatSpans = tuple[np.ndarray, np.ndarray, np.ndarray]


def merge(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> FlatSpans:
    """Merge overlapping or adjacent spans in each row. The result is sorted by row and start."""
    if not len(rows):
        return rows, starts, ends
    row_offsets = rows * (ends.max() + 1)
    order = np.argsort(starts + row_offsets)
    running_max_end = np.maximum.accumulate((ends + row_offsets)[order])
    group_starts = np.flatnonzero(
        np.concatenate(
            [[True], (starts + row_offsets)[order][1:] > running_max_end[:-1]]
        )
    )
    return (
        rows[order][group_starts],
        starts[order][group_starts],
        np.maximum.reduceat(ends[order], group_starts),
    )


def flatten_spans(column: pa.Array) -> FlatSpans:
    """Flatten a ``SPANS_TYPE`` column into row indices, starts and ends, skipping null lists."""
    starts, ends = (field.to_numpy() for field in column.flatten().flatten())
    return (
        parent_indices(pc.list_value_length(column).fill_null(0).to_numpy()),
        starts,
        ends,
    )


def to_spans_column(spans: FlatSpans, row_count: int) -> pa.Array:
    """Build a ``SPANS_TYPE`` column from flattened spans, which must be sorted by row."""
    rows, starts, ends = spans
    span_structs = pa.StructArray.from_arrays(
        [pa.array(starts), pa.array(ends)], ["start", "end"]
    )
    return to_list_column(span_structs, np.bincount(rows, minlength=row_count))


def merge_spans(spans: Column) -> Column:
    """Merge a ``SPANS_TYPE`` column into sorted, maximal spans. Null lists are treated as empty."""

    def kernel(batch: pa.RecordBatch) -> Columns:
        return {
            "spans": to_spans_column(merge(*flatten_spans(batch["spans"])), len(batch))
        }

    return kernel_column(kernel, f"spans {SPANS_TYPE}", spans=spans)["spans"]


def remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    """Remove byte spans from a text and return a struct of the ``kept`` bytes and merged ``spans``.

    Input spans may overlap and need not be sorted. With ``whole_characters``, partially covered
    characters are kept so that the remaining text is valid UTF-8.
    """

    def kernel(batch: pa.RecordBatch) -> Columns:
        data, offsets = flatten_bytes(batch["text"])
        rows, starts, ends = merge(*flatten_spans(batch["spans"]))
        if whole_characters:
            is_continuation = np.append(data >> 6 == 0b10, False)
            for _ in range(3):
                starts = starts + is_continuation[offsets[rows] + starts]
                ends = ends - is_continuation[offsets[rows] + ends]
            rows, starts, ends = (
                values[starts < ends] for values in (rows, starts, ends)
            )
        kept_bytes = np.delete(
            data, concat_ranges(offsets[rows] + starts, ends - starts)
        )
        removed_sizes = np.bincount(rows, ends - starts, len(batch)).astype(np.int64)
        return {
            "kept": to_binary_column(kept_bytes, np.diff(offsets) - removed_sizes),
            "spans": to_spans_column((rows, starts, ends), len(batch)),
        }

    return kernel_column(
        kernel, f"kept binary, spans {SPANS_TYPE}", text=text, spans=spans
    )
