"""Exact substring deduplication using suffix arrays and longest previous factors (LPF).

A single suffix array would be many times larger than the corpus. Suffixes with a common prefix of
``min_bytes`` have the same anchor, so the array is partitioned by anchor, and anchors that occur
only once are skipped. Each partition computes its LPFs independently. A suffix whose LPF reaches
``min_bytes`` starts a duplicate, and the earlier suffix it matches is its source.

Hot anchors are salted to limit skew. Suffixes with no earlier match in their salted group are
reprocessed with more selective anchors until no group needs salting. The result is exact: hashes
only determine which suffixes are sorted together, and matches are verified on the bytes.

The same algorithm finds repeated passages by using words as symbols instead of bytes.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from farefolio.llm.anchors import find_anchor_runs
from farefolio.llm.arrays import (
    flatten_bytes,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
    substrings,
)
from farefolio.llm.documents import DOCUMENT_KEY, with_document_key, replace_text
from farefolio.llm.groups import with_group_totals
from farefolio.llm.spans import remove_spans, merge_spans
from farefolio.llm.suffix_arrays import longest_previous_factors
from farefolio.llm.symbols import ByteSymbols, Unit, WordSymbols
from farefolio.llm.tasks import Columns, map_groups, map_slices
from farefolio.operators.joins import bloom_filter_join
from farefolio.workspace import release_shuffle_files, checkpoint_to_parquet

MIN_BYTES = 400
# Target maximum text size of one (anchor, salt) group in a suffix array.
GROUP_BYTES = 256 * 1024
# Small groups are sorted together, in blocks whose positions fit in 16 bits.
BLOCK_BYTES = 60 * 1024
NARROWING = 16

_KEY_FIELDS = "sort_id bigint, text_id bigint"


def find_repeated_spans(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    keep_first: bool = True,
    min_words: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 size ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    A byte is removed if it is part of a ``min_bytes`` substring that also occurs earlier, in the
    same document or a previous one. Occurrences may overlap. If ``keep_first`` is false, the first
    occurrence is removed too. Substrings are matched against the original input and never cross
    document boundaries. Spans are maximal and may end inside a multi-byte character.

    Setting ``min_words`` adds a ``passages`` column with the byte spans of sequences of that many
    words that repeat under the same rules, regardless of byte length. Overlapping sequences are
    merged. Words are split on any whitespace, and A-Z is lowercased. Passages are only reported
    and do not affect ``spans`` or ``kept``.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Duplicate rows
    are treated as a single document and are not matched against each other.
    """
    result = remove_spans(col("text"), col("spans"), whole_characters=False)
    n_bytes = octet_length("text").cast("long")
    extra_columns = (
        {} if min_words is None else {"passages": merge_spans(col("passages"))}
    )
    rows = _with_spans(documents, min_bytes, keep_first, min_words)
    rows = rows.withColumns({"n_bytes": n_bytes, "result": result, **extra_columns})
    return rows.select(
        "doc_id", "n_bytes", "result.spans", "result.kept", *extra_columns
    )


def remove_repeated_spans(
    documents: DataFrame, min_bytes: int = MIN_BYTES, keep_first: bool = True
) -> DataFrame:
    """Remove the characters fully covered by the spans from ``find_repeated_spans``.

    Documents reduced to only whitespace are dropped. Rows with nothing to remove, including those
    with null or empty text, are returned unchanged.
    """
    result = remove_spans(col("text"), col("spans"), whole_characters=True)
    return replace_text(
        _with_spans(documents, min_bytes, keep_first), result["kept"].cast("string")
    )


def _with_spans(
    documents: DataFrame, min_bytes: int, keep_first: bool, min_words: int | None = None
) -> DataFrame:
    """Add the document key, unmerged ``spans`` and, if requested, unmerged ``passages``."""

    def span_struct(name: str) -> Column:
        return struct("start", "end").alias(name)

    if min_bytes < 1:
        raise ValueError("A repeated string must have at least one byte")
    if min_words is not None and min_words < 1:
        raise ValueError("A repeated passage must have at least one word")
    rows = with_document_key(documents)
    repeats = _find_repeats(rows, ByteSymbols, min_bytes, keep_first).select(
        *DOCUMENT_KEY, span_struct("spans")
    )
    if min_words is not None:
        release_shuffle_files(documents.sparkSession)
        passages = _find_repeats(rows, WordSymbols, min_words, keep_first).select(
            *DOCUMENT_KEY, span_struct("passages")
        )
        repeats = repeats.unionByName(passages, allowMissingColumns=True)
    agg_exprs = [
        collect_list(name).alias(name)
        for name in repeats.columns
        if name not in DOCUMENT_KEY
    ]
    return bloom_filter_join(
        rows,
        repeats.repartition(*DOCUMENT_KEY).groupBy(*DOCUMENT_KEY).agg(*agg_exprs),
        DOCUMENT_KEY,
        "left",
    )


def _find_repeats(
    rows: DataFrame, symbol_cls: Unit, length: int, keep_first: bool
) -> DataFrame:
    """Find the byte ranges (``start``, ``end``) of repeated windows of ``length`` symbols."""
    segments = rows.select(*DOCUMENT_KEY, lit(0).cast("long").alias("base"), "text")
    choices, repeats = length - length // 4, None
    while True:
        candidates = _extract_candidate_runs(segments, symbol_cls, length, choices)
        results = checkpoint_to_parquet(
            _resolve_candidate_runs(candidates, symbol_cls, length, keep_first)
        )
        resolved = results.filter(isnull("text"))
        repeats = resolved if repeats is None else repeats.union(resolved)
        segments = results.filter(isnotnull("text")).withColumnRenamed("start", "base")
        if not segments.count():
            return repeats
        segments = segments.drop("end")
        choices = max(1, choices // NARROWING)


def _extract_candidate_runs(
    segments: DataFrame, symbol_cls: Unit, length: int, choices: int
) -> DataFrame:
    """Extract runs of windows with a repeated anchor, with their document ``start`` and ``text``.

    Each segment is a substring of a document's text that begins at byte offset ``base``.
    """

    def locate_runs(batch: pa.RecordBatch) -> Columns:
        symbols = symbol_cls(batch["text"])
        anchor_runs = find_anchor_runs(
            symbols.hashes(), symbols.offsets, length, choices
        )
        start, size = symbols.in_bytes(
            anchor_runs.row, anchor_runs.start, anchor_runs.size
        )
        return {
            **{name: batch[name].take(anchor_runs.row) for name in segment_key},
            "start": start,
            "size": size,
            "symbols": anchor_runs.size,
            "anchor": anchor_runs.anchor,
            "recurs": anchor_runs.recurs,
        }

    def extract_run_texts(batch: pa.RecordBatch) -> Columns:
        rows = pc.list_parent_indices(batch["runs"]).to_numpy()
        start, size, group, is_split = batch["runs"].flatten().flatten()
        start, (data, offsets) = start.to_numpy(), flatten_bytes(batch["text"])
        return {
            **{name: batch[name].take(rows) for name in DOCUMENT_KEY},
            "start": batch["base"].to_numpy()[rows] + start,
            "group": group,
            "is_split": is_split,
            "text": substrings(data, offsets[rows] + start, size.to_numpy()),
        }

    segment_key = [*DOCUMENT_KEY, "base"]
    position_fields = f"{_KEY_FIELDS}, base bigint, start int, size int"
    run_schema = f"{position_fields}, symbols int, anchor bigint, recurs boolean"
    # Each salt needs several windows, even with long words, or duplicates might never be co-located.
    salt_count = least(
        F.sum("size") / GROUP_BYTES, F.sum("symbols") / (NARROWING * length)
    )
    candidate_runs = with_group_totals(
        checkpoint_to_parquet(map_slices(segments, locate_runs, run_schema)),
        "anchor",
        segment_key,
        having=col("is_shared"),
        is_shared=(F.count("*") > 1) | bool_or("recurs"),
        salts=ceil(salt_count),
    )
    salted_key = xxhash64("anchor", pmod(xxhash64(*segment_key, "start"), "salts"))
    run = struct(
        "start", "size", salted_key.alias("group"), (col("salts") > 1).alias("is_split")
    )
    by_segment = candidate_runs.repartition(*segment_key).groupBy(*segment_key)
    segment_runs = checkpoint_to_parquet(
        by_segment.agg(collect_list(run).alias("runs"))
    )
    output_schema = (
        f"{_KEY_FIELDS}, start bigint, group bigint, is_split boolean, text binary"
    )
    return map_slices(
        bloom_filter_join(segments, segment_runs, segment_key),
        extract_run_texts,
        output_schema,
    )


def _resolve_candidate_runs(
    pieces: DataFrame, symbol_cls: Unit, length: int, keep_first: bool
) -> DataFrame:
    """Return confirmed repeats (null ``text``) and segments for the next pass (with ``text``)."""

    def kernel(batch: pa.RecordBatch) -> Columns:
        sort_keys = [batch[name].to_numpy() for name in (*DOCUMENT_KEY, "start")]
        order = np.lexsort(sort_keys[::-1])
        batch = batch.take(order[runs(*(column[order] for column in sort_keys))[0]])

        # Dictionary-encode the texts so that identical runs are ranked only once.
        encoded = batch["text"].dictionary_encode()
        symbols = symbol_cls(encoded.dictionary)
        text_indices = encoded.indices.to_numpy()
        window_counts = np.diff(symbols.offsets)[text_indices] - length + 1
        suffix_starts = concat_ranges(symbols.offsets[text_indices], window_counts)
        window_rows = parent_indices(window_counts)
        lpf, sources = longest_previous_factors(symbols.codes(), suffix_starts, length)

        is_duplicate = lpf >= length
        is_unresolved = ~is_duplicate & np.repeat(
            batch["is_split"].to_numpy(False), window_counts
        )
        if not keep_first:
            is_duplicate[sources[is_duplicate]] = True
        resolved, unresolved = (
            _find_marked_ranges(mask, window_rows)
            for mask in (is_duplicate, is_unresolved)
        )
        first_window, count = np.hstack([resolved, unresolved])
        rows = window_rows[first_window]
        symbol_offset = first_window - sizes_to_offsets(window_counts)[rows]
        byte_offset, size = symbols.in_bytes(
            text_indices[rows], symbol_offset, count + length - 1
        )
        start = batch["start"].to_numpy()[rows] + byte_offset
        (data, offsets), n_resolved = (
            flatten_bytes(encoded.dictionary),
            resolved.shape[1],
        )
        unresolved_texts = substrings(
            data,
            (offsets[text_indices[rows]] + byte_offset)[n_resolved:],
            size[n_resolved:],
        )
        return {
            **{name: batch[name].take(rows) for name in DOCUMENT_KEY},
            "start": start,
            "end": start + size,
            "text": [None] * n_resolved + unresolved_texts,
        }

    output_schema = f"{_KEY_FIELDS}, start bigint, end bigint, text binary"
    return map_groups(pieces, ["group"], kernel, output_schema, BLOCK_BYTES)


def _find_marked_ranges(mask: np.ndarray, window_rows: np.ndarray) -> np.ndarray:
    """Return the starts and lengths of each row's runs of marked windows as a (2, n) array."""
    starts, lengths = runs(mask, window_rows)
    return np.stack([starts, lengths])[:, mask[starts]]
