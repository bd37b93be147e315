"""Detect and remove benchmark contamination in training documents using a suffix automaton.

Texts are normalised to alphanumeric words with ASCII letters lowercased. The benchmark items are
compiled into one automaton that is shipped to the tasks, so scanning documents needs no shuffle.
A benchmark too large for one automaton is split into blocks by size, with one pass per block.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from farefolio.llm.arrays import (
    find_in_sorted,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
)
from farefolio.llm.automaton import SuffixAutomaton
from farefolio.llm.documents import with_document_key, replace_text
from farefolio.llm.spans import (
    SPANS_TYPE,
    FlatSpans,
    remove_spans,
    flatten_spans,
    merge,
    to_spans_column,
)
from farefolio.llm.tasks import Columns, Kernel, kernel_column
from farefolio.llm.words import ALPHANUMERIC, split_words
from farefolio.workspace import checkpoint

WINDOW_WORDS = 10
# An automaton uses about 100 times as much memory as the text it is built from.
BLOCK_BYTES = 2 * 1024 * 1024

_FINDINGS_SCHEMA = f"""
    n_words bigint, longest_match bigint, item_ids array<string>,
    word_spans {SPANS_TYPE}, byte_spans {SPANS_TYPE}
"""


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find occurrences of the benchmark's ``(item_id, text)`` items in each document.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. A word
    is contaminated if it falls within a matching window. Returns ``doc_id``, ``n_words``, ``n_hit``
    (the contaminated word count), ``item_ids`` as sorted strings, the merged ``word_spans`` and
    ``byte_spans`` of contaminated words, and ``longest_match``: the length in words of the longest
    contiguous match with a single item that ends where a window ends, or 0 if there is none.

    Null and empty texts in either input have no words. Duplicate item IDs are listed once. Items
    with a null ID still match but are not listed. Each document row is evaluated independently.
    """
    findings_df = _with_findings(
        documents_df, benchmark_df, window, block_bytes, across_cuts=False
    )
    return findings_df.select(
        "doc_id", _contaminated_word_count().alias("n_hit"), "found.*"
    )


def decontaminate(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    max_coverage: float = 0.5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove the spans reported by ``find_contamination`` from the documents.

    If removing a span would join the surrounding words into a new match, those words are removed
    too. No matching window remains, unless the benchmark has multiple blocks and a removal for a
    later block creates a match for an earlier one.

    Documents that would lose more than ``max_coverage`` of their words are dropped. Rows with no
    matches, including those with null or empty text, are returned unchanged.
    """
    findings_df = _with_findings(
        documents_df, benchmark_df, window, block_bytes, across_cuts=True
    )
    retained_df = findings_df.filter(
        _contaminated_word_count() <= max_coverage * col("found.n_words")
    )
    cleaned = remove_spans(col("text"), col("found.byte_spans"), whole_characters=True)
    return replace_text(retained_df, cleaned["kept"].cast("string"))


def _contaminated_word_count() -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        "found.word_spans", zero, lambda acc, span: acc + span.end - span.start
    )


def _with_findings(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int,
    block_bytes: int,
    across_cuts: bool,
) -> DataFrame:
    if window < 1:
        raise ValueError("A window must have at least one word")
    df = with_document_key(documents_df).withColumn(
        "found", lit(None).cast(f"struct<{_FINDINGS_SCHEMA}>")
    )
    for block_index, items in enumerate(_split_benchmark(benchmark_df, block_bytes)):
        findings = kernel_column(
            _make_scan_kernel(items, window, across_cuts),
            _FINDINGS_SCHEMA,
            text=col("text"),
            word_spans=col("found.word_spans"),
            item_ids=col("found.item_ids"),
            longest_match=col("found.longest_match"),
        )
        # Checkpoint the previous pass so that no executor holds two automata at once.
        df = (checkpoint(df) if block_index else df).withColumn("found", findings)
    return df


def _split_benchmark(benchmark_df: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the benchmark items as one or more Arrow tables of up to roughly ``block_bytes``."""
    items_df = benchmark_df.select(
        col("item_id").cast("string"), col("text").cast("string")
    )
    (total_bytes,) = items_df.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")) + 1)
    ).first()
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block_index in range(num_blocks):
        yield items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_index
        ).toArrow()


def _make_scan_kernel(items: pa.Table, window: int, across_cuts: bool) -> Kernel:
    """Build a kernel that merges matches for ``items`` with the findings from earlier blocks."""
    item_words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
    vocabulary, item_word_ids = np.unique(item_words.hashes(), return_inverse=True)
    sequences = (
        part.tolist() for part in np.split(item_word_ids, np.cumsum(item_words.counts))
    )
    automaton = SuffixAutomaton(
        list(zip(items["item_id"].to_pylist(), sequences)), window
    )

    def kernel(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"], ALPHANUMERIC)
        word_ids = find_in_sorted(vocabulary, words.hashes())
        rows, ends, lengths, marked_states, match_lengths = _find_matching_windows(
            automaton, word_ids, words.counts
        )
        previous_spans = flatten_spans(batch["word_spans"])
        spans = merge(
            *map(np.concatenate, zip(previous_spans, (rows, ends - lengths, ends)))
        )
        if across_cuts:
            spans = _expand_spans(spans, automaton, word_ids, words.counts)
        span_rows, span_starts, span_ends = spans
        word_offsets = sizes_to_offsets(words.counts)[span_rows]
        byte_offsets = words.text_offsets[span_rows]
        byte_starts = words.starts[word_offsets + span_starts] - byte_offsets
        byte_ends = words.ends[word_offsets + span_ends - 1] - byte_offsets

        longest_match = batch["longest_match"].fill_null(0).to_numpy().copy()
        np.maximum.at(longest_match, rows, match_lengths)
        item_ids = [ids or [] for ids in batch["item_ids"].to_pylist()]
        states_by_row = defaultdict(set)
        for row, state in zip(rows.tolist(), marked_states.tolist()):
            states_by_row[row].add(state)
        for row, row_states in states_by_row.items():
            item_ids[row] = sorted(
                automaton.items_at(row_states).union(item_ids[row]) - {None}
            )
        return {
            "n_words": words.counts,
            "longest_match": longest_match,
            "item_ids": item_ids,
            "word_spans": to_spans_column(spans, len(batch)),
            "byte_spans": to_spans_column(
                (span_rows, byte_starts, byte_ends), len(batch)
            ),
        }

    return kernel


def _expand_spans(
    spans: FlatSpans,
    automaton: SuffixAutomaton,
    word_ids: np.ndarray,
    word_counts: np.ndarray,
) -> FlatSpans:
    """Expand the word spans until the remaining words, concatenated, contain no matching window.

    Each iteration rescans only the texts whose spans grew in the previous one.
    """
    offsets = sizes_to_offsets(word_counts)
    row_indices = parent_indices(word_counts)
    rows = spans[0]
    while len(rows):
        span_rows, span_starts, span_ends = spans
        needs_scan = np.isin(row_indices, rows)
        needs_scan[
            concat_ranges(offsets[span_rows] + span_starts, span_ends - span_starts)
        ] = False
        positions = np.flatnonzero(needs_scan)
        sizes = np.bincount(row_indices[positions], minlength=len(word_counts))
        rows, ends, lengths, *_ = _find_matching_windows(
            automaton, word_ids[positions], sizes
        )
        ends = ends + sizes_to_offsets(sizes)[rows]
        new_spans = (
            rows,
            positions[ends - lengths] - offsets[rows],
            positions[ends - 1] + 1 - offsets[rows],
        )
        spans = merge(*map(np.concatenate, zip(spans, new_spans)))
    return spans


def _find_matching_windows(
    automaton: SuffixAutomaton, word_ids: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each matching window's row index and ``scan`` fields, with row-relative end offsets.

    An out-of-vocabulary word (ID -1) resets the automaton to its root state, so runs of
    in-vocabulary words shorter than the shortest window can be skipped.
    """
    row_indices = parent_indices(word_counts)
    starts, sizes = runs(word_ids >= 0, row_indices)
    needs_scan = (word_ids[starts] >= 0) & (sizes >= automaton.shortest_window)
    positions = concat_ranges(starts[needs_scan], sizes[needs_scan] + 1)
    stream = word_ids.take(positions, mode="clip")
    stream[np.cumsum(sizes[needs_scan] + 1) - 1] = -1

    ends, *match_fields = np.fromiter(automaton.scan(stream.tolist()), (np.int64, 4)).T
    last_positions = positions[ends - 1]
    rows = row_indices[last_positions]
    return rows, last_positions + 1 - sizes_to_offsets(word_counts)[rows], *match_fields
