"""Split documents into paragraphs for deduplication.

Splitting only on line breaks would miss passages that are pasted mid-paragraph or consist of short
lines. Documents are therefore also split at the boundaries between unique text and text shared with
other documents, and each long shared passage is treated as an additional paragraph.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, octet_length, xxhash64

from farefolio.llm.arrays import (
    find_in_sorted,
    flatten_bytes,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    rolling_extreme,
    substrings,
)
from farefolio.llm.collisions import (
    CROWD,
    shard_count,
    find_shared_signatures,
    truncate_signatures,
)
from farefolio.llm.documents import DOCUMENT_KEY
from farefolio.llm.groups import with_group_totals
from farefolio.llm.linking import with_texts
from farefolio.llm.tasks import Columns, map_slices
from farefolio.llm.words import NOT_SPACE, HashSets, Words, build_shingles, split_words
from farefolio.workspace import checkpoint_to_parquet

# A probe is a shingle of this many words whose first or last word has the minimum hash. This samples
# a quarter of all shingles, consistently across copies of a passage, and consecutive probes overlap.
PROBE_WORDS = 8
# Maximum number of words at either end of a passage that its probes do not cover.
EDGE_WORDS = PROBE_WORDS - 2
BYTES_PER_PROBE = 24

_PARAGRAPH_SCHEMA = "doc_id bigint, sort_id bigint, text_id bigint, start bigint, end bigint, text binary"


def extract_long_lines(keyed_df: DataFrame, min_words: int) -> DataFrame:
    """Extract the ``text`` and byte span of each line with at least ``min_words`` words.

    Expects the output of ``with_document_key``. The span ``[start, end)`` includes the line break.
    A text that has words but no qualifying line is treated as one line, regardless of its length.
    """

    def extract_lines(batch: pa.RecordBatch) -> Columns:
        (data, offsets), words = flatten_bytes(batch["text"]), split_words(
            batch["text"], NOT_SPACE
        )
        line_offsets = np.union1d(offsets, np.flatnonzero(data == ord("\n")) + 1)
        long_lines = np.flatnonzero(
            np.diff(np.searchsorted(words.starts, line_offsets)) >= max(min_words, 1)
        )
        line_counts = np.diff(np.searchsorted(line_offsets[long_lines], offsets))
        fallback_rows = np.flatnonzero((line_counts == 0) & (words.counts > 0))
        spans = np.hstack(
            [
                line_offsets[[long_lines, long_lines + 1]],
                offsets[[fallback_rows, fallback_rows + 1]],
            ]
        )
        start_words, end_words = np.searchsorted(words.starts, spans)
        starts = words.starts[start_words]
        ends = words.ends[end_words - 1]
        return _build_paragraph_columns(
            batch, offsets, *spans, substrings(data, starts, ends - starts)
        )

    return map_slices(
        keyed_df.select("doc_id", *DOCUMENT_KEY, "text"),
        extract_lines,
        _PARAGRAPH_SCHEMA,
    )


def find_shared_passages(keyed_df: DataFrame, passage_words: int) -> DataFrame:
    """Find spans covered by probes that also occur in other documents.

    The output schema matches ``extract_long_lines``. Any passage of ``passage_words`` words shared
    by two documents falls within a span in each, except for up to ``EDGE_WORDS`` at either end. A
    subspan shared by more documents is also returned as a separate span.
    """
    texts_df = keyed_df.select(
        "doc_id", *DOCUMENT_KEY, "text", xxhash64(*DOCUMENT_KEY).alias("node")
    )
    (total_bytes,) = texts_df.agg(F.sum(octet_length("text"))).first()
    num_shards = shard_count((total_bytes or 0) // BYTES_PER_PROBE)
    min_words = passage_words - 2 * EDGE_WORDS

    def compute_signatures(texts: pa.Array) -> HashSets:
        row_indices, _, probes = _select_probes(split_words(texts, NOT_SPACE))
        return HashSets(probes, np.bincount(row_indices, minlength=len(texts)))

    def extract_passages(batch: pa.RecordBatch) -> Columns:
        (data, offsets), words = flatten_bytes(batch["text"]), split_words(
            batch["text"], NOT_SPACE
        )
        _, probe_starts, probes = _select_probes(words)
        signatures, first_indices = np.unique(
            batch["signature"].flatten(), return_index=True
        )
        match_indices = find_in_sorted(
            signatures, truncate_signatures(probes, num_shards)
        )
        doc_freqs = np.append(batch["holders"].flatten().take(first_indices), 1)[
            match_indices
        ]
        start_words, end_words = _find_probe_chains(
            probe_starts[doc_freqs > 1], doc_freqs[doc_freqs > 1], min_words
        )
        starts = words.starts[start_words]
        ends = words.ends[end_words - 1]
        return _build_paragraph_columns(
            batch, offsets, starts, ends, substrings(data, starts, ends - starts)
        )

    # Even a single shared probe can cover a long span, since it may repeat within a text.
    candidates_df = checkpoint_to_parquet(
        _with_full_signature_counts(
            find_shared_signatures(texts_df, compute_signatures, num_shards)
        )
        .repartition("node")
        .groupBy("node")
        .agg(*(collect_list(name).alias(name) for name in ("signature", "holders")))
    )
    return checkpoint_to_parquet(
        map_slices(
            with_texts(candidates_df, texts_df), extract_passages, _PARAGRAPH_SCHEMA
        )
    )


def _with_full_signature_counts(collisions_df: DataFrame) -> DataFrame:
    """Recount ``holders`` in the output of ``find_shared_signatures`` without the ``CROWD`` cap."""
    collisions_df = checkpoint_to_parquet(
        collisions_df.select("node", "signature", "holders")
    )
    is_hot_key = col("holders") >= CROWD
    # A duplicate row can emit a hot signature once per task that reads it, so deduplicate first.
    hot_keys_df = (
        collisions_df.filter(is_hot_key).select("node", "signature").distinct()
    )
    recounted_df = with_group_totals(
        hot_keys_df, "signature", ["node"], holders=count("*")
    )
    return collisions_df.filter(~is_hot_key).unionByName(recounted_df)


def _find_probe_chains(
    probe_starts: np.ndarray, doc_freqs: np.ndarray, min_words: int
) -> np.ndarray:
    """Return the word span of each chain of overlapping probes that covers at least ``min_words``.

    ``probe_starts`` must be sorted. Each iteration drops the probes with the lowest document
    frequency in each chain and builds new chains from the rest. Adjacent probes that do not overlap
    belong to different passages or different texts.
    """
    chain_spans = [np.empty((2, 0), np.int64)]
    while len(probe_starts):
        chain_starts = np.flatnonzero(
            np.diff(probe_starts, prepend=-PROBE_WORDS) >= PROBE_WORDS
        )
        sizes = np.diff(chain_starts, append=len(probe_starts))
        spans = np.stack(
            [
                probe_starts[chain_starts],
                probe_starts[chain_starts + sizes - 1] + PROBE_WORDS,
            ]
        )
        is_long = spans[1] - spans[0] >= min_words
        chain_spans.append(spans[:, is_long])
        min_freqs = np.minimum.reduceat(doc_freqs, chain_starts)
        keep_mask = np.repeat(is_long, sizes) & (
            doc_freqs > np.repeat(min_freqs, sizes)
        )
        probe_starts = probe_starts[keep_mask]
        doc_freqs = doc_freqs[keep_mask]
    return np.unique(np.hstack(chain_spans), axis=1)


def _select_probes(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start word index and hash of each probe.

    The first and last shingles of each text are also selected as probes.
    """
    shingles, sizes = build_shingles(words, PROBE_WORDS)
    word_offsets = sizes_to_offsets(words.counts)
    row_indices = parent_indices(sizes)
    starts = concat_ranges(word_offsets[:-1], sizes)
    ends = starts + PROBE_WORDS
    hashes = np.pad(words.hashes(), (0, PROBE_WORDS))
    min_hashes = rolling_extreme(np.minimum, hashes, PROBE_WORDS)[starts]
    is_probe = (hashes[starts] == min_hashes) | (hashes[ends - 1] == min_hashes)
    is_probe |= (starts == word_offsets[row_indices]) | (
        ends == word_offsets[row_indices + 1]
    )
    is_probe &= ends <= word_offsets[row_indices + 1]
    return row_indices[is_probe], starts[is_probe], shingles[is_probe]


def _build_paragraph_columns(
    batch: pa.RecordBatch,
    offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    texts: list,
) -> Columns:
    """Build the output columns, converting batch-relative spans to document-relative offsets."""
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    ids = {name: batch[name].take(row_indices) for name in ("doc_id", *DOCUMENT_KEY)}
    return {
        **ids,
        "start": starts - offsets[row_indices],
        "end": ends - offsets[row_indices],
        "text": texts,
    }
