"""Remove exact and near-duplicate paragraphs using MinHash LSH.

Identical paragraphs map to a single node. Paragraphs that match on every hash in a band become
candidate pairs, whose Jaccard similarity is verified on the full shingle sets. Verified pairs form
clusters, and only the first occurrence of each cluster in the corpus is kept.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from farefolio.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    parent_indices,
)
from farefolio.llm.collisions import shard_count, find_shared_signatures
from farefolio.llm.documents import DOCUMENT_KEY, with_document_key, replace_text
from farefolio.llm.groups import join_lookup, with_group_totals
from farefolio.llm.linking import Similarity, cluster_candidates, with_texts
from farefolio.llm.paragraphs import find_shared_passages, extract_long_lines
from farefolio.llm.spans import SPANS_TYPE, remove_spans, flatten_spans, to_spans_column
from farefolio.llm.tasks import Columns, map_slices
from farefolio.llm.words import (
    NOT_SPACE,
    SHINGLE_WORDS,
    HashSets,
    build_shingles,
    split_words,
)
from farefolio.operators.joins import bloom_filter_join, split_by_bloom_filter
from farefolio.workspace import release_shuffle_files, checkpoint_to_parquet

MAX_HASHES = 96

_LOCATION_COLUMNS = (*DOCUMENT_KEY, "start", "end", "doc_id")


class ParagraphDedupConfig(NamedTuple):
    """Settings for paragraph extraction and similarity matching."""

    threshold: float = 0.75
    shingle_words: int = SHINGLE_WORDS
    recall: float = 0.999
    # Skip short lines such as headings and greetings, which recur in unrelated documents.
    line_words: int = 20
    passage_words: int | None = 50


def tune_bands(
    threshold: float, recall: float, max_hashes: int = MAX_HASHES
) -> tuple[int, int]:
    """Return ``(bands, hashes per band)`` that achieve ``recall`` for pairs at ``threshold``.

    Chooses the widest bands that fit within ``max_hashes`` to minimize false positives.
    """
    for band_width in range(max_hashes, 0, -1):
        for num_bands in range(1, max_hashes // band_width + 1):
            if 1 - math.pow(1 - threshold**band_width, num_bands) >= recall:
                return num_bands, band_width
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


def band_signatures(
    texts: pa.Array, shingle_words: int, num_bands: int, band_width: int
) -> HashSets:
    """Hash each band of ``band_width`` MinHash values per text. Every text must contain a word."""
    shingles, sizes = build_shingles(split_words(texts, NOT_SPACE), shingle_words)
    shingles = shingles.astype(np.uint32)
    starts = sizes_to_offsets(sizes)[:-1]
    multipliers = (
        mix64(np.arange(num_bands * band_width))
        .astype(np.uint32)
        .reshape(num_bands, band_width)
        | 1
    )
    signatures = np.tile(mix64(np.arange(num_bands))[:, None], len(texts))
    for band, band_multipliers in zip(signatures, multipliers):
        for multiplier in band_multipliers:
            band *= GOLDEN_RATIO_64
            band += np.minimum.reduceat(shingles * multiplier, starts)
    return HashSets(mix64(signatures.T.ravel()), np.full(len(texts), num_bands))


def find_repeated_paragraphs(
    documents: DataFrame, config: ParagraphDedupConfig = ParagraphDedupConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 ``n_bytes``, ``removed`` spans and remaining ``text``.

    A paragraph is a line of at least ``line_words`` words, or the entire text if there is no such
    line. Unless ``passage_words`` is None, each maximal passage of that length shared with other
    documents also counts, regardless of line breaks; a few words at its edges may remain. Two
    paragraphs match only if the Jaccard similarity of their shingles is at least ``threshold``, so
    a short quote does not match its long source if that is also shared. Pairs exactly at the
    threshold are found with probability ``recall``, and exact duplicates are always found.

    Each removal has ``start`` and ``end`` byte offsets, plus the ``kept_doc_id`` and ``kept_start``
    of the retained occurrence, which may be in the same document. Removals may overlap.

    Null text is treated as empty, and fully removed text becomes empty. Duplicate rows are treated
    as one document and are not deduplicated against each other.
    """
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    annotated_df = _with_removals(documents, config)
    return annotated_df.select(
        "doc_id", n_bytes, "removed", col("remainder").alias("text")
    )


def remove_repeated_paragraphs(
    documents: DataFrame, config: ParagraphDedupConfig = ParagraphDedupConfig()
) -> DataFrame:
    """Remove the duplicate paragraphs identified by ``find_repeated_paragraphs``.

    Documents reduced to whitespace are dropped. Rows with no removals, including those with null
    or empty text, are returned unchanged.
    """
    return replace_text(_with_removals(documents, config), col("remainder"))


def _with_removals(documents: DataFrame, config: ParagraphDedupConfig) -> DataFrame:
    keyed_df = with_document_key(documents)
    similarity = Similarity.of(config.threshold, config.shingle_words)
    paragraphs_df = extract_long_lines(keyed_df, config.line_words).withColumn(
        "is_stretch", lit(False)
    )
    if config.passage_words is not None:
        passages_df = find_shared_passages(keyed_df, config.passage_words)
        paragraphs_df = paragraphs_df.union(
            passages_df.withColumn("is_stretch", lit(True))
        )
    paragraphs_df = paragraphs_df.withColumn("node", xxhash64("text"))
    occurrences_df = checkpoint_to_parquet(paragraphs_df.drop("text"))
    release_shuffle_files(documents.sparkSession)
    texts_df = paragraphs_df.select("node", "text")
    clusters_df = _cluster_paragraphs(
        texts_df, occurrences_df.count(), similarity, config.recall
    )

    removals_df = checkpoint_to_parquet(
        _find_later_occurrences(
            join_lookup(occurrences_df, clusters_df, "node", [*DOCUMENT_KEY, "start"])
        )
    )
    removals_df = checkpoint_to_parquet(
        _verify_removals(removals_df, keyed_df, similarity)
    )
    spans = transform("removed", _removal_span)
    remainder = remove_spans(col("text"), spans, whole_characters=True)["kept"].cast(
        "string"
    )
    return bloom_filter_join(keyed_df, removals_df, DOCUMENT_KEY, "left").withColumns(
        {"removed": coalesce("removed", array()), "remainder": remainder}
    )


def _find_later_occurrences(occurrences_df: DataFrame) -> DataFrame:
    """Collect, per document, the spans after their cluster's first occurrence as ``removed``.

    If a cluster contains a shared passage, spans in the same document as the first occurrence are
    also listed in ``doubtful`` for verification.
    """
    clustered_df = with_group_totals(
        occurrences_df.select(
            coalesce("component", "node").alias("cluster"),
            *_LOCATION_COLUMNS,
            "is_stretch",
        ),
        "cluster",
        [*DOCUMENT_KEY, "start"],
        having=col("places") > 1,
        places=count("*"),
        first=F.min(struct(*_LOCATION_COLUMNS)),
        has_stretch=bool_or("is_stretch"),
    )
    start = array(*DOCUMENT_KEY, "start")
    first_end = array(*(f"first.{name}" for name in (*DOCUMENT_KEY, "end")))
    kept_columns = (
        col(f"first.{name}").alias(f"kept_{name}") for name in ("doc_id", "start")
    )
    removed_spans = sort_array(
        collect_set(struct("start", "end", *kept_columns))
    ).alias("removed")
    is_same_document = array(*DOCUMENT_KEY) == array(
        *(f"first.{name}" for name in DOCUMENT_KEY)
    )
    unverified_spans = collect_set(
        when(is_same_document & col("has_stretch"), struct("start", "end"))
    )
    duplicates_df = clustered_df.filter(start >= first_end)
    return duplicates_df.groupBy(*DOCUMENT_KEY).agg(
        removed_spans, unverified_spans.alias("doubtful")
    )


def _verify_removals(
    removals_df: DataFrame, keyed_df: DataFrame, similarity: Similarity
) -> DataFrame:
    """Exclude ``doubtful`` spans from ``removed`` unless they duplicate the text before them.

    Overlapping quotes can transitively link parts of their source that are not duplicates.
    """

    def find_false_positives(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"], NOT_SPACE)
        spans = np.stack(flatten_spans(batch["doubtful"]))
        shingles, sizes = build_shingles(words, similarity.shingle_words)
        salted_shingles = shingles ^ mix64(parent_indices(sizes))
        _, first_indices, shingle_ids = np.unique(
            salted_shingles, return_index=True, return_inverse=True
        )
        start_words, end_words = np.searchsorted(
            words.starts, words.text_offsets[spans[0]] + spans[1:]
        )
        starts = (
            start_words
            + (sizes_to_offsets(sizes) - sizes_to_offsets(words.counts))[spans[0]]
        )
        ends = starts + np.maximum(
            end_words - start_words - similarity.shingle_words + 1, 1
        )
        seen_masks = (
            first_indices[np.unique(shingle_ids[start:end])] < start
            for start, end in zip(starts, ends)
        )
        is_duplicate = np.array(
            [similarity.reached(mask.sum(), len(mask)) for mask in seen_masks], bool
        )
        false_positives = to_spans_column(tuple(spans[:, ~is_duplicate]), len(batch))
        return {
            **{name: batch[name] for name in DOCUMENT_KEY},
            "originals": false_positives,
        }

    unverified_df = removals_df.filter(size("doubtful") > 0).select(
        *DOCUMENT_KEY, "doubtful"
    )
    texts_df, _ = split_by_bloom_filter(
        keyed_df.select(*DOCUMENT_KEY, "text"), unverified_df, DOCUMENT_KEY
    )
    schema = f"sort_id bigint, text_id bigint, originals {SPANS_TYPE}"
    false_positives_df = map_slices(
        texts_df.join(unverified_df, list(DOCUMENT_KEY)), find_false_positives, schema
    )
    false_positives = coalesce("originals", array())
    removed_spans = F.filter(
        "removed",
        lambda removal: ~array_contains(false_positives, _removal_span(removal)),
    )
    return removals_df.join(false_positives_df, list(DOCUMENT_KEY), "left").select(
        *DOCUMENT_KEY, removed_spans.alias("removed")
    )


def _removal_span(removal: Column) -> Column:
    return removal.dropFields("kept_doc_id", "kept_start")


def _cluster_paragraphs(
    texts_df: DataFrame, num_paragraphs: int, similarity: Similarity, recall: float
) -> DataFrame:
    """Return ``(node, component)`` for paragraphs that match at least one other node."""
    num_bands, band_width = tune_bands(float(similarity.threshold), recall)

    def compute_signatures(texts: pa.Array) -> HashSets:
        return band_signatures(texts, similarity.shingle_words, num_bands, band_width)

    collisions_df = find_shared_signatures(
        texts_df, compute_signatures, shard_count(num_paragraphs * num_bands)
    )
    by_node = collisions_df.repartition("node").groupBy("node")
    candidates_df = checkpoint_to_parquet(
        by_node.agg(collect_set("bucket").alias("buckets"))
    )
    return cluster_candidates(
        checkpoint_to_parquet(with_texts(candidates_df, texts_df)), similarity
    )
