"""A fastText-style linear classifier over the mean embedding of words and character n-grams.

Subwords are hashed into buckets, so an out-of-vocabulary word, such as a misspelling, is still
represented by its n-gram embeddings (Joulin, Grave, Bojanowski and Mikolov, 2017).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from farefolio.llm.arrays import (
    BYTE_MASKS,
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    sizes_to_offsets,
    parent_indices,
)
from farefolio.llm.tasks import slice_batches
from farefolio.llm.training import Adam, softmax
from farefolio.llm.words import ALPHANUMERIC, HashSets, split_words

BUCKET_BITS = 22
# Sizes in bytes, including the word boundary markers.
NGRAM_SIZES = (3, 4, 5, 6, 7)
LEARNING_RATE = 0.05
# Each subword contributes very little to a text's mean, so embeddings need a larger step size.
EMBEDDING_SCALE = 300.0
SPARSITY = 2e-5
# Per-text cap on a subword's count when computing log ratios.
MAX_OCCURRENCES = 3
# Log ratio at which a subword gets the full learning rate: confidently about 10x between labels.
FULL_EVIDENCE = 2.5


class SubwordModel(NamedTuple):
    """Embeddings for the selected buckets and a binary softmax layer. Other buckets are zero."""

    buckets: np.ndarray
    embeddings: np.ndarray  # shape: (buckets, dimensions)
    output: np.ndarray  # shape: (dimensions, labels)
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        mean_embeddings = Bags.of(texts, self.buckets).means(self.embeddings)
        return softmax(mean_embeddings @ self.output + self.bias)[:, 1]


class Bags(NamedTuple):
    """Sparse COO matrix of relative subword frequencies, by text and selected bucket."""

    row: np.ndarray
    column: np.ndarray
    share: np.ndarray
    texts: int

    @classmethod
    def of(cls, texts: pa.Array, buckets: np.ndarray) -> "Bags":
        """Build the bag-of-subwords matrix for ``texts``, with one column per selected bucket."""
        is_selected = np.zeros(1 << BUCKET_BITS, bool)
        is_selected[buckets] = True
        totals = np.zeros(len(texts))
        cell_counts = [np.empty((2, 0), np.int64)]
        row_offset = 0
        for batch in slice_batches([pa.record_batch({"text": texts})]):
            batch_keys = []
            for bucket_ids, sizes in hash_subwords(batch["text"]):
                positions = np.flatnonzero(is_selected.take(bucket_ids))
                rows = (
                    row_offset
                    + np.searchsorted(sizes_to_offsets(sizes), positions, side="right")
                    - 1
                )
                batch_keys.append(rows << BUCKET_BITS | bucket_ids[positions])
                totals[row_offset : row_offset + len(batch)] += sizes
            cell_counts.append(
                np.unique(np.concatenate(batch_keys), return_counts=True)
            )
            row_offset += len(batch)
        cell_keys, counts = np.hstack(cell_counts)
        row, bucket = np.divmod(cell_keys, 1 << BUCKET_BITS)
        return cls(
            row, np.searchsorted(buckets, bucket), counts / totals[row], len(texts)
        )

    def means(self, embeddings: np.ndarray) -> np.ndarray:
        """Return the mean embedding of each text, or a zero vector if it has no words."""
        return self._product(self.row, self.texts, embeddings[self.column])

    def spread_back(self, mean_grads: np.ndarray, column_count: int) -> np.ndarray:
        """Backpropagate gradients from the per-text means to the embeddings."""
        return self._product(self.column, column_count, mean_grads[self.row])

    def _product(
        self, indices: np.ndarray, output_size: int, vectors: np.ndarray
    ) -> np.ndarray:
        return np.stack(
            [
                np.bincount(indices, self.share * component, output_size)
                for component in vectors.T
            ],
            1,
        )


def hash_subwords(texts: pa.Array) -> Iterator[HashSets]:
    """Yield each text's bucket ids, first for whole words and then for each n-gram size."""
    words = split_words(texts, ALPHANUMERIC)
    yield HashSets(_bucket(words.hashes()), words.counts)

    # Separators are zero bytes and act as word boundary markers. Prepend one to each text.
    data = np.insert(words.data, words.text_offsets[:-1], 0)
    text_starts = words.text_offsets[:-1] + np.arange(len(texts))
    in_word = np.append(data != 0, np.zeros(8, bool))
    windows = sliding_uint64_view(data).copy()
    for size in NGRAM_SIZES:
        interior_masks = [
            in_word[shift : shift + len(data)] for shift in range(1, size - 1)
        ]
        in_one_word = np.logical_and.reduce(interior_masks)
        ngrams = windows[in_one_word]
        ngrams &= BYTE_MASKS[size]
        ngrams |= np.uint64(size << 56)
        ngrams *= GOLDEN_RATIO_64
        yield HashSets(
            _bucket(ngrams), np.add.reduceat(in_one_word, text_starts, dtype=np.int32)
        )


def fit(
    texts: pa.Array,
    labels: np.ndarray,
    vocab_size: int,
    embedding_dim: int,
    steps: int,
    seed: int,
) -> SubwordModel:
    """Jointly train the embeddings and softmax layer by gradient descent on cross-entropy loss.

    Mean pooling dilutes the few predictive words in a long text, and with little labeled data the
    model would overfit the other subwords. To prevent this, only the ``vocab_size`` buckets most
    strongly associated with a label get an embedding, their step sizes scale with that association,
    and a group lasso penalty keeps unneeded embeddings at zero. Class weights are balanced.
    """
    log_ratios = _bucket_log_ratios(texts, labels)
    candidates = np.flatnonzero(log_ratios)
    buckets = np.sort(
        candidates[np.argsort(-log_ratios[candidates], kind="stable")[:vocab_size]]
    )
    scale = (
        EMBEDDING_SCALE * np.minimum(log_ratios[buckets, None] / FULL_EVIDENCE, 1) ** 3
    )
    bags = Bags.of(texts, buckets)
    label_counts = np.bincount(labels, minlength=2)

    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.01, (len(buckets), embedding_dim))
    output_weights = rng.normal(0, 0.5, (embedding_dim, 2))
    bias = np.zeros(2)
    optimizer = Adam([embeddings, output_weights, bias])
    for step in range(steps):
        mean_embeddings = bags.means(scale * embeddings)
        logit_grads = (
            softmax(mean_embeddings @ output_weights + bias) - np.eye(2)[labels]
        )
        logit_grads /= 2 * label_counts[labels, None]
        embedding_grads = (
            scale * bags.spread_back(logit_grads, len(buckets)) @ output_weights.T
        )
        embedding_grads += (
            SPARSITY
            * embeddings
            / (np.linalg.norm(embeddings, axis=1, keepdims=True) + 1e-3)
        )
        grads = (
            embedding_grads,
            mean_embeddings.T @ logit_grads + SPARSITY * output_weights,
            logit_grads.sum(axis=0),
        )
        optimizer.step(grads, LEARNING_RATE * min(1, 3 * (1 - step / steps)))
    return SubwordModel(buckets, scale * embeddings, output_weights, bias)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - BUCKET_BITS).view(np.int64)


def _bucket_log_ratios(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Estimate a conservative, non-negative log frequency ratio between labels for each bucket."""
    doc_freqs, term_freqs = np.zeros((2, 2, 1 << BUCKET_BITS), np.int32)
    for batch in slice_batches([pa.record_batch({"text": texts, "label": labels})]):
        cell_keys = [
            parent_indices(sizes) << BUCKET_BITS | bucket_ids
            for bucket_ids, sizes in hash_subwords(batch["text"])
        ]
        cell_keys, counts = np.unique(np.concatenate(cell_keys), return_counts=True)
        row, bucket = np.divmod(cell_keys, 1 << BUCKET_BITS)
        flat_indices = batch["label"].to_numpy()[row] << BUCKET_BITS | bucket
        np.add.at(doc_freqs.ravel(), flat_indices, np.int32(1))
        np.add.at(
            term_freqs.ravel(),
            flat_indices,
            np.minimum(counts, MAX_OCCURRENCES).astype(np.int32),
        )

    candidates = np.flatnonzero(doc_freqs.max(axis=0) > 1)
    doc_freqs, totals = doc_freqs[:, candidates], np.maximum(
        term_freqs.sum(axis=1, keepdims=True), 1
    )
    freq_per_doc = (
        np.maximum(term_freqs[:, candidates], 1) / np.maximum(doc_freqs, 1) / totals
    )
    # The square root stabilizes variance: its standard deviation is about 0.5 for any count.
    lower, upper = (
        np.maximum(np.sqrt(doc_freqs) + margin, 0) ** 2 * freq_per_doc
        for margin in (-1, 1)
    )
    log_ratios = np.zeros(1 << BUCKET_BITS, np.float32)
    log_ratios[candidates] = np.log1p(lower / upper[::-1]).max(axis=0)
    return log_ratios
