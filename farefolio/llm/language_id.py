"""Language identification with a byte-level bidirectional GRU.

The network is trained in NumPy on a bounded sample and shipped to the executors, where each text is
split into non-overlapping windows for batched inference. Each byte gets a probability per language,
and a document's probabilities are the mean over all of its bytes. Inference requires no shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farefolio.llm.arrays import flatten_bytes, parent_indices, concat_ranges
from farefolio.llm.documents import with_document_key
from farefolio.llm.gru import PAD, Network
from farefolio.llm.tasks import Columns, map_slices
from farefolio.llm.training import Adam, collect_labelled_sample

UNDETERMINED = "und"
WINDOW_BYTES = 128
WINDOWS_PER_BATCH = 1024
TRAINING_WINDOW_BYTES = 64
TRAINING_WINDOWS = 96
LEARNING_RATE = 0.04


class LanguageModel(NamedTuple):
    """A trained network and the language label of each output class."""

    languages: list[str]
    network: Network


def train_language_model(
    documents: DataFrame,
    max_documents: int = 4000,
    max_bytes: int = 16 * 1024 * 1024,
    hidden_size: int = 8,
    steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``.

    The training sample is capped at ``max_documents`` and ``max_bytes``. Rows without a language or
    text are ignored. Each step samples windows at random offsets, with equal probability for each
    language. Increase ``hidden_size`` (per direction) and ``steps`` for more than a few languages.
    """
    examples = documents.select(
        col("text").cast("string"), col("lang").cast("string").alias("label")
    )
    sample = collect_labelled_sample(examples, max_documents, max_bytes)
    languages, labels, counts = np.unique(
        sample["label"].to_pylist(), return_inverse=True, return_counts=True
    )
    rng = np.random.default_rng(seed)
    network = Network.random(hidden_size, len(languages), rng)
    if len(languages) > 1:
        data, offsets = flatten_bytes(sample["text"])
        sampling_probs = 1 / (counts[labels] * len(languages))
        optimizer = Adam(network)
        for step in range(steps):
            rows = rng.choice(len(labels), TRAINING_WINDOWS, p=sampling_probs)
            text_starts = offsets[rows]
            text_ends = offsets[rows + 1]
            starts = rng.integers(
                text_starts,
                np.maximum(text_ends - TRAINING_WINDOW_BYTES, text_starts) + 1,
            )
            windows = _extract_windows(data, starts, text_ends, TRAINING_WINDOW_BYTES)
            learning_rate = LEARNING_RATE * min(1, 2 * (1 - step / steps))
            optimizer.step(network.gradients(windows, labels[rows]), learning_rate)
    return LanguageModel(languages.tolist(), network)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, predicted language ``lang_pred`` and its probability ``score`` per row.

    ``byte_shares`` maps each language to the fraction of bytes assigned to it, which helps detect
    mixed-language documents. Ties are broken alphabetically. A text that is null or has no letters
    gets ``und``, score 0 and an empty map, as does every text if the model had no training data.
    Predictions depend only on the text: other columns, null ids and duplicate rows have no effect.
    """

    def kernel(batch: pa.RecordBatch) -> Columns:
        letter_mask = pc.match_substring_regex(batch["text"], r"\pL").to_pylist()
        predictions = [
            (
                (
                    model.languages[mean_probs.argmax()],
                    min(mean_probs.max(), 1),
                    list(zip(model.languages, shares)),
                )
                if has_letter and model.languages
                else (UNDETERMINED, 0.0, [])
            )
            for has_letter, mean_probs, shares in zip(
                letter_mask, *_pool_predictions(batch["text"], model)
            )
        ]
        column_names = "lang_pred", "score", "byte_shares"
        return {"doc_id": batch["doc_id"], **dict(zip(column_names, zip(*predictions)))}

    schema = (
        "doc_id bigint, lang_pred string, score double, byte_shares map<string, double>"
    )
    return map_slices(
        with_document_key(documents).select("doc_id", "text"), kernel, schema
    )


def _pool_predictions(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return the mean byte probability and the fraction of bytes assigned, by text and language."""
    data, offsets = flatten_bytes(texts)
    sizes = np.diff(offsets)
    totals = np.zeros((2, len(texts), len(model.languages)))
    if not model.languages:
        return totals
    window_counts = -(-sizes // WINDOW_BYTES)
    window_rows = parent_indices(window_counts)
    window_starts = offsets[window_rows] + WINDOW_BYTES * concat_ranges(
        0, window_counts
    )
    for batch_idx in np.array_split(
        np.arange(len(window_rows)), len(window_rows) // WINDOWS_PER_BATCH + 1
    ):
        rows = window_rows[batch_idx]
        windows = _extract_windows(
            data, window_starts[batch_idx], offsets[rows + 1], WINDOW_BYTES
        )
        probabilities = model.network.probabilities(windows)
        is_top_class = (probabilities == probabilities.max(axis=1, keepdims=True)) & (
            probabilities > 0
        )
        np.add.at(totals[0], rows, probabilities.sum(axis=0).T)
        np.add.at(totals[1], rows, is_top_class.sum(axis=0, dtype=np.int16).T)
    return totals / np.maximum(sizes, 1)[:, None]


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return one column of ``width`` bytes per start offset, padded past the end of its text."""
    positions = starts + np.arange(width)[:, None]
    return np.where(positions < ends, data.take(positions, mode="clip"), np.int16(PAD))
