"""Represent a batch of texts as one sequence of byte or word symbols for repeat detection."""

import numpy as np
import pyarrow as pa

from farefolio.llm.arrays import to_binary_column, flatten_bytes, sizes_to_offsets
from farefolio.llm.words import NOT_SPACE, split_words

Extents = tuple[np.ndarray, np.ndarray]


class ByteSymbols:
    """Byte-level symbols. Each byte value serves as both its hash and its code."""

    def __init__(self, texts: pa.Array) -> None:
        self._data, self.offsets = flatten_bytes(texts)

    def hashes(self) -> np.ndarray:
        return self._data

    def codes(self) -> np.ndarray:
        return self._data

    def in_bytes(
        self, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> Extents:
        return starts, sizes


class WordSymbols:
    """Word-level symbols with A-Z lowercased. ``offsets`` indexes the first word of each text."""

    def __init__(self, texts: pa.Array) -> None:
        self._words = split_words(texts, NOT_SPACE)
        self.offsets = sizes_to_offsets(self._words.counts)

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is stable across batches."""
        return self._words.hashes()

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words as small integers that are collision-free in this batch."""
        words = self._words
        word_bytes = to_binary_column(
            words.data[words.data != 0], words.ends - words.starts
        )
        return word_bytes.dictionary_encode().indices.to_numpy().astype(np.uint32)

    def in_bytes(
        self, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> Extents:
        """Convert starts and sizes from words to bytes. Starts are relative to the row's text."""
        words = self._words
        first_words = self.offsets[rows] + starts
        byte_starts = words.starts[first_words]
        return (
            byte_starts - words.text_offsets[rows],
            words.ends[first_words + sizes - 1] - byte_starts,
        )


Unit = type[ByteSymbols] | type[WordSymbols]
