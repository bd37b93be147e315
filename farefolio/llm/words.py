"""Tokenization of text batches into words and word shingles, represented as 64-bit hashes."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from farefolio.llm.arrays import (
    BYTE_MASKS,
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    flatten_bytes,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
)

# Word character classes. Both match all non-ASCII characters.
NOT_SPACE = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

SHINGLE_WORDS = 5


class Words(NamedTuple):
    """A tokenized batch of texts, with words in their original order."""

    data: (
        np.ndarray
    )  # concatenated text bytes, with A-Z lowercased and separators zeroed
    text_offsets: np.ndarray  # start offset of each text in ``data``
    starts: np.ndarray  # start offset of each word in ``data``
    ends: np.ndarray
    counts: np.ndarray  # words per text

    def hashes(self) -> np.ndarray:
        """Hash each word by summing position-dependent hashes of its eight-byte chunks."""
        chunk_counts = (self.ends - self.starts + 7) >> 3
        word_indices = parent_indices(chunk_counts)
        chunk_offsets = sizes_to_offsets(chunk_counts)
        positions = np.arange(len(word_indices)) - chunk_offsets[word_indices]
        starts = self.starts[word_indices] + 8 * positions
        chunks = sliding_uint64_view(self.data)[starts]
        chunks &= BYTE_MASKS[np.minimum(self.ends[word_indices] - starts, 8)]
        prefix_sums = np.cumsum(
            mix64(chunks + positions.view(np.uint64) * GOLDEN_RATIO_64)
        )
        return np.diff(prefix_sums[chunk_offsets[1:] - 1], prepend=np.uint64(0))


class HashSets(NamedTuple):
    """Hashes for a batch of texts, stored as a flat array with a count per text."""

    values: np.ndarray
    sizes: np.ndarray


def split_words(texts: pa.Array, word_char_pattern: str) -> Words:
    """Lowercase A-Z and tokenize into maximal runs matching ``word_char_pattern``."""
    lowercase_bytes = bytes(range(256)).lower()
    word_bytes = b"".join(re.findall(word_char_pattern.encode(), lowercase_bytes))
    table = bytes(byte if byte in word_bytes else 0 for byte in lowercase_bytes)
    if 0 in word_bytes:
        # Zero marks separators, so map a NUL inside a word to a byte that UTF-8 never uses.
        table = b"\xff" + table[1:]

    raw, offsets = flatten_bytes(texts)
    data = np.frombuffer(raw.tobytes().translate(table), np.uint8)
    in_word = data != 0
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = in_word[1:] & in_word[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(in_word & ~joined[:-1])
    ends = np.flatnonzero(in_word & ~joined[1:]) + 1
    return Words(data, offsets, starts, ends, np.diff(np.searchsorted(starts, offsets)))


def build_shingles(words: Words, width: int) -> HashSets:
    """Hash each ``width``-word shingle in order. A shorter, non-empty text yields one shingle."""
    # Zero-pad each text so that shingles do not cross text boundaries.
    text_starts = sizes_to_offsets(words.counts + width)
    padded = np.zeros(text_starts[-1] + width, np.uint64)
    padded[concat_ranges(text_starts[:-1], words.counts)] = words.hashes()
    shingle_hashes = np.zeros(text_starts[-1], np.uint64)
    for position in range(width):
        shingle_hashes *= GOLDEN_RATIO_64
        shingle_hashes += padded[position : position + len(shingle_hashes)]
    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    return HashSets(
        mix64(shingle_hashes[concat_ranges(text_starts[:-1], sizes)]), sizes
    )


def build_shingle_sets(texts: pa.Array, width: int) -> HashSets:
    """Return the sorted, deduplicated shingle hashes of each whitespace-tokenized text."""
    values, sizes = build_shingles(split_words(texts, NOT_SPACE), width)
    offsets = sizes_to_offsets(sizes)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    unique_indices, _ = runs(values, parent_indices(sizes))
    return HashSets(
        values[unique_indices], np.diff(np.searchsorted(unique_indices, offsets))
    )
