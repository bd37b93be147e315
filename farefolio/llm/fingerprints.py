"""Lempel-Ziv fingerprints, which measure text similarity by compression dictionary overlap.

Texts are parsed with LZ78: each phrase is the shortest byte sequence not yet in the dictionary. A
fingerprint is a bottom-k sketch of the phrase hashes, and two fingerprints estimate the Jaccard
similarity of their phrase sets (Raff and Nicholas, 2017). None of this requires a shuffle.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from farefolio.llm.arrays import mix64, runs
from farefolio.llm.documents import with_document_key
from farefolio.llm.tasks import Columns, map_partitions, kernel_column, slice_batches
from farefolio.schema import quoted

# With this many hashes, the Jaccard estimate has a standard error of at most 0.03.
SIGNATURE_SIZE = 256
TEXT_CACHE_SIZE = 16


def encode_lz78_phrases(text: bytes) -> set[int]:
    """Return a text's LZ78 phrases, each encoded in base 257 as a 1 followed by its bytes."""
    phrases, phrase = set(), 1
    for byte in text:
        phrase = phrase * 257 + byte
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = 1
    return phrases


def fingerprint_documents(
    documents_df: DataFrame, size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Return ``doc_id`` and the ``fingerprint`` of the full text for each row.

    A fingerprint is up to ``size`` hex-encoded 32-bit hashes in ascending order. It depends only on
    the text, so duplicate rows get the same fingerprint. Null or empty text gives an empty string.
    """
    fingerprints_df = compare_texts(
        with_document_key(documents_df), "text", [], keep=["doc_id"], size=size
    )
    return fingerprints_df.toDF("doc_id", "fingerprint")


def compare_texts(
    df: DataFrame,
    text_col: str,
    other_cols: Sequence[str],
    keep: Sequence[str] = (),
    size: int = SIGNATURE_SIZE,
) -> DataFrame:
    """Fingerprint each row's text columns and compare ``text_col`` with each of ``other_cols``.

    Returns the ``keep`` columns, ``<column>_fingerprint`` for each text column and a
    ``<column>_likeness`` similarity score for each of ``other_cols``. Nulls are treated as empty.
    Caching means that text repeated in nearby rows, as in a revision history, is parsed only once.
    """
    text_cols = [text_col, *other_cols]
    estimate_similarity = partial(_estimate_jaccard, size)

    def compare_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        get_signature = lru_cache(TEXT_CACHE_SIZE)(
            lambda text: _compute_signature(text or b"", size)
        )
        for batch in slice_batches(batches):
            rows = zip(
                *(batch[name].cast(pa.large_binary()).to_pylist() for name in text_cols)
            )
            signatures = dict(
                zip(text_cols, zip(*(tuple(map(get_signature, row)) for row in rows)))
            )
            result = {name: batch[name] for name in keep}
            for name, column in signatures.items():
                result[f"{name}_fingerprint"] = [_encode(hashes) for hashes in column]
            for name in other_cols:
                result[f"{name}_likeness"] = list(
                    map(estimate_similarity, signatures[text_col], signatures[name])
                )
            yield result

    fields = [f"`{name}` {df.schema[name].dataType.simpleString()}" for name in keep]
    fields += [f"`{name}_fingerprint` string" for name in text_cols]
    fields += [f"`{name}_likeness` double" for name in other_cols]
    input_cols = map(quoted, dict.fromkeys([*keep, *text_cols]))
    return map_partitions(df.select(*input_cols), compare_partition, ", ".join(fields))


def likeness(left: Column, right: Column, size: int = SIGNATURE_SIZE) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two stored fingerprints built with ``size``.

    Null is treated as the empty fingerprint, which scores 1 against itself and 0 against any other.
    """

    def kernel(batch: pa.RecordBatch) -> Columns:
        signatures = (
            map(_decode_fingerprint, column.to_pylist()) for column in batch.columns
        )
        return {"likeness": list(map(partial(_estimate_jaccard, size), *signatures))}

    return kernel_column(kernel, "likeness double", left=left, right=right)["likeness"]


def _compute_signature(text: bytes, size: int) -> np.ndarray:
    phrases = encode_lz78_phrases(text)
    # Python hashes an integer to its value modulo 2**61 - 1, which is stable across processes.
    remainders = np.fromiter(map(hash, phrases), np.int64, len(phrases))
    hashes = np.sort(mix64(remainders).astype(np.uint32))
    return hashes[runs(hashes)[0][:size]]


def _estimate_jaccard(size: int, left: np.ndarray, right: np.ndarray) -> float:
    """Estimate Jaccard similarity, ignoring hashes above the maximum of any full-size signature."""
    hashes = np.sort(np.concatenate([left, right]))
    for signature in (left, right):
        if len(signature) == size:
            hashes = hashes[hashes <= signature[-1]]
    intersection_size = np.count_nonzero(hashes[1:] == hashes[:-1])
    return intersection_size / (len(hashes) - intersection_size) if len(hashes) else 1.0


def _encode(hashes: np.ndarray) -> str:
    return hashes.astype(">u4").tobytes().hex()


def _decode_fingerprint(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint or ""), ">u4")
