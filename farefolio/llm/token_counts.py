"""Exact token counting that encodes each distinct pre-token once and never stores token ids.

A tokenizer splits text into pre-tokens (roughly words) and encodes each one independently. A text's
token count is therefore the sum of each pre-token's frequency times its encoded length. The most
common pre-tokens are broadcast, up to a size limit, for a map-side join. This keeps all hot keys
and most rows out of the shuffle, and a regular join handles the remaining pre-tokens.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import chain, compress, repeat
from operator import mul, not_

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from farefolio.llm.documents import with_document_key
from farefolio.llm.pretokens import PreTokenizer, load_pre_tokenizer
from farefolio.llm.tasks import Columns, map_partitions, map_slices
from farefolio.workspace import release_shuffle_files, checkpoint_to_parquet

# Limits on the number of broadcast pre-tokens and their total text size.
MAX_COMMON_PRETOKENS = 500_000
MAX_COMMON_BYTES = 16 * 1024 * 1024


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    max_common_pretokens: int = MAX_COMMON_PRETOKENS,
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 size ``n_bytes`` and total token count ``n_tokens``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file or a SentencePiece ``.model`` file on the
    submitting machine. No special tokens, truncation or padding are applied. A special token
    string in the text is a single token for ``tokenizers`` but plain text for SentencePiece.

    Null or empty text has zero tokens. Duplicate rows and rows with duplicate or null ids are each
    counted independently. Other columns are ignored, and empty input gives an empty result.
    """
    spark = documents.sparkSession
    pre_tokenizer = load_pre_tokenizer(tokenizer_path)
    texts = with_document_key(documents).select(
        "doc_id", make_valid_utf8("text").alias("text")
    )
    vocabulary = checkpoint_to_parquet(
        _with_token_counts(_build_vocabulary(texts, pre_tokenizer), pre_tokenizer)
    )

    common_lookup = spark.sparkContext.broadcast(
        collect_common_pretokens(vocabulary, max_common_pretokens, MAX_COMMON_BYTES)
    )
    partial_counts = _partial_counts(texts, pre_tokenizer, common_lookup)
    partial_counts = checkpoint_to_parquet(
        partial_counts.withColumn("serial", monotonically_increasing_id())
    )
    common_lookup.destroy()
    release_shuffle_files(spark)

    rare_counts = (
        partial_counts.select("serial", explode("rare").alias("pretoken", "frequency"))
        .join(vocabulary, "pretoken")
        .groupBy("serial")
        .agg(F.sum(col("frequency") * col("pieces")).alias("rare_tokens"))
    )
    n_tokens = (col("common_tokens") + zeroifnull("rare_tokens")).alias("n_tokens")
    return partial_counts.join(rare_counts, "serial", "left").select(
        "doc_id", "n_bytes", n_tokens
    )


def collect_common_pretokens(
    vocabulary: DataFrame, max_pretokens: int, max_bytes: int
) -> dict[str, int]:
    """Collect a mapping from the most common pre-tokens to their token counts.

    The minimum document frequency is the lowest power of two that satisfies both size limits.
    """
    frequency_bucket = length(F.bin("documents"))
    histogram = (
        vocabulary.groupBy(frequency_bucket)
        .agg(F.count("*"), F.sum(octet_length("pretoken")))
        .collect()
    )
    for bit_length, count, size in sorted(histogram, reverse=True):
        max_pretokens = max_pretokens - count
        max_bytes = max_bytes - size
        if min(max_pretokens, max_bytes) < 0:
            vocabulary = vocabulary.filter(col("documents") >= 2**bit_length)
            break
    table = vocabulary.select("pretoken", "pieces").toArrow()
    return dict(zip(table["pretoken"].to_pylist(), table["pieces"].to_pylist()))


def _build_vocabulary(texts: DataFrame, pre_tokenizer: PreTokenizer) -> DataFrame:
    """Return each distinct ``pretoken`` with its document frequency in ``documents``."""

    def kernel(batch: pa.RecordBatch) -> Columns:
        pretoken_sets = (
            set(pre_tokenizer.split(text)) for text in batch["text"].to_pylist()
        )
        doc_freqs = Counter(chain.from_iterable(pretoken_sets))
        return {"pretoken": list(doc_freqs), "documents": list(doc_freqs.values())}

    batch_counts = map_slices(
        texts.select("text"), kernel, "pretoken string, documents bigint"
    )
    return batch_counts.groupBy("pretoken").agg(F.sum("documents").alias("documents"))


def _with_token_counts(vocabulary: DataFrame, pre_tokenizer: PreTokenizer) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encode = pre_tokenizer.encoder()
        for batch in batches:
            token_counts = [
                len(encode(pretoken)) for pretoken in batch["pretoken"].to_pylist()
            ]
            yield {
                "pretoken": batch["pretoken"],
                "documents": batch["documents"],
                "pieces": token_counts,
            }

    return map_partitions(
        vocabulary, encode_partition, "pretoken string, documents bigint, pieces bigint"
    )


def _partial_counts(
    texts: DataFrame, pre_tokenizer: PreTokenizer, common_lookup: Broadcast
) -> DataFrame:
    """Return each text's token count from common pre-tokens and the frequencies of rare ones."""

    def kernel(batch: pa.RecordBatch) -> Columns:
        common_counts, rare_frequencies = [], []
        for text in batch["text"].to_pylist():
            frequencies = Counter(pre_tokenizer.split(text))
            token_counts = list(map(common_lookup.value.get, frequencies, repeat(0)))
            common_counts.append(sum(map(mul, token_counts, frequencies.values())))
            rare_frequencies.append(
                list(compress(frequencies.items(), map(not_, token_counts)))
            )
        passthrough_columns = {name: batch[name] for name in ("doc_id", "n_bytes")}
        return {
            **passthrough_columns,
            "common_tokens": common_counts,
            "rare": rare_frequencies,
        }

    schema = (
        "doc_id bigint, n_bytes bigint, common_tokens bigint, rare map<string, int>"
    )
    return map_slices(texts.withColumn("n_bytes", octet_length("text")), kernel, schema)
