"""Build a training mix from raw documents: filter, deduplicate, decontaminate and interleave.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the
labels and the benchmark. Every stage except the last preserves its input columns.

Rows with null or empty text pass through every stage unchanged, null ids sort last, and empty input
produces empty output. Duplicate rows are collapsed during near-duplicate removal. Extra columns are
preserved regardless of name, unless the last stage overwrites them with its own output columns.
A document is dropped if a stage removes all of its text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from farefolio.llm.decontamination import decontaminate
from farefolio.llm.jaccard_join import drop_near_duplicates
from farefolio.llm.mixing import mix_sources, temperature_weights
from farefolio.llm.queries import toxicity_model
from farefolio.llm.suffix_dedup import remove_repeated_spans
from farefolio.llm.toxicity import drop_toxic
from farefolio.sources.parquet import read_table, write_parquet
from farefolio.workspace import new_scratch_path

# Low enough to catch any 50-word passage, but high enough to avoid coincidental matches.
MIN_REPEAT_BYTES = 200


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity >= 0.7, using a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard similarity >= 0.75)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate substrings of at least ``MIN_REPEAT_BYTES``, keeping the first occurrence."""
    return remove_repeated_spans(docs, MIN_REPEAT_BYTES)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans matching a benchmark word 10-gram, and drop mostly contaminated documents."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def interleave_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a corpus-sized mix, weighting each source by the square root of its size.

    Returns one row per document occurrence, to be read in ``mix_position`` order. Large sources
    are downsampled; small ones are upsampled by repeating documents with a higher ``mix_epoch``.
    """
    mix = mix_sources(docs, temperature_weights(docs)).filter(isnotnull("position"))
    document = col("document")
    for name in ("position", "slot", "epoch"):
        document = document.withField(f"mix_{name}", col(name))
    return mix.select(document.alias("document")).select("document.*")


STAGES = [
    ("toxicity", filter_toxicity),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("source_mixing", interleave_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to a scratch path."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), new_scratch_path(spark, name))
    return docs
