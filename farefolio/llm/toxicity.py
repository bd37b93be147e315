"""Toxicity scoring and filtering with a bag-of-subwords classifier.

The model is trained in NumPy on a bounded sample and shipped to the executors, where it scores
the full text of each document. Scoring requires no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from farefolio.llm.documents import with_document_key
from farefolio.llm.subwords import SubwordModel, fit
from farefolio.llm.tasks import Columns, kernel_column
from farefolio.llm.training import collect_labelled_sample
from farefolio.operators.joins import broadcast_if_small

THRESHOLD = 0.7


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 6000,
    max_bytes: int = 16 * 1024 * 1024,
    vocab_size: int = 2048,
    dimensions: int = 4,
    steps: int = 150,
    seed: int = 0,
) -> SubwordModel:
    """Train a toxicity classifier on ``(doc_id, toxic)`` labels.

    The training sample is capped at ``max_documents`` and ``max_bytes``. A document is toxic if
    any of its labels is nonzero. Null ids, labels and texts are ignored. With no training data,
    the model scores every text 0.5.
    """
    doc_labels = labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((col("toxic").cast("int") != 0).cast("long")).alias("label")
    )
    texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    examples = texts.join(broadcast_if_small(doc_labels), "doc_id")
    sample = collect_labelled_sample(examples, max_documents, max_bytes)
    return fit(
        sample["text"], np.asarray(sample["label"]), vocab_size, dimensions, steps, seed
    )


def score_toxicity(documents: DataFrame, model: SubwordModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1; higher means more likely toxic.

    A text that is null or has no words scores the same as one with no known subwords. The score
    depends only on the text, so other columns, null ids and duplicate rows do not affect it.
    """
    return with_document_key(documents).select(
        "doc_id", _score_column(model).alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the unchanged rows that ``score_toxicity`` scores below ``threshold``."""
    scored = with_document_key(documents).select(
        "row", _score_column(model).alias("score")
    )
    return scored.filter(col("score") < threshold).select("row.*")


def _score_column(model: SubwordModel) -> Column:
    def score_batch(batch: pa.RecordBatch) -> Columns:
        return {"score": model.scores(batch["text"])}

    return kernel_column(score_batch, "score double", text=col("text"))["score"]
