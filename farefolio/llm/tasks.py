"""Helpers for running NumPy kernels on size-limited Arrow batch slices in Spark tasks.

A kernel uses many times its input size in memory, so Arrow batches are split into slices of about
``SLICE_BYTES``, which also fit in the CPU cache. Each kernel returns a mapping from column names
to arrays.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farefolio.llm.arrays import sizes_to_offsets, runs

SLICE_BYTES = 512 * 1024
BATCH_BYTES = 8 * SLICE_BYTES
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]
Kernel = Callable[[pa.RecordBatch], Columns]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size unless a limit is already configured.

    The JVM and Python hold several off-heap copies of each text batch. The setting is not restored
    because query plans only read it at execution time.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``limit`` bytes of text, plus one row."""
    for batch in batches:
        row_sizes = np.full(len(batch), 8 * batch.num_columns)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for start, count in zip(*runs(sizes_to_offsets(row_sizes)[:-1] // limit)):
            yield batch.slice(start, count)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` and cast the column mappings it yields to ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(process_partition, schema)


def map_slices(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Apply ``kernel`` to each slice of ``df``. The kernel may return any number of rows."""
    return map_partitions(
        df, lambda batches: map(kernel, slice_batches(batches)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Kernel,
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Repartition by integer ``keys`` and apply ``kernel`` to slices of complete groups.

    Unlike ``applyInArrow``, this processes many small groups in one call. The caller must first
    split any group that is too large for a single task.
    """

    def batch_complete_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_key = [], None
        for batch in slice_batches(batches, limit):
            key_columns = [batch[key].to_numpy() for key in keys]
            last_start = runs(*key_columns)[0][-1]
            last_key = [column[-1] for column in key_columns]
            if last_key != buffered_key and (buffer or last_start):
                yield pa.concat_batches([*buffer, batch.slice(0, last_start)])
                buffer = []
            buffer.append(batch.slice(last_start))
            buffered_key = last_key
        if buffer:
            yield pa.concat_batches(buffer)

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys)
    return map_partitions(
        sorted_df, lambda batches: map(kernel, batch_complete_groups(batches)), schema
    )


def kernel_column(kernel: Kernel, schema: str, **inputs: Column) -> Column:
    """Compute a struct column with ``kernel``, which must return one row per input row."""
    return_type = StructType.fromDDL(schema)
    names = list(inputs)
    arrow_schema = to_arrow_schema(return_type)

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch(list(columns), names=names)])
        results = [_to_record_batch(kernel(batch), arrow_schema) for batch in batches]
        return pa.concat_batches(results).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not copy it into a filter and run it twice.
    return arrow_udf(apply_kernel, return_type).asNondeterministic()(*inputs.values())


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema], schema
    )
