"""Helpers for applying vectorized functions to Spark's Arrow batches in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattlake.llm.arrays import is_run_start

# Intermediate arrays can take a dozen or more times the slice size. A text is never split.
SLICE_BYTES = 512 * 1024
# Per-row overhead added to the content size, which caps a slice at 2,048 rows.
ROW_BYTES = 256
OUTPUT_BATCH_BYTES = 4 * 1024 * 1024

# The output columns of a vectorized function, in schema order.
ColumnArrays = Sequence[pa.Array | np.ndarray | list]


def sanitize_text(column: str | Column = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Split an array of strings or lists into slices of about `SLICE_BYTES`."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    starts = np.flatnonzero(is_run_start((np.cumsum(sizes) - sizes) // SLICE_BYTES))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(values)]))


def ddl_to_arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def with_computed_columns(
    df: DataFrame,
    source: Column,
    func: Callable[[pa.Array], ColumnArrays],
    schema_ddl: str,
) -> DataFrame:
    """Add or replace the columns in `schema_ddl` by applying `func` to `source`.

    Only `source` is sent to Python. The result is exploded from a single-element array so that
    a downstream filter cannot cause Spark to evaluate the UDF twice.
    """
    schema = ddl_to_arrow_schema(schema_ddl)

    @arrow_udf(StructType.fromDDL(schema_ddl))
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch):
                yield pa.record_batch(
                    list(func(batch[row_slice])), schema
                ).to_struct_array()

    temp_col = "_" * (1 + max(map(len, df.columns)))
    result = df.withColumn(temp_col, explode(array(compute_columns(source))))
    return result.withColumns(
        {name: col(temp_col)[name] for name in schema.names}
    ).drop(temp_col)


def flat_map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], ColumnArrays], schema_ddl: str
) -> DataFrame:
    """Flat-map `func` over slices of rows, sizing each slice by its `text` column."""
    schema = ddl_to_arrow_schema(schema_ddl)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield pa.record_batch(list(func(batch[row_slice])), schema)

    return df.mapInArrow(map_batches, schema_ddl)


def map_records(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[Mapping]], schema_ddl: str
) -> DataFrame:
    """Stream each partition's rows through `func` as dicts, for stateful processing."""
    schema = ddl_to_arrow_schema(schema_ddl)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for record in func(_iter_records(batches)):
            buffer.append(record)
            size += ROW_BYTES + sum(
                len(v) for v in record.values() if isinstance(v, str | bytes)
            )
            if size >= OUTPUT_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    return df.mapInArrow(map_batches, schema_ddl)


def _iter_records(
    batches: Iterator[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()
