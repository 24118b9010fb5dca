"""Vectorized processing of a text column in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
_CHUNK_BYTES = 2**19


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Slice batches into small, non-empty chunks without splitting any text value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        chunk_ids = np.cumsum(sizes + 1) // _CHUNK_BYTES
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    output_schema: str,
    column: str = "text",
) -> DataFrame:
    """Replace a text column with the columns in `output_schema`, row for row and without a shuffle.

    `func` receives a chunk of texts, with nulls replaced by empty strings, and returns the values
    of each output column.
    """
    passthrough_fields = [field for field in df.schema if field.name != column]
    passthrough_names = [field.name for field in passthrough_fields]
    output_fields = StructType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(output_fields)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, column):
            result = chunk.select(passthrough_names)
            for field, values in zip(
                arrow_schema, func(chunk[column].fill_null("")), strict=True
            ):
                is_arrow = isinstance(values, pa.Array)
                array = (
                    values.cast(field.type)
                    if is_arrow
                    else pa.array(values, field.type)
                )
                result = result.append_column(field, array)
            yield result

    return df.mapInArrow(map_batches, StructType([*passthrough_fields, *output_fields]))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive slice sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def build_list_array(
    row_indices: np.ndarray, n_rows: int, values: pa.Array
) -> pa.ListArray:
    """Group values into `n_rows` lists by row index. `row_indices` must be sorted ascending."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
