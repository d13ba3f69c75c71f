"""Helpers for passing text to Python in Arrow batches bounded by byte size, not row count."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 2 << 20


def text_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary")


def decoded(text: bytes) -> str:
    """Decode UTF-8, using replacement characters for the invalid bytes that Spark strings allow."""
    return text.decode(errors="replace")


def slices(sizes: np.ndarray, max_size: int = SLICE_BYTES) -> list[slice]:
    """Split rows into contiguous slices, each totalling at most `max_size` without its last row."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_size
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)]
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches to bound the byte size of `text`, skipping empty batches."""
    for batch in batches:
        if batch.num_rows:
            yield from (
                batch[row_slice]
                for row_slice in slices(pc.binary_length(batch["text"]).to_numpy())
            )


def map_texts(
    batch_fn: Callable[..., Sequence], return_type: pa.DataType, *extra_cols: Column
) -> Column:
    """Apply `batch_fn` as an Arrow UDF to lists of `text` bytes and `extra_cols` values."""

    def apply(*columns):
        chunks = [
            pa.array(
                batch_fn(*(column[row_slice].to_pylist() for column in columns)),
                return_type,
            )
            for row_slice in slices(pc.binary_length(columns[0]).to_numpy())
        ]
        return pa.concat_arrays(chunks)

    return arrow_udf(apply, from_arrow_type(return_type))(text_bytes(), *extra_cols)


def list_array(values: np.ndarray | pa.Array, lengths: Sequence[int]) -> pa.ListArray:
    """Build a ListArray by splitting flat values into lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
