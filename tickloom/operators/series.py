"""NumPy kernels over ordered groups, for recurrences that SQL cannot express.

`applyInPandas` calls Python once per group, which is slow for millions of short series. Here each
call receives many groups, so a kernel can vectorize each time step across all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.session import shuffle_partitions

CHUNK_BYTES = 4 << 20

Columns = Mapping[str, "np.ndarray | pa.Array | list"]


class GroupedBatch:
    """Groups stored contiguously in an Arrow table.

    `is_continued` is true if the first group began in an earlier batch.
    """

    def __init__(self, table: pa.Table, starts: np.ndarray, is_continued: bool = False):
        self.table = table
        self.is_continued = is_continued
        self.starts = starts
        self.lengths = np.diff(starts, append=table.num_rows)
        self.group_of_row = np.repeat(np.arange(len(starts)), self.lengths)
        self.step_of_row = np.arange(table.num_rows) - starts[self.group_of_row]

    def array(self, column: str) -> pa.Array:
        return self.table[column].combine_chunks()

    def values(self, column: str) -> np.ndarray:
        return self.table[column].to_numpy()

    def matrix(self, column: str) -> np.ndarray:
        """Return the column as a (steps, groups) matrix, with trailing NaNs for shorter groups."""
        matrix = np.full((self.lengths.max(), len(self.starts)), np.nan)
        matrix[self.step_of_row, self.group_of_row] = self.values(column)
        return matrix

    def per_row(self, matrix: np.ndarray) -> np.ndarray:
        """Flatten a (steps, groups) matrix to one value per row; the inverse of `matrix`."""
        return matrix[self.step_of_row, self.group_of_row]

    def spans(self) -> Iterator[tuple[int, int]]:
        """Return each group's half-open (start, stop) row range."""
        return zip(self.starts.tolist(), (self.starts + self.lengths).tolist())

    def __iter__(self) -> Iterator[pa.Table]:
        return (self.table[start:stop] for start, stop in self.spans())


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    kernel: Callable[[GroupedBatch], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Run a kernel on complete sorted groups. Keys must be non-null and groups of bounded size."""

    def apply_to_complete_groups(batches: Iterator[GroupedBatch]) -> Iterator[Columns]:
        for groups in _iter_complete_groups(batches, keys):
            yield from kernel(groups)

    return scan_groups(rows, keys, order, apply_to_complete_groups, schema)


def scan_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    kernel: Callable[[Iterator[GroupedBatch]], Iterator[Columns]],
    schema: str,
    tasks: int | None = None,
) -> DataFrame:
    """Stream sorted groups of any size through a kernel, batch by batch. Keys must be non-null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(_iter_grouped_batches(batches, keys)):
            yield pa.RecordBatch.from_pydict(dict(columns), schema=arrow_schema)

    # An explicit count stops AQE from coalescing partitions that are small but costly to compute.
    partitioned = rows.repartition(
        tasks or shuffle_partitions(rows.sparkSession), *keys
    )
    return partitioned.sortWithinPartitions(*keys, *order).mapInArrow(
        apply_kernel, schema
    )


def _iter_grouped_batches(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[GroupedBatch]:
    last_key = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield GroupedBatch(
            table,
            _group_starts(table, keys),
            [batch[key][0] for key in keys] == last_key,
        )
        last_key = [batch[key][-1] for key in keys]


def _iter_complete_groups(
    batches: Iterator[GroupedBatch], keys: Sequence[str]
) -> Iterator[GroupedBatch]:
    def concat_groups(tables: list[pa.Table]) -> GroupedBatch:
        table = pa.concat_tables(tables)
        return GroupedBatch(table, _group_starts(table, keys))

    buffered, buffered_bytes = [], 0
    for groups in batches:
        table, last_start = groups.table, groups.starts[-1]
        buffered_bytes += table.nbytes
        has_boundary = last_start > 0 or (buffered and not groups.is_continued)
        if buffered_bytes >= CHUNK_BYTES and has_boundary:
            yield concat_groups([*buffered, table[:last_start]])
            buffered, buffered_bytes, table = [], 0, table[last_start:]
        buffered.append(table)
    if buffered:
        yield concat_groups(buffered)


def _group_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    is_start = np.zeros(table.num_rows, dtype=bool)
    is_start[0] = True
    for key in keys:
        column = table[key].combine_chunks()
        is_start[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.flatnonzero(is_start)
