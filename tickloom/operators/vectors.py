"""Per-symbol return vectors, indexed by trading date."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from tickloom.functions.columns import named
from tickloom.operators.bars import MIN_RETURNS, plausible_returns
from tickloom.sources.scratch import materialize


def centred_return_vectors(gold: DataFrame) -> DataFrame:
    """Materialize `symbol`, `return_count`, `vector` and `norm` for symbols with enough returns.

    A vector has one element per date on which any of these symbols has a return. Each element is
    the return minus the symbol's mean return, or 0 if the return is missing.
    """
    series = materialize(
        plausible_returns(gold)
        .groupBy("symbol")
        .agg(
            *named(
                series="sort_array(collect_list((unix_date(date) AS day, daily_return)))"
            )
        )
        .filter(f"size(series) >= {MIN_RETURNS}")
        .selectExpr("symbol", "series.day AS days", "series.daily_return AS returns")
    )
    days = series.selectExpr("explode(days)").distinct().collect()
    calendar = np.sort([day for (day,) in days])

    def build_dense_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_idx = pc.list_parent_indices(batch["days"]).to_numpy()
            returns = batch["returns"].flatten().to_numpy()
            counts = np.bincount(row_idx)
            # Subtract the first return before centring so a constant series gives exact zeros.
            returns = returns - returns[np.cumsum(counts) - counts][row_idx]
            vectors = np.zeros((batch.num_rows, len(calendar)))
            date_idx = np.searchsorted(calendar, batch["days"].flatten())
            vectors[row_idx, date_idx] = (
                returns - (np.bincount(row_idx, returns) / counts)[row_idx]
            )
            yield pa.record_batch(
                {
                    "symbol": batch["symbol"],
                    "return_count": counts,
                    "vector": to_lists(vectors),
                    "norm": np.linalg.norm(vectors, axis=1),
                }
            )

    schema = "symbol string, return_count bigint, vector array<double>, norm double"
    return materialize(series.mapInArrow(build_dense_vectors, schema))


def sum_over_partitions(
    vectors: DataFrame, summarise: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray | None:
    """Sum the matrices that `summarise` computes per batch of vectors; return None for no vectors.

    The matrix dimensions must be bounded by the number of dates. Its rows are summed in parallel.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(summarise(to_matrix(batch["vector"])) for batch in batches)
        if isinstance(partial_sum, np.ndarray):
            yield pa.record_batch(
                {"row": np.arange(len(partial_sum)), "cells": to_lists(partial_sum)}
            )

    rows = (
        vectors.select("vector")
        .mapInArrow(sum_partition, "row bigint, cells array<double>")
        .groupBy("row")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("cells"))).alias("cells"))
        .toArrow()
    )
    return to_matrix(rows.sort_by("row")["cells"]) if rows.num_rows else None


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array; the inverse of `to_matrix`."""
    row_count, width = matrix.shape
    return pa.ListArray.from_arrays(np.arange(row_count + 1) * width, matrix.ravel())
