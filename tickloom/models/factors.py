"""Statistical risk factors: the leading singular vectors of the matrix of centred returns.

The number of symbols is unbounded, but the number of dates is small. The dates-by-dates Gram matrix
is summed across partitions and decomposed on the driver, and executors then project their symbols
onto its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.operators.vectors import (
    centred_return_vectors,
    sum_over_partitions,
    to_matrix,
)

# Factors below this fraction of the largest variance are rounding noise in a rank-deficient matrix.
_MIN_EXPLAINED_VARIANCE_RATIO = 1e-12


def compute_risk_factors(gold: DataFrame, num_factors: int = 3) -> DataFrame:
    """Compute each symbol's `loading` on the top factors, and their explained variance ratios.

    A factor's loadings have unit norm, with the sign chosen so that their sum is non-negative.
    """
    vectors = centred_return_vectors(gold)
    sums = sum_over_partitions(
        vectors, lambda matrix: np.vstack([matrix.T @ matrix, matrix.sum(axis=0)])
    )
    variance_ratios, projection = (
        ((), None) if sums is None else _decompose(sums[:-1], sums[-1], num_factors)
    )

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            loadings = to_matrix(batch["vector"]) @ projection
            for factor_index, variance_ratio in enumerate(variance_ratios):
                yield pa.RecordBatch.from_pydict(
                    {
                        "symbol": batch["symbol"],
                        "factor": np.full(
                            batch.num_rows, factor_index + 1, dtype=np.int32
                        ),
                        "loading": loadings[:, factor_index],
                        "explained_share": np.full(batch.num_rows, variance_ratio),
                    }
                )

    schema = "symbol string, factor int, loading double, explained_share double"
    return vectors.mapInArrow(project, schema)


def _decompose(
    gram: np.ndarray, column_sums: np.ndarray, num_factors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the explained variance ratios and the projection matrix from vectors to loadings."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    top_indices = np.flatnonzero(
        eigenvalues > _MIN_EXPLAINED_VARIANCE_RATIO * eigenvalues[-1]
    )[::-1][:num_factors]
    eigenvalues = eigenvalues[top_indices]
    eigenvectors = eigenvectors[:, top_indices]
    signs = np.where(column_sums @ eigenvectors < 0, -1, 1)
    return eigenvalues / np.trace(gram), eigenvectors * signs / np.sqrt(eigenvalues)
