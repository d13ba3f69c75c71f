"""Long-only, fully invested minimum-variance portfolio optimisation.

A full covariance matrix would grow quadratically with the number of symbols. Instead, each symbol's
optimal weight is derived independently from one value per date: the portfolio return, up to scale.
Newton's method finds these values by minimising the dual problem, in a few passes that each
aggregate a dates-by-dates matrix. The duality gap bounds how far the risk is from the minimum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.operators.vectors import (
    centred_return_vectors,
    sum_over_partitions,
    to_matrix,
)


def min_variance_weights(
    gold: DataFrame, shrinkage: float = 0.1, tolerance: float = 1e-3
) -> DataFrame:
    """Return `symbol`, `return_count` and `weight` for the minimum-variance portfolio.

    Only symbols with enough returns and non-zero variance are included. Risk is the sum of squared
    daily portfolio deviations, with the covariance shrunk towards its diagonal by `shrinkage`. It
    exceeds the minimum by at most the relative `tolerance`.
    """
    if not 0 < shrinkage < 1:
        raise ValueError("the shrinkage must lie between 0 and 1")
    vectors = centred_return_vectors(gold).filter("norm > 0")
    num_dates = vectors.selectExpr("max(size(vector))").first()[0]
    if num_dates is None:
        return vectors.selectExpr("symbol", "return_count", "0D AS weight")

    best = _IterationResult.at(np.zeros(num_dates), vectors, shrinkage)
    while best.excess_risk > tolerance:
        step = best.newton_step
        while (
            trial := _IterationResult.at(best.returns + step, vectors, shrinkage)
        ).dual > best.dual:
            step = step / 2
        best = trial
    returns, total = best.returns, best.total_holdings

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            holdings, _ = _solve_holdings(
                to_matrix(batch["vector"]), returns, shrinkage
            )
            yield batch.select(["symbol", "return_count"]).append_column(
                "weight", holdings / total
            )

    return vectors.mapInArrow(
        compute_weights, "symbol string, return_count bigint, weight double"
    )


def _solve_holdings(
    vectors: np.ndarray, returns: np.ndarray, shrinkage: float
) -> tuple[np.ndarray, ...]:
    """Return the optimal unscaled holdings given the portfolio returns, and diagonal risk terms."""
    diagonal_terms = shrinkage * (vectors * vectors).sum(axis=1)
    return (
        np.maximum(1 - (1 - shrinkage) * vectors @ returns, 0) / diagonal_terms,
        diagonal_terms,
    )


@dataclass(frozen=True)
class _IterationResult:
    """Solver state from one pass over the data at an estimate of the portfolio returns."""

    returns: np.ndarray
    total_holdings: float
    dual: float
    excess_risk: float
    newton_step: np.ndarray

    @staticmethod
    def at(
        returns: np.ndarray, vectors: DataFrame, shrinkage: float
    ) -> _IterationResult:
        def compute_partial_sums(matrix: np.ndarray) -> np.ndarray:
            holdings, diagonal_terms = _solve_holdings(matrix, returns, shrinkage)
            totals = np.zeros_like(returns)
            totals[:2] = holdings.sum(), diagonal_terms @ holdings**2
            curvature = matrix.T * ((holdings > 0) / diagonal_terms) @ matrix
            return np.vstack([curvature, holdings @ matrix, totals])

        sums = sum_over_partitions(vectors, compute_partial_sums)
        cov_weight = 1 - shrinkage
        curvature, implied_returns, (total, diagonal_risk) = (
            sums[:-2],
            sums[-2],
            sums[-1, :2],
        )
        # For any estimate, 1 / dual is a lower bound on the minimum risk.
        dual = cov_weight * returns @ returns + diagonal_risk
        risk = (
            (cov_weight * implied_returns @ implied_returns + diagonal_risk) / total**2
            if total
            else np.inf
        )
        step = np.linalg.solve(
            np.eye(len(returns)) + cov_weight * curvature, implied_returns - returns
        )
        return _IterationResult(returns, total, dual, risk * dual - 1, step)
