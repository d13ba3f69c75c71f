"""Compute pairwise return correlations within each group of symbols without a self-join.

Each group is hash-partitioned into blocks of bounded size. Each pair of blocks forms a tile, which
a task computes with a few matrix products, so only the series are shuffled and a large group is
distributed over many tasks. The caller defines each tile's output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.functions.columns import named
from tickloom.operators.bars import MIN_RETURNS
from tickloom.operators.components import merge_roots
from tickloom.operators.lookup import LookupTable
from tickloom.operators.series import Columns, GroupedBatch, map_groups

BLOCK_SYMBOLS = 2_048
STRIP_SYMBOLS = 256


class CorrelatedPairs(NamedTuple):
    """Pairs with enough shared dates, as indices in the tile's sorted symbols, `first` < `second`.

    The correlation is NaN if either return series is constant over the shared dates.
    """

    first: np.ndarray
    second: np.ndarray
    shared_days: np.ndarray
    correlation: np.ndarray


def map_tiles(
    returns: DataFrame,
    members: DataFrame,
    tile_func: Callable[[pa.Table], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `tile_func` to each tile's rows, sorted by `symbol`; each pair belongs to one tile.

    `members` maps symbols to their `group`, with one row per symbol.
    """
    members = members.filter("group IS NOT NULL")
    block_counts = members.groupBy("group").agg(
        *named(blocks=f"int(ceil(count(*) / {BLOCK_SYMBOLS}))")
    )
    members_with_counts = LookupTable(block_counts, ["group"]).join(members)
    series = (
        returns.groupBy("symbol")
        .agg(
            *named(series="collect_list(struct(unix_date(date) AS day, daily_return))")
        )
        .filter(f"size(series) >= {MIN_RETURNS}")
    )
    tiled = (
        series.join(members_with_counts, "symbol")
        .selectExpr(
            "*",
            "int(pmod(xxhash64(symbol), blocks)) AS block",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .selectExpr(
            "group",
            "least(block, other) AS low_block",
            "greatest(block, other) AS high_block",
            "symbol",
            "block",
            "other",
            "series.day AS days",
            "series.daily_return AS returns",
        )
    )

    def map_batch(tiles: GroupedBatch) -> Iterator[Columns]:
        for tile in tiles:
            yield from tile_func(tile)

    return map_groups(
        tiled, ["group", "low_block", "high_block"], ["symbol"], map_batch, schema
    )


def correlate_tile(tile: pa.Table) -> Iterator[CorrelatedPairs]:
    """Yield a tile's pairwise correlations in strips of up to STRIP_SYMBOLS symbols."""
    values, present = _build_return_matrices(tile)
    left, right, is_diagonal = _tile_block_indices(tile)
    for start in range(0, len(left), STRIP_SYMBOLS):
        strip = left[start : start + STRIP_SYMBOLS]
        candidates = right[start:] if is_diagonal else right
        shared_days, correlation = _pearson(values, present, strip, candidates)
        has_min_days = shared_days >= MIN_RETURNS
        rows, columns = np.nonzero(
            np.triu(has_min_days, 1) if is_diagonal else has_min_days
        )
        left_idx = strip[rows]
        right_idx = candidates[columns]
        yield CorrelatedPairs(
            np.minimum(left_idx, right_idx),
            np.maximum(left_idx, right_idx),
            shared_days[rows, columns].astype(np.int64),
            correlation[rows, columns],
        )


def find_component_roots(tile: pa.Table, min_correlation: float) -> np.ndarray:
    """Return each symbol's minimum connected index, linking pairs that reach `min_correlation`.

    Exact correlations are computed only for symbols in a candidate pair: one that is not yet
    connected and is not pruned by an upper bound.
    """
    values, present = _build_return_matrices(tile)
    matrices_f32 = values.astype(np.float32), present.astype(np.float32)
    *sides, is_diagonal = _tile_block_indices(tile)
    left, right = (
        np.split(side, range(STRIP_SYMBOLS, len(side), STRIP_SYMBOLS)) for side in sides
    )
    strip_pairs = (
        combinations_with_replacement(left, 2) if is_diagonal else product(left, right)
    )
    roots = np.arange(tile.num_rows)
    for left_idx, right_idx in strip_pairs:
        if (is_candidate := roots[left_idx, None] != roots[right_idx]).any():
            is_candidate &= _may_reach_threshold(
                *matrices_f32, left_idx, right_idx, min_correlation
            )
        if is_candidate.any():
            left_idx = left_idx[is_candidate.any(axis=1)]
            right_idx = right_idx[is_candidate.any(axis=0)]
            shared_days, correlation = _pearson(values, present, left_idx, right_idx)
            rows, columns = np.nonzero(
                (shared_days >= MIN_RETURNS) & (correlation >= min_correlation)
            )
            roots = merge_roots(roots, left_idx[rows], right_idx[columns])
    return roots


def _build_return_matrices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Build the (symbols, dates) return matrix and presence mask; both are 0 for missing data."""
    days = tile["days"].combine_chunks()
    returns = tile["returns"].combine_chunks()
    rows = pc.list_parent_indices(days).to_numpy()
    dates = days.flatten().dictionary_encode()
    columns = dates.indices.to_numpy()
    values, present = np.zeros((2, tile.num_rows, len(dates.dictionary)))
    values[rows, columns] = returns.flatten().to_numpy()
    present[rows, columns] = 1
    return values, present


def _tile_block_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return the symbol indices of both blocks, and whether they are the same block."""
    block = tile["block"].to_numpy()
    other = tile["other"].to_numpy()
    return (
        np.flatnonzero(block <= other),
        np.flatnonzero(block >= other),
        block[0] == other[0],
    )


def _may_reach_threshold(
    values: np.ndarray,
    present: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Flag pairs with enough shared dates that may reach `threshold`, allowing for rounding error.

    The error of an n-term dot product is at most n * eps times the product of the norms. If the
    means account for under half of the sums of squares, the correlation error is < 16 * n * eps.
    """
    shared_days, correlation, var_ratio = _pairwise_moments(
        values, present, left, right
    )
    margin = 16 * values.shape[1] * np.finfo(values.dtype).eps
    return (shared_days >= MIN_RETURNS) & (
        (correlation >= threshold - margin) | (var_ratio < 0.5)
    )


def _pairwise_moments(
    values: np.ndarray, present: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pair's shared-day count, correlation and smaller variance/mean-square ratio."""
    x = values[left]
    y = values[right].T
    has_x = present[left]
    has_y = present[right].T
    shared_days = has_x @ has_y
    sum_x, sum_y = x @ has_y, has_x @ y
    sum_sq_x = (x * x) @ has_y
    sum_sq_y = has_x @ (y * y)
    with np.errstate(all="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / shared_days
        sq_dev_y = sum_sq_y - sum_y**2 / shared_days
        correlation = (x @ y - sum_x * sum_y / shared_days) / (
            np.sqrt(sq_dev_x) * np.sqrt(sq_dev_y)
        )
        return (
            shared_days,
            correlation,
            np.minimum(sq_dev_x / sum_sq_x, sq_dev_y / sum_sq_y),
        )


def _pearson(
    values: np.ndarray, present: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return shared-day counts and Pearson correlations over those days, shaped (left, right)."""
    shared_days, correlation, var_ratio = _pairwise_moments(
        values, present, left, right
    )
    # Raw sums cannot distinguish constant from near-constant series, so recompute those per pair.
    for row, column in zip(
        *np.nonzero((var_ratio < 1e-6) & (shared_days >= MIN_RETURNS))
    ):
        pair = [left[row], right[column]]
        x, y = values[pair][:, present[pair].all(axis=0)]
        both_vary = np.ptp(x) > 0 and np.ptp(y) > 0
        correlation[row, column] = np.corrcoef(x, y)[0, 1] if both_vary else np.nan
    return shared_days, np.clip(correlation, -1, 1)
