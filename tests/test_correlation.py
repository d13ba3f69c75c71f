"""Test that pruning symbol pairs within a correlation tile preserves connected components."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tickloom.operators import correlation
from tickloom.operators.bars import MIN_RETURNS
from tickloom.operators.components import merge_roots

NUM_DAYS = 240


def build_tile(returns):
    """Build a tile that pairs one block with itself. NaN marks a date with no return."""
    return pa.table(
        {
            "block": [0] * len(returns),
            "other": [0] * len(returns),
            "days": [np.flatnonzero(~np.isnan(series)) for series in returns],
            "returns": [series[~np.isnan(series)] for series in returns],
        }
    )


@pytest.fixture
def exact_pairs(monkeypatch):
    """Record the number of pairs in each exact Pearson call, using strips of 16 symbols."""
    pair_counts = []
    original_pearson = correlation._pearson

    def pearson_spy(values, present, left, right):
        pair_counts.append(len(left) * len(right))
        return original_pearson(values, present, left, right)

    monkeypatch.setattr(correlation, "_pearson", pearson_spy)
    monkeypatch.setattr(correlation, "STRIP_SYMBOLS", 16)
    return pair_counts


def test_clusters_match_brute_force_with_fewer_comparisons(exact_pairs):
    rng = np.random.default_rng(3)
    factors = rng.normal(0, 0.012, (80, NUM_DAYS))[rng.integers(80, size=300)]
    returns = factors + rng.normal(0, 0.01, factors.shape)
    returns[:6] = 0.2 + returns[:6] * 1e-6
    returns[6:12] *= 1e-14
    returns[12], returns[13] = 0, 0.125
    returns[rng.random(returns.shape) < 0.02] = np.nan
    for series in returns[::5]:
        series[: rng.integers(200)] = np.nan

    adjacency = pd.DataFrame(returns.T).corr(min_periods=MIN_RETURNS).to_numpy() >= 0.6
    expected = merge_roots(np.arange(len(returns)), *np.nonzero(adjacency))
    assert 80 < len(set(expected)) < 250
    assert (
        correlation.find_component_roots(build_tile(returns), 0.6) == expected
    ).all()
    assert sum(exact_pairs) < len(returns) ** 2 / 20


@pytest.mark.parametrize("excess", [1e-11, -1e-11])
def test_correlation_near_threshold_uses_double_precision(excess):
    rng = np.random.default_rng(4)
    target_corr = 0.6 + excess
    for _ in range(50):
        noise = rng.normal(size=(NUM_DAYS, 2))
        base, orthogonal = np.linalg.qr(noise - noise.mean(axis=0))[0].T
        correlated = target_corr * base + np.sqrt(1 - target_corr**2) * orthogonal
        roots = correlation.find_component_roots(
            build_tile([base + 0.05, correlated]), 0.6
        )
        assert (roots[1] == 0) == (excess > 0)


def test_skips_pairs_already_in_same_component(exact_pairs):
    rng = np.random.default_rng(5)
    returns = rng.normal(0, 0.02, NUM_DAYS) + rng.normal(0, 0.002, (320, NUM_DAYS))
    assert not correlation.find_component_roots(build_tile(returns), 0.6).any()
    assert len(exact_pairs) == len(returns) / correlation.STRIP_SYMBOLS
