"""Per-symbol volatility models, vectorised across the symbols in each task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from tickloom.operators.bars import plausible_returns
from tickloom.operators.series import Columns, GroupedBatch, map_groups

MAX_PERSISTENCE = 0.99
_GRID_STEPS = 20
_REFINEMENTS = 4

# Transition pseudo-counts, in days: a regime is expected to last about a month.
_PRIOR_TRANSITIONS = np.array([[19.0, 1.0], [1.0, 19.0]])[:, :, None]
# Prior variances of the calm and turbulent regimes, as multiples of the symbol's overall variance.
_PRIOR_VARIANCES = np.array([[0.5], [2.0]])
_PRIOR_DAYS = 2.0


def forecast_garch_variance(gold: DataFrame, min_returns: int = 100) -> DataFrame:
    """Fit GARCH(1,1) with variance targeting to each symbol and forecast its next-day variance.

    The likelihood can have several local maxima, so a grid search covers the full range of `alpha`
    and `beta` before the best point is refined.
    """

    def fit_batch(batch: GroupedBatch) -> Iterator[Columns]:
        sq_returns = batch.matrix("daily_return") ** 2
        base_variance = np.nanmean(sq_returns, axis=0)
        is_eligible = (batch.lengths >= min_returns) & (base_variance > 0)
        if is_eligible.any():
            yield {
                "symbol": batch.array("symbol").take(batch.starts[is_eligible]),
                "base_variance": base_variance[is_eligible],
                **_fit_garch(sq_returns[:, is_eligible], base_variance[is_eligible]),
            }

    schema = (
        "symbol string, base_variance double, alpha double, beta double, log_likelihood double, "
        "next_variance double"
    )
    return map_groups(plausible_returns(gold), ["symbol"], ["date"], fit_batch, schema)


def _fit_garch(
    sq_returns: np.ndarray, base_variance: np.ndarray
) -> dict[str, np.ndarray]:
    grid = [
        pair
        for pair in product(range(_GRID_STEPS), repeat=2)
        if sum(pair) < _GRID_STEPS
    ]
    alpha, beta = (
        np.array(grid).T[:, :, None] / _GRID_STEPS * np.ones_like(base_variance)
    )
    best = _select_best_garch(sq_returns, base_variance, alpha, beta)

    offsets = np.array(list(product((0, -1, 1), repeat=2))).T[:, :, None] / _GRID_STEPS
    for _ in range(_REFINEMENTS):
        offsets = offsets / 2
        alpha = best["alpha"] + offsets[0]
        beta = best["beta"] + offsets[1]
        valid = (alpha >= 0) & (beta >= 0) & (alpha + beta <= MAX_PERSISTENCE)
        alpha = np.where(valid, alpha, best["alpha"])
        beta = np.where(valid, beta, best["beta"])
        best = _select_best_garch(sq_returns, base_variance, alpha, beta)
    return best


def _select_best_garch(
    sq_returns: np.ndarray,
    base_variance: np.ndarray,
    alpha: np.ndarray,
    beta: np.ndarray,
) -> dict[str, np.ndarray]:
    """Select each symbol's maximum-likelihood fit; `alpha` and `beta` are (candidates, symbols)."""
    omega = base_variance * (1 - alpha - beta)
    variance = base_variance * np.ones_like(alpha)
    loss = np.zeros_like(alpha)
    for sq_return in sq_returns:
        observed = ~np.isnan(sq_return)
        np.add(loss, np.log(variance) + sq_return / variance, out=loss, where=observed)
        np.add(omega + alpha * sq_return, beta * variance, out=variance, where=observed)
    best_idx = loss.argmin(axis=0), np.arange(len(base_variance))
    return {
        "alpha": alpha[best_idx],
        "beta": beta[best_idx],
        "log_likelihood": -loss[best_idx] / 2,
        "next_variance": variance[best_idx],
    }


def detect_regimes(gold: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Label each return as calm or turbulent with a two-state hidden Markov model per symbol.

    The states differ in variance and are fitted by expectation-maximisation (EM) until no day's
    probability changes by more than `tolerance`. `spell` numbers a symbol's consecutive runs in
    one regime, and `regime_volatility` is that regime's daily standard deviation. Labels use the
    full history, including later dates, so they are descriptive rather than predictive.
    """

    def label_batch(batch: GroupedBatch) -> Iterator[Columns]:
        turbulent_prob, (low_var, high_var) = _fit_regimes(
            batch.matrix("daily_return") ** 2, tolerance
        )
        is_turbulent = turbulent_prob > 0.5
        switches = np.diff(is_turbulent, axis=0, prepend=is_turbulent[:1])
        yield {
            **{name: batch.array(name) for name in ("date", "symbol", "daily_return")},
            "regime": np.where(batch.per_row(is_turbulent), "turbulent", "calm"),
            "spell": batch.per_row(1 + switches.cumsum(axis=0)),
            "turbulent_probability": batch.per_row(turbulent_prob),
            "regime_volatility": batch.per_row(
                np.sqrt(np.where(is_turbulent, high_var, low_var))
            ),
        }

    schema = (
        "date date, symbol string, daily_return double, regime string, spell bigint, "
        "turbulent_probability double, regime_volatility double"
    )
    return map_groups(
        plausible_returns(gold), ["symbol"], ["date"], label_batch, schema
    )


def _fit_regimes(
    sq_returns: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return daily turbulent probabilities and each symbol's calm and turbulent variances."""
    observed = ~np.isnan(sq_returns)[:, None]
    scale = np.nanmean(sq_returns, axis=0)
    sq_returns = np.nan_to_num(sq_returns / np.where(scale > 0, scale, 1))[:, None]
    variances = _PRIOR_VARIANCES * np.ones_like(scale)
    trans_counts = _PRIOR_TRANSITIONS * np.ones_like(scale)
    posteriors = np.zeros((len(sq_returns), 2, len(scale)))
    # Stop updating a symbol once it converges, so its fit is independent of the rest of the batch.
    active = np.arange(len(scale))
    while len(active):
        em_inputs = (
            array[..., active]
            for array in (sq_returns, observed, variances, trans_counts)
        )
        new_posteriors, variances[..., active], trans_counts[..., active] = _em_step(
            *em_inputs
        )
        max_change = np.abs(new_posteriors - posteriors[..., active]).max(axis=(0, 1))
        posteriors[..., active] = new_posteriors
        active = active[max_change > tolerance]
    turbulent_prob = np.where(
        variances[1] >= variances[0], posteriors[:, 1], posteriors[:, 0]
    )
    return np.clip(turbulent_prob, 0, 1), np.sort(variances, axis=0) * scale


def _em_step(
    sq_returns: np.ndarray,
    observed: np.ndarray,
    variances: np.ndarray,
    trans_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one EM iteration; return state posteriors and updated variances and transition counts."""
    log_lik = -(np.log(variances) + sq_returns / variances) / 2
    likelihood = np.exp(observed * (log_lik - log_lik.max(axis=1, keepdims=True)))
    posteriors, counts = _forward_backward(
        likelihood, trans_counts / trans_counts.sum(axis=1, keepdims=True), observed
    )
    sum_sq = _PRIOR_DAYS * _PRIOR_VARIANCES + (posteriors * sq_returns).sum(axis=0)
    return (
        posteriors,
        sum_sq / (_PRIOR_DAYS + posteriors.sum(axis=0)),
        _PRIOR_TRANSITIONS + counts,
    )


def _forward_backward(
    likelihood: np.ndarray, transition: np.ndarray, observed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return state posteriors, shaped (days, states, symbols), and expected transition counts."""
    posteriors, predicted = np.empty((2, *likelihood.shape))
    prior = np.full(likelihood.shape[1:], 0.5)
    for day, emission in enumerate(likelihood):
        predicted[day] = prior
        joint = prior * emission
        posteriors[day] = joint / (joint[0] + joint[1])
        prior = posteriors[day, 0] * transition[0] + posteriors[day, 1] * transition[1]
    trans_counts = np.zeros_like(transition)
    for day in range(len(likelihood) - 1, 0, -1):
        pair_probs = (
            posteriors[day - 1][:, None]
            * transition
            * (posteriors[day] / predicted[day])
        )
        posteriors[day - 1] = pair_probs[:, 0] + pair_probs[:, 1]
        trans_counts += pair_probs * observed[day]
    return posteriors * observed, trans_counts
