"""Test models against holdout data, exact linear algebra results and synthetic patterns."""

from collections import defaultdict
from datetime import date, timedelta
from itertools import pairwise, product
from math import log, log1p
from random import Random
from statistics import fmean, median, stdev

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tests.support import (
    assert_same_rows,
    at,
    centred_returns,
    run_reference_sql,
    create_df,
    group_records,
    collect_records,
)
from tickloom.models import forecasts, queries, segments, surveillance, volatility
from tickloom.models.factors import compute_risk_factors
from tickloom.models.misprints import BadTickModel
from tickloom.models.queries import FORECAST_CUTOFF, VERDICT_CUTOFF
from tickloom.models.store import has_model, load_report
from tickloom.operators.validation import filter_usable_ticks
from tickloom.sources.dataset import load
from tickloom.sources.layers import GOLD, TICK_COLUMNS, TICK_SCHEMA
from tickloom.sources.scratch import new_scratch_table


def area_under_roc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def to_tick_tuple(row):
    return tuple(row[column] for column in TICK_COLUMNS)


def bars_from_returns(spark, returns_by_symbol):
    rows = []
    for symbol, returns in returns_by_symbol.items():
        for day, close in enumerate(
            100 * np.cumprod([1, *(1 + ret for ret in returns)])
        ):
            rows.append(
                (date(2024, 1, 1) + timedelta(day), symbol, *[float(close)] * 4, 1)
            )
    return create_df(spark, GOLD.schema, rows)


def get_holdout_cases(data_dir):
    histories = group_records(
        run_reference_sql(data_dir, "bars"), ["symbol"], ["date"]
    ).values()
    return {
        (bar["date"], bar["symbol"]): (bar, next_bar)
        for bars in histories
        for bar, next_bar in pairwise(bars)
        if bar["date"] >= FORECAST_CUTOFF
    }


def test_bad_tick_holdout_auc_is_comparable_to_baseline(spark, market_dir, tmp_path):
    bronze = load(spark, market_dir, "bronze_ticks")
    reviews = load(spark, market_dir, "tick_reviews")
    report = BadTickModel(bronze, str(tmp_path)).train(reviews, VERDICT_CUTOFF)
    scored = BadTickModel(bronze, str(tmp_path)).score()
    scores = {to_tick_tuple(row): row["bad_score"] for row in collect_records(scored)}

    prices = defaultdict(list)
    for row in collect_records(filter_usable_ticks(bronze)):
        prices[row["symbol"], row["date"]].append(row["price"])
    labelled = collect_records(
        filter_usable_ticks(reviews).filter("is_bad IS NOT NULL")
    )
    holdout = [row for row in labelled if row["timestamp"] >= VERDICT_CUTOFF]
    labels = [row["is_bad"] for row in holdout]
    baseline_scores = [
        abs(log(row["price"] / median(prices[row["symbol"], row["date"]])))
        for row in holdout
    ]
    auc = area_under_roc([scores[to_tick_tuple(row)] for row in holdout], labels)
    assert auc >= area_under_roc(baseline_scores, labels) - 0.05
    assert report["auc"] == pytest.approx(auc, abs=0.005)
    assert (
        has_model(spark, str(tmp_path)) and load_report(spark, str(tmp_path)) == report
    )


def test_labels_after_cutoff_do_not_leak_into_scores(spark, awkward_dir, tmp_path):
    bronze = load(spark, awkward_dir, "bronze_ticks")
    reviews = load(spark, awkward_dir, "tick_reviews")
    model = BadTickModel(bronze, str(tmp_path))
    model.train(reviews.filter(col("timestamp") < VERDICT_CUTOFF), VERDICT_CUTOFF)
    scored = queries.bad_tick_classifier(spark, awkward_dir)
    assert_same_rows(scored, model.score())
    in_range = scored.filter("bad_score BETWEEN 0 AND 1").select(TICK_COLUMNS)
    assert_same_rows(
        in_range, filter_usable_ticks(bronze).select(TICK_COLUMNS).distinct()
    )


def test_direction_forecast_is_comparable_to_last_return_baseline(
    spark, market_dir, tmp_path
):
    gold = load(spark, market_dir, "gold_bars")
    holdout = get_holdout_cases(market_dir)
    rows = collect_records(
        forecasts.forecast_direction(gold, str(tmp_path), FORECAST_CUTOFF)
    )
    pairs = [holdout.pop((row["date"], row["symbol"])) for row in rows]
    labels = [next_bar["close_price"] > bar["close_price"] for bar, next_bar in pairs]
    assert not holdout and labels == [row["went_up"] for row in rows]
    auc = area_under_roc([row["up_probability"] for row in rows], labels)
    baseline_auc = area_under_roc(
        [bar["daily_return"] or 0 for bar, _ in pairs], labels
    )
    assert auc >= baseline_auc - 0.015
    report = load_report(spark, str(tmp_path))
    assert report == pytest.approx(
        {"auc": auc, "baseline_auc": baseline_auc}, abs=0.001
    )


def test_volume_forecast_beats_last_volume_baseline(spark, data_dir, tmp_path):
    gold = load(spark, data_dir, "gold_bars")
    holdout = get_holdout_cases(data_dir)
    errors, naive_errors = [], []
    for row in collect_records(
        forecasts.forecast_volume(gold, str(tmp_path), FORECAST_CUTOFF)
    ):
        bar, next_bar = holdout.pop((row["date"], row["symbol"]))
        assert (
            row["next_volume"] == next_bar["total_volume"]
            and row["predicted_volume"] >= 0
        )
        errors.append((log1p(row["predicted_volume"]) - log1p(row["next_volume"])) ** 2)
        naive_errors.append(
            (log1p(bar["total_volume"]) - log1p(row["next_volume"])) ** 2
        )
    assert not holdout and fmean(errors) <= 0.9 * fmean(naive_errors)
    assert load_report(spark, str(tmp_path)) == pytest.approx(
        {
            "cases": len(errors),
            "log_mse": fmean(errors),
            "baseline_log_mse": fmean(naive_errors),
        }
    )


@pytest.mark.parametrize(
    "forecast", [forecasts.forecast_direction, forecasts.forecast_volume]
)
def test_forecasts_have_no_lookahead_bias(spark, awkward_dir, tmp_path, forecast):
    gold = load(spark, awkward_dir, "gold_bars")
    original = forecast(gold, str(tmp_path / "whole"), FORECAST_CUTOFF)
    perturbations = {
        column: expr(f"IF(date > '2024-12-20', {column} * 2, {column})")
        for column in GOLD.columns[2:]
    }
    perturbed = forecast(
        gold.withColumns(perturbations), str(tmp_path / "other"), FORECAST_CUTOFF
    )
    label_column = original.columns[2]
    assert_same_rows(
        *(
            df.filter("date <= '2024-12-20'").drop(label_column)
            for df in (original, perturbed)
        )
    )


def test_next_session_outlook_matches_backtest_predictions(
    spark, awkward_dir, tmp_path
):
    gold = load(spark, awkward_dir, "gold_bars")
    next_bars = gold.selectExpr(
        "DATE'2030-01-01'", "symbol", "1D", "1D", "1D", "1D", "1L"
    )
    extended_gold = gold.union(next_bars)
    direction = forecasts.forecast_direction(
        extended_gold, str(tmp_path / "up"), FORECAST_CUTOFF
    )
    volume = forecasts.forecast_volume(
        extended_gold, str(tmp_path / "volume"), FORECAST_CUTOFF
    )
    backtest = group_records(
        direction.join(volume, ["date", "symbol"]), ["symbol"], ["date"]
    )
    expected = [
        (
            symbol,
            rows[-1]["date"],
            rows[-1]["up_probability"],
            rows[-1]["predicted_volume"],
        )
        for (symbol,), rows in backtest.items()
    ]
    outlook = queries.next_session_outlook(spark, awkward_dir)
    assert_same_rows(outlook.filter(col("as_of") >= FORECAST_CUTOFF), expected)

    histories = group_records(
        run_reference_sql(awkward_dir, "bars"), ["symbol"], ["date"]
    )
    latest_dates = [(symbol, bars[-1]["date"]) for (symbol,), bars in histories.items()]
    assert_same_rows(outlook.dropna().select("symbol", "as_of"), latest_dates)


@pytest.mark.parametrize(
    "forecast", [forecasts.forecast_direction, forecasts.forecast_volume]
)
def test_forecasts_fall_back_without_training_data(spark, tmp_path, forecast):
    gold = bars_from_returns(spark, {"A": [0.01, -0.01]})
    predictions = forecast(gold, str(tmp_path), cutoff=date(2020, 1, 1))
    assert predictions.dropna().count() == 2 and not has_model(spark, str(tmp_path))


def test_segments_have_low_within_cluster_variance(spark, data_dir):
    centroid_table = new_scratch_table(spark, segments.SEGMENT_CENTROIDS)
    result = segments.segment_symbols(
        load(spark, data_dir, "gold_bars"), centroid_table
    ).toArrow()
    returns = group_records(
        run_reference_sql(data_dir, "plausible_returns"), ["symbol"]
    )
    expected = [
        (
            *symbol,
            stdev(row["daily_return"] for row in returns[symbol]),
            log1p(fmean(bar["close_price"] * bar["total_volume"] for bar in bars)),
            fmean(
                (bar["high_price"] - bar["low_price"]) / bar["close_price"]
                for bar in bars
            ),
        )
        for symbol, bars in group_records(
            run_reference_sql(data_dir, "bars"), ["symbol"]
        ).items()
        if len(returns.get(symbol, ())) >= 60
    ]
    assert_same_rows(result.drop("segment"), expected)

    features = np.column_stack(result.columns[1:4])
    labels = result["segment"].to_numpy()
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [scaled_features[labels == label].mean(axis=0) for label in range(4)]
    )
    distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[np.arange(len(labels)), labels].sum() <= 0.5 * scaled_features.size
    expected_centroids = [
        (label, (labels == label).sum(), *features[labels == label].mean(axis=0))
        for label in range(4)
    ]
    assert_same_rows(centroid_table.read(), expected_centroids)


def test_factors_match_leading_singular_vectors(spark, data_dir):
    symbols, matrix = centred_returns(data_dir)
    vectors, values, _ = np.linalg.svd(matrix, full_matrices=False)
    vectors, variance_ratios = (
        vectors * np.sign(vectors.sum(axis=0)),
        values**2 / (matrix**2).sum(),
    )
    expected = [
        (symbol, factor + 1, vectors[row, factor], variance_ratios[factor])
        for (row, symbol), factor in product(enumerate(symbols), range(3))
    ]
    assert_same_rows(queries.return_factors(spark, data_dir), expected)


def test_rank_one_matrix_has_one_factor(spark):
    returns = np.random.default_rng(1).normal(0, 0.01, 80)
    gold = bars_from_returns(
        spark, {"A": 3 * returns, "B": 4 * returns, "C": 0 * returns}
    )
    assert_same_rows(
        compute_risk_factors(gold),
        [("A", 1, 0.6, 1.0), ("B", 1, 0.8, 1.0), ("C", 1, 0.0, 1.0)],
    )


def test_garch_fit_is_at_least_as_good_as_grid_search(spark, data_dir):
    def evaluate_garch(returns, alpha, beta):
        base_variance = fmean(ret**2 for ret in returns)
        variance, log_likelihood = base_variance, 0
        for ret in returns:
            log_likelihood -= (log(variance) + ret**2 / variance) / 2
            variance = (
                base_variance * (1 - alpha - beta) + alpha * ret**2 + beta * variance
            )
        return log_likelihood, variance, base_variance

    fits = {
        row["symbol"]: row
        for row in collect_records(queries.garch_volatility_forecast(spark, data_dir))
    }
    grid = [
        (alpha / 20, beta / 20) for alpha in range(20) for beta in range(20 - alpha)
    ]
    histories = group_records(
        run_reference_sql(data_dir, "plausible_returns"), ["symbol"], ["date"]
    )
    for (symbol,), rows in histories.items():
        returns = [row["daily_return"] for row in rows]
        if len(returns) >= 100 and any(returns):
            fit = fits.pop(symbol)
            assert (
                min(fit["alpha"], fit["beta"]) >= 0
                and fit["alpha"] + fit["beta"] <= 0.99
            )
            actual = fit["log_likelihood"], fit["next_variance"], fit["base_variance"]
            assert actual == pytest.approx(
                evaluate_garch(returns, fit["alpha"], fit["beta"])
            )
            assert (
                actual[0]
                >= max(evaluate_garch(returns, *params)[0] for params in grid) - 1e-6
            )
    assert not fits


def test_regime_detection_finds_injected_high_volatility_period(spark):
    stddevs = np.repeat([0.005, 0.03, 0.005], [90, 50, 90])
    returns = np.random.default_rng(2).normal(0, stddevs)
    gold = bars_from_returns(
        spark, {"STORMY": returns, "FLAT": [0] * 40, "SHORT": [0.01]}
    )
    regimes = group_records(volatility.detect_regimes(gold), ["symbol"], ["date"])
    volatile_rows = regimes["STORMY",]
    assert (
        np.mean(
            [row["regime"] == "turbulent" for row in volatile_rows] == (stddevs > 0.01)
        )
        >= 0.95
    )
    assert volatile_rows[-1]["spell"] == 3
    assert volatile_rows[110]["regime_volatility"] == pytest.approx(0.03, rel=0.25)
    assert {row["regime"] for row in regimes["FLAT",]} == {"calm"}
    assert len(regimes["SHORT",]) == 1


def test_every_return_is_assigned_a_regime(spark, data_dir):
    labelled = queries.volatility_regimes(spark, data_dir).filter(
        "turbulent_probability BETWEEN 0 AND 1 AND regime_volatility BETWEEN 0 AND 1"
    )
    returns = run_reference_sql(data_dir, "plausible_returns").drop("n")
    assert_same_rows(labelled.select(returns.column_names), returns)


def test_injected_manipulation_ranks_above_normal_days_and_bad_tick(spark):
    rng, ticks = Random(4), []
    for symbol, day, step in product("ABCD", range(1, 16), range(120)):
        price = 100 + rng.gauss(0, 0.2)
        volume = rng.randint(50, 150)
        if (symbol, day) == ("A", 5) and 40 <= step < 60:
            price, volume = price * 1.1, volume * 8
        if (symbol, day) == ("B", 9) and step >= 110:
            price *= 1.04
        if (symbol, day, step) == ("C", 3, 70):
            price *= 10
        time = at(f"2025-03-{day:02} 04:00") + timedelta(minutes=3 * step)
        ticks.append((time, symbol, price, volume, "NSE", "elm"))
    ranked = collect_records(
        surveillance.score_daily_anomalies(
            create_df(spark, TICK_SCHEMA, ticks)
        ).orderBy("place")
    )
    assert [(row["symbol"], row["date"].day) for row in ranked[:2]] == [
        ("A", 5),
        ("B", 9),
    ]
    assert ranked[2]["score"] < ranked[1]["score"] / 5
