"""Small test cases with hand-calculated expected results."""

from datetime import date, timedelta
from math import log, sqrt

import numpy as np
import pytest
from pyspark.errors import ArithmeticException

from tests.support import (
    assert_same_rows,
    at,
    centred_returns,
    create_df,
    collect_tuples,
)
from tickloom.analytics import corporate_actions, history, liquidity
from tickloom.analytics.momentum import momentum_portfolios
from tickloom.analytics.range_bars import build_range_bars
from tickloom.models.queries import minimum_variance_portfolio
from tickloom.quality import layers
from tickloom.sources.dataset import INPUTS
from tickloom.sources.layers import GOLD, SILVER

DAY = date(2026, 6, 1)
NEXT_DAY = date(2026, 6, 2)


@pytest.fixture
def ticks(spark):
    def build(*rows):
        """Build silver ticks from (time of day, price, volume, load day in June) tuples."""
        silver_rows = [
            (
                at(f"{DAY} {time_of_day}"),
                "A",
                price,
                volume,
                "NSE",
                "api",
                at(f"2026-06-0{load_day}"),
            )
            for time_of_day, price, volume, load_day in rows
        ]
        return create_df(spark, SILVER.schema, silver_rows)

    return build


@pytest.fixture
def bars(spark):
    def build(days_apart=1, **closes_by_symbol):
        rows = [
            (DAY + timedelta(idx * days_apart), symbol, *[float(close)] * 4, 1_000)
            for symbol, closes in closes_by_symbol.items()
            for idx, close in enumerate(closes)
        ]
        return create_df(spark, GOLD.schema, rows)

    return build


@pytest.fixture
def notices(spark):
    def build(**actions):
        rows = [
            (idx, symbol, NEXT_DAY, *actions[symbol])
            for idx, symbol in enumerate(actions)
        ]
        return create_df(spark, INPUTS["corporate_actions"].schema, rows)

    return build


def test_order_flow(ticks):
    prices = [10.0, 11.0, 11.0, 9.0, 9.0]
    rows = [
        (f"04:0{minute}", price, 2**minute, 2) for minute, price in enumerate(prices)
    ]
    assert_same_rows(
        liquidity.order_flow(ticks(*rows)), [(DAY, "A", 2 + 4, 8 + 16, 1, -18 / 30)]
    )


def test_illiquidity_metrics(bars):
    # The returns are +25%, -20%, +25% and 0%, so the lag-1 autocovariance is
    # (-0.1 - 0.3 * 0.05 / 3) / 2.
    price_impact = (0.25 / 0.1 + 0.2 / 0.08 + 0.25 / 0.1 + 0) / 4
    expected = (DAY, "A", 4, 95_000.0, price_impact, 2 * sqrt(0.0525), 0.25)
    assert_same_rows(
        liquidity.compute_illiquidity_metrics(bars(A=[80, 100, 80, 100, 100])),
        [expected],
    )


def test_price_gaps(bars, notices):
    symbols = ["split", "silent", "small_dividend", "large_dividend", "wrong"]
    halved_closes = dict.fromkeys(symbols, [100, 50])
    gold_df = bars(**halved_closes, needless=[100, 100], calm=[100, 99])
    actions_df = notices(
        split=(2.0, None),
        small_dividend=(None, 1.0),
        large_dividend=(None, 50.0),
        wrong=(10.0, None),
        needless=(2.0, None),
        calm=(None, 1.0),
    )
    assert dict(
        collect_tuples(
            layers.find_price_gaps(gold_df, actions_df).select("symbol", "finding")
        )
    ) == {
        "split": "explained",
        "large_dividend": "explained",
        "silent": "unannounced",
        "small_dividend": "unannounced",
        "wrong": "contradicted",
        "needless": "contradicted",
    }


def test_load_delays_and_restatements(ticks):
    original = ("04:00", 10.0, 1, 1)
    duplicate = ("04:00", 10.0, 1, 2)
    restated = ("04:00", 10.5, 1, 5)
    silver_df = ticks(original, duplicate, restated, ("04:01", 10.0, 1, 2))
    expected_delays = (DAY, "api", 4, 0.75, 4, at("2026-06-01"), at("2026-06-05"))
    assert_same_rows(layers.compute_load_delays(silver_df), [expected_delays])
    assert_same_rows(layers.count_restatements(silver_df), [(DAY, "api", 4, 2, 1, 1)])


def test_event_study(bars, notices):
    # After adjusting for splits, A gains 10%, B gains 20% and the market averages 10%.
    gold_df = bars(A=[100, 55], B=[100, 30], C=[7, 7])
    actions_df = notices(A=(2.0, None), B=(4.0, None))
    result_df = corporate_actions.event_study(gold_df, actions_df, reach=0)
    assert_same_rows(result_df, [("split", 0, 2, 0.05, 0.05, 0.05)])


def test_value_at_risk_backtest(bars):
    # Each return is worse (A) or better (B) than the previous four; the nominal breach rate is 25%.
    declining_closes = np.cumprod([1 - day / 100 for day in range(13)])
    result_df = history.backtest_value_at_risk(
        bars(A=declining_closes, B=1 / declining_closes), lookback=4, tail=1
    )
    expected = [
        ("A", 8, 8, 1.0, 16 * log(4), "understated"),
        ("B", 8, 0, 0.0, 16 * log(4 / 3), "overstated"),
    ]
    assert_same_rows(result_df, expected)


def test_momentum_portfolios(bars, notices):
    gold_df = bars(
        days_apart=31,
        loser=[10] * 6 + [5, 6],
        gone=[10] * 7,
        winner=[10] * 6 + [20, 18],
    )
    january = date(2027, 1, 1)
    expected = [
        (january, 1, 1, 0.2, 1.2),
        (january, 2, 1, 0.0, 1.0),
        (january, 4, 1, -0.1, 0.9),
    ]
    assert_same_rows(momentum_portfolios(gold_df, notices()), expected)


def test_range_bar_volume_raises_on_overflow(ticks):
    max_volume_df = ticks(("04:00", 1.0, 2**62, 1), ("04:01", 1.0, 2**62 - 1, 1))
    assert build_range_bars(max_volume_df).first().total_volume == 2**63 - 1
    with pytest.raises(ArithmeticException):
        build_range_bars(
            ticks(("04:00", 1.0, 2**62, 1), ("04:01", 1.0, 2**62, 1))
        ).collect()


def test_minimum_variance_portfolio_is_optimal(spark, data_dir):
    symbols, vectors = centred_returns(data_dir)
    has_variance = np.abs(vectors).max(axis=1) > 1e-12
    covariance = vectors[has_variance] @ vectors[has_variance].T
    shrunk_cov = 0.9 * covariance + 0.1 * np.diag(np.diag(covariance))
    ref_weights = np.zeros(len(shrunk_cov))
    for i in np.tile(np.arange(len(shrunk_cov)), 2_000):
        ref_weights[i] = max(
            ref_weights[i] + (1 - shrunk_cov[i] @ ref_weights) / shrunk_cov[i, i], 0
        )
    ref_weights /= ref_weights.sum()

    weights_by_symbol = dict(
        collect_tuples(minimum_variance_portfolio(spark, data_dir).drop("return_count"))
    )
    weights = np.array(
        [weights_by_symbol.pop(symbol) for symbol in np.array(symbols)[has_variance]]
    )
    assert (
        not weights_by_symbol
        and weights.min() >= 0
        and weights.sum() == pytest.approx(1, abs=1e-9)
    )
    assert weights @ shrunk_cov @ weights <= 1.001 * (
        ref_weights @ shrunk_cov @ ref_weights
    )
