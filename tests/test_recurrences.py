"""Test recursive calculations against plain Python loops that process one series at a time."""

from itertools import accumulate, pairwise
from statistics import fmean

import pytest

from tests.support import assert_same_rows, run_reference_sql, group_records
from tickloom.analytics import queries
from tickloom.analytics.range_bars import build_range_bars
from tickloom.operators import series
from tickloom.sources.dataset import load


@pytest.fixture
def histories(data_dir):
    bars = group_records(run_reference_sql(data_dir, "bars"), ["symbol"], ["date"])
    return {symbol: rows for (symbol,), rows in bars.items()}


def exponential_average(values, span):
    return list(
        accumulate(values, lambda mean, value: mean + (value - mean) * 2 / (span + 1))
    )


def wilder_average(values):
    if len(values) < 14:
        return []
    return accumulate(
        values[14:],
        lambda mean, value: (13 * mean + value) / 14,
        initial=fmean(values[:14]),
    )


def reference_range_bars(data_dir, ratio):
    tick_groups = group_records(
        run_reference_sql(data_dir, "ticks"),
        ["date", "symbol"],
        ["timestamp", "price", "volume"],
    )
    for group_key, ticks in tick_groups.items():
        bar_number, bar_ticks = 1, []
        for tick in ticks:
            bar_ticks.append(tick)
            prices = [bar_tick["price"] for bar_tick in bar_ticks]
            is_complete = max(prices) >= ratio * min(prices)
            if is_complete or tick is ticks[-1]:
                span = bar_ticks[0]["timestamp"], tick["timestamp"], len(bar_ticks)
                ohlc = prices[0], max(prices), min(prices), prices[-1]
                volume = sum(bar_tick["volume"] for bar_tick in bar_ticks)
                yield *group_key, bar_number, *span, *ohlc, volume, is_complete
                bar_number, bar_ticks = bar_number + 1, []


def test_ema_macd_matches_reference(spark, data_dir, histories):
    expected = []
    for symbol, bars in histories.items():
        closes = [bar["close_price"] for bar in bars]
        fast_ema, slow_ema = exponential_average(closes, 12), exponential_average(
            closes, 26
        )
        macd = [fast - slow for fast, slow in zip(fast_ema, slow_ema)]
        indicators = zip(fast_ema, slow_ema, macd, exponential_average(macd, 9))
        expected += [
            (bar["date"], symbol, *values) for bar, values in zip(bars, indicators)
        ]
    assert_same_rows(queries.ema_macd(spark, data_dir), expected)


def test_rsi_atr_matches_reference(spark, data_dir, histories):
    expected = []
    for symbol, bars in histories.items():
        steps = [(prev_bar["close_price"], bar) for prev_bar, bar in pairwise(bars)]
        avg_gains = wilder_average(
            [max(bar["close_price"] - prev_close, 0) for prev_close, bar in steps]
        )
        avg_losses = wilder_average(
            [max(prev_close - bar["close_price"], 0) for prev_close, bar in steps]
        )
        atr_values = wilder_average(
            [
                max(bar["high_price"], prev_close) - min(bar["low_price"], prev_close)
                for prev_close, bar in steps
            ]
        )
        for bar, gain, loss, atr in zip(bars[14:], avg_gains, avg_losses, atr_values):
            rsi = 100 * gain / (gain + loss) if gain + loss else 50.0
            expected.append((bar["date"], symbol, rsi, atr))
    assert_same_rows(queries.rsi_atr(spark, data_dir), expected)


def test_trailing_stop_backtest_matches_reference(spark, data_dir, histories):
    expected = []
    for symbol, bars in histories.items():
        closes = [bar["close_price"] for bar in bars]
        entry_idx = None
        for idx, close in enumerate(closes):
            if entry_idx is None and idx >= 20 and close > max(closes[idx - 20 : idx]):
                entry_idx = idx
                expected.append((symbol, bars[idx]["date"], close, None, None, None))
            elif entry_idx is not None and close <= 0.9 * max(
                closes[entry_idx : idx + 1]
            ):
                exit_fields = bars[idx]["date"], close, close / closes[entry_idx] - 1
                expected[-1], entry_idx = (*expected[-1][:3], *exit_fields), None
    assert_same_rows(queries.trailing_stop_backtest(spark, data_dir), expected)


def test_range_bars_match_reference(spark, data_dir):
    expected = list(reference_range_bars(data_dir, 1.005))
    assert_same_rows(queries.price_range_bars(spark, data_dir), expected)


@pytest.mark.usefixtures("small_slices")
@pytest.mark.parametrize("ratio", [1.0004, 1.005, 1.03])
def test_range_bars_across_many_slices_and_batches(spark, awkward_dir, setting, ratio):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    bars_df = build_range_bars(load(spark, awkward_dir, "silver_ticks"), ratio)
    assert_same_rows(bars_df, list(reference_range_bars(awkward_dir, ratio)))


@pytest.mark.parametrize("batch_rows", ["1", "7", "200"])
def test_series_results_are_independent_of_arrow_batch_size(
    spark, awkward_dir, monkeypatch, setting, batch_rows
):
    expected = queries.ema_macd(spark, awkward_dir).toArrow()
    monkeypatch.setattr(series, "CHUNK_BYTES", 500)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    assert_same_rows(queries.ema_macd(spark, awkward_dir), expected)
