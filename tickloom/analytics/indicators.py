"""Recursive indicators and trading rules, where each bar's value depends on the previous bar.

A symbol's cleaned history is bounded by the calendar, so it is processed sequentially in a single
task, vectorized across symbols.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.operators.bars import clean_bars
from tickloom.operators.series import Columns, GroupedBatch, map_groups


def macd(gold: DataFrame) -> DataFrame:
    """Compute the 12- and 26-bar EMAs of the close, the MACD and its 9-bar signal line."""

    def kernel(batch: GroupedBatch) -> Iterator[Columns]:
        closes = batch.matrix("close_price")
        fast_ema = _exponential_average(closes, 12)
        slow_ema = _exponential_average(closes, 26)
        yield {
            "date": batch.array("date"),
            "symbol": batch.array("symbol"),
            "ema_12": batch.per_row(fast_ema),
            "ema_26": batch.per_row(slow_ema),
            "macd": batch.per_row(fast_ema - slow_ema),
            "signal_line": batch.per_row(_exponential_average(fast_ema - slow_ema, 9)),
        }

    closes = clean_bars(gold).selectExpr("date", "symbol", "close_price")
    schema = "date date, symbol string, ema_12 double, ema_26 double, macd double, signal_line double"
    return map_groups(closes, ["symbol"], ["date"], kernel, schema)


def _exponential_average(series: np.ndarray, span: int) -> np.ndarray:
    average = series.copy()
    for step in range(1, len(series)):
        average[step] = average[step - 1] + (series[step] - average[step - 1]) * 2 / (
            span + 1
        )
    return average


def compute_rsi_atr(gold: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's RSI and average true range (ATR) after a warm-up of `period` bars."""

    def kernel(batch: GroupedBatch) -> Iterator[Columns]:
        is_warmed_up = batch.step_of_row >= period
        if not is_warmed_up.any():
            return

        def smooth(changes: np.ndarray) -> np.ndarray:
            return batch.per_row(_wilder_average(changes, period))[is_warmed_up]

        close, high, low = (
            batch.matrix(f"{field}_price") for field in ("close", "high", "low")
        )
        prev_close = np.roll(close, 1, axis=0)
        avg_gain = smooth(np.maximum(close - prev_close, 0))
        avg_move = avg_gain + smooth(np.maximum(prev_close - close, 0))
        yield {
            "date": batch.array("date").filter(is_warmed_up),
            "symbol": batch.array("symbol").filter(is_warmed_up),
            "rsi": 100
            * np.divide(
                avg_gain, avg_move, out=np.full(len(avg_move), 0.5), where=avg_move > 0
            ),
            "atr": smooth(np.maximum(high, prev_close) - np.minimum(low, prev_close)),
        }

    bars = clean_bars(gold).drop("open_price", "total_volume")
    schema = "date date, symbol string, rsi double, atr double"
    return map_groups(bars, ["symbol"], ["date"], kernel, schema)


def _wilder_average(changes: np.ndarray, period: int) -> np.ndarray:
    """Apply Wilder's smoothing, starting at index `period` because the first bar has no change."""
    average = np.full_like(changes, np.nan)
    average[period] = changes[1 : period + 1].mean(axis=0)
    for step in range(period + 1, len(changes)):
        average[step] = ((period - 1) * average[step - 1] + changes[step]) / period
    return average


def backtest_breakout_strategy(
    gold: DataFrame, lookback: int = 20, stop_ratio: float = 0.9
) -> DataFrame:
    """Backtest a breakout strategy with a trailing stop and return its trades.

    Buy when the close exceeds the previous `lookback` closes. Sell when it falls to or below
    `stop_ratio` times the highest close since entry. Open positions have null exit columns.
    """

    def kernel(batch: GroupedBatch) -> Iterator[Columns]:
        closes = batch.matrix("close_price")
        buys, sells = np.zeros((2, *closes.shape), dtype=bool)
        in_position = np.zeros(closes.shape[1], dtype=bool)
        peak_close = closes[0]
        for step in range(lookback, len(closes)):
            close = closes[step]
            peak_close = np.where(in_position, np.maximum(peak_close, close), close)
            sells[step] = in_position & (close <= stop_ratio * peak_close)
            buys[step] = ~in_position & (
                close > closes[step - lookback : step].max(axis=0)
            )
            in_position ^= buys[step] | sells[step]

        entry_rows, sell_rows = (
            np.flatnonzero(batch.per_row(mask)) for mask in (buys, sells)
        )
        exit_rows = np.full(len(entry_rows), -1)
        exit_rows[np.searchsorted(entry_rows, sell_rows) - 1] = sell_rows
        exit_rows = pa.array(exit_rows, mask=exit_rows < 0)
        dates = batch.array("date")
        prices = batch.array("close_price")
        yield {
            "symbol": batch.array("symbol").take(entry_rows),
            "entry_date": dates.take(entry_rows),
            "entry_price": prices.take(entry_rows),
            "exit_date": dates.take(exit_rows),
            "exit_price": prices.take(exit_rows),
        }

    closes = clean_bars(gold).selectExpr("date", "symbol", "close_price")
    schema = "symbol string, entry_date date, entry_price double, exit_date date, exit_price double"
    trades = map_groups(closes, ["symbol"], ["date"], kernel, schema)
    return trades.selectExpr("*", "exit_price / entry_price - 1 AS trade_return")
