"""Resample ticks and daily bars into time, calendar and volume bars."""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd, lcm

from pyspark.sql import DataFrame

from tickloom.functions.columns import named
from tickloom.functions.prices import OHLCV_AGGS, TIMED_OHLCV_AGGS
from tickloom.functions.times import SECONDS_PER_MINUTE, period_start
from tickloom.operators.bars import clean_bars
from tickloom.operators.ordered import distinct_in_order, in_order, repartition_by_keys
from tickloom.operators.validation import filter_usable_ticks


def _bar_rollup_aggs(order_col: str) -> dict[str, str]:
    """Return the aggregates that roll up consecutive bars; `order_col` must be unique per group."""
    return {
        "open_price": f"min_by(open_price, {order_col})",
        "high_price": "max(high_price)",
        "low_price": "min(low_price)",
        "close_price": f"max_by(close_price, {order_col})",
        "total_volume": "sum(total_volume)",
    }


def build_time_bars(
    silver: DataFrame, widths_minutes: Sequence[int] = (1, 5, 15, 60)
) -> DataFrame:
    """Build OHLCV bars of several widths by aggregating ticks once and rolling up the base bars.

    The base bars are partitioned by the widest period before being replicated for each width, so
    the replicated rows are never shuffled. The number of tasks scales with the number of ticks.
    """
    period_cols = named(
        start=period_start("timestamp", gcd(*widths_minutes) * SECONDS_PER_MINUTE),
        widest=period_start("timestamp", lcm(*widths_minutes) * SECONDS_PER_MINUTE),
    )
    ticks = filter_usable_ticks(silver).select(
        "symbol", "timestamp", "price", "volume", *period_cols
    )
    bars = distinct_in_order(
        ticks, ["symbol", "widest"], ["start"], **OHLCV_AGGS, tick_count="count(*)"
    )
    base_bars = (
        repartition_by_keys(bars.rows, bars.tasks, "symbol", "widest")
        if bars.has_cuts
        else bars.rows
    )
    stack_args = [
        f"{width}, {period_start('start', width * SECONDS_PER_MINUTE)}"
        for width in widths_minutes
    ]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (width_minutes, bar_start)"
    return (
        base_bars.selectExpr("*", stack_expr)
        .groupBy("symbol", "widest", "width_minutes", "bar_start")
        .agg(*named(**_bar_rollup_aggs("start"), tick_count="sum(tick_count)"))
        .selectExpr("width_minutes", "symbol", "bar_start", *OHLCV_AGGS, "tick_count")
    )


def build_calendar_bars(
    gold: DataFrame, periods: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Roll up daily bars by week (starting on Monday), month, quarter or year."""
    stack_args = ", ".join(f"'{period}', trunc(date, '{period}')" for period in periods)
    return (
        clean_bars(gold)
        .repartition("symbol")
        .selectExpr(
            "*", f"stack({len(periods)}, {stack_args}) AS (period, period_start)"
        )
        .groupBy("period", "period_start", "symbol")
        .agg(*named(**_bar_rollup_aggs("date"), bar_count="count(*)"))
    )


def build_volume_bars(silver: DataFrame, bar_volume: int = 50_000) -> DataFrame:
    """Build volume bars per symbol; `bar_no` is a tick's prior cumulative volume DIV `bar_volume`.

    Ticks are never split across bars, so a large tick can leave gaps in the bar numbers.
    """
    order_cols = ["timestamp", "price", "volume"]
    return (
        in_order(
            filter_usable_ticks(silver).selectExpr("symbol", *order_cols),
            ["symbol"],
            order_cols,
        )
        .with_totals(so_far={"traded": ("sum", "volume")})
        .groupBy("symbol", *named(bar_no=f"(traded - volume) DIV {bar_volume}"))
        .agg(*named(**TIMED_OHLCV_AGGS))
    )
