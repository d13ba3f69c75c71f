"""Aggregate ticks into daily OHLCV bars, clean stored bars and compute returns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions.columns import named
from tickloom.functions.prices import OHLCV_AGGS, OHLCV_MERGE_AGGS, TIMED_OHLCV_AGGS
from tickloom.functions.times import SECONDS_PER_DAY, MICROS_PER_SECOND
from tickloom.operators.validation import BAR_RULES, passes_rules

# Among duplicate bars for a date and symbol, the greatest in this order is the most complete.
BAR_DEDUP_ORDER = [
    "total_volume",
    "close_price",
    "open_price",
    "high_price",
    "low_price",
]

# Larger one-day moves are treated as stock splits rather than returns.
MAX_PLAUSIBLE_RETURN = 0.25

# Minimum number of returns for meaningful cross-symbol statistics.
MIN_RETURNS = 60

# Range left for the price in a 64-bit integer that also holds the time of day in microseconds.
_PAISE_LIMIT = 2**26

SYMBOL_WINDOW = "(PARTITION BY symbol ORDER BY date)"
EXPANDING_WINDOW = "(PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING)"


def trailing_window(num_rows: int, skip: int = 0) -> str:
    """Build a per-symbol SQL window of `num_rows` rows, ending `skip` rows before the current row.

    A symbol has one clean bar per date, so partition size is bounded by the number of dates.
    """
    frame = f"ROWS BETWEEN {num_rows + skip - 1} PRECEDING AND {skip} PRECEDING"
    return f"(PARTITION BY symbol ORDER BY date {frame})"


def aggregate_timed_bars(
    ticks: DataFrame, *by: str, **count_conditions: str
) -> DataFrame:
    """Aggregate usable ticks with TIMED_OHLCV_AGGS per symbol, date and any `by` columns.

    Each keyword argument adds a count of the ticks that meet its condition.

    Aggregating structs forces a sort aggregate, which doubles the cost. To allow a hash aggregate,
    the time of day and the price in paise are packed into one integer sort key. The few prices
    that do not fit are grouped by their exact value and merged in a second aggregation.
    """
    keys = ["symbol", "date", *by]
    sort_key = f"pmod(unix_micros(timestamp), {SECONDS_PER_DAY * MICROS_PER_SECOND}) * {_PAISE_LIMIT} + paise"
    open_close_aggs = {
        "open_price": "min_by(price, position)",
        "close_price": "max_by(price, position)",
    }
    count_aggs = {
        name: f"count_if({condition})" for name, condition in count_conditions.items()
    }
    return (
        ticks.selectExpr(
            "*", f"bigint(least(rint(price * 100), {_PAISE_LIMIT - 1})) AS paise"
        )
        .select(
            "*",
            *named(position=sort_key, odd_price="IF(paise / 100 = price, NULL, price)"),
        )
        .groupBy(*keys, "odd_price")
        .agg(*named(**{**TIMED_OHLCV_AGGS, **open_close_aggs}, **count_aggs))
        .groupBy(*keys)
        .agg(
            *named(
                **OHLCV_MERGE_AGGS,
                **{name: f"sum({name})" for name in count_conditions},
            )
        )
    )


def daily_bars(ticks: DataFrame, **count_conditions: str) -> DataFrame:
    """Aggregate usable ticks into one bar per date and symbol, dropping bars with high < low."""
    valid_bars = aggregate_timed_bars(ticks, **count_conditions).filter(
        "high_price >= low_price"
    )
    return valid_bars.selectExpr("date", "symbol", *OHLCV_AGGS, *count_conditions)


def clean_bars(gold: DataFrame) -> DataFrame:
    """Drop invalid bars and deduplicate by date and symbol using BAR_DEDUP_ORDER."""
    return (
        gold.filter(passes_rules(BAR_RULES))
        .groupBy("symbol", "date")
        .agg(*named(bar=f"max(struct({', '.join(BAR_DEDUP_ORDER)}))"))
        .selectExpr("date", "symbol", *(f"bar.{column}" for column in OHLCV_AGGS))
    )


def with_returns(bars: DataFrame) -> DataFrame:
    """Add `previous_close` and `daily_return` to clean bars (null on each symbol's first bar)."""
    return bars.selectExpr(
        "*", f"lag(close_price) OVER {SYMBOL_WINDOW} AS previous_close"
    ).selectExpr("*", "close_price / previous_close - 1 AS daily_return")


def plausible_returns(gold: DataFrame) -> DataFrame:
    """Return `date`, `symbol` and `daily_return` for clean bars, excluding likely stock splits."""
    return (
        with_returns(clean_bars(gold))
        .filter(f"abs(daily_return) <= {MAX_PLAUSIBLE_RETURN}")
        .selectExpr("date", "symbol", "daily_return")
    )
