"""Price predicates and OHLCV aggregate expressions."""

from __future__ import annotations

_INFINITY = "double('Infinity')"


def is_finite(value: str) -> str:
    """Check that a value is finite. This also rejects NaN, which Spark sorts above infinity."""
    return f"(abs({value}) < {_INFINITY})"


def is_positive(value: str) -> str:
    """Check that a value is positive and finite, using comparisons that push down to Parquet."""
    return f"({value} > 0 AND {value} < {_INFINITY})"


def spread_bps(price: str, base_price: str) -> str:
    """Return the spread of `price` over `base_price` in basis points."""
    return f"10000 * ({price} - {base_price}) / {base_price}"


# Ticks have no sequence number, so timestamp ties are broken by price. This makes the first and
# last price independent of the order in which rows are read.
FIRST_PRICE = "min(struct(timestamp, price)).price"
LAST_PRICE = "max(struct(timestamp, price)).price"

OHLCV_AGGS = {
    "open_price": FIRST_PRICE,
    "high_price": "max(price)",
    "low_price": "min(price)",
    "close_price": LAST_PRICE,
    "total_volume": "sum(volume)",
}

# Bars that record their start and end times can be merged in any order with OHLCV_MERGE_AGGS.
TIMED_OHLCV_AGGS = {
    "start_time": "min(timestamp)",
    "end_time": "max(timestamp)",
    "tick_count": "count(*)",
    **OHLCV_AGGS,
}

OHLCV_MERGE_AGGS = {
    "start_time": "min(start_time)",
    "end_time": "max(end_time)",
    "tick_count": "sum(tick_count)",
    "open_price": "min(struct(start_time, open_price)).open_price",
    "high_price": "max(high_price)",
    "low_price": "min(low_price)",
    "close_price": "max(struct(end_time, close_price)).close_price",
    "total_volume": "sum(total_volume)",
}
