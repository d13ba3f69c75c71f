"""Validation rules for loading ticks into silver and for using ticks and bars downstream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, expr

from tickloom.functions.columns import any_null, first_match
from tickloom.functions.prices import is_positive
from tickloom.functions.times import utc_date
from tickloom.operators.lookup import LookupTable
from tickloom.sources.layers import GOLD, TICK_COLUMNS

# The symbols and exchanges accepted by default.
DEFAULT_SYMBOLS = ("RELIANCE", "INFY", "TCS", "WIPRO", "HDFC")
DEFAULT_EXCHANGES = ("NSE", "BSE")

# Maps each rule name to its failure condition, in order of precedence.
TICK_RULES = {
    "unknown_symbol": "NOT symbol_listed",
    "bad_price": f"NOT {is_positive('price')}",
    "bad_volume": "volume < 0",
    "bad_exchange": "NOT exchange_listed",
}

SUMMARY_RULES = {
    "missing_field": any_null("timestamp", "symbol", "price", "volume"),
    "bad_price": TICK_RULES["bad_price"],
    "bad_volume": TICK_RULES["bad_volume"],
}

BAR_RULES = {
    "missing_field": any_null(*GOLD.columns),
    "bad_price": " OR ".join(
        f"NOT {is_positive(f'{kind}_price')}"
        for kind in ("open", "high", "low", "close")
    ),
    "high_below_low": "high_price < low_price",
    "outside_range": (
        "least(open_price, close_price) < low_price"
        " OR greatest(open_price, close_price) > high_price"
    ),
    "bad_volume": "total_volume < 0",
}


def passes_rules(rules: dict[str, str]) -> str:
    """Return a SQL predicate that is true for rows that pass every rule."""
    return " AND ".join(f"NOT ({violation})" for violation in rules.values())


class Whitelist:
    """The accepted symbols (a list or a DataFrame with a `symbol` column) and exchanges."""

    def __init__(
        self,
        symbols: DataFrame | Sequence[str] = DEFAULT_SYMBOLS,
        exchanges: Sequence[str] = DEFAULT_EXCHANGES,
    ):
        if isinstance(symbols, DataFrame):
            listed_symbols = symbols.selectExpr(
                "symbol", "true AS symbol_listed"
            ).distinct()
            self._symbols = LookupTable(listed_symbols, ["symbol"])
        else:
            self._symbols = list(symbols)
        self._exchanges = list(exchanges)

    def mark(self, ticks: DataFrame) -> DataFrame:
        """Add the `symbol_listed` and `exchange_listed` flags; a null input gives a null flag."""
        if isinstance(self._symbols, LookupTable):
            ticks = self._symbols.join(ticks, "left")
            symbol_listed = expr("IF(symbol IS NULL, NULL, symbol_listed IS NOT NULL)")
        else:
            symbol_listed = col("symbol").isin(self._symbols)
        exchange_listed = col("exchange").isin(self._exchanges)
        return ticks.withColumns(
            {"symbol_listed": symbol_listed, "exchange_listed": exchange_listed}
        )


def validate_ticks(ticks: DataFrame, whitelist: Whitelist) -> DataFrame:
    """Add a rejection `reason` column, which is null for ticks that are valid for silver."""
    reason = first_match(missing_field=any_null(*TICK_COLUMNS), **TICK_RULES)
    return whitelist.mark(ticks).selectExpr(*ticks.columns, f"{reason} AS reason")


def filter_usable_ticks(ticks: DataFrame) -> DataFrame:
    """Return the ticks that are valid for bars and statistics, with their UTC trading `date`."""
    return ticks.filter(passes_rules(SUMMARY_RULES)).selectExpr(
        "*", f"{utc_date()} AS date"
    )


def filter_unusable_ticks(ticks: DataFrame) -> DataFrame:
    """Return the rows that `filter_usable_ticks` excludes, with the rejection `reason`."""
    with_reason = ticks.selectExpr("*", f"{first_match(**SUMMARY_RULES)} AS reason")
    return with_reason.filter(f"NOT ({passes_rules(SUMMARY_RULES)})")


def with_processed_at(ticks: DataFrame) -> DataFrame:
    """Set `processed_at` to the time at which the rows are written."""
    return ticks.withColumn("processed_at", current_timestamp())
