"""Daily market-wide analytics: rankings, breadth, sector indices and betas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tickloom.functions.columns import first_match, named
from tickloom.operators.bars import (
    EXPANDING_WINDOW,
    SYMBOL_WINDOW,
    clean_bars,
    plausible_returns,
    with_returns,
)
from tickloom.sources.scratch import materialize


def rank_top_movers(gold: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the top gainers, losers and most traded symbols for each date.

    Filtering on `row_number` lets Spark keep only the top rows of each task before the shuffle.
    """
    direction = first_match(gainers="daily_return > 0", losers="daily_return < 0")
    entries = f"stack(2, {direction}, daily_return, 'most_traded', close_price * total_volume)"
    rank = (
        "row_number() OVER (PARTITION BY date, board ORDER BY abs(score) DESC, symbol)"
    )
    return (
        with_returns(clean_bars(gold))
        .selectExpr("date", "symbol", f"{entries} AS (board, score)")
        .filter("board IS NOT NULL")
        .selectExpr("date", "board", f"{rank} AS place", "symbol", "score")
        .filter(f"place <= {top_n}")
    )


def compute_market_breadth(gold: DataFrame, lookback_days: int = 364) -> DataFrame:
    """Compute advancers, decliners, new highs and lows, and the advance-decline line per date."""
    lookback_window = (
        "(PARTITION BY symbol ORDER BY date"
        f" RANGE BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING)"
    )
    daily_counts = (
        with_returns(clean_bars(gold))
        .selectExpr(
            "*",
            f"high_price > max(high_price) OVER {lookback_window} AS is_high",
            f"low_price < min(low_price) OVER {lookback_window} AS is_low",
        )
        .groupBy("date")
        .agg(
            *named(
                advancers="count_if(close_price > previous_close)",
                decliners="count_if(close_price < previous_close)",
                unchanged="count_if(close_price = previous_close)",
                new_highs="count_if(is_high)",
                new_lows="count_if(is_low)",
            )
        )
    )
    # An unpartitioned window is safe here because there is only one row per date.
    return daily_counts.selectExpr(
        "*", "sum(advancers - decliners) OVER (ORDER BY date) AS advance_decline_line"
    )


def sector_indices(
    gold: DataFrame, listed: DataFrame, base_level: float = 1000
) -> DataFrame:
    """Build equal-weighted sector indices by compounding their constituents' mean daily return."""
    growth = "exp(sum(log1p(mean_return)) OVER (PARTITION BY sector ORDER BY date))"
    return (
        plausible_returns(gold)
        .join(listed.filter("sector IS NOT NULL"), "symbol")
        .groupBy("sector", "date")
        .agg(*named(members="count(*)", mean_return="avg(daily_return)"))
        .selectExpr("*", f"{base_level}D * {growth} AS index_level")
    )


def rolling_betas(gold: DataFrame, lookback: int = 60) -> DataFrame:
    """Regress each symbol's last `lookback` returns on the equal-weighted market return.

    Uses differences of cumulative sums because Spark recomputes a sliding frame for every row.
    """
    returns = materialize(plausible_returns(gold))
    # Safe to broadcast: there is one row per date, so the size is bounded by the calendar.
    market_returns = returns.groupBy("date").agg(
        *named(market_return="avg(daily_return)")
    )
    terms = {
        "n": "1",
        "x": "market_return",
        "y": "daily_return",
        "xx": "market_return * market_return",
        "xy": "market_return * daily_return",
        "moves": "int(market_moved)",
    }
    cumulative_sums = {
        name: f"sum({term}) OVER {EXPANDING_WINDOW}" for name, term in terms.items()
    }
    rolling_sums = {
        name: f"{name} - lag({name}, {lookback}, 0) OVER {SYMBOL_WINDOW}"
        for name in terms
    }
    # Exclude the change into the window's first row: it adds no variance within the window.
    rolling_sums["moves"] = f"moves - lag(moves, {lookback - 1}) OVER {SYMBOL_WINDOW}"
    beta = "IF(moves > 0, try_divide(xy - x * y / n, xx - x * x / n), NULL)"
    return (
        returns.join(broadcast(market_returns), "date")
        .selectExpr(
            "*",
            f"NOT market_return <=> lag(market_return) OVER {SYMBOL_WINDOW} AS market_moved",
        )
        .select("date", "symbol", "market_return", *named(**cumulative_sums))
        .select("date", "symbol", "market_return", *named(**rolling_sums))
        .filter(f"n = {lookback}")
        .select(
            "date",
            "symbol",
            "market_return",
            *named(beta=beta, alpha=f"(y - {beta} * x) / n"),
        )
    )
