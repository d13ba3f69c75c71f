"""Per-symbol returns, moving averages and risk metrics computed from clean daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions.columns import compute_once, first_match, named
from tickloom.operators.bars import (
    EXPANDING_WINDOW,
    SYMBOL_WINDOW,
    clean_bars,
    trailing_window,
    plausible_returns,
    with_returns,
)

TRADING_DAYS_PER_YEAR = 252

# The 95th percentile of the chi-squared distribution with one degree of freedom.
_CHI2_CRITICAL_VALUE = 3.841

_BAR_NUMBER = f"row_number() OVER {SYMBOL_WINDOW}"


def returns_and_volatility(gold_df: DataFrame) -> DataFrame:
    """Compute daily, overnight and 20-bar returns, plus annualised 20-bar rolling volatility."""
    volatility = f"stddev_samp(daily_return) OVER {trailing_window(20)} * sqrt({TRADING_DAYS_PER_YEAR})"
    return with_returns(clean_bars(gold_df)).selectExpr(
        "date",
        "symbol",
        "close_price",
        "daily_return",
        "open_price / previous_close - 1 AS overnight_return",
        f"close_price / lag(close_price, 20) OVER {SYMBOL_WINDOW} - 1 AS return_20",
        f"IF({_BAR_NUMBER} > 20, {volatility}, NULL) AS volatility_20",
    )


def moving_averages(gold_df: DataFrame) -> DataFrame:
    """Compute 20- and 50-bar SMAs of the close, Bollinger Bands and SMA crossover signals."""

    def build_rolling_expr(window_size: int, agg_func: str) -> str:
        window_expr = f"{agg_func}(close_price) OVER {trailing_window(window_size)}"
        return f"IF({_BAR_NUMBER} >= {window_size}, {window_expr}, NULL)"

    # The tolerance prevents floating-point error between equal averages from signalling a crossover.
    is_above = "(sma_20 > sma_50 * (1 + 1e-9D))"
    was_above = f"lag({is_above}) OVER {SYMBOL_WINDOW}"
    signal = first_match(
        cross_up=f"{is_above} AND NOT {was_above}",
        cross_down=f"{was_above} AND NOT {is_above}",
    )
    rolling_stats = named(
        sma_20=build_rolling_expr(20, "avg"),
        sma_50=build_rolling_expr(50, "avg"),
        spread=build_rolling_expr(20, "stddev_pop"),
    )
    return (
        clean_bars(gold_df)
        .select("date", "symbol", *rolling_stats)
        .selectExpr(
            "* EXCEPT (spread)",
            "sma_20 + 2 * spread AS upper_band",
            "sma_20 - 2 * spread AS lower_band",
            f"{signal} AS signal",
        )
    )


def detect_unusual_volume(
    gold_df: DataFrame, lookback: int = 20, factor: float = 3
) -> DataFrame:
    """Return bars whose volume exceeds `factor` times the median of the prior `lookback` bars."""
    prior_volumes = (
        f"collect_list(double(total_volume)) OVER {trailing_window(lookback, skip=1)}"
    )
    median = f"(sorted[{(lookback - 1) // 2}] + sorted[{lookback // 2}]) / 2"
    return (
        clean_bars(gold_df)
        .selectExpr("date", "symbol", "total_volume", f"{prior_volumes} AS earlier")
        .filter(f"size(earlier) = {lookback}")
        .transform(compute_once, sorted="sort_array(earlier)")
        .selectExpr("date", "symbol", "total_volume", f"{median} AS median_volume")
        .filter(f"median_volume > 0 AND total_volume > {factor}D * median_volume")
        .selectExpr("*", "total_volume / median_volume AS volume_ratio")
    )


def compute_max_drawdowns(gold_df: DataFrame) -> DataFrame:
    """Compute each symbol's maximum close-price drawdown, with peak, trough and recovery dates."""
    drawdown = "struct(1 - close_price / peak.close_price AS depth, -unix_date(date), date, peak)"
    has_recovered = "date > worst.date AND close_price >= worst.peak.close_price"
    return (
        clean_bars(gold_df)
        .selectExpr(
            "*", f"max(struct(close_price, date)) OVER {EXPANDING_WINDOW} AS peak"
        )
        .selectExpr("*", f"max({drawdown}) OVER (PARTITION BY symbol) AS worst")
        .groupBy("symbol")
        .agg(
            *named(
                max_drawdown="max(worst.depth)",
                peak_date="min(IF(worst.depth > 0, worst.peak.date, NULL))",
                trough_date="min(IF(worst.depth > 0, worst.date, NULL))",
                recovery_date=f"min(IF(worst.depth > 0 AND {has_recovered}, date, NULL))",
            )
        )
    )


def value_at_risk(gold_df: DataFrame, lookback: int = 100, tail: int = 5) -> DataFrame:
    """Compute one-day historical value at risk (VaR) and expected shortfall.

    Both use the worst `tail` of the prior `lookback` returns.
    """
    prior_returns = (
        f"collect_list(daily_return) OVER {trailing_window(lookback, skip=1)}"
    )
    threshold = f"sorted[{tail - 1}]"
    excess_loss = " + ".join(f"({threshold} - sorted[{idx}])" for idx in range(tail))
    return (
        plausible_returns(gold_df)
        .selectExpr("*", f"{prior_returns} AS earlier")
        .filter(f"size(earlier) = {lookback}")
        .transform(compute_once, sorted="sort_array(earlier)")
        .selectExpr(
            "date",
            "symbol",
            "daily_return",
            f"0 - {threshold} AS value_at_risk",
            f"({excess_loss}) / {tail} - {threshold} AS expected_shortfall",
            f"daily_return < {threshold} AS breach",
        )
    )


def backtest_value_at_risk(
    gold_df: DataFrame, lookback: int = 100, tail: int = 5
) -> DataFrame:
    """Run Kupiec's test to compare each symbol's VaR breach rate with the expected rate.

    The `finding` column classifies the risk estimate as understated, overstated or consistent.
    """
    expected_rate = tail / lookback

    def build_lr_term(count_expr: str, probability: float) -> str:
        return f"IF({count_expr} = 0, 0, 2 * ({count_expr}) * ln(({count_expr}) / (days * {probability}D)))"

    lr_statistic = f"{build_lr_term('breaches', expected_rate)} + {build_lr_term('days - breaches', 1 - expected_rate)}"
    finding = first_match(
        consistent=f"likelihood_ratio <= {_CHI2_CRITICAL_VALUE}",
        understated=f"breach_rate > {expected_rate}",
        overstated="true",
    )
    return (
        value_at_risk(gold_df, lookback, tail)
        .groupBy("symbol")
        .agg(*named(days="count(*)", breaches="count_if(breach)"))
        .select(
            "*", *named(breach_rate="breaches / days", likelihood_ratio=lr_statistic)
        )
        .selectExpr("*", f"{finding} AS finding")
    )
