"""Price adjustments and event studies for splits and dividends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, desc, expr, product

from tickloom.functions.columns import named
from tickloom.functions.prices import is_positive
from tickloom.operators.bars import SYMBOL_WINDOW, MAX_PLAUSIBLE_RETURN, clean_bars

# Multiplier applied to the last close before the ex-date, by corporate action type.
_ADJUSTMENT_FACTOR_EXPRS = {
    "split": f"IF({is_positive('split_ratio')}, 1 / split_ratio, 1)",
    "dividend": "IF(dividend > 0 AND dividend < close_price, 1 - dividend / close_price, 1)",
}


def adjusted_closes(gold_df: DataFrame, actions_df: DataFrame) -> DataFrame:
    """Back-adjust each close for all later splits and dividends up to the symbol's last bar."""
    date_desc_window = Window.partitionBy("symbol").orderBy(desc("date"))
    cumulative_factor = product(expr("split_factor * dividend_factor")).over(
        date_desc_window
    )
    return (
        closes_with_factors(gold_df, actions_df)
        .select("date", "symbol", "close_price", cumulative_factor.alias("factor"))
        .selectExpr("*", "close_price * factor AS adjusted_close")
    )


def event_study(gold_df: DataFrame, actions_df: DataFrame, reach: int = 5) -> DataFrame:
    """Compute mean abnormal returns by action `kind` for `reach` bars on either side of the event.

    `bars_after` is 0 on the first bar that reflects the action. The abnormal return is the daily
    return minus that day's mean across all symbols, both adjusted for splits and dividends.
    """
    adjusted_prev_close = (
        f"lag(close_price * split_factor * dividend_factor) OVER {SYMBOL_WINDOW}"
    )
    event_exprs = ", ".join(
        f"IF(lag({kind}_factor, {offset + 1}) OVER {SYMBOL_WINDOW} != 1,"
        f" struct('{kind}' AS kind, {offset} AS bars_after), NULL)"
        for kind in _ADJUSTMENT_FACTOR_EXPRS
        for offset in range(-reach, reach + 1)
    )
    returns_df = (
        closes_with_factors(gold_df, actions_df)
        .selectExpr(
            "date",
            f"try_divide(close_price, {adjusted_prev_close}) - 1 AS daily_return",
            f"array_compact(array({event_exprs})) AS events",
        )
        .filter(f"abs(daily_return) <= {MAX_PLAUSIBLE_RETURN}")
    )
    # Market returns have one row per date, so they are small enough to broadcast.
    market_df = returns_df.groupBy("date").agg(
        *named(market_return="avg(daily_return)")
    )
    aggregates = named(
        events="count(*)",
        mean_abnormal_return="avg(abnormal)",
        standard_error="stddev_samp(abnormal) / sqrt(count(*))",
    )
    cumulative_return = (
        "sum(mean_abnormal_return) OVER (PARTITION BY kind ORDER BY bars_after)"
    )
    return (
        returns_df.join(broadcast(market_df), "date")
        .selectExpr("inline(events)", "daily_return - market_return AS abnormal")
        .groupBy("kind", "bars_after")
        .agg(*aggregates)
        .selectExpr("*", f"{cumulative_return} AS cumulative_abnormal_return")
    )


def closes_with_factors(gold_df: DataFrame, actions_df: DataFrame) -> DataFrame:
    """Return each close with the split and dividend factors that apply between it and the next bar.

    Corporate actions are deduplicated first. Each bar is exploded into one row per month up to
    the next bar, so the date range join can run as an equi-join on symbol and month.
    """
    distinct_actions_df = actions_df.selectExpr(
        "symbol AS issuer", "ex_date", "split_ratio", "dividend"
    ).distinct()
    months = "sequence(year(date) * 12 + month(date), year(next_date) * 12 + month(next_date))"
    bar_months_df = (
        clean_bars(gold_df)
        .selectExpr(
            "date",
            "symbol",
            "close_price",
            f"lead(date) OVER {SYMBOL_WINDOW} AS next_date",
        )
        .selectExpr("*", f"explode_outer({months}) AS month_number")
    )
    join_condition = expr(
        "symbol = issuer AND month_number = year(ex_date) * 12 + month(ex_date)"
        " AND ex_date > date AND ex_date <= next_date"
    )
    factors = (
        product(expr(sql)).alias(f"{kind}_factor")
        for kind, sql in _ADJUSTMENT_FACTOR_EXPRS.items()
    )
    joined_df = bar_months_df.join(distinct_actions_df, join_condition, "left")
    return joined_df.groupBy("date", "symbol", "close_price").agg(*factors)
