"""Order flow and trading costs, estimated without quote data."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from tickloom.functions.columns import named
from tickloom.operators.bars import (
    SYMBOL_WINDOW,
    MAX_PLAUSIBLE_RETURN,
    clean_bars,
    with_returns,
)
from tickloom.operators.ordered import distinct_in_order
from tickloom.operators.validation import filter_usable_ticks


def order_flow(silver: DataFrame) -> DataFrame:
    """Compute buy and sell volume per date and symbol using the tick rule.

    Volume is classified as a buy if the day's latest price change was an uptick, and as a sell if
    it was a downtick. Ticks with the same timestamp have no defined order, so they are aggregated
    at the midpoint of their price range.
    """
    per_timestamp = distinct_in_order(
        filter_usable_ticks(silver),
        ["symbol", "date"],
        ["timestamp"],
        price="(min(price) + max(price)) / 2",
        volume="sum(volume)",
    )
    per_timestamp = replace(per_timestamp, order=["timestamp", "price"])
    change = "IF(price != previous.price, struct(timestamp, price > previous.price AS rose), NULL)"
    return (
        replace(per_timestamp, rows=per_timestamp.with_previous())
        .with_totals(so_far={"last_change": ("max", change)})
        .groupBy("date", "symbol")
        .agg(
            *named(
                bought="sum(IF(last_change.rose, volume, 0))",
                sold="sum(IF(NOT last_change.rose, volume, 0))",
                undecided="sum(IF(last_change IS NULL, volume, 0))",
            )
        )
        .selectExpr("*", "try_divide(bought - sold, bought + sold) AS imbalance")
    )


def compute_illiquidity_metrics(gold: DataFrame) -> DataFrame:
    """Compute three illiquidity metrics per month and symbol, excluding implausible daily returns.

    `price_impact` is Amihud's mean absolute return per million of turnover. `implied_spread` is
    Roll's relative bid-ask spread, null unless the serial covariance of returns is negative.
    `still_share` is the fraction of zero-return days.
    """
    turnover = "close_price * total_volume"
    neg_autocovariance = "-covar_samp(daily_return, previous_return)"
    return (
        with_returns(clean_bars(gold))
        .filter(f"abs(daily_return) <= {MAX_PLAUSIBLE_RETURN}")
        .selectExpr("*", f"lag(daily_return) OVER {SYMBOL_WINDOW} AS previous_return")
        .groupBy(*named(month_start="trunc(date, 'month')"), "symbol")
        .agg(
            *named(
                days="count(*)",
                mean_turnover=f"avg({turnover})",
                price_impact=f"1e6D * avg(try_divide(abs(daily_return), {turnover}))",
                implied_spread=f"IF({neg_autocovariance} > 0, 2 * sqrt({neg_autocovariance}), NULL)",
                still_share="avg(int(daily_return = 0))",
            )
        )
    )
