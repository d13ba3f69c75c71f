"""Backtest of momentum-sorted portfolios with monthly rebalancing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, product

from tickloom.analytics.corporate_actions import adjusted_closes
from tickloom.functions.columns import named
from tickloom.operators.ordered import in_order
from tickloom.sources.scratch import materialize


def momentum_portfolios(
    gold: DataFrame, actions: DataFrame, lookback_months: int = 6
) -> DataFrame:
    """Compute `members`, `mean_return` and cumulative `growth` per month and momentum quintile.

    Stocks are ranked by their month-end adjusted return over the lookback period ending in the
    previous month; quintile 1 holds the worst performers. A constituent with no bar in the holding
    month gets a return of 0.
    """
    monthly_closes = materialize(
        adjusted_closes(gold, actions)
        .groupBy("symbol", *named(month="year(date) * 12 + month(date) - 1"))
        .agg(*named(close="max_by(adjusted_close, date)"))
    )

    def close_expr(month_offset: str) -> str:
        frame = f"RANGE BETWEEN {month_offset} AND {month_offset}"
        return f"max(close) OVER (PARTITION BY symbol ORDER BY month {frame})"

    candidates = monthly_closes.selectExpr(
        "symbol",
        "month + 1 AS held_in",
        f"round(try_divide(close, {close_expr(f'{lookback_months} PRECEDING')}), 9) AS momentum",
        f"coalesce(try_divide({close_expr('1 FOLLOWING')}, close) - 1, 0) AS earned",
    )
    # The calendar bounds the number of months, so this broadcast and the final window stay small.
    months = broadcast(monthly_closes.selectExpr("month AS held_in").distinct())
    members = materialize(
        candidates.filter("momentum IS NOT NULL").join(months, "held_in", "semi")
    )
    ranked = in_order(members, ["held_in"], ["momentum", "symbol"]).with_totals(
        so_far={"place": ("sum", "1")}, overall={"ranked": ("sum", "1")}
    )
    portfolios = ranked.groupBy(
        *named(
            month_start="make_date(int(held_in DIV 12), held_in % 12 + 1, 1)",
            quintile="int(1 + 5 * (place - 1) DIV ranked)",
        )
    ).agg(*named(members="count(*)", mean_return="avg(earned)"))
    window = Window.partitionBy("quintile").orderBy("month_start")
    return portfolios.withColumn("growth", product(1 + col("mean_return")).over(window))
