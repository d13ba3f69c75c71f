"""Intraday statistics computed from silver ticks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, greatest

from tickloom.functions.columns import named
from tickloom.functions.prices import LAST_PRICE, spread_bps
from tickloom.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    micros_between,
    time_bucket_index,
)
from tickloom.operators.calendar import filter_session_ticks, sessions_in_date_range
from tickloom.operators.ordered import merge_aggregates, distinct_in_order, in_order
from tickloom.operators.validation import filter_usable_ticks


def compute_vwap_twap(silver: DataFrame) -> DataFrame:
    """Compute turnover, VWAP and TWAP per date and symbol.

    TWAP weights each price by the time until the next tick. For the last tick of a slice, that
    duration is only available after the per-slice aggregation.
    """
    keys = ["symbol", "date"]
    sort_cols = ["timestamp", "price"]
    ticks = in_order(
        filter_usable_ticks(silver).selectExpr(*keys, *sort_cols, "volume"),
        keys,
        sort_cols,
    )
    slice_stats = (
        ticks.rows.selectExpr(
            "*", f"lead(timestamp) OVER {ticks.within_slice()} AS next_time"
        )
        .groupBy(*keys, "slice")
        .agg(
            *named(
                turnover="sum(price * volume)",
                total_volume="sum(volume)",
                low="min(price)",
                high="max(price)",
                start_time="min(timestamp)",
                end_time="max(timestamp)",
                held=f"coalesce(sum(price * {micros_between('timestamp', 'next_time')}), 0)",
                last_price="max(IF(next_time IS NULL, price, NULL))",
            )
        )
    )
    slice_boundary_term = (
        f"coalesce(last_price * {micros_between('end_time', 'next_time')}, 0)"
    )
    daily_stats = (
        slice_stats.selectExpr(
            "*", f"lead(start_time) OVER {ticks.across_slices()} AS next_time"
        )
        .groupBy(*keys)
        .agg(
            *named(
                turnover="sum(turnover)",
                total_volume="sum(total_volume)",
                low="min(low)",
                high="max(high)",
                start_time="min(start_time)",
                end_time="max(end_time)",
                held=f"sum(held + {slice_boundary_term})",
            )
        )
    )

    def weighted_avg_expr(total: str, weight: str, fallback: str) -> str:
        """Build a weighted average, clamped to the day's range to guard against rounding error."""
        return f"IF({weight} = 0, {fallback}, least(greatest({total} / {weight}, low), high))"

    return daily_stats.selectExpr(
        "date",
        "symbol",
        "turnover",
        "total_volume",
        f"{weighted_avg_expr('turnover', 'total_volume', 'NULL')} AS vwap",
        f"{weighted_avg_expr('held', micros_between('start_time', 'end_time'), 'high')} AS twap",
    )


def build_price_grid(
    silver: DataFrame, calendar: DataFrame, step_seconds: int = 15 * SECONDS_PER_MINUTE
) -> DataFrame:
    """Resample each symbol's last price to a regular session grid, starting from its first tick.

    Each tick is assigned to the first grid point at or after it. The last tick per symbol and grid
    point is then forward-filled, which avoids sorting ticks or joining them to many grid points.
    """
    ticks = filter_usable_ticks(silver)
    grid_times = f"sequence(unix_micros(open_time), unix_micros(close_time), {step_seconds * MICROS_PER_SECOND})"
    grid = (
        sessions_in_date_range(ticks, calendar)
        .filter("open_time <= close_time")
        .selectExpr(f"explode({grid_times}) AS at")
        .distinct()
        .selectExpr(
            "timestamp_micros(at) AS mark_time",
            "timestamp_micros(lead(at) OVER (ORDER BY at DESC)) AS previous_mark",
            "row_number() OVER (ORDER BY at DESC) AS marks_left",
        )
    )
    # Equi-join ticks to grid points on the time buckets since the previous point; ticks before
    # the first point are clamped to it. The calendar bounds the size of both broadcast tables.
    first_bucket = time_bucket_index("coalesce(previous_mark, mark_time)", step_seconds)
    last_bucket = time_bucket_index("mark_time", step_seconds)
    grid_buckets = grid.selectExpr(
        "*", f"explode(sequence({first_bucket}, {last_bucket})) AS period"
    )
    grid_start = grid.selectExpr("min(mark_time)").scalar()
    last_ticks = (
        ticks.withColumn("due", greatest("timestamp", grid_start))
        .selectExpr("*", f"{time_bucket_index('due', step_seconds)} AS period")
        .join(broadcast(grid_buckets), "period")
        .filter("due <= mark_time AND (previous_mark IS NULL OR due > previous_mark)")
        .groupBy("symbol", "marks_left")
        .agg(*named(price=LAST_PRICE, tick_time="max(timestamp)"))
    )
    fill_boundary = (
        "lag(marks_left, 1, 0) OVER (PARTITION BY symbol ORDER BY marks_left)"
    )
    return (
        last_ticks.selectExpr("*", f"{fill_boundary} AS left_at_next")
        .withColumn(
            "marks_left", expr("explode(sequence(left_at_next + 1, marks_left))")
        )
        .join(broadcast(grid), "marks_left")
        .selectExpr("symbol", "mark_time", "price", "tick_time")
    )


def compute_trailing_stats(
    silver: DataFrame, seconds: int = 5 * SECONDS_PER_MINUTE
) -> DataFrame:
    """Compute trailing-window tick count, volume, price range and VWAP per symbol and timestamp.

    Spark recomputes a sliding frame for every row, which is quadratic for a heavily traded symbol.
    Instead, each timestamp emits an entry event and an expiry event `seconds` later, and events
    are bucketed into blocks of that length. A window then combines the entries so far in its block
    with the block's pending expiries: two running aggregates, with no subtraction needed.
    """
    window_micros = seconds * MICROS_PER_SECOND
    measures = {
        "tick_count": ("sum", "1"),
        "total_volume": ("sum", "volume"),
        "high_price": ("max", "price"),
        "low_price": ("min", "price"),
        "turnover": ("sum", "price * volume"),
    }
    timestamp_aggs = {}
    entry_aggs = {}
    expiry_aggs = {}
    window_aggs = {}
    for name, (agg_func, value) in measures.items():
        timestamp_aggs[name] = f"{agg_func}({value})"
        entry_aggs[f"entered_{name}"] = (agg_func, f"IF(expires, NULL, {name})")
        expiry_aggs[f"expiring_{name}"] = (agg_func, f"IF(expires, {name}, NULL)")
        window_aggs[name] = merge_aggregates(
            agg_func, f"expiring_{name}", f"entered_{name}"
        )

    entry_and_expiry = f"stack(2, traded_at, false, traded_at + {window_micros}, true) AS (at, expires)"
    events = (
        filter_usable_ticks(silver)
        .selectExpr("*", "unix_micros(timestamp) AS traded_at")
        .selectExpr("symbol", "price", "volume", entry_and_expiry)
        .selectExpr("*", f"at - pmod(at, {window_micros}) AS block")
    )
    return (
        distinct_in_order(
            events, ["symbol", "block"], ["at", "expires"], **timestamp_aggs
        )
        .with_totals(so_far=entry_aggs, from_here=expiry_aggs)
        .filter("NOT expires")
        .select("symbol", *named(timestamp="timestamp_micros(at)", **window_aggs))
        .selectExpr("* EXCEPT (turnover)", "try_divide(turnover, total_volume) AS vwap")
    )


def realized_volatility(
    silver: DataFrame, step_seconds: int = 5 * SECONDS_PER_MINUTE
) -> DataFrame:
    """Compute realized volatility per date and symbol from log returns of interval closes."""
    closes = (
        filter_usable_ticks(silver)
        .groupBy(
            "symbol",
            "date",
            *named(period=time_bucket_index("timestamp", step_seconds)),
        )
        .agg(*named(close=LAST_PRICE))
    )
    log_return = (
        "ln(close / lag(close) OVER (PARTITION BY symbol, date ORDER BY period))"
    )
    return (
        closes.selectExpr("date", "symbol", f"{log_return} AS change")
        .filter("change IS NOT NULL")
        .groupBy("date", "symbol")
        .agg(
            *named(
                changes="count(*)",
                volatility="sqrt(sum(change * change))",
                largest_move="max(abs(change))",
            )
        )
    )


def exchange_spread(
    silver: DataFrame, max_age_seconds: int = 5 * SECONDS_PER_MINUTE
) -> DataFrame:
    """Compute each BSE tick's spread to the prevailing NSE price, or null if that price is stale.

    The as-of join is a running maximum over both exchanges' ticks, with NSE first on ties.
    """
    ticks = (
        filter_usable_ticks(silver)
        .filter("exchange IN ('NSE', 'BSE')")
        .selectExpr(
            "timestamp", "symbol", "price", "volume", "exchange = 'BSE' AS on_bse"
        )
    )
    latest_nse_agg = {"nse": ("max", "IF(on_bse, NULL, struct(timestamp, price))")}
    is_fresh = f"{micros_between('nse.timestamp', 'timestamp')} <= {max_age_seconds * MICROS_PER_SECOND}"
    nse_tick = f"IF({is_fresh}, nse, NULL)"
    return (
        in_order(ticks, ["symbol"], ["timestamp", "on_bse"])
        .with_totals(so_far=latest_nse_agg)
        .filter("on_bse")
        .select(
            "*", *named(nse_time=f"{nse_tick}.timestamp", nse_price=f"{nse_tick}.price")
        )
        .selectExpr(
            "timestamp",
            "symbol",
            "price",
            "volume",
            "nse_time",
            "nse_price",
            f"{spread_bps('price', 'nse_price')} AS spread_bps",
        )
    )


def volume_curve(
    silver: DataFrame, calendar: DataFrame, slot_seconds: int = 15 * SECONDS_PER_MINUTE
) -> DataFrame:
    """Compute each symbol's mean share of daily volume per session time slot."""
    slot = f"int({micros_between('open_time', 'timestamp')} DIV {slot_seconds * MICROS_PER_SECOND})"
    day_window = "OVER (PARTITION BY symbol, date)"
    return (
        filter_session_ticks(filter_usable_ticks(silver), calendar)
        .groupBy("symbol", "date", *named(slot=slot))
        .agg(*named(volume="sum(volume)"))
        .repartition("symbol")
        .select(
            "*",
            *named(
                day_volume=f"sum(volume) {day_window}",
                first_slot=f"min(slot) {day_window}",
            ),
        )
        .filter("day_volume > 0")
        .groupBy("symbol", "slot")
        .agg(
            *named(
                shares="sum(volume / day_volume)",
                days_begun="count_if(slot = first_slot)",
            )
        )
        .selectExpr("*", "sum(days_begun) OVER (PARTITION BY symbol) AS active_days")
        .selectExpr(
            "symbol", "slot", "active_days", "shares / active_days AS mean_share"
        )
        .selectExpr(
            "*",
            "sum(mean_share) OVER (PARTITION BY symbol ORDER BY slot) AS cumulative_share",
        )
    )


def volume_at_price(
    silver: DataFrame, percents: Sequence[int] = (15, 50, 85)
) -> DataFrame:
    """Compute the most traded price and volume-weighted price percentiles per date and symbol."""
    ticks = filter_usable_ticks(silver).filter("volume > 0")
    levels = distinct_in_order(
        ticks, ["symbol", "date"], ["price"], volume="sum(volume)"
    )
    volume_sum = ("sum", "volume")
    cumulative = levels.with_totals(
        so_far={"up_to": volume_sum}, overall={"total": volume_sum}
    )

    def percentile_price_expr(percent: int) -> str:
        """Build a price percentile, rounding the threshold up with overflow-safe integer math."""
        threshold = (
            f"total DIV 100 * {percent} + (total % 100 * {percent} + 99) DIV 100"
        )
        return f"min(IF(up_to >= {threshold}, price, NULL))"

    return cumulative.groupBy("date", "symbol").agg(
        *named(
            total_volume="sum(volume)",
            busiest_price="min(struct(-volume, price)).price",
            busiest_volume="max(volume)",
            **{
                f"price_{percent}": percentile_price_expr(percent)
                for percent in percents
            },
        )
    )


def turnover_cube(silver: DataFrame, listed: DataFrame) -> DataFrame:
    """Cube trading activity by date, sector and exchange; a null dimension marks a subtotal."""
    per_symbol = (
        filter_usable_ticks(silver)
        .groupBy("date", "symbol", *named(exchange="coalesce(exchange, 'unknown')"))
        .agg(
            *named(
                tick_count="count(*)",
                volume="sum(volume)",
                turnover="sum(price * volume)",
            )
        )
    )
    return (
        per_symbol.join(listed.selectExpr("symbol", "sector"), "symbol", "left")
        .fillna({"sector": "unknown"})
        .cube("date", "sector", "exchange")
        .agg(
            *named(
                tick_count="sum(tick_count)",
                symbols="count(DISTINCT symbol)",
                total_volume="sum(volume)",
                turnover="sum(turnover)",
            )
        )
    )
