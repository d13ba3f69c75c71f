"""Event-time window aggregations over live ticks. Messages are expected in publish order.

Each micro-batch is reduced to partial aggregates, which are merged into the table's pending rows.
A window is therefore visible from its first tick, and a day's last windows do not wait for the next
day's data. Spark's stateful operators are not used because they silently drop late rows, and their
deduplication shuffles every copy of a message to one task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.columns import first_match, named
from tickloom.functions.prices import OHLCV_MERGE_AGGS, TIMED_OHLCV_AGGS, spread_bps
from tickloom.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    micros_between,
    time_bucket_index,
    period_start,
)
from tickloom.operators.bars import aggregate_timed_bars
from tickloom.sources.layers import BAR_SCHEMA
from tickloom.sources.table import WriteBatch, Table
from tickloom.streaming.run import StreamRun
from tickloom.streaming.sinks import (
    PENDING_PARTITION,
    Watermarks,
    append_new_messages,
    build_windowed_spec,
    write_windowed_rows,
)
from tickloom.streaming.ticks import (
    MAX_OUT_OF_ORDER_SECONDS,
    IS_EARLY,
    IS_LATE,
    OUT_OF_TOLERANCE_TICKS,
    live_ticks,
    get_overdue_ticks_table,
)

MINUTE_BARS = build_windowed_spec(
    f"symbol string, bar_start timestamp, {BAR_SCHEMA}, tick_count bigint, "
    "start_time timestamp, end_time timestamp",
    time="bar_start",
)
SLIDING_VWAP = build_windowed_spec(
    "symbol string, window_start timestamp, tick_count bigint, total_volume bigint, vwap double",
    time="window_start",
)
DIVERGENCE = build_windowed_spec(
    "symbol string, minute_start timestamp, nse_price double, bse_price double, spread_bps double, "
    "nse_time timestamp, bse_time timestamp",
    time="minute_start",
)
BURSTS = build_windowed_spec(
    "symbol string, start_time timestamp, end_time timestamp, tick_count bigint, "
    "total_volume bigint, high_price double, low_price double",
    time="end_time",
)

_BURST_MEASURES = [column for column in BURSTS.columns if column in TIMED_OHLCV_AGGS]
_MINUTE_START = period_start("timestamp", SECONDS_PER_MINUTE)


@dataclass(frozen=True)
class _WindowAggregation:
    """An incremental aggregation of ticks into a windowed table.

    `fragments` computes partial aggregates and `merge` combines them. `latest_time` is a SQL
    expression for the maximum value of the table's time column among the rows a tick updates. None
    of those rows is more than `reach_seconds` older than the tick. `is_worth_keeping` is a SQL
    filter applied to final rows.
    """

    fragments: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    latest_time: str
    reach_seconds: int
    is_worth_keeping: str = "true"

    def start(
        self,
        messages: DataFrame,
        target: Table,
        run: StreamRun,
        quarantine: Table | None = None,
    ) -> StreamingQuery:
        """Start the query, deduplicating messages via a state table in the checkpoint directory."""
        time_col = target.create().layout.dated_by
        seen_ticks = OUT_OF_TOLERANCE_TICKS.at(
            target.spark, f"{run.checkpoint}/seen-ticks"
        ).create()
        reason_expr = f"{first_match(late=IS_LATE, early=IS_EARLY)} AS reason"

        def process_batch(batch_df: DataFrame, batch: WriteBatch) -> None:
            if batch.is_retry and target.reached_by(batch, [PENDING_PARTITION]):
                return
            ticks = append_new_messages(
                seen_ticks, live_ticks(batch_df).selectExpr("*", reason_expr), batch
            )
            on_time_ticks = ticks.filter("reason IS NULL")
            pending_df = target.read([PENDING_PARTITION])
            watermarks = Watermarks.of(
                pending_df,
                time_col,
                on_time_ticks,
                self.latest_time,
                MAX_OUT_OF_ORDER_SECONDS,
            )
            if quarantine:
                quarantine.append(
                    ticks.filter("reason IS NOT NULL"), batch, cluster=False
                )
            if watermarks.are_overrun:
                overdue_ticks = on_time_ticks.filter(f"timestamp < {watermarks.before}")
                get_overdue_ticks_table(target).append(
                    overdue_ticks.fillna({"reason": "overdue"}), batch
                )

            partials_df = self.fragments(
                on_time_ticks.filter(f"timestamp >= {watermarks.before}")
            )
            merged_df = self.merge(
                pending_df.select(partials_df.columns).union(partials_df)
            )
            is_final = f"{micros_between(time_col, watermarks.after)} > {self.reach_seconds * MICROS_PER_SECOND}"
            result_df = merged_df.selectExpr("*", f"{is_final} AS is_final")
            write_windowed_rows(
                target,
                result_df.filter(f"NOT is_final OR {self.is_worth_keeping}"),
                batch,
            )

        return run.start(messages, process_batch)


def track_minute_bars(
    messages: DataFrame, bars: Table, quarantine: Table, run: StreamRun
) -> StreamingQuery:
    """Aggregate on-time ticks into one-minute bars, and quarantine late and early ticks."""

    def compute_partials(ticks: DataFrame) -> DataFrame:
        bucketed_ticks = ticks.selectExpr("*", f"{_MINUTE_START} AS date")
        return aggregate_timed_bars(bucketed_ticks).withColumnRenamed(
            "date", "bar_start"
        )

    def merge_partials(df: DataFrame) -> DataFrame:
        return df.groupBy("symbol", "bar_start").agg(*named(**OHLCV_MERGE_AGGS))

    aggregation = _WindowAggregation(
        compute_partials, merge_partials, _MINUTE_START, SECONDS_PER_MINUTE
    )
    return aggregation.start(messages, bars, run, quarantine.create())


def track_sliding_vwap(
    messages: DataFrame,
    target: Table,
    run: StreamRun,
    length_seconds: int = 15 * SECONDS_PER_MINUTE,
    slide_seconds: int = 5 * SECONDS_PER_MINUTE,
) -> StreamingQuery:
    """Track each symbol's volume-weighted average price over sliding windows."""

    def compute_partials(ticks: DataFrame) -> DataFrame:
        window = F.window(
            "timestamp", f"{length_seconds} seconds", f"{slide_seconds} seconds"
        )
        measures = named(tick_count="1L", total_volume="volume", vwap="price")
        return ticks.select("symbol", window.start.alias("window_start"), *measures)

    def merge_partials(df: DataFrame) -> DataFrame:
        agg_exprs = named(
            tick_count="sum(tick_count)",
            total_volume="sum(total_volume)",
            vwap="try_divide(sum(vwap * total_volume), sum(total_volume))",
        )
        return df.groupBy("symbol", "window_start").agg(*agg_exprs)

    latest_window_start = period_start("timestamp", slide_seconds)
    return _WindowAggregation(
        compute_partials, merge_partials, latest_window_start, length_seconds
    ).start(messages, target, run)


def track_exchange_divergence(
    messages: DataFrame, target: Table, run: StreamRun
) -> StreamingQuery:
    """Track the last NSE and BSE prices for each minute in which a symbol traded on both.

    A single aggregation stores two prices per minute, whereas a stream-stream join would buffer all
    ticks. Until a minute is final, one of its prices may be null, and so may the spread.
    """
    exchanges = ("nse", "bse")

    def compute_partials(ticks: DataFrame) -> DataFrame:
        exchange_exprs = {
            f"{exchange}_{suffix}": f"IF(exchange = '{exchange.upper()}', {column}, NULL)"
            for exchange in exchanges
            for suffix, column in (("time", "timestamp"), ("price", "price"))
        }
        return ticks.select(
            "symbol", *named(minute_start=_MINUTE_START, **exchange_exprs)
        )

    def merge_partials(df: DataFrame) -> DataFrame:
        agg_exprs = {
            exchange: f"max(struct({exchange}_time, {exchange}_price))"
            for exchange in exchanges
        }
        last_prices = df.groupBy("symbol", "minute_start").agg(*named(**agg_exprs))
        spread_expr = f"{spread_bps('bse.bse_price', 'nse.nse_price')} AS spread_bps"
        return last_prices.selectExpr(
            "symbol", "minute_start", "nse.*", "bse.*", spread_expr
        )

    aggregation = _WindowAggregation(
        compute_partials,
        merge_partials,
        _MINUTE_START,
        SECONDS_PER_MINUTE,
        "spread_bps IS NOT NULL",
    )
    return aggregation.start(messages, target, run)


def track_bursts(
    messages: DataFrame,
    target: Table,
    run: StreamRun,
    silence_seconds: int = SECONDS_PER_MINUTE,
) -> StreamingQuery:
    """Sessionize each symbol's ticks into bursts with gaps of at most `silence_seconds`.

    Spark's session windows emit a session only after the watermark has passed it, and sort all of
    a symbol's ticks in one task. Instead, each batch is pre-aggregated by symbol and time bucket of
    `silence_seconds`, and the partial aggregates are merged into the pending bursts.
    """
    window_spec = "PARTITION BY symbol ORDER BY start_time, end_time"
    previous_max_end = f"max(end_time) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_new_burst = f"{micros_between(previous_max_end, 'start_time')} > {silence_seconds * MICROS_PER_SECOND}"

    def compute_partials(ticks: DataFrame) -> DataFrame:
        return (
            ticks.groupBy(
                "symbol", *named(period=time_bucket_index("timestamp", silence_seconds))
            )
            .agg(*named(**{name: TIMED_OHLCV_AGGS[name] for name in _BURST_MEASURES}))
            .drop("period")
        )

    def merge_sessions(df: DataFrame) -> DataFrame:
        return (
            df.selectExpr("*", f"{is_new_burst} AS after_silence")
            .selectExpr("*", f"count_if(after_silence) OVER ({window_spec}) AS burst")
            .groupBy("symbol", "burst")
            .agg(*named(**{name: OHLCV_MERGE_AGGS[name] for name in _BURST_MEASURES}))
            .drop("burst")
        )

    return _WindowAggregation(
        compute_partials, merge_sessions, "timestamp", silence_seconds
    ).start(messages, target, run)
