"""Approximate statistics from mergeable sketches, built per task before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from math import ceil

from pyspark.sql import DataFrame

from tickloom.functions.columns import named
from tickloom.functions.times import SECONDS_PER_HOUR, micros_between, period_start
from tickloom.operators.validation import filter_usable_ticks
from tickloom.sources.layers import TRADE_KEY
from tickloom.sources.messages import accepted_messages
from tickloom.sources.table import Layout, Table

DAILY_SKETCHES = Layout(
    "date date, tick_count bigint, symbols binary, trades binary", dated_by="date"
)

# Rank error for quantiles is about 0.02%; relative error for distinct counts is about 0.8%.
_QUANTILE_ACCURACY = 5_000
_KLL_SIZE = 16_384
_HLL_BITS = 14

_NUM_MERGE_TASKS = 256


def trade_quantiles(
    silver: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate price and trade size quantiles per symbol; each estimate is an observed value."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    measures = ("price", "volume")
    quantile_aggs = {
        name: f"percentile_approx(double({name}), array({fractions}), {_QUANTILE_ACCURACY})"
        for name in measures
    }
    stack_args = [
        f"'{name}', {percentile}, tick_count, {name}[{index}]"
        for name in measures
        for index, percentile in enumerate(percentiles)
    ]
    return (
        filter_usable_ticks(silver)
        .groupBy("symbol")
        .agg(*named(tick_count="count(*)", **quantile_aggs))
        .selectExpr(
            "symbol",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (measure, percent, tick_count, estimate)",
        )
    )


def feed_latency(
    messages: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate percentiles of trade-to-publish latency per hour and feed.

    Uses a bigint sketch, since a bad clock can give a latency that a double cannot represent exactly.
    """
    latencies = (
        accepted_messages(messages)
        .filter("timestamp IS NOT NULL")
        .selectExpr(
            "message_id",
            f"{period_start('publish_time', SECONDS_PER_HOUR)} AS hour_start",
            "data_source",
            f"{micros_between('timestamp', 'publish_time')} AS delay",
        )
        .distinct()
    )
    sketch_expr = f"kll_sketch_agg_bigint(delay, {_KLL_SIZE})"
    percentile_aggs = {
        f"p{percentile}_micros": f"kll_sketch_get_quantile_bigint({sketch_expr}, {percentile / 100}D)"
        for percentile in percentiles
    }
    return latencies.groupBy("hour_start", "data_source").agg(
        *named(messages="count(*)", **percentile_aggs, max_micros="max(delay)")
    )


def store_daily_sketches(
    silver: Table, sketches: Table, dates: Sequence[date] = ()
) -> DataFrame:
    """Write one row per date with its tick count and HLL sketches of its symbols and trades.

    If `dates` is given, only those dates are read and overwritten. Returns all stored sketches.
    """
    sketch_aggs = named(
        tick_count="count(*)",
        symbols=f"hll_sketch_agg(xxhash64(symbol), {_HLL_BITS})",
        trades=f"hll_sketch_agg(xxhash64({', '.join(TRADE_KEY)}), {_HLL_BITS})",
    )
    ticks = filter_usable_ticks(silver.read_dates(dates))
    sketches.overwrite(ticks.groupBy("date").agg(*sketch_aggs), dates=dates)
    return sketches.read()


def distinct_counts(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct symbols and trades per day, week and month without scanning the ticks."""
    stack_expr = "stack(3, 'day', date, 'week', trunc(date, 'week'), 'month', trunc(date, 'month'))"
    return (
        daily_sketches.selectExpr("*", f"{stack_expr} AS (period, period_start)")
        .groupBy("period", "period_start")
        .agg(
            *named(
                tick_count="sum(tick_count)",
                symbols="hll_sketch_estimate(hll_union_agg(symbols))",
                trades="hll_sketch_estimate(hll_union_agg(trades))",
            )
        )
    )


def find_heavy_hitters(silver: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all symbols with more than `min_share` of the rows, and none below half that share.

    The frequent-items sketch is sized to keep the count error below a fifth of that share.
    Sketches are merged in two stages, so that no task receives one from every input partition.
    """
    max_items_tracked = ceil(20 / min_share)
    partial_sketches = (
        silver.filter("symbol IS NOT NULL")
        .selectExpr("symbol", f"spark_partition_id() % {_NUM_MERGE_TASKS} AS merger")
        .groupBy("merger")
        .agg(
            *named(
                sketch=f"approx_top_k_accumulate(symbol, {max_items_tracked})",
                row_count="count(*)",
            )
        )
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
    merged_sketch = partial_sketches.groupBy(*named(whole="true")).agg(
        *named(
            sketch=f"approx_top_k_combine(sketch, {max_items_tracked})",
            total_rows="sum(row_count)",
        )
    )
    return (
        merged_sketch.selectExpr(
            "total_rows",
            f"inline(approx_top_k_estimate(sketch, {ceil(2 / min_share)}))",
        )
        .filter(f"count > {0.75 * min_share}D * total_rows")
        .selectExpr("item AS symbol", "count AS estimated_rows", "total_rows")
    )
