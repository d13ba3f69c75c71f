"""Streaming jobs that track latest prices and detect price band breaches and price jumps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.columns import named
from tickloom.functions.prices import LAST_PRICE, is_positive
from tickloom.functions.times import utc_date
from tickloom.operators.lookup import LookupTable
from tickloom.operators.ordered import distinct_in_order
from tickloom.sources.scratch import cached, materialize
from tickloom.sources.table import Layout, WriteBatch, Table
from tickloom.streaming.run import StreamRun
from tickloom.streaming.sinks import (
    Watermarks,
    merge_batch,
    build_windowed_spec,
    write_windowed_rows,
)
from tickloom.streaming.ticks import (
    IS_EARLY,
    IS_ON_TIME,
    TOLERANCE_SECONDS,
    live_ticks,
    get_overdue_ticks_table,
)

LATEST_PRICES = Layout(
    "symbol string, exchange string, timestamp timestamp, price double, volume bigint, "
    "message_id bigint"
)
BAND_ALERTS = Layout(
    "date date, symbol string, direction string, band_percent int, message_id bigint, "
    "price double, reference_price double, publish_time timestamp",
    dated_by="date",
)
PRICE_JUMPS = build_windowed_spec(
    "message_id bigint, symbol string, timestamp timestamp, price double, previous_price double, "
    "jump double",
    time="timestamp",
)
_RECENT_TICKS = Layout(
    "symbol string, date date, timestamp timestamp, price double, message_id bigint, "
    "publish_time timestamp"
)


def track_latest_prices(
    messages: DataFrame, target: Table, run: StreamRun
) -> StreamingQuery:
    """Upsert the latest tick per symbol and exchange. A late tick never replaces a newer one.

    Ticks timestamped too far in the future (clock skew) are ignored because they would block valid
    updates. The max aggregation is idempotent, so redeliveries have no effect.
    """
    target.create()

    def get_latest_ticks(ticks: DataFrame) -> DataFrame:
        return (
            ticks.groupBy("symbol", "exchange")
            .agg(*named(tick="max(struct(timestamp, price, message_id, volume))"))
            .selectExpr("symbol", "exchange", "tick.*")
        )

    def process_batch(batch_df: DataFrame, batch: WriteBatch) -> None:
        merge_batch(
            target,
            get_latest_ticks(live_ticks(batch_df).filter(f"NOT {IS_EARLY}")),
            batch,
            get_latest_ticks,
        )

    return run.start(messages, process_batch)


def alert_on_price_bands(
    messages: DataFrame,
    silver: Table,
    target: Table,
    run: StreamRun,
    band_percents: Sequence[int] = (5, 10, 20),
) -> StreamingQuery:
    """Record the first breach of each price band per symbol, day and direction.

    Bands are centered on each symbol's last price in silver, read once when the stream starts.
    """
    target.create()
    reference_prices = (
        silver.read()
        .filter(
            f"timestamp IS NOT NULL AND symbol IS NOT NULL AND {is_positive('price')}"
        )
        .groupBy("symbol")
        .agg(*named(reference_price=LAST_PRICE))
    )
    reference_prices = LookupTable(materialize(reference_prices), ["symbol"])
    alert_key = ["symbol", "date", "direction", "band_percent"]

    def is_outside_band(percent: object) -> str:
        return (
            f"price * 100 > reference_price * (100 + {percent})"
            f" OR price * 100 < reference_price * (100 - {percent})"
        )

    def get_first_breaches(breaches: DataFrame) -> DataFrame:
        return (
            breaches.groupBy(*alert_key)
            .agg(
                *named(
                    tick="min(struct(publish_time, message_id, price, reference_price))"
                )
            )
            .selectExpr(*alert_key, "tick.*")
        )

    def process_batch(batch_df: DataFrame, batch: WriteBatch) -> None:
        breaches = (
            reference_prices.join(live_ticks(batch_df))
            .filter(is_outside_band(min(band_percents)))
            .selectExpr(
                "*",
                "IF(price > reference_price, 'up', 'down') AS direction",
                f"explode(array({', '.join(map(str, band_percents))})) AS band_percent",
            )
            .filter(is_outside_band("band_percent"))
        )
        merge_batch(target, get_first_breaches(breaches), batch, get_first_breaches)

    return run.start(messages, process_batch)


def detect_price_jumps(
    messages: DataFrame, target: Table, run: StreamRun, threshold: float = 0.02
) -> StreamingQuery:
    """Record ticks that move more than `threshold` relative to the symbol's prior trade that day.

    Messages are expected in publish order, so a tick can still be inserted between two others
    until the watermark (latest publish time minus the tolerance) has passed them. Jumps are written
    immediately and updated until then. Ticks at or after the watermark, plus each symbol's last
    tick before it, are buffered in a state table in the checkpoint directory. Unlike per-symbol
    streaming state, this lets a hot symbol be distributed across many tasks.
    """
    target.create()
    state_table = _RECENT_TICKS.at(
        target.spark, f"{run.checkpoint}/recent-ticks"
    ).create()
    partition_cols = ["symbol", "date"]
    order_cols = ["timestamp", "price", "message_id"]
    is_jump = f"price > {1 + threshold}D * previous.price OR price < {1 - threshold}D * previous.price"

    def process_batch(batch_df: DataFrame, batch: WriteBatch) -> None:
        if batch.is_retry and state_table.reached_by(batch):
            return
        buffered_ticks = state_table.read()
        with cached(live_ticks(batch_df).filter(IS_ON_TIME)) as new_ticks:
            watermark_args = buffered_ticks, "publish_time", new_ticks, "publish_time"
            old_watermark, new_watermark, has_overdue_ticks = Watermarks.of(
                *watermark_args, TOLERANCE_SECONDS
            )
            if has_overdue_ticks:
                overdue_ticks = new_ticks.filter(
                    f"timestamp < {old_watermark}"
                ).distinct()
                get_overdue_ticks_table(target).append(
                    overdue_ticks.selectExpr("*", "'overdue' AS reason"), batch
                )
            ticks = buffered_ticks.union(
                new_ticks.filter(f"timestamp >= {old_watermark}").select(
                    buffered_ticks.columns
                )
            )
            jumps = (
                distinct_in_order(ticks, partition_cols, order_cols)
                .with_previous()
                .filter(f"timestamp >= {old_watermark} AND ({is_jump})")
                .selectExpr(
                    *("message_id", "symbol", "timestamp", "price"),
                    "previous.price AS previous_price",
                    "price / previous.price - 1 AS jump",
                    f"timestamp < {new_watermark} AS is_final",
                )
            )
            # Write jumps before state, so a retry after a failure in between sees the same ticks.
            write_windowed_rows(target, jumps, batch)
            state_table.overwrite(prune_state(ticks, new_watermark), batch)

    def prune_state(ticks: DataFrame, watermark: str) -> DataFrame:
        last_finalized_ticks = (
            ticks.filter(f"timestamp < {watermark} AND date = {utc_date(watermark)}")
            .groupBy(*partition_cols)
            .agg(*named(tick=f"max(struct({', '.join(order_cols)}, publish_time))"))
            .selectExpr(*partition_cols, "tick.*")
        )
        return (
            ticks.filter(f"timestamp >= {watermark}")
            .distinct()
            .unionByName(last_finalized_ticks)
        )

    return run.start(messages, process_batch)
