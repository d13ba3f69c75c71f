"""Commands that start streaming queries."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from tickloom.cli.options import LAYERS, WHITELIST_OPTIONS, Call, command
from tickloom.plans.warehouse import Warehouse
from tickloom.sources.layers import BRONZE
from tickloom.streaming import health, ingest, prices, windows

_RUN_OPTIONS = ("checkpoint", "interval", "files-per-batch")
_STREAM_OPTIONS = ("source", "format", *_RUN_OPTIONS)

_STREAM_MONITORS = {
    "sliding-vwap": (windows.track_sliding_vwap, windows.SLIDING_VWAP),
    "exchange-divergence": (windows.track_exchange_divergence, windows.DIVERGENCE),
    "trading-bursts": (windows.track_bursts, windows.BURSTS),
    "latest-prices": (prices.track_latest_prices, prices.LATEST_PRICES),
    "price-jumps": (prices.detect_price_jumps, prices.PRICE_JUMPS),
    "ingest-health": (health.monitor_ingest, health.INGEST_HEALTH),
}


@command(*_STREAM_OPTIONS, "bronze", "dead-letters")
def stream_bronze(call: Call) -> StreamingQuery:
    """Decode tick messages into bronze."""
    dead_letters = (
        call.table("dead_letters", ingest.DEAD_LETTERS) if call.dead_letters else None
    )
    stream = call.stream(needs_ids=False)
    return ingest.ingest_to_bronze(
        stream, call.table("bronze"), call.run(), dead_letters
    )


@command(*_STREAM_OPTIONS, "silver", "quarantine", *WHITELIST_OPTIONS)
def stream_silver(call: Call) -> StreamingQuery:
    """Validate and deduplicate tick messages and write them to silver."""
    ticks = call.table("silver", ingest.MESSAGE_SILVER)
    quarantine = call.table("quarantine", ingest.MESSAGE_QUARANTINE)
    return ingest.ingest_to_silver(
        call.stream(), ticks, quarantine, call.whitelist(), call.run()
    )


@command(*_STREAM_OPTIONS, *LAYERS, "ledger", *WHITELIST_OPTIONS)
def stream_gold(call: Call) -> StreamingQuery:
    """Stream tick messages through bronze and silver to gold."""
    specs = BRONZE, ingest.MESSAGE_SILVER, ingest.LIVE_GOLD
    tables = map(call.table, LAYERS, specs)
    return ingest.ingest_to_gold(
        call.stream(), *tables, call.whitelist(), call.run(), call.ledger_table()
    )


@command("input", "silver", "ledger", *_RUN_OPTIONS, *WHITELIST_OPTIONS)
def stream_files(call: Call) -> StreamingQuery:
    """Load vendor files into silver as they land in a directory."""
    ticks = call.table("silver", ingest.FILE_SILVER)
    return ingest.ingest_vendor_files(
        call.input,
        ticks,
        call.whitelist(),
        call.run(),
        call.files_per_batch,
        call.ledger_table(),
    )


@command(
    "source", "format", "files-per-batch", "input", "warehouse", *WHITELIST_OPTIONS
)
def update_warehouse(call: Call) -> None:
    """Ingest new messages and vendor files into the bronze, silver and gold SQL tables."""
    warehouse = Warehouse(call.spark, call.warehouse)
    warehouse.update(call.stream(needs_ids=False), call.input, call.whitelist())


@command(*_STREAM_OPTIONS, "target", "set-aside")
def stream_minute_bars(call: Call) -> StreamingQuery:
    """Maintain live one-minute bars and route ticks outside the time tolerance to a side table."""
    bars = call.table("target", windows.MINUTE_BARS)
    out_of_tolerance = call.table("set_aside", windows.OUT_OF_TOLERANCE_TICKS)
    return windows.track_minute_bars(call.stream(), bars, out_of_tolerance, call.run())


@command(*_STREAM_OPTIONS, "silver", "target")
def stream_band_alerts(call: Call) -> StreamingQuery:
    """Alert when a live price leaves a band around the last price in silver."""
    alerts = call.table("target", prices.BAND_ALERTS)
    return prices.alert_on_price_bands(
        call.stream(), call.table("silver"), alerts, call.run()
    )


@command(
    *_STREAM_OPTIONS,
    "target",
    watch={"required": True, "choices": list(_STREAM_MONITORS)},
)
def stream(call: Call) -> StreamingQuery:
    """Run the streaming monitor selected by --watch."""
    job, spec = _STREAM_MONITORS[call.watch]
    return job(call.stream(), call.table("target", spec), call.run())
