"""Medallion layer schemas: bronze (streamed ticks), silver (validated) and gold (daily bars)."""

from tickloom.sources.table import Layout

TICK_SCHEMA = (
    "timestamp timestamp, symbol string, price double, volume bigint, exchange string, "
    "data_source string"
)
BAR_SCHEMA = (
    "open_price double, high_price double, low_price double, close_price double, "
    "total_volume bigint"
)

BRONZE = Layout(TICK_SCHEMA, dated_by="timestamp")
SILVER = Layout(f"{TICK_SCHEMA}, processed_at timestamp", dated_by="timestamp")
GOLD = Layout(f"date date, symbol string, {BAR_SCHEMA}", dated_by="date")

TICK_COLUMNS = BRONZE.columns

# Natural key of a trade, independent of the feed or vendor that reported it.
TRADE_KEY = ["timestamp", "symbol", "price", "volume", "exchange"]

# Identifies the record being corrected when a source restates a price or volume.
REPORT_KEY = ["timestamp", "symbol", "exchange", "data_source"]
