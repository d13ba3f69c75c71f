"""Run each streaming job over all available data in a folder and return its output table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.plans.bronze import publish_deliveries
from tickloom.sources.dataset import (
    open_input_table,
    load_whitelist,
    read_message_stream,
    restore_vendor_files,
)
from tickloom.sources.layers import BRONZE, GOLD
from tickloom.sources.scratch import new_scratch_path, new_scratch_table
from tickloom.sources.streams import stream_message_files
from tickloom.sources.table import Layout, Table
from tickloom.streaming import health, ingest, prices, windows
from tickloom.streaming.run import StreamRun


def stream_messages_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze table with one tick per successfully decoded delivery."""
    return _run_stream_to_completion(spark, data_dir, ingest.ingest_to_bronze, BRONZE)


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return undecodable deliveries with their payload size and failure reason."""
    dead_letters = new_scratch_table(spark, ingest.DEAD_LETTERS)
    ingest.ingest_to_bronze(
        read_message_stream(spark, data_dir),
        new_scratch_table(spark, BRONZE),
        _create_stream_config(spark),
        dead_letters,
    ).awaitTermination()
    return dead_letters.read().selectExpr(
        "message_id",
        "publish_time",
        "bigint(coalesce(length(payload), 0)) AS payload_bytes",
        "reason",
    )


def stream_csv_files_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table with all valid vendor file lines and their source file names."""
    silver = new_scratch_table(spark, ingest.FILE_SILVER)
    ingest.ingest_vendor_files(
        restore_vendor_files(spark, data_dir),
        silver,
        load_whitelist(spark, data_dir),
        _create_stream_config(spark),
    ).awaitTermination()
    return silver.read()


def stream_messages_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table with one row per message containing a valid tick."""
    silver = new_scratch_table(spark, ingest.MESSAGE_SILVER)
    ingest.ingest_to_silver(
        read_message_stream(spark, data_dir),
        silver,
        new_scratch_table(spark, ingest.MESSAGE_QUARANTINE),
        load_whitelist(spark, data_dir),
        _create_stream_config(spark),
    ).awaitTermination()
    return silver.read()


def stream_messages_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages through bronze and silver, and return the daily bars."""
    return _run_medallion_pipeline(
        spark, data_dir, read_message_stream(spark, data_dir)
    )


def replay_history_through_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver ticks as messages with IDs, replay them, and return the daily bars."""
    folder = new_scratch_path(spark, "deliveries")
    publish_deliveries(open_input_table(spark, data_dir, "silver_ticks"), folder)
    return _run_medallion_pipeline(spark, data_dir, stream_message_files(spark, folder))


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-minute bars aggregated from on-time ticks."""
    bars = new_scratch_table(spark, windows.MINUTE_BARS)
    quarantine = new_scratch_table(spark, windows.OUT_OF_TOLERANCE_TICKS)
    messages = read_message_stream(spark, data_dir)
    windows.track_minute_bars(
        messages, bars, quarantine, _create_stream_config(spark)
    ).awaitTermination()
    return bars.read().drop("start_time", "end_time", "is_final")


def stream_sliding_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume-weighted average prices over 15-minute windows that slide every 5 minutes."""
    return _run_stream_to_completion(
        spark, data_dir, windows.track_sliding_vwap, windows.SLIDING_VWAP
    )


def stream_exchange_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spread between the last BSE and NSE prices per symbol and minute."""
    spreads = _run_stream_to_completion(
        spark, data_dir, windows.track_exchange_divergence, windows.DIVERGENCE
    )
    return spreads.filter("spread_bps IS NOT NULL").drop("nse_time", "bse_time")


def stream_trading_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's trading bursts, separated by inactivity gaps of more than a minute."""
    return _run_stream_to_completion(
        spark, data_dir, windows.track_bursts, windows.BURSTS
    )


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest tick per symbol and exchange."""
    return _run_stream_to_completion(
        spark, data_dir, prices.track_latest_prices, prices.LATEST_PRICES
    )


def stream_price_band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's first breaches of the 5, 10 and 20% bands around the last silver price."""
    alerts = new_scratch_table(spark, prices.BAND_ALERTS)
    silver = open_input_table(spark, data_dir, "silver_ticks")
    prices.alert_on_price_bands(
        read_message_stream(spark, data_dir),
        silver,
        alerts,
        _create_stream_config(spark),
    ).awaitTermination()
    return alerts.read().drop("publish_time")


def stream_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks whose price moved more than 2% from the previous trade."""
    return _run_stream_to_completion(
        spark, data_dir, prices.detect_price_jumps, prices.PRICE_JUMPS
    )


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery and failure counts per five-minute publish-time window."""
    return _run_stream_to_completion(
        spark, data_dir, health.monitor_ingest, health.INGEST_HEALTH
    )


def _run_medallion_pipeline(
    spark: SparkSession, data_dir: str, messages: DataFrame
) -> DataFrame:
    specs = BRONZE, ingest.MESSAGE_SILVER, ingest.LIVE_GOLD
    *upstream_tables, gold = (new_scratch_table(spark, spec) for spec in specs)
    whitelist = load_whitelist(spark, data_dir)
    query = ingest.ingest_to_gold(
        messages, *upstream_tables, gold, whitelist, _create_stream_config(spark)
    )
    query.awaitTermination()
    return gold.read().selectExpr(*GOLD.columns)


def _create_stream_config(spark: SparkSession) -> StreamRun:
    return StreamRun(new_scratch_path(spark, "checkpoint"))


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame, Table, StreamRun], StreamingQuery],
    spec: Layout,
) -> DataFrame:
    target = new_scratch_table(spark, spec)
    job(
        read_message_stream(spark, data_dir), target, _create_stream_config(spark)
    ).awaitTermination()
    return target.read().drop("is_final")
