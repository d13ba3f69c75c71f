"""Batch job entry points for a data directory. Inputs are read-only; targets are scratch tables."""

from __future__ import annotations

import uuid
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import archive, bronze, gold, release, silver, views
from tickloom.plans.daily_run import run_daily
from tickloom.plans.refresh import refresh
from tickloom.plans.warehouse import Warehouse
from tickloom.sources.dataset import (
    open_input_table,
    load_whitelist,
    load,
    read_message_stream,
    restore_vendor_files,
)
from tickloom.sources.layers import BRONZE, GOLD, SILVER
from tickloom.sources.ledger import LEDGER, ledger_totals
from tickloom.sources.scratch import (
    copy_to_scratch,
    new_scratch_path,
    new_scratch_table,
)
from tickloom.streaming.ingest import LIVE_GOLD, MESSAGE_SILVER, ingest_to_gold
from tickloom.streaming.run import StreamRun


def load_csv_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all vendor files into a new silver table and return its rows."""
    return silver.load_vendor_files(
        restore_vendor_files(spark, data_dir),
        new_scratch_table(spark, SILVER),
        load_whitelist(spark, data_dir),
    )


def silver_to_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate silver into a new gold table with one bar per date and symbol."""
    return gold.summarise(
        open_input_table(spark, data_dir, "silver_ticks"),
        new_scratch_table(spark, GOLD),
    )


def daily_run_csv_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline on all vendor files and return the new gold table."""
    gold_table = new_scratch_table(spark, GOLD)
    run_daily(
        restore_vendor_files(spark, data_dir),
        new_scratch_table(spark, SILVER),
        gold_table,
        new_scratch_path(spark, "checkpoint"),
        load_whitelist(spark, data_dir),
    )
    return gold_table.read()


def publish_ticks_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver ticks as JSON messages for replay and return the messages."""
    silver_table = open_input_table(spark, data_dir, "silver_ticks")
    return bronze.publish_ticks(silver_table, new_scratch_path(spark, "messages"))


def preview_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten rows each from bronze, silver and gold."""
    layers = ("bronze_ticks", "silver_ticks", "gold_bars")
    return views.preview(*(load(spark, data_dir, name) for name in layers))


def promote_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new, valid bronze trades into a copy of silver and return the inserted rows."""
    return silver.promote_bronze(
        open_input_table(spark, data_dir, "bronze_ticks"),
        copy_to_scratch(open_input_table(spark, data_dir, "silver_ticks")),
        new_scratch_table(spark, silver.TICK_QUARANTINE),
        load_whitelist(spark, data_dir),
    )


def merge_csv_into_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert vendor lines into a copy of silver and return the merged table."""
    return silver.merge_vendor_lines(
        load(spark, data_dir, "csv_lines"),
        copy_to_scratch(open_input_table(spark, data_dir, "silver_ticks")),
        load_whitelist(spark, data_dir),
    )


def deduplicate_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver without duplicates from reruns or rows superseded by restatements."""
    silver_table = open_input_table(spark, data_dir, "silver_ticks")
    return silver.deduplicate(silver_table, new_scratch_table(spark, SILVER))


def compact_silver_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact silver by trading date and return the manifest."""
    return silver.compact(
        open_input_table(spark, data_dir, "silver_ticks"),
        new_scratch_table(spark, SILVER),
    )


def upsert_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily bars from silver into a copy of gold and return the merged table."""
    gold_table = copy_to_scratch(
        open_input_table(spark, data_dir, "gold_bars"), cluster=True
    )
    return gold.upsert_bars(
        open_input_table(spark, data_dir, "silver_ticks"), gold_table
    )


def backfill_gold_dates(
    spark: SparkSession,
    data_dir: str,
    first_date: date = date(2025, 2, 17),
    last_date: date = date(2025, 2, 28),
) -> DataFrame:
    """Backfill a date range from silver into a copy of gold and return the full table."""
    gold_table = copy_to_scratch(
        open_input_table(spark, data_dir, "gold_bars"), cluster=True
    )
    return gold.backfill(
        open_input_table(spark, data_dir, "silver_ticks"),
        gold_table,
        first_date,
        last_date,
    )


def refresh_changed_bars(
    spark: SparkSession,
    data_dir: str,
    first_run_at: datetime = datetime(2025, 3, 12, tzinfo=UTC),
) -> DataFrame:
    """Build gold from ticks loaded before `first_run_at`, then refresh it with all later loads."""
    source = open_input_table(spark, data_dir, "silver_ticks")
    target = new_scratch_table(spark, GOLD)
    refresh(source, target, loaded_before=first_run_at)
    return refresh(source, target)


def repair_gold_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split gold into repaired and quarantine tables and return every bar with its `verdict`."""
    return gold.repair(
        open_input_table(spark, data_dir, "gold_bars"),
        new_scratch_table(spark, GOLD),
        new_scratch_table(spark, gold.BAR_QUARANTINE),
    )


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each daily bar, one per load date."""
    silver_table = open_input_table(spark, data_dir, "silver_ticks")
    return gold.record_revisions(
        silver_table, new_scratch_table(spark, gold.BAR_HISTORY)
    )


def replay_messages_into_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay retained messages into a copy of bronze and return the inserted ticks."""
    bronze_table = copy_to_scratch(open_input_table(spark, data_dir, "bronze_ticks"))
    return bronze.replay_messages(load(spark, data_dir, "tick_messages"), bronze_table)


def combined_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bars from silver, falling back to provisional bars from bronze."""
    inputs = ("silver_ticks", "bronze_ticks", "listed_symbols")
    return views.bars_with_provisional(
        *(load(spark, data_dir, name) for name in inputs)
    )


def archive_expired_ticks(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 3, 1)
) -> DataFrame:
    """Archive expired ticks using copies of silver and gold, and return row counts per date."""
    silver_table = copy_to_scratch(open_input_table(spark, data_dir, "silver_ticks"))
    gold_table = copy_to_scratch(
        open_input_table(spark, data_dir, "gold_bars"), cluster=True
    )
    archive_table = new_scratch_table(spark, archive.ARCHIVE)
    archive.archive_ticks(silver_table, gold_table, archive_table, cutoff)
    return archive.build_retention_manifest(
        silver_table.read(), archive_table.read(), gold_table.read()
    )


def gated_gold_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish dates that pass the quality gate to a new gold table and return results per date."""
    return release.release_bars(
        open_input_table(spark, data_dir, "silver_ticks"),
        new_scratch_table(spark, GOLD),
        new_scratch_table(spark, release.HELD_BARS),
        load(spark, data_dir, "listed_symbols"),
        load(spark, data_dir, "trading_days"),
    )


def dropped_rows_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and dropped rows by reason for the stream, file load and daily summary."""
    ledger = new_scratch_table(spark, LEDGER)
    whitelist = load_whitelist(spark, data_dir)
    live_layers = (
        new_scratch_table(spark, spec) for spec in (BRONZE, MESSAGE_SILVER, LIVE_GOLD)
    )
    messages = read_message_stream(spark, data_dir)
    config = StreamRun(new_scratch_path(spark, "checkpoint"))
    ingest_to_gold(messages, *live_layers, whitelist, config, ledger).awaitTermination()
    vendor_dir = restore_vendor_files(spark, data_dir)
    silver.load_vendor_files(
        vendor_dir, new_scratch_table(spark, SILVER), whitelist, ledger
    )
    silver_table = open_input_table(spark, data_dir, "silver_ticks")
    gold.summarise(silver_table, new_scratch_table(spark, GOLD), ledger=ledger)
    return ledger_totals(ledger)


def update_sql_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the layers to catalog tables, ingest new messages and files, and return a summary."""
    warehouse = Warehouse(
        spark, new_scratch_path(spark, "warehouse"), f"scratch_{uuid.uuid4().hex}_"
    )
    warehouse.bronze.append(load(spark, data_dir, "bronze_ticks"), cluster=False)
    warehouse.silver.append(load(spark, data_dir, "silver_ticks"), cluster=False)
    warehouse.gold.append(load(spark, data_dir, "gold_bars"))
    sources = read_message_stream(spark, data_dir), restore_vendor_files(
        spark, data_dir
    )
    warehouse.update(*sources, load_whitelist(spark, data_dir))
    return warehouse.contents()
