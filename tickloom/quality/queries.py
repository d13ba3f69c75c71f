"""Entry points for running the data quality reports on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.quality import layers, vendor_files
from tickloom.sources.dataset import open_input_table, load_whitelist, load
from tickloom.sources.scratch import new_scratch_table


def csv_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected vendor line with the first validation rule it failed."""
    return vendor_files.quarantine_rejects(
        load(spark, data_dir, "csv_lines"),
        new_scratch_table(spark, vendor_files.LINE_QUARANTINE),
        load_whitelist(spark, data_dir),
    )


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count header, accepted, unparsed and invalid lines per vendor file."""
    return vendor_files.audit_load(
        load(spark, data_dir, "csv_lines"),
        new_scratch_table(spark, vendor_files.LOAD_AUDIT),
        load_whitelist(spark, data_dir),
    )


def resent_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of vendor files whose ticks largely overlap."""
    lines = load(spark, data_dir, "csv_lines")
    return vendor_files.find_resent_files(lines, load_whitelist(spark, data_dir))


def summary_guard_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver rows rejected by the daily summary, with the rejection reason."""
    silver = open_input_table(spark, data_dir, "silver_ticks")
    return layers.quarantine_unusable(
        silver, new_scratch_table(spark, layers.SUMMARY_QUARANTINE)
    )


def layer_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and ranges for every bronze, silver and gold column."""
    table_names = {
        "bronze": "bronze_ticks",
        "silver": "silver_ticks",
        "gold": "gold_bars",
    }
    tables = {layer: load(spark, data_dir, name) for layer, name in table_names.items()}
    return layers.profile_columns(tables)


def reconcile_bronze_with_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile streamed trades against vendor files by day and symbol."""
    bronze = load(spark, data_dir, "bronze_ticks")
    return layers.reconcile(bronze, load(spark, data_dir, "silver_ticks"))


def missing_bar_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive trading days on which a listed symbol has no daily bar."""
    inputs = ("gold_bars", "listed_symbols", "trading_days")
    return layers.find_missing_bars(*(load(spark, data_dir, name) for name in inputs))


def audit_gold_against_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gold with silver to find missing, orphaned, stale or duplicate daily bars."""
    gold = load(spark, data_dir, "gold_bars")
    return layers.find_stale_bars(gold, load(spark, data_dir, "silver_ticks"))


def price_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large gaps in the close price and check whether stock splits explain them."""
    gold = load(spark, data_dir, "gold_bars")
    return layers.find_price_gaps(gold, load(spark, data_dir, "corporate_actions"))


def vendor_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of ticks loaded by the next day, per vendor and trading date."""
    return layers.compute_load_delays(load(spark, data_dir, "silver_ticks"))


def vendor_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticks that were restated or loaded twice, per vendor and trading date."""
    return layers.count_restatements(load(spark, data_dir, "silver_ticks"))
