"""Input readers. Each input is `<data_dir>/<name>.parquet`, as plain Parquet or a pipeline table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.validation import Whitelist
from tickloom.sources.layers import BRONZE, GOLD, SILVER, TICK_SCHEMA
from tickloom.sources.scratch import new_scratch_path
from tickloom.sources.streams import MESSAGE_SCHEMA, stream_message_files
from tickloom.sources.table import Layout, Table
from tickloom.sources.vendor_files import restore_files

INPUTS = {
    "tick_messages": Layout(MESSAGE_SCHEMA),
    "csv_lines": Layout("file_name string, line_no bigint, line string"),
    "bronze_ticks": BRONZE,
    "silver_ticks": SILVER,
    "gold_bars": GOLD,
    "listed_symbols": Layout(
        "symbol string, sector string, peer_group_id bigint, listed_on date"
    ),
    "trading_days": Layout(
        "trade_date date, open_time timestamp, close_time timestamp"
    ),
    "corporate_actions": Layout(
        "action_id bigint, symbol string, ex_date date, split_ratio double, dividend double"
    ),
    "tick_reviews": Layout(f"review_id bigint, {TICK_SCHEMA}, is_bad boolean"),
}


def open_input_table(spark: SparkSession, data_dir: str, name: str) -> Table:
    """Open an input as the source table of a job."""
    return INPUTS[name].at(spark, f"{data_dir}/{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input with its declared schema."""
    return open_input_table(spark, data_dir, name).read()


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read broker messages as a streaming DataFrame."""
    # The file source requires a directory or a glob; using a glob also supports a single file.
    return stream_message_files(spark, f"{data_dir}/{{tick_messages.parquet}}")


def restore_vendor_files(spark: SparkSession, data_dir: str) -> str:
    """Restore archived vendor lines to text files in a scratch directory and return its path."""
    output_dir = new_scratch_path(spark, "vendor-files")
    restore_files(load(spark, data_dir, "csv_lines"), output_dir)
    return output_dir


def load_whitelist(spark: SparkSession, data_dir: str) -> Whitelist:
    """Load the whitelist of all listed symbols on the default exchanges."""
    return Whitelist(load(spark, data_dir, "listed_symbols"))
