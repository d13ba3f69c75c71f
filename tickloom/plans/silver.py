"""Jobs that load and maintain the silver table of validated ticks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation

from tickloom.functions.columns import first_match, named
from tickloom.functions.times import utc_date
from tickloom.operators.novelty import find_new_records
from tickloom.operators.ordered import distinct_in_order, in_order
from tickloom.operators.validation import Whitelist, validate_ticks, with_processed_at
from tickloom.sources.layers import (
    REPORT_KEY,
    SILVER,
    TICK_COLUMNS,
    TICK_SCHEMA,
    TRADE_KEY,
)
from tickloom.sources.ledger import record_outcomes
from tickloom.sources.scratch import materialize
from tickloom.sources.table import Layout, WriteBatch, Table, TableError, WriteResult
from tickloom.sources.vendor_files import (
    VALIDATION_RULES,
    parse_valid_lines,
    validate_lines,
    read_lines,
)

TICK_QUARANTINE = Layout(f"{TICK_SCHEMA}, reason string", dated_by="timestamp")

_REPORTED_VALUES = ["price", "volume"]


def load_vendor_files(
    vendor_dir: str, silver: Table, whitelist: Whitelist, ledger: Table | None = None
) -> DataFrame:
    """Append the valid lines from all files in `vendor_dir` to silver.

    Invalid lines are dropped and counted without failing the load. If the load itself fails, the
    error is raised and nothing is appended. Returns the appended rows.
    """
    lines = read_lines(silver.spark, vendor_dir)
    batch = WriteBatch()
    if ledger:
        ledger.create()
    return append_valid_lines(lines, silver, whitelist, ledger, batch).rows()


def append_valid_lines(
    lines: DataFrame,
    silver: Table,
    whitelist: Whitelist,
    ledger: Table | None,
    batch: WriteBatch,
) -> WriteResult:
    """Append valid lines to silver and count all lines by `verdict` in the same pass."""
    observation = Observation()
    count_aggs = named(
        **{name: f"count_if(verdict = '{name}')" for name in VALIDATION_RULES}
    )
    ticks = (
        validate_lines(lines, whitelist)
        .observe(observation, *count_aggs)
        .filter("verdict = 'accepted'")
    )
    # Each vendor file covers only a few dates, so the write needs no shuffle.
    write_result = silver.append(with_processed_at(ticks), batch, cluster=False)
    try:
        record_outcomes("load", observation.get, ledger, batch)
    except Exception:
        silver.withdraw(batch)
        raise
    return write_result


def merge_vendor_lines(
    lines: DataFrame, silver: Table, whitelist: Whitelist
) -> DataFrame:
    """Upsert new, corrected and re-sent vendor files into silver without duplicating ticks.

    For each (timestamp, symbol, exchange, source) key, rows from the latest file replace all
    existing rows. Only date partitions present in the files are rewritten. Returns the full table
    with a `change` column: inserted, replaced or kept.
    """
    valid_ticks = parse_valid_lines(lines, whitelist)
    incoming = materialize(
        valid_ticks.groupBy(*TICK_COLUMNS).agg(*named(file_name="max(file_name)"))
    )
    existing = silver.create().read(silver.partitions_of(incoming))
    combined = existing.unionByName(incoming, allowMissingColumns=True)
    change = first_match(
        kept="file_name IS NULL", replaced="was_stored", inserted="true"
    )
    key_aggs = {
        "last_file": ("max", "file_name"),
        "was_stored": ("max", "file_name IS NULL"),
    }
    merged = (
        in_order(combined, REPORT_KEY, _REPORTED_VALUES)
        .with_totals(overall=key_aggs)
        .filter("file_name <=> last_file")
        .selectExpr(
            *TICK_COLUMNS,
            "IF(file_name IS NULL, processed_at, current_timestamp()) AS processed_at",
            f"{change} AS change",
        )
    )
    merged = materialize(merged)
    return merged.union(silver.replace(merged).other_rows().selectExpr("*", "'kept'"))


def promote_bronze(
    bronze: Table,
    silver: Table,
    quarantine: Table,
    whitelist: Whitelist,
    dates: Sequence[date] = (),
) -> DataFrame:
    """Insert valid bronze trades that are not already in silver from any source.

    The quarantine is overwritten with the invalid bronze rows and the first rule each one failed.
    If `dates` is given, only those dates are processed. Returns the inserted rows; the job is
    idempotent, so a rerun inserts none.
    """
    bronze_ticks = bronze.read_dates(dates)
    validated = validate_ticks(bronze_ticks, whitelist)
    quarantine.overwrite(validated.filter("reason IS NOT NULL"), dates=dates)

    valid_ticks = validated.filter("reason IS NULL")
    existing = silver.create().read(silver.partitions_of(bronze_ticks))
    new_trades = find_new_records(
        valid_ticks, existing, TRADE_KEY, data_source="min(data_source)"
    )
    return silver.append(with_processed_at(new_trades)).rows()


def deduplicate(silver: Table, target: Table, dates: Sequence[date] = ()) -> DataFrame:
    """Write silver to `target` without duplicates from reruns or rows superseded by later loads.

    Distinct trades with the same timestamp are retained if they were loaded together. `target` may
    be the source table. If `dates` is given, only those dates are processed. Returns the
    deduplicated rows with their original occurrence count in `copies`.
    """
    dedup_aggs = {"processed_at": "max(processed_at)", "copies": "count(*)"}
    deduplicated = (
        distinct_in_order(
            silver.read_dates(dates), REPORT_KEY, _REPORTED_VALUES, **dedup_aggs
        )
        .with_totals(overall={"last_load": ("max", "processed_at")})
        .filter("processed_at <=> last_load")
        .selectExpr(*SILVER.columns, "copies")
    )
    deduplicated = materialize(deduplicated)
    target.overwrite(deduplicated, dates=dates)
    return deduplicated


def compact(source: Table, target: Table, dates: Sequence[date] = ()) -> DataFrame:
    """Compact a tick table into a few files per trading date, sorted by symbol and timestamp.

    Raises `TableError` if the written row count differs from the source. `target` may be the
    source table. If `dates` is given, a stream can keep appending to the other partitions. Returns
    a manifest with one row per rewritten date, read from the new files.
    """
    ticks = source.read_dates(dates)
    expected_count = ticks.count()
    write_result = target.overwrite(ticks, dates=dates, sort_by=["symbol", "timestamp"])
    if (actual_count := write_result.rows().count()) != expected_count:
        raise TableError(
            f"{target.path}: wrote {actual_count} rows instead of {expected_count}"
        )
    per_file_and_symbol = (
        write_result.rows()
        .selectExpr("*", "_metadata.file_name AS file", f"{utc_date()} AS date")
        .groupBy("date", "file", "symbol")
        .agg(
            *named(
                row_count="count(*)",
                volume="sum(volume)",
                first_time="min(timestamp)",
                last_time="max(timestamp)",
            )
        )
    )
    return per_file_and_symbol.groupBy("date").agg(
        *named(
            row_count="sum(row_count)",
            symbols="count(DISTINCT symbol)",
            volume_sum="coalesce(sum(volume), 0)",
            first_time="min(first_time)",
            last_time="max(last_time)",
            file_count="count(DISTINCT file)",
        )
    )
