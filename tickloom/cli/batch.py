"""Batch commands that load, validate and maintain the bronze, silver and gold layers."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict

from tickloom.cli.options import LAYERS, WHITELIST_OPTIONS, Call, command
from tickloom.plans import bronze, gold, silver
from tickloom.plans.archive import ARCHIVE, archive_ticks
from tickloom.plans.daily_run import RunFailedError, run_daily
from tickloom.plans.refresh import refresh as refresh_bars
from tickloom.plans.release import HELD_BARS, ReleaseThresholds, release_bars
from tickloom.quality import layers as layer_checks
from tickloom.quality import vendor_files as vendor_checks
from tickloom.sources.streams import MESSAGE_SCHEMA
from tickloom.sources.table import Table
from tickloom.sources.vendor_files import read_lines, read_numbered_lines

log = logging.getLogger(__name__)

_LIMIT_OPTIONS = {
    name.replace("_", "-"): {"type": int, "default": default}
    for name, default in asdict(ReleaseThresholds()).items()
}
_PUBLISH_FORMAT_OPTION = {"choices": ["json-lines", "parquet"], "default": "json-lines"}


@command("input", "silver", "ledger", *WHITELIST_OPTIONS)
def load_csv(call: Call) -> None:
    """Append the valid lines from a directory of vendor files to silver."""
    ticks = call.table("silver")
    silver.load_vendor_files(call.input, ticks, call.whitelist(), call.ledger_table())


@command("input", "quarantine", "audit", *WHITELIST_OPTIONS)
def check_csv(call: Call) -> None:
    """Quarantine rejected lines, write a per-file audit and print reject counts by reason."""
    lines = read_numbered_lines(call.spark, call.input)
    whitelist = call.whitelist()
    quarantine = call.table("quarantine", vendor_checks.LINE_QUARANTINE)
    rejects = vendor_checks.quarantine_rejects(lines, quarantine, whitelist)
    vendor_checks.audit_load(
        lines, call.table("audit", vendor_checks.LOAD_AUDIT), whitelist
    )
    print(json.dumps(vendor_checks.count_rejects(rejects)))


@command("input", "silver", *WHITELIST_OPTIONS)
def merge_csv(call: Call) -> None:
    """Upsert new, corrected and re-sent vendor files into silver."""
    lines = read_lines(call.spark, call.input)
    silver.merge_vendor_lines(lines, call.table("silver"), call.whitelist())


@command("silver", "gold", "ledger")
def summarise(call: Call) -> None:
    """Aggregate silver ticks into daily bars and append them to gold."""
    gold.summarise(call.table("silver"), call.table("gold"), ledger=call.ledger_table())


@command("input", "silver", "gold", "checkpoint", "ledger", *WHITELIST_OPTIONS)
def daily_run(call: Call) -> int:
    """Load new vendor files, update gold and print the run status as JSON."""
    locations = call.input, call.table("silver"), call.table("gold"), call.checkpoint
    try:
        report = run_daily(*locations, call.whitelist(), ledger=call.ledger_table())
    except RunFailedError as error:
        log.exception("daily run failed")
        report = error.report
    print(json.dumps(asdict(report)))
    return int(report.status != "success")


@command("bronze", "silver", "quarantine", "dates", *WHITELIST_OPTIONS)
def promote(call: Call) -> None:
    """Insert valid bronze trades that are missing from silver."""
    quarantine = call.table("quarantine", silver.TICK_QUARANTINE)
    tables = call.table("bronze"), call.table("silver"), quarantine
    silver.promote_bronze(*tables, call.whitelist(), call.dates)


@command("silver", "dates")
def deduplicate(call: Call) -> None:
    """Remove rerun duplicates and superseded prices from silver."""
    table = call.table("silver")
    silver.deduplicate(table, table, call.dates)


@command("ticks", "dates")
def compact(call: Call) -> None:
    """Compact bronze or silver into a few sorted files per trading date and show the manifest."""
    table = Table.open(call.spark, call.ticks, dated_by="timestamp")
    silver.compact(table, table, call.dates).orderBy("date").show(truncate=False)


@command("silver", "gold")
def upsert(call: Call) -> None:
    """Aggregate silver ticks into daily bars and upsert them into gold."""
    gold.upsert_bars(call.table("silver"), call.table("gold"))


@command("silver", "gold", "first-date", "last-date")
def backfill(call: Call) -> None:
    """Rebuild gold from silver for a date range."""
    gold.backfill(
        call.table("silver"), call.table("gold"), call.first_date, call.last_date
    )


@command("silver", "gold", "loaded-before")
def refresh(call: Call) -> None:
    """Rebuild the gold dates whose ticks have changed since the last refresh."""
    refresh_bars(call.table("silver"), call.table("gold"), call.loaded_before)


@command("gold", "quarantine")
def repair(call: Call) -> None:
    """Keep one valid bar per date and symbol in gold and quarantine the rest."""
    table = call.table("gold")
    gold.repair(table, table, call.table("quarantine", gold.BAR_QUARANTINE))


@command("silver", "quarantine")
def check_silver(call: Call) -> None:
    """Quarantine the silver rows rejected by the daily aggregation, with the reject reason."""
    quarantine = call.table("quarantine", layer_checks.SUMMARY_QUARANTINE)
    layer_checks.quarantine_unusable(call.table("silver"), quarantine)


@command("silver", "history", "dates")
def record_revisions(call: Call) -> None:
    """Store every version of each daily bar, one per load date."""
    gold.record_revisions(
        call.table("silver"), call.table("history", gold.BAR_HISTORY), call.dates
    )


@command("input", "bronze")
def replay(call: Call) -> None:
    """Replay retained messages, appending the ticks that are missing from bronze."""
    messages = call.spark.read.schema(MESSAGE_SCHEMA).parquet(call.input)
    bronze.replay_messages(messages, call.table("bronze"))


@command("silver", "target", format=_PUBLISH_FORMAT_OPTION)
def publish(call: Call) -> None:
    """Write silver ticks to a directory as JSON lines, or as Parquet messages with IDs."""
    publish_fn = (
        bronze.publish_deliveries if call.format == "parquet" else bronze.publish_ticks
    )
    publish_fn(call.table("silver"), call.target)


@command("layer", "input", "target")
def import_parquet(call: Call) -> None:
    """Append plain Parquet data to a bronze, silver or gold table."""
    spec = LAYERS[call.layer]
    call.table("target", spec).append(call.table("input", spec).read())


@command("silver", "gold", "archive", "before")
def archive(call: Call) -> None:
    """Move ticks for old dates from silver to the archive, once their bars are in gold."""
    tables = call.table("silver"), call.table("gold"), call.table("archive", ARCHIVE)
    archive_ticks(*tables, call.before)


@command(
    "silver", "gold", "held", "listed", "calendar", "dates", "output", **_LIMIT_OPTIONS
)
def release(call: Call) -> None:
    """Write bars to gold for the dates that pass the quality checks, and hold back the rest."""
    tables = call.table("silver"), call.table("gold"), call.table("held", HELD_BARS)
    reference_data = map(call.spark.read.parquet, (call.listed, call.calendar))
    thresholds = ReleaseThresholds(
        **{name: getattr(call, name) for name in asdict(ReleaseThresholds())}
    )
    call.deliver(release_bars(*tables, *reference_data, thresholds, call.dates))
