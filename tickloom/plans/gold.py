"""Jobs that build and maintain the gold table of daily bars."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import first_match, named
from tickloom.functions.times import utc_date
from tickloom.operators.bars import BAR_DEDUP_ORDER, daily_bars, aggregate_timed_bars
from tickloom.operators.ordered import in_order
from tickloom.operators.validation import BAR_RULES, SUMMARY_RULES, filter_usable_ticks
from tickloom.plans.retry import RETRY_WAITS_SECONDS, with_retries
from tickloom.sources.layers import BAR_SCHEMA, GOLD
from tickloom.sources.ledger import record_outcomes
from tickloom.sources.scratch import materialize
from tickloom.sources.table import Layout, WriteBatch, Table

BAR_QUARANTINE = Layout(f"{GOLD.schema}, verdict string")
BAR_HISTORY = Layout(
    f"date date, symbol string, version int, valid_from date, valid_to date, {BAR_SCHEMA}",
    dated_by="date",
)

_BAR_KEY = ["date", "symbol"]


def summarise(
    silver: Table,
    gold: Table,
    retry_waits: Sequence[float] = RETRY_WAITS_SECONDS,
    ledger: Table | None = None,
) -> DataFrame:
    """Aggregate silver into one bar per date and symbol and append to gold, with retries.

    A failed attempt leaves no partial output. If `ledger` is given, it records the accepted and
    rejected row counts, computed in the same pass. Returns the gold table.
    """
    load_id = WriteBatch().load_id

    def append_bars(attempt: int) -> None:
        batch = WriteBatch(load_id, is_retry=attempt > 1)
        if ledger is None:
            gold.append(daily_bars(filter_usable_ticks(silver.read())), batch)
            return
        bars = materialize(_aggregate_bars_by_outcome(silver.read()))
        counts = dict(bars.groupBy("outcome").agg(F.sum("tick_count")).collect())
        record_outcomes("summary", counts, ledger, batch)
        try:
            gold.append(
                bars.filter("outcome = 'accepted' AND high_price >= low_price"), batch
            )
        except Exception:
            ledger.create().withdraw(batch)
            raise

    with_retries("daily summary", append_bars, retry_waits)
    return gold.read()


def _aggregate_bars_by_outcome(silver: DataFrame) -> DataFrame:
    """Return daily bars, plus one placeholder row per rejection reason with its row count."""
    validated = silver.selectExpr(
        "*", f"{first_match(**SUMMARY_RULES, accepted='true')} AS outcome"
    )
    value_columns = ("timestamp", "symbol", "price", "volume")
    masked_exprs = {
        name: f"IF(outcome = 'accepted', {name}, NULL)" for name in value_columns
    }
    ticks = validated.select("outcome", *named(**masked_exprs))
    return aggregate_timed_bars(
        ticks.selectExpr("*", f"{utc_date()} AS date"), "outcome"
    )


def upsert_bars(silver: Table, gold: Table) -> DataFrame:
    """Upsert daily bars for all silver ticks into gold, so reruns add no duplicates.

    Returns the full table with a `change` column: inserted, replaced or kept.
    """
    bars = materialize(daily_bars(filter_usable_ticks(silver.read())))
    existing = gold.create().read(gold.partitions_of(bars))
    unchanged = existing.join(bars, _BAR_KEY, "anti").selectExpr(
        "*", "'kept' AS change"
    )
    existing_keys = existing.selectExpr(*_BAR_KEY, "'replaced' AS change").distinct()
    upserts = bars.join(existing_keys, _BAR_KEY, "left").fillna({"change": "inserted"})
    merged = materialize(unchanged.unionByName(upserts))
    return merged.union(gold.replace(merged).other_rows().selectExpr("*", "'kept'"))


def backfill(
    silver: Table, gold: Table, first_date: date, last_date: date
) -> DataFrame:
    """Rebuild gold partitions in an inclusive date range, skipping dates with no usable ticks.

    Returns the full table, with `rebuilt` set to true for the new bars.
    """
    if last_date < first_date:
        raise ValueError(f"the range {first_date} to {last_date} is empty")
    offsets = range((last_date - first_date).days + 1)
    ticks = filter_usable_ticks(
        silver.read_dates([first_date + timedelta(i) for i in offsets])
    )
    write_result = gold.replace(daily_bars(ticks))
    rebuilt = write_result.rows().selectExpr("*", "true AS rebuilt")
    return rebuilt.union(write_result.other_rows().selectExpr("*", "false"))


def validate_bars(gold: DataFrame) -> DataFrame:
    """Add a `verdict` column: the first rule the row fails, otherwise kept or superseded."""
    validated = gold.selectExpr("*", f"{first_match(**BAR_RULES)} AS fault")
    ordered = in_order(validated, ["symbol", "date", "fault"], BAR_DEDUP_ORDER)
    ranked = ordered.with_totals(from_here={"place": ("sum", "1")})
    verdict = "coalesce(fault, IF(place = 1, 'kept', 'superseded'))"
    return ranked.selectExpr(*gold.columns, f"{verdict} AS verdict")


def repair(gold: Table, target: Table, quarantine: Table) -> DataFrame:
    """Write one valid bar per date and symbol to `target` and quarantine all other rows.

    `target` may be the source table. Returns every input row with its `verdict`.
    """
    validated = materialize(validate_bars(gold.read()))
    # Write the quarantine first so a failure between the writes cannot lose rejected rows. The
    # batch ID is derived from the input files, so a rerun does not quarantine the same rows twice.
    digest = hashlib.sha256(str(gold.file_digests()).encode()).hexdigest()
    quarantine.append(
        validated.filter("verdict != 'kept'"),
        WriteBatch(f"repair-{digest}", is_retry=True),
    )
    target.overwrite(validated.filter("verdict = 'kept'").drop("verdict"))
    return validated


def record_revisions(
    silver: Table, history: Table, dates: Sequence[date] = ()
) -> DataFrame:
    """Write the SCD Type 2 history of each daily bar, with one version per load date.

    If `dates` is given, only those trading dates are processed. Returns the written versions.
    """
    ticks = filter_usable_ticks(silver.read_dates(dates)).filter(
        "processed_at IS NOT NULL"
    )
    with_load_date = ticks.selectExpr("*", f"{utc_date('processed_at')} AS valid_from")
    bars_per_load = aggregate_timed_bars(with_load_date, "valid_from")
    load_window = "PARTITION BY symbol, date ORDER BY valid_from"
    cumulative_window = f"OVER ({load_window} ROWS UNBOUNDED PRECEDING)"
    versions = bars_per_load.selectExpr(
        "date",
        "symbol",
        f"row_number() OVER ({load_window}) AS version",
        "valid_from",
        f"lead(valid_from) OVER ({load_window}) AS valid_to",
        f"(min(struct(start_time, open_price)) {cumulative_window}).open_price AS open_price",
        f"max(high_price) {cumulative_window} AS high_price",
        f"min(low_price) {cumulative_window} AS low_price",
        f"(max(struct(end_time, close_price)) {cumulative_window}).close_price AS close_price",
        f"sum(total_volume) {cumulative_window} AS total_volume",
    )
    return history.overwrite(versions, dates=dates).rows()
