"""Data quality gate between silver and gold that holds back bars for dates that fail validation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tickloom.functions.columns import first_match, named
from tickloom.functions.times import utc_date
from tickloom.operators.bars import daily_bars
from tickloom.operators.lookup import LookupTable
from tickloom.operators.validation import (
    SUMMARY_RULES,
    passes_rules,
    filter_usable_ticks,
)
from tickloom.sources.layers import GOLD, TICK_COLUMNS
from tickloom.sources.scratch import materialize
from tickloom.sources.table import Layout, Table

HELD_BARS = Layout(f"{GOLD.schema}, verdict string", GOLD.dated_by)


@dataclass(frozen=True)
class ReleaseThresholds:
    """Per-date thresholds for usable rows, duplicate ticks and coverage of listed symbols."""

    min_usable_percent: int = 90
    max_copies_percent: int = 10
    min_coverage_percent: int = 50


def validate_days(
    silver: DataFrame,
    listed: DataFrame,
    calendar: DataFrame,
    thresholds: ReleaseThresholds,
) -> DataFrame:
    """Return counts per UTC date with a `verdict`: the first failed check, otherwise released."""
    per_symbol = (
        silver.filter("timestamp IS NOT NULL")
        .groupBy(*TICK_COLUMNS)
        .count()
        .selectExpr("*", f"IF({passes_rules(SUMMARY_RULES)}, count, 0) AS ticks")
        .groupBy(*named(date=utc_date()), "symbol")
        .agg(
            *named(
                rows="sum(count)",
                ticks="sum(ticks)",
                copies="sum(greatest(ticks - 1, 0))",
            )
        )
    )
    count_aggs = named(
        row_count="sum(rows)",
        tick_count="sum(ticks)",
        copies="sum(copies)",
        covered_symbols="count_if(is_listed AND ticks > 0)",
    )
    verdict = first_match(
        closed_day="is_open IS NULL",
        bad_rows=f"tick_count * 100 < row_count * {thresholds.min_usable_percent}",
        repeated_load=f"copies * 100 > tick_count * {thresholds.max_copies_percent}",
        low_coverage=f"covered_symbols * 100 < {listed.count() * thresholds.min_coverage_percent}",
        released="true",
    )
    sessions = broadcast(calendar.selectExpr("trade_date AS date", "true AS is_open"))
    symbol_lookup = LookupTable(
        listed.selectExpr("symbol", "true AS is_listed"), ["symbol"]
    )
    per_day = symbol_lookup.join(per_symbol, "left").groupBy("date").agg(*count_aggs)
    return per_day.join(sessions, "date", "left").selectExpr(
        *per_day.columns, f"{verdict} AS verdict"
    )


def release_bars(
    silver: Table,
    gold: Table,
    quarantine: Table,
    listed: DataFrame,
    calendar: DataFrame,
    thresholds: ReleaseThresholds = ReleaseThresholds(),
    dates: Sequence[date] = (),
) -> DataFrame:
    """Write bars for passing dates to gold and quarantine the rest with their `verdict`.

    If a date moves between passing and failing, it is removed from its previous table. If `dates`
    is given, only those dates are processed. Returns the validation results with each date's bar
    count and total volume in gold.
    """
    ticks = silver.read_dates(dates)
    # One row per date, so the calendar bounds the size of the partition list and the broadcast.
    verdicts = materialize(validate_days(ticks, listed, calendar, thresholds))
    if partitions := gold.create().partitions_of(verdicts):
        bars = materialize(
            daily_bars(filter_usable_ticks(ticks)).join(broadcast(verdicts), "date")
        )
        quarantine.overwrite(bars.filter("verdict != 'released'"), dates=partitions)
        gold.overwrite(bars.filter("verdict = 'released'"), dates=partitions)
    release_aggs = {"released_bars": "count(*)", "released_volume": "sum(total_volume)"}
    released = gold.read(partitions).groupBy("date").agg(*named(**release_aggs))
    return verdicts.join(released, "date", "left").fillna(0, list(release_aggs))
