"""Incremental refresh of gold for the dates that have changed in silver."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit

from tickloom.functions.columns import first_match, named
from tickloom.functions.prices import OHLCV_AGGS
from tickloom.operators.bars import daily_bars
from tickloom.operators.validation import filter_usable_ticks
from tickloom.sources.layers import GOLD
from tickloom.sources.scratch import materialize
from tickloom.sources.table import Layout, Table

_BAR_KEY = ["date", "symbol"]
_WATERMARK = Layout("bookmark string")

# Treat rows with a null processed_at as loaded before all others.
_PROCESSED_AT_MICROS = f"coalesce(unix_micros(processed_at), {-(2**62)})"


@dataclass(frozen=True)
class _Watermark:
    """Incremental refresh state, stored in a subdirectory of gold that readers ignore."""

    latest_load: int | None = None
    # Per-partition digest of the silver files that the bars were built from.
    files: dict[str, str] = field(default_factory=dict)
    frozen_before: str = ""

    @staticmethod
    def of(gold: Table) -> _Watermark:
        table = _WATERMARK.at(gold.spark, f"{gold.path}/_refresh")
        stored = table.read(table.partitions()).first() if table.partitions() else None
        return _Watermark(**json.loads(stored.bookmark)) if stored else _Watermark()

    def save(self, gold: Table) -> None:
        df = gold.spark.range(0, 1, 1, 1).select(
            lit(json.dumps(asdict(self))).alias("bookmark")
        )
        _WATERMARK.at(gold.spark, f"{gold.path}/_refresh").replace(df)


def freeze_bars(gold: Table, cutoff: date) -> None:
    """Exclude dates before `cutoff` from `refresh`, ahead of removing their ticks from silver."""
    watermark = _Watermark.of(gold)
    replace(watermark, frozen_before=max(watermark.frozen_before, str(cutoff))).save(
        gold
    )


def refresh(
    silver: Table, gold: Table, loaded_before: datetime | None = None
) -> DataFrame:
    """Rebuild the gold partitions whose ticks changed since the last refresh, regardless of age.

    If silver is partitioned by date, changes are detected from file names. This skips unchanged
    partitions, picks up loads that finish out of order, and deletes bars for dates that no longer
    have ticks. For other Parquet data, new ticks are detected by `processed_at`. Ticks loaded at
    or after `loaded_before` are deferred to a later run. The watermark is saved after the bars, so
    a run that fails between the two writes is safely reprocessed. Returns the full table with a
    `change` column: inserted, updated or kept.
    """

    def read_ticks(partitions: set[str] | None = None) -> DataFrame:
        df = filter_usable_ticks(silver.read(partitions))
        if loaded_before is None:
            return df
        return df.filter(isnull("processed_at") | (col("processed_at") < loaded_before))

    watermark = _Watermark.of(gold.create())
    is_first_run = watermark.latest_load is None
    is_new = (
        "true"
        if is_first_run
        else f"processed_at > timestamp_micros({watermark.latest_load})"
    )
    digests, changed_days = watermark.files, set()
    if silver.partitions():
        digests = silver.file_digests()
        changed_days = {day for day, _ in digests.items() ^ watermark.files.items()}
        candidates = read_ticks(changed_days)
    else:
        candidates = read_ticks().filter(is_new)
    loads = candidates.groupBy(expr(silver.layout.partition_name)).agg(
        F.max(expr(_PROCESSED_AT_MICROS))
    )
    latest_loads = dict(loads.collect())
    stale_days = latest_loads.keys() | (changed_days & watermark.files.keys())
    if not (
        stale_days := {day for day in stale_days if day >= watermark.frozen_before}
    ):
        return gold.read().selectExpr("*", "'kept' AS change")

    max_load_micros = max({watermark.latest_load, *latest_loads.values()} - {None})
    ticks = read_ticks(stale_days).filter(
        f"{_PROCESSED_AT_MICROS} <= {max_load_micros}"
    )
    bars = materialize(
        _bars_with_change_type(ticks, is_new, stored=gold.read(stale_days))
    )
    write_result = gold.overwrite(bars, dates=stale_days)

    new_digests = {
        day: digest for day, digest in watermark.files.items() if day not in stale_days
    }
    # Store an empty digest for partially read partitions so the next run reprocesses them.
    new_digests |= {
        day: "" if loaded_before else digests.get(day, "") for day in latest_loads
    }
    replace(watermark, latest_load=max_load_micros, files=new_digests).save(gold)
    return bars.union(write_result.other_rows().selectExpr("*", "'kept'"))


def _bars_with_change_type(
    ticks: DataFrame, is_new: str, stored: DataFrame
) -> DataFrame:
    bar_struct = f"struct({', '.join(OHLCV_AGGS)})"
    previous_bars = stored.groupBy(*_BAR_KEY).agg(*named(earlier=f"max({bar_struct})"))
    change = first_match(
        inserted="earlier IS NULL",
        updated=f"new_ticks > 0 OR earlier != {bar_struct}",
        kept="true",
    )
    bars = daily_bars(ticks, new_ticks=is_new).join(previous_bars, _BAR_KEY, "left")
    return bars.selectExpr(*GOLD.columns, f"{change} AS change")
