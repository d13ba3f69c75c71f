"""Sinks that merge a micro-batch into a table while rewriting as little data as possible.

Each sink is idempotent when an interrupted batch is retried.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import named
from tickloom.functions.times import MICROS_PER_SECOND
from tickloom.sources.scratch import cached
from tickloom.sources.streams import BROKER_PARTITION
from tickloom.sources.table import NULL_PARTITION, Layout, WriteBatch, Table

# Partition for rows that later ticks may still update.
PENDING_PARTITION = NULL_PARTITION

# Adjacent broker partitions share an ID range once this limit is reached, to keep filters short.
_MAX_ID_RANGES = 128


def build_windowed_spec(schema: str, time: str) -> Layout:
    """Build a table spec that partitions final rows by date and keeps the rest in one partition.

    A micro-batch therefore rewrites only the last few minutes, and date partitions are append-only.
    """
    return Layout(f"{schema}, is_final boolean", dated_by=time, dated_if="is_final")


class Watermarks(NamedTuple):
    """SQL expressions for the earliest accepted tick timestamp before and after a batch."""

    before: str
    after: str
    # Whether the batch contains a tick older than the `before` watermark.
    are_overrun: bool

    @staticmethod
    def of(
        stored_df: DataFrame,
        time: str,
        ticks: DataFrame,
        new_time: str,
        delay_seconds: int,
    ) -> Watermarks:
        """Compute watermarks that trail the latest observed time by `delay_seconds`.

        `before` uses `time` in the stored rows. `after` also includes `new_time` in the ticks.
        """
        times_df = stored_df.selectExpr(
            f"{time} AS before", f"{time} AS after", "NULL AS earliest"
        )
        times_df = times_df.union(ticks.selectExpr("NULL", new_time, "timestamp"))
        agg_exprs = ("max(before)", "max(after)", "min(earliest)")
        *max_times, min_tick_time = times_df.selectExpr(
            *(f"unix_micros({expr})" for expr in agg_exprs)
        ).first()
        before, after = (
            -(2**60) if micros is None else micros - delay_seconds * MICROS_PER_SECOND
            for micros in max_times
        )
        watermark_exprs = (f"timestamp_micros({micros})" for micros in (before, after))
        return Watermarks(
            *watermark_exprs, min_tick_time is not None and min_tick_time < before
        )


def write_windowed_rows(table: Table, df: DataFrame, batch: WriteBatch) -> None:
    """Append final rows, then overwrite the pending partition.

    The order matters because the final rows are derived from that partition.
    """
    with cached(df):
        table.append(df.filter("is_final"), batch, cluster=False)
        table.overwrite(df.filter("NOT is_final"), batch, dates=[PENDING_PARTITION])


def merge_batch(
    table: Table,
    updates_df: DataFrame,
    batch: WriteBatch,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Overwrite affected partitions with `merge_fn` applied to their rows and the updates.

    The updates must already be aggregated, since they are written to a new table unchanged.
    """
    if table.is_new:
        table.replace(updates_df, batch, cluster=False)
        return
    with cached(updates_df):
        affected_partitions = set(table.partitions_of(updates_df))
        committed_partitions = (
            table.reached_by(batch, affected_partitions) if batch.is_retry else []
        )
        unapplied_df = updates_df.filter(
            ~F.expr(table.layout.partition_name).isin(committed_partitions)
        )
        table.replace(
            merge_fn(
                table.read(
                    affected_partitions.difference(committed_partitions)
                ).unionByName(unapplied_df)
            ),
            batch,
        )


def append_new_messages(table: Table, df: DataFrame, batch: WriteBatch) -> DataFrame:
    """Append one row per `message_id` not already in the table, and return the appended rows.

    Deduplicating against the table detects arbitrarily late redeliveries without accumulating
    streaming state. A duplicate has the same date partition as its original, and filtering on each
    broker partition's ID range lets the scan skip most of that date's files.
    """
    if batch.is_retry:
        table.withdraw(batch)
    new_df, dates = df.distinct(), None
    if not table.is_new:
        agg_exprs = named(
            days=f"collect_set({table.layout.partition_name})",
            least="min(message_id)",
            greatest="max(message_id)",
        )
        partition_stats = sorted(
            df.groupBy(F.expr(BROKER_PARTITION)).agg(*agg_exprs).collect()
        )
        dates = {date for stats in partition_stats for date in stats.days}
        group_size = len(partition_stats) // _MAX_ID_RANGES + 1
        groups = (
            partition_stats[start : start + group_size]
            for start in range(0, len(partition_stats), group_size)
        )
        range_filters = (
            f"message_id BETWEEN {group[0].least} AND {group[-1].greatest}"
            for group in groups
        )
        existing_df = table.read(dates, " OR ".join(["false", *range_filters]))
        new_df = new_df.join(existing_df, "message_id", "anti")
    return table.append(new_df, WriteBatch(batch.load_id), cluster=False).rows(dates)
