"""Throughput and failure metrics for the message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.columns import first_match, named
from tickloom.functions.times import SECONDS_PER_MINUTE, period_start
from tickloom.sources.messages import decode_messages
from tickloom.sources.scratch import cached
from tickloom.sources.table import Layout, WriteBatch, Table
from tickloom.streaming.run import StreamRun
from tickloom.streaming.sinks import append_new_messages, merge_batch
from tickloom.streaming.ticks import IS_EARLY, IS_LATE

INGEST_HEALTH = Layout(
    "window_start timestamp, deliveries bigint, messages bigint, dropped bigint, late bigint, "
    "early bigint, alert boolean",
    dated_by="window_start",
)
_SEEN_MESSAGES = Layout(
    "message_id bigint, window_start timestamp, outcome string", INGEST_HEALTH.dated_by
)

_OUTCOME_CONDITIONS = {
    "dropped": "reason IS NOT NULL",
    "late": IS_LATE,
    "early": IS_EARLY,
}


def monitor_ingest(
    messages: DataFrame,
    target: Table,
    run: StreamRun,
    window_seconds: int = 5 * SECONDS_PER_MINUTE,
) -> StreamingQuery:
    """Count deliveries and distinct, dropped, late and early messages per publish-time window.

    `alert` is set when more than 10% of a window's messages cannot be decoded. The metrics must
    stay correct even when messages arrive out of order, so deduplication uses a state table in the
    checkpoint directory instead of a watermark.
    """
    target.create()
    seen_messages = _SEEN_MESSAGES.at(
        target.spark, f"{run.checkpoint}/seen-messages"
    ).create()

    def aggregate_counts(counts: DataFrame) -> DataFrame:
        agg_exprs = {
            name: f"coalesce(sum({name}), 0)"
            for name in ("deliveries", "messages", *_OUTCOME_CONDITIONS)
        }
        window_totals = counts.groupBy("window_start").agg(*named(**agg_exprs))
        return window_totals.selectExpr("*", "dropped * 10 > messages AS alert")

    def process_batch(batch_df: DataFrame, batch: WriteBatch) -> None:
        outcomes = decode_messages(batch_df).selectExpr(
            "message_id",
            f"{period_start('publish_time', window_seconds)} AS window_start",
            f"{first_match(**_OUTCOME_CONDITIONS)} AS outcome",
        )
        with cached(outcomes):
            first_deliveries = append_new_messages(
                seen_messages, outcomes, batch
            ).selectExpr(
                "window_start",
                "1L AS messages",
                *(
                    f"bigint(outcome <=> '{name}') AS {name}"
                    for name in _OUTCOME_CONDITIONS
                ),
            )
            all_deliveries = outcomes.selectExpr("window_start", "1L AS deliveries")
            counts = first_deliveries.unionByName(
                all_deliveries, allowMissingColumns=True
            )
            merge_batch(target, aggregate_counts(counts), batch, aggregate_counts)

    return run.start(messages, process_batch)
