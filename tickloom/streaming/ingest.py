"""Streaming ingestion of broker messages and vendor files into bronze, silver and gold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.columns import named
from tickloom.functions.prices import OHLCV_MERGE_AGGS
from tickloom.operators.bars import aggregate_timed_bars
from tickloom.operators.validation import (
    Whitelist,
    validate_ticks,
    with_processed_at,
    filter_usable_ticks,
)
from tickloom.plans.silver import append_valid_lines
from tickloom.sources.layers import GOLD, SILVER, TICK_COLUMNS, TICK_SCHEMA
from tickloom.sources.ledger import record_outcomes
from tickloom.sources.messages import decode_messages
from tickloom.sources.scratch import cached
from tickloom.sources.streams import MESSAGE_SCHEMA
from tickloom.sources.table import Layout, WriteBatch, Table
from tickloom.sources.vendor_files import read_files, stream_file_patterns
from tickloom.streaming.run import StreamRun
from tickloom.streaming.sinks import append_new_messages, merge_batch

DEAD_LETTERS = Layout(f"{MESSAGE_SCHEMA}, reason string", dated_by="publish_time")
MESSAGE_QUARANTINE = Layout(
    f"message_id bigint, {TICK_SCHEMA}, reason string", "timestamp"
)
_MESSAGE_OUTCOMES = Layout(
    "message_id bigint, publish_time timestamp, outcome string", dated_by="publish_time"
)

# The ledger must distinguish out-of-range values from values that could not be decoded.
_OUTCOME_EXPR = """coalesce(fault, CASE reason
    WHEN 'bad_price' THEN 'nonpositive_price' WHEN 'bad_volume' THEN 'negative_volume' ELSE reason
END, 'accepted')"""

# Each schema is a superset of its layer's schema, so batch jobs can read these tables as usual.
FILE_SILVER = Layout(f"file_name string, {SILVER.schema}", SILVER.dated_by)
MESSAGE_SILVER = Layout(f"message_id bigint, {SILVER.schema}", SILVER.dated_by)
LIVE_GOLD = Layout(
    f"{GOLD.schema}, start_time timestamp, end_time timestamp, tick_count bigint",
    GOLD.dated_by,
)


def ingest_to_bronze(
    messages: DataFrame,
    bronze: Table,
    run: StreamRun,
    dead_letters: Table | None = None,
) -> StreamingQuery:
    """Append every successfully decoded tick to bronze, including redeliveries.

    Undecodable deliveries are skipped, or written to `dead_letters` with their payload and reason.
    """
    bronze.create()
    if dead_letters:
        dead_letters.create()

    def write_ticks(decoded_df: DataFrame, batch: WriteBatch) -> None:
        ticks = decoded_df.filter("reason IS NULL").selectExpr(*TICK_COLUMNS)
        bronze.append(ticks, batch, cluster=False)

    def write_ticks_and_dead_letters(decoded_df: DataFrame, batch: WriteBatch) -> None:
        payload_expr = "IF(reason IS NULL, NULL, payload) AS payload"
        pruned_df = decoded_df.selectExpr("* EXCEPT (payload)", payload_expr)
        with cached(pruned_df):
            write_ticks(pruned_df, batch)
            failed_df = pruned_df.filter("reason IS NOT NULL").selectExpr(
                *DEAD_LETTERS.columns
            )
            dead_letters.append(failed_df, batch)

    write_fn = write_ticks_and_dead_letters if dead_letters else write_ticks
    return run.start(
        messages, lambda batch_df, batch: write_fn(decode_messages(batch_df), batch)
    )


def ingest_to_silver(
    messages: DataFrame,
    silver: Table,
    quarantine: Table,
    whitelist: Whitelist,
    run: StreamRun,
) -> StreamingQuery:
    """Append valid ticks to silver and invalid ticks to quarantine, deduplicated by message ID."""
    silver.create()
    quarantine.create()

    def process_batch(batch_df: DataFrame, batch: WriteBatch) -> None:
        with cached(_validate_messages(batch_df, whitelist)) as validated_df:
            _append_valid(validated_df, silver, batch)
            invalid_df = validated_df.filter("fault IS NULL AND reason IS NOT NULL")
            append_new_messages(
                quarantine, invalid_df.select(MESSAGE_QUARANTINE.columns), batch
            )

    return run.start(messages, process_batch)


def ingest_to_gold(
    messages: DataFrame,
    bronze: Table,
    silver: Table,
    gold: Table,
    whitelist: Whitelist,
    run: StreamRun,
    ledger: Table | None = None,
) -> StreamingQuery:
    """Ingest messages into bronze and silver, and incrementally update the daily bars in gold.

    Ticks that are new to silver are aggregated and merged into the stored bars, so a late tick
    updates its daily bar without rescanning that day's ticks. If given, `ledger` records outcome
    counts for all deliveries. To detect redeliveries, all message IDs are then tracked in a state
    table in the checkpoint directory.
    """
    for table in (bronze, silver, gold):
        table.create()
    seen_messages = _MESSAGE_OUTCOMES.at(gold.spark, f"{run.checkpoint}/seen-messages")

    def update_ledger(validated_df: DataFrame, batch: WriteBatch) -> None:
        outcomes = validated_df.selectExpr(
            "message_id", "publish_time", f"{_OUTCOME_EXPR} AS outcome"
        )
        first_deliveries = append_new_messages(seen_messages.create(), outcomes, batch)
        counts = dict(first_deliveries.groupBy("outcome").count().collect())
        counts["redelivery"] = validated_df.count() - sum(counts.values())
        record_outcomes("stream", counts, ledger, batch)

    def merge_bars(bars: DataFrame) -> DataFrame:
        return bars.groupBy("symbol", "date").agg(*named(**OHLCV_MERGE_AGGS))

    def process_batch(batch_df: DataFrame, batch: WriteBatch) -> None:
        with cached(_validate_messages(batch_df, whitelist)) as validated_df:
            bronze.append(validated_df.filter("fault IS NULL"), batch, cluster=False)
            new_ticks = filter_usable_ticks(_append_valid(validated_df, silver, batch))
            if ledger:
                update_ledger(validated_df, batch)
        merge_batch(gold, aggregate_timed_bars(new_ticks), batch, merge_bars)

    return run.start(messages, process_batch)


def ingest_vendor_files(
    folder: str,
    silver: Table,
    whitelist: Whitelist,
    run: StreamRun,
    files_per_batch: int | None = None,
    ledger: Table | None = None,
) -> StreamingQuery:
    """Append valid lines from new files in a folder to silver, processing each file once.

    Files must appear atomically, for example by being moved into the folder. If the table has a
    `file_name` column, it records each row's source file.
    """
    silver.create()

    def process_batch(batch_df: DataFrame, batch: WriteBatch) -> None:
        if patterns := [pattern for (pattern,) in batch_df.collect()]:
            append_valid_lines(
                read_files(silver.spark, patterns), silver, whitelist, ledger, batch
            )

    return run.start(
        stream_file_patterns(silver.spark, folder, files_per_batch), process_batch
    )


def _validate_messages(batch_df: DataFrame, whitelist: Whitelist) -> DataFrame:
    """Return each delivery with any decoding error in `fault` and validation error in `reason`."""
    decoded_df = (
        decode_messages(batch_df).drop("payload").withColumnRenamed("reason", "fault")
    )
    return validate_ticks(decoded_df, whitelist)


def _append_valid(
    validated_df: DataFrame, silver: Table, batch: WriteBatch
) -> DataFrame:
    valid_df = validated_df.filter("fault IS NULL AND reason IS NULL").select(
        "message_id", *TICK_COLUMNS
    )
    return append_new_messages(silver, with_processed_at(valid_df), batch)
