"""Batch jobs that replay broker messages and publish stored ticks, outside the live stream."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions.times import SECONDS_PER_DAY, MICROS_PER_SECOND
from tickloom.operators.lookup import LookupTable
from tickloom.operators.novelty import find_new_records
from tickloom.operators.validation import filter_usable_ticks
from tickloom.sources.layers import TICK_COLUMNS
from tickloom.sources.messages import (
    accepted_messages,
    decode_messages,
    encode_messages,
)
from tickloom.sources.scratch import materialize
from tickloom.sources.table import Layout, Table

RETENTION_SECONDS = 7 * SECONDS_PER_DAY

_FILE_NUMBERS = Layout("file string, number bigint")
_ROW_BITS = 34


def replay_messages(
    messages: DataFrame, bronze: Table, retention_seconds: int = RETENTION_SECONDS
) -> DataFrame:
    """Backfill bronze after an outage with the missing ticks from retained messages.

    The retention window ends at the latest message. Ticks are deduplicated, so replay is
    idempotent. Returns the appended ticks, each with the lowest `message_id` that delivered it.
    """
    latest_micros = messages.selectExpr(
        "coalesce(max(unix_micros(publish_time)), 0)"
    ).first()[0]
    cutoff_micros = latest_micros - retention_seconds * MICROS_PER_SECOND
    retained = messages.filter(f"publish_time >= timestamp_micros({cutoff_micros})")
    ticks = materialize(accepted_messages(retained).drop("publish_time"))
    existing = bronze.create().read(bronze.partitions_of(ticks))
    missing = find_new_records(
        ticks, existing, TICK_COLUMNS, message_id="min(message_id)"
    )
    missing = materialize(missing.select("message_id", *TICK_COLUMNS))
    bronze.append(missing)
    return missing


def publish_ticks(silver: Table, folder: str) -> DataFrame:
    """Append the usable ticks to a folder as JSON lines, so that a stream can replay history.

    Returns all messages in the folder with their decoded fields.
    """
    encode_messages(filter_usable_ticks(silver.read())).select("message").write.mode(
        "append"
    ).text(folder)
    payloads = silver.spark.read.text(folder).selectExpr("binary(value) AS payload")
    return decode_messages(payloads).selectExpr(
        *TICK_COLUMNS, "string(payload) AS message"
    )


def publish_deliveries(silver: Table, folder: str) -> None:
    """Append the usable ticks to a folder as deliveries with IDs, readable by any streaming job.

    A message ID combines the tick's file number and row index, which avoids a shuffle and gives
    identical ticks distinct IDs. File numbers are persisted first, so republishing after an
    interruption or a new load redelivers earlier ticks under the same IDs, provided that silver
    was not rewritten in between. Each message's publish time is its trade timestamp.
    """
    ticks = silver.read().selectExpr(
        "*", "_metadata.file_path AS file", "_metadata.row_index"
    )
    file_numbers = _FILE_NUMBERS.at(silver.spark, f"{folder}/_files").create()
    known_files = file_numbers.read()
    max_number = known_files.selectExpr("coalesce(max(number), 0)").first()[0]
    new_files = ticks.select("file").distinct().join(known_files, "file", "anti")
    number_expr = f"{max_number}L + row_number() OVER (ORDER BY file) AS number"
    file_numbers.append(new_files.selectExpr("file", number_expr))

    messages = encode_messages(
        filter_usable_ticks(LookupTable(file_numbers.read(), ["file"]).join(ticks))
    )
    deliveries = messages.selectExpr(
        f"shiftleft(number, {_ROW_BITS}) + row_index AS message_id",
        "timestamp AS publish_time",
        "binary(message) AS payload",
    )
    deliveries.write.mode("append").parquet(folder)
