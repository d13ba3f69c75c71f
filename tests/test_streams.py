"""Test that streaming output matches a single batch across micro-batches, crashes and restarts."""

import json
import os
from collections import Counter
from datetime import timedelta
from itertools import count, pairwise
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    arrow_table,
    assert_same_rows,
    at,
    run_reference_sql,
    group_records,
    collect_records,
    collect_tuples,
)
from tickloom.plans.bronze import publish_ticks
from tickloom.sources.dataset import open_input_table, load_whitelist
from tickloom.sources.layers import BRONZE, TICK_COLUMNS
from tickloom.sources.scratch import new_scratch_table
from tickloom.sources.streams import (
    MESSAGE_SCHEMA,
    stream_json_lines,
    stream_message_files,
)
from tickloom.streaming import health, ingest, prices, windows
from tickloom.streaming.run import StreamRun
from tickloom.streaming.sinks import PENDING_PARTITION
from tickloom.streaming.ticks import get_overdue_ticks_table

MERGING_COLUMNS = ["start_time", "end_time", "is_final"]


@pytest.fixture
def expected(awkward_dir):
    return lambda name: run_reference_sql(awkward_dir, name)


@pytest.fixture
def feed(spark, awkward_dir, tmp_path, outage):
    """Stream the messages in five files, failing once before a table write and once after."""
    input_dir = tmp_path / "inbox"
    mtime_counter = count(1_700_000_000)
    input_dir.mkdir()

    def write_messages(messages):
        path = input_dir / f"{next(mtime_counter)}.parquet"
        pq.write_table(messages, path)
        os.utime(path, (next(mtime_counter),) * 2)

    def run_with_failures(start_query, failing_table, *, in_order):
        def run_query():
            stream_df = stream_message_files(spark, str(input_dir), files_per_batch=1)
            start_query(
                stream_df, StreamRun(str(tmp_path / "checkpoint"))
            ).awaitTermination()

        messages = pq.read_table(f"{awkward_dir}/tick_messages.parquet")
        if in_order:
            messages = messages.sort_by("publish_time")
            # Split just before a message's last duplicate so the original is in an earlier file.
            ids = messages["message_id"].to_pylist()
            id_counts = Counter(ids)
            last_indices = {msg_id: idx for idx, msg_id in enumerate(ids)}
            offsets = sorted(
                idx for msg_id, idx in last_indices.items() if id_counts[msg_id] > 1
            )[15::35]
        else:
            messages = messages.take(
                Random(1).sample(range(len(messages)), len(messages))
            )
            offsets = [500, 1_200, 1_900]
        first, second, third, fourth = (
            messages[a:b] for a, b in pairwise([0, *offsets, None])
        )

        write_messages(first)
        write_messages(first[:0])
        run_query()
        for batch, failure_mode in (second, "before"), (third, "crash"):
            write_messages(batch)
            outage(failing_table, failure_mode)
            with pytest.raises(StreamingQueryException, match="storage outage"):
                run_query()
        write_messages(fourth)
        run_query()

    return run_with_failures


def test_bronze_and_dead_letters(spark, awkward_dir, feed, expected):
    bronze = new_scratch_table(spark, BRONZE)
    dead_letters = new_scratch_table(spark, ingest.DEAD_LETTERS)
    feed(
        lambda df, config: ingest.ingest_to_bronze(df, bronze, config, dead_letters),
        dead_letters,
        in_order=False,
    )
    assert_same_rows(bronze.read(), expected("stream_messages_to_bronze"))
    reasons = dict(
        collect_tuples(expected("stream_dead_letters").select(["message_id", "reason"]))
    )
    messages = collect_tuples(pq.read_table(f"{awkward_dir}/tick_messages.parquet"))
    assert_same_rows(
        dead_letters.read(),
        [(*row, reasons[row[0]]) for row in messages if row[0] in reasons],
    )


def test_silver_and_quarantine(spark, awkward_dir, feed, expected):
    silver = new_scratch_table(spark, ingest.MESSAGE_SILVER)
    quarantine = new_scratch_table(spark, ingest.MESSAGE_QUARANTINE)
    ingest_args = silver, quarantine, load_whitelist(spark, awkward_dir)
    feed(
        lambda df, config: ingest.ingest_to_silver(df, *ingest_args, config),
        quarantine,
        in_order=False,
    )
    assert_same_rows(silver.read(), expected("stream_messages_to_silver"))
    stored_ids_df = (
        silver.read().select("message_id").union(quarantine.read().select("message_id"))
    )
    decoded = collect_records(
        expected("decoded_messages").select(["message_id", "reason"])
    )
    assert_same_rows(
        stored_ids_df, [(row["message_id"],) for row in decoded if not row["reason"]]
    )


def test_minute_bars_and_out_of_tolerance_ticks(spark, feed, expected):
    bars = new_scratch_table(spark, windows.MINUTE_BARS)
    rejected = new_scratch_table(spark, windows.OUT_OF_TOLERANCE_TICKS)
    feed(
        lambda df, config: windows.track_minute_bars(df, bars, rejected, config),
        bars,
        in_order=True,
    )
    assert_same_rows(bars.read().drop(*MERGING_COLUMNS), expected("stream_minute_bars"))
    pending_starts = [
        row["bar_start"] for row in collect_records(bars.read([PENDING_PARTITION]))
    ]
    assert max(pending_starts) - min(pending_starts) <= timedelta(minutes=21)
    delays = collect_tuples(
        expected("live_ticks").select(["message_id", "delay_seconds"])
    )
    expected_rejected = [
        (msg_id, "late" if delay > 0 else "early")
        for msg_id, delay in delays
        if abs(delay) > 600
    ]
    assert_same_rows(rejected.read().select("message_id", "reason"), expected_rejected)


def test_price_band_alerts(spark, awkward_dir, feed, expected):
    alerts = new_scratch_table(spark, prices.BAND_ALERTS)
    silver = open_input_table(spark, awkward_dir, "silver_ticks")
    feed(
        lambda df, config: prices.alert_on_price_bands(df, silver, alerts, config),
        alerts,
        in_order=False,
    )
    assert_same_rows(
        alerts.read().drop("publish_time"), expected("stream_price_band_alerts")
    )


STREAM_MONITORS = {
    "stream_sliding_vwap": (windows.track_sliding_vwap, windows.SLIDING_VWAP, True),
    "stream_exchange_divergence": (
        windows.track_exchange_divergence,
        windows.DIVERGENCE,
        True,
    ),
    "stream_trading_bursts": (windows.track_bursts, windows.BURSTS, True),
    "stream_price_jumps": (prices.detect_price_jumps, prices.PRICE_JUMPS, True),
    "stream_latest_prices": (prices.track_latest_prices, prices.LATEST_PRICES, False),
    "stream_ingest_health": (health.monitor_ingest, health.INGEST_HEALTH, False),
}


@pytest.mark.parametrize("name", STREAM_MONITORS)
def test_single_table_streams(spark, feed, expected, name):
    start_query, spec, in_order = STREAM_MONITORS[name]
    target = new_scratch_table(spark, spec)
    feed(lambda df, config: start_query(df, target, config), target, in_order=in_order)
    result_df = spark.read.parquet(target.path).select(expected(name).column_names)
    assert_same_rows(
        result_df.dropna() if spec is windows.DIVERGENCE else result_df, expected(name)
    )


@pytest.mark.parametrize("name", ["stream_trading_bursts", "stream_price_jumps"])
def test_tick_arriving_after_finalization_is_routed_to_overdue_table(
    spark, tmp_path, name
):
    start_query, spec, _ = STREAM_MONITORS[name]
    target = new_scratch_table(spark, spec)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for msg_id, time_of_day in enumerate(["05:00", "04:00"]):
        timestamp = f"2025-03-24T{time_of_day}"
        payload = json.dumps(
            {"timestamp": timestamp, "symbol": "TCS", "price": 1}
        ).encode()
        messages = arrow_table(MESSAGE_SCHEMA, [(msg_id, at(timestamp), payload)])
        pq.write_table(messages, input_dir / f"{msg_id}.parquet")
        stream_df = stream_message_files(spark, str(input_dir))
        start_query(
            stream_df, target, StreamRun(str(tmp_path / "checkpoint"))
        ).awaitTermination()
    assert_same_rows(
        get_overdue_ticks_table(target).read().select("message_id", "reason"),
        [(1, "overdue")],
    )


def test_vendor_files_are_ingested_exactly_once(spark, market_dir, tmp_path, outage):
    input_dir = tmp_path / "inbox"
    silver = new_scratch_table(spark, ingest.FILE_SILVER)
    input_dir.mkdir()
    lines = pq.read_table(f"{market_dir}/csv_lines.parquet")
    files = list(group_records(lines, ["file_name"], ["line_no"]).items())
    config = StreamRun(str(tmp_path / "checkpoint"))
    ingest_args = str(input_dir), silver, load_whitelist(spark, market_dir), config

    def write_and_ingest(new_files, modified_at):
        for (name,), rows in new_files:
            (input_dir / name).write_text("".join(f"{row['line']}\n" for row in rows))
            os.utime(input_dir / name, (modified_at, modified_at))
        ingest.ingest_vendor_files(*ingest_args, files_per_batch=4).awaitTermination()

    write_and_ingest(files[::2], modified_at=1_700_000_000)
    outage(silver, "crash")
    with pytest.raises(StreamingQueryException, match="storage outage"):
        write_and_ingest(files[1::2], modified_at=1_600_000_000)
    write_and_ingest([], modified_at=0)
    assert_same_rows(
        silver.read(), run_reference_sql(market_dir, "stream_csv_files_to_silver")
    )


def test_published_history_streams_back_into_bronze(spark, awkward_dir, tmp_path):
    messages_dir = str(tmp_path / "messages")
    bronze = new_scratch_table(spark, BRONZE)
    published_df = publish_ticks(
        open_input_table(spark, awkward_dir, "silver_ticks"), messages_dir
    )
    config = StreamRun(str(tmp_path / "checkpoint"), interval="1 second")
    query = ingest.ingest_to_bronze(
        stream_json_lines(spark, messages_dir), bronze, config
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_same_rows(bronze.read(), published_df.select(TICK_COLUMNS))
