"""Test failure recovery and reruns for archiving, quality-gated releases and catalog tables."""

import uuid
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    at,
    run_reference_sql,
    create_df,
    collect_tuples,
)
from tickloom.plans.archive import ARCHIVE, archive_ticks, build_retention_manifest
from tickloom.plans.release import HELD_BARS, ReleaseThresholds, release_bars
from tickloom.plans.warehouse import Warehouse
from tickloom.sources.dataset import (
    load_whitelist,
    read_message_stream,
    restore_vendor_files,
)
from tickloom.sources.layers import GOLD, SILVER, TICK_COLUMNS
from tickloom.sources.scratch import new_scratch_table

DAYS = [date(2026, 6, day) for day in range(1, 6)]


def ticks(spark, *rows):
    """Build a silver DataFrame from (day of month, hour, symbol, price) tuples."""
    silver_rows = [
        (
            day and at(f"2026-06-0{day} {hour:02}:00"),
            symbol,
            price,
            10,
            "NSE",
            "api",
            None,
        )
        for day, hour, symbol, price in rows
    ]
    return create_df(spark, SILVER.schema, silver_rows)


def test_archiving_recovers_from_failures_and_handles_late_rows(spark, outage):
    tables = [new_scratch_table(spark, spec) for spec in (SILVER, GOLD, ARCHIVE)]
    silver, gold, archive = tables
    rows = [
        *[(1, 5, "A", 2.0)] * 2,
        (1, 6, "A", -1.0),
        (2, 0, "A", 3.0),
        (None, 0, "A", 1.0),
    ]
    silver.append(ticks(spark, *rows))
    for failing_table in archive, gold:
        outage(failing_table, "crash")
        with pytest.raises(OSError):
            archive_ticks(*tables, cutoff=DAYS[1])
        assert silver.read().count() == len(rows)
    for _ in range(2):
        archive_ticks(*tables, cutoff=DAYS[1])
        manifest = build_retention_manifest(silver.read(), archive.read(), gold.read())
        expected = [
            (DAYS[0], 0, 3, 1, 30, 20),
            (DAYS[1], 1, 0, 0, 0, 0),
            (None, 1, 0, 0, 0, 0),
        ]
        assert_same_rows(manifest, expected)

    silver.append(ticks(spark, (1, 4, "A", 1.0)))
    archive_ticks(*tables, cutoff=DAYS[1])
    assert_same_rows(gold.read(), [(DAYS[0], "A", 1.0, 2.0, 1.0, 2.0, 30)])


def test_each_quality_check_blocks_release_and_stricter_thresholds_retract_bars(spark):
    silver, gold, held = (
        new_scratch_table(spark, spec) for spec in (SILVER, GOLD, HELD_BARS)
    )
    valid_rows = [(day, 5, symbol, 1.0) for day in (1, 2, 3, 5) for symbol in "AB"]
    silver.append(
        ticks(spark, *valid_rows, (2, 6, "A", 0.0), (3, 5, "A", 1.0), (4, 5, "A", 1.0))
    )
    listed = create_df(spark, "symbol string", [("A",), ("B",), ("C",)])
    calendar = create_df(spark, "trade_date date", [(day,) for day in DAYS[1:]])

    def run_release(thresholds):
        results = release_bars(
            silver, gold, held, listed, calendar, thresholds
        ).orderBy("date")
        return collect_tuples(results.select("verdict", "released_bars"))

    assert [count for _, count in run_release(ReleaseThresholds(0, 100, 0))] == [
        0,
        2,
        2,
        1,
        2,
    ]
    reasons = ["closed_day", "bad_rows", "repeated_load", "low_coverage"]
    assert run_release(ReleaseThresholds()) == [
        *((reason, 0) for reason in reasons),
        ("released", 2),
    ]
    assert (spark.read.parquet(gold.path).count(), held.read().count()) == (2, 7)


def test_catalog_tables_are_correct_after_failures_and_restarts(
    spark, awkward_dir, tmp_path, outage
):
    warehouse_args = spark, str(tmp_path), f"test_{uuid.uuid4().hex}_"
    files = restore_vendor_files(spark, awkward_dir)
    whitelist = load_whitelist(spark, awkward_dir)
    warehouse = Warehouse(*warehouse_args)

    def update():
        Warehouse(*warehouse_args).update(
            read_message_stream(spark, awkward_dir), files, whitelist
        )

    outage(warehouse.bronze, "after")
    with pytest.raises(StreamingQueryException):
        update()
    assert warehouse.contents().isEmpty()
    outage(warehouse.silver, "crash")
    with pytest.raises(StreamingQueryException):
        update()
    for _ in range(2):
        update()

    for table, columns, query_name in [
        (warehouse.bronze, TICK_COLUMNS, "stream_messages_to_bronze"),
        (warehouse.silver, SILVER.columns, "load_csv_to_silver"),
        (warehouse.gold, GOLD.columns, "daily_run_csv_to_gold"),
    ]:
        for source in table.name, f"parquet.`{table.path}`":
            actual = spark.sql(f"FROM {source}").select(columns)
            assert_same_rows(actual, run_reference_sql(awkward_dir, query_name))
        assert all(
            column.description for column in spark.catalog.listColumns(table.name)
        )
