"""Test batch job outputs, failure recovery and rerun behaviour."""

from collections import Counter
from datetime import date
from itertools import combinations

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    assert_same_rows,
    at,
    run_reference_sql,
    create_df,
    collect_records,
    run_sql,
    collect_tuples,
)
from tickloom.operators.bars import daily_bars
from tickloom.operators.validation import Whitelist, filter_usable_ticks
from tickloom.plans import bronze, gold, queries, retry, silver
from tickloom.plans.daily_run import RunFailedError, RunReport, run_daily
from tickloom.plans.refresh import refresh
from tickloom.quality.layers import find_stale_bars
from tickloom.sources.dataset import open_input_table, load_whitelist, load
from tickloom.sources.layers import GOLD, SILVER, TICK_COLUMNS
from tickloom.sources.scratch import copy_to_scratch, new_scratch_table

MORNING_CSV = (
    "2026-06-01 09:30:00,INFY,100,10,NSE,api\n2026-06-01 10:30:00,INFY,104,20,BSE,api\n"
)
EVENING_CSV = (
    "2026-06-01 15:00:00,INFY,99,5,NSE,api\n2026-06-02 09:30:00,TCS,50,1,NSE,api\n"
)
MORNING_BARS = [(date(2026, 6, 1), "INFY", 100.0, 104.0, 100.0, 104.0, 30)]
EVENING_BARS = [
    (date(2026, 6, 1), "INFY", 100.0, 104.0, 99.0, 99.0, 35),
    (date(2026, 6, 2), "TCS", 50.0, 50.0, 50.0, 50.0, 1),
]


@pytest.fixture
def source(spark, awkward_dir):
    return lambda name: open_input_table(spark, awkward_dir, name)


@pytest.fixture
def waits(monkeypatch):
    retry_delays = []
    monkeypatch.setattr(retry, "sleep", retry_delays.append)
    return retry_delays


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    (inbox_dir / "morning.csv").write_text(MORNING_CSV)
    return inbox_dir


def test_each_load_appends(spark, inbox):
    ticks = new_scratch_table(spark, SILVER)
    for _ in range(2):
        assert silver.load_vendor_files(str(inbox), ticks, Whitelist()).count() == 2
    assert ticks.read().filter("processed_at IS NOT NULL").count() == 4


def test_load_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(PySparkException):
        silver.load_vendor_files(
            str(tmp_path / "absent"), new_scratch_table(spark, SILVER), Whitelist()
        )


def test_summarise_raises_after_three_attempts(spark, source, waits, outage):
    bars = new_scratch_table(spark, GOLD).create()
    outage(bars, "before", times=3)
    with pytest.raises(OSError):
        gold.summarise(source("silver_ticks"), bars)
    assert waits == [5, 10]
    assert spark.read.parquet(bars.path).isEmpty()


def test_daily_run_loads_each_file_exactly_once(spark, tmp_path, inbox, waits, outage):
    ticks = new_scratch_table(spark, SILVER)
    bars = new_scratch_table(spark, GOLD)

    def run():
        return run_daily(
            str(inbox), ticks, bars, str(tmp_path / "checkpoint"), Whitelist()
        )

    assert run() == run() == RunReport("success", {"silver": 1, "gold": 1})
    assert_same_rows(bars.read(), MORNING_BARS)

    (inbox / "evening.csv").write_text(EVENING_CSV)
    outage(ticks, "crash")
    outage(bars, "before", times=3)
    with pytest.raises(RunFailedError) as exc_info:
        run()
    assert exc_info.value.report == RunReport("error", {"silver": 2, "gold": 3})
    assert_same_rows(bars.read(), MORNING_BARS)

    assert run().status == "success"
    assert_same_rows(bars.read(), EVENING_BARS)


def test_promote_bronze_is_idempotent(spark, awkward_dir, source):
    ticks = copy_to_scratch(source("silver_ticks"))
    quarantine = new_scratch_table(spark, silver.TICK_QUARANTINE)
    job_args = (
        source("bronze_ticks"),
        ticks,
        quarantine,
        load_whitelist(spark, awkward_dir),
    )
    inserted_df = silver.promote_bronze(*job_args)
    rejected_rows = quarantine.read().toArrow()
    assert silver.promote_bronze(*job_args).isEmpty()
    assert_same_rows(ticks.read(), source("silver_ticks").read().union(inserted_df))
    assert_same_rows(quarantine.read(), rejected_rows)
    reasons = {row["reason"] for row in collect_records(rejected_rows)}
    assert reasons == {
        "missing_field",
        "unknown_symbol",
        "bad_price",
        "bad_volume",
        "bad_exchange",
    }


def filter_by_date(df, day):
    return df.filter(f"{SILVER.partition_name} = '{day}'")


def test_promote_bronze_processes_only_requested_dates(spark, awkward_dir, source):
    ticks = copy_to_scratch(source("silver_ticks"))
    day = date(2025, 3, 24)
    quarantine = new_scratch_table(spark, silver.TICK_QUARANTINE)
    job_args = (
        source("bronze_ticks"),
        ticks,
        quarantine,
        load_whitelist(spark, awkward_dir),
    )
    single_day_df = silver.promote_bronze(*job_args, dates=[day])
    assert (
        ticks.partitions_of(quarantine.read())
        == ticks.partitions_of(single_day_df)
        == [str(day)]
    )
    remaining_df = silver.promote_bronze(*job_args)
    assert filter_by_date(remaining_df, day).isEmpty()
    assert_same_rows(
        single_day_df.union(remaining_df),
        run_reference_sql(awkward_dir, "promote_bronze_to_silver"),
    )

    rejected_rows = quarantine.read().toArrow()
    silver.promote_bronze(*job_args, dates=[day])
    assert_same_rows(quarantine.read(), rejected_rows)


def test_deduplicate_rewrites_only_requested_partition(spark, awkward_dir, source):
    ticks = copy_to_scratch(source("silver_ticks"))
    day = max(ticks.partitions(), key=lambda partition: ticks.read([partition]).count())
    other_partitions = set(ticks.partitions()) - {day}
    files_before = ticks.read(other_partitions).inputFiles()
    silver.deduplicate(ticks, ticks, [date.fromisoformat(day)])
    expected_df = spark.createDataFrame(
        run_reference_sql(awkward_dir, "deduplicate_silver")
    ).drop("copies")
    assert_same_rows(ticks.read([day]), filter_by_date(expected_df, day))
    assert ticks.read(other_partitions).inputFiles() == files_before


def test_merge_is_idempotent_after_failure(spark, awkward_dir, source, outage):
    ticks = copy_to_scratch(source("silver_ticks"))
    job_args = (
        load(spark, awkward_dir, "csv_lines"),
        ticks,
        load_whitelist(spark, awkward_dir),
    )
    outage(ticks, "before")
    with pytest.raises(OSError):
        silver.merge_vendor_lines(*job_args)
    assert_same_rows(ticks.read(), source("silver_ticks").read())
    expected = run_reference_sql(awkward_dir, "merge_csv_into_silver").select(
        TICK_COLUMNS
    )
    for _ in range(2):
        silver.merge_vendor_lines(*job_args)
        assert_same_rows(ticks.read().select(TICK_COLUMNS), expected)


def test_deduplicate_in_place_is_idempotent(awkward_dir, source):
    ticks = copy_to_scratch(source("silver_ticks"))
    silver.deduplicate(ticks, ticks)
    assert silver.deduplicate(ticks, ticks).filter("copies > 1").isEmpty()
    assert_same_rows(
        ticks.read(),
        run_reference_sql(awkward_dir, "deduplicate_silver").drop("copies"),
    )


def test_compaction_preserves_rows_and_reports_partition_stats(spark, data_dir):
    ticks = open_input_table(spark, data_dir, "silver_ticks")
    target = new_scratch_table(spark, SILVER)
    silver.compact(ticks, target)
    manifest = silver.compact(ticks, target).toArrow()
    assert_same_rows(target.read(), ticks.read())
    assert sum(manifest["file_count"].to_pylist()) == len(target.read().inputFiles())
    expected_sql = """
        SELECT timestamp::DATE, count(*), count(DISTINCT symbol), coalesce(sum(volume), 0)::BIGINT,
            min(timestamp), max(timestamp)
        FROM silver_ticks GROUP BY ALL"""
    assert_same_rows(
        manifest.drop("file_count"), collect_tuples(run_sql(data_dir, expected_sql))
    )


def test_refresh_rebuilds_only_dates_with_new_ticks(spark):
    def load_tick(traded_at, price, loaded_at):
        tick = (
            at(traded_at),
            "TCS",
            price,
            1,
            "NSE",
            "api",
            loaded_at and at(loaded_at),
        )
        ticks.append(create_df(spark, SILVER.schema, [tick]))

    def run_refresh():
        return refresh(ticks, bars).selectExpr("day(date)", "open_price", "change")

    ticks = new_scratch_table(spark, SILVER)
    bars = new_scratch_table(spark, GOLD)
    load_tick("2025-03-03 05:00", 10.0, None)
    load_tick("2025-03-04 05:00", 20.0, "2025-03-05")
    assert_same_rows(run_refresh(), [(3, 10.0, "inserted"), (4, 20.0, "inserted")])

    files_before = bars.read(["2025-03-04"]).inputFiles()
    load_tick("2025-03-03 04:00", 9.0, "2025-03-09")
    assert_same_rows(run_refresh(), [(3, 9.0, "updated"), (4, 20.0, "kept")])
    assert bars.read(["2025-03-04"]).inputFiles() == files_before

    digests_before = bars.file_digests()
    assert_same_rows(run_refresh(), [(3, 9.0, "kept"), (4, 20.0, "kept")])
    assert bars.file_digests() == digests_before


def test_interrupted_in_place_repair_causes_no_data_loss_or_duplicates(
    spark, awkward_dir, source, outage
):
    bars = copy_to_scratch(source("gold_bars"))
    quarantine = new_scratch_table(spark, gold.BAR_QUARANTINE)
    outage(bars, "before")
    with pytest.raises(OSError):
        gold.repair(bars, bars, quarantine)
    gold.repair(bars, bars, quarantine)
    assert gold.repair(bars, bars, quarantine).filter("verdict != 'kept'").isEmpty()
    stored_df = quarantine.read().union(bars.read().selectExpr("*", "'kept'"))
    assert_same_rows(stored_df, run_reference_sql(awkward_dir, "repair_gold_history"))


def test_replay_messages_is_idempotent(spark, awkward_dir, source):
    ticks = copy_to_scratch(source("bronze_ticks"))
    messages = load(spark, awkward_dir, "tick_messages")
    appended_df = bronze.replay_messages(messages, ticks).drop("message_id")
    assert bronze.replay_messages(messages, ticks).isEmpty()
    assert_same_rows(ticks.read(), source("bronze_ticks").read().union(appended_df))


def test_preview_returns_ten_stored_rows_per_layer(spark, data_dir):
    preview_df = queries.preview_layers(spark, data_dir)
    assert preview_df.columns == ["layer", *SILVER.columns, "date", *GOLD.columns[2:]]
    for name in ("bronze_ticks", "silver_ticks", "gold_bars"):
        stored_df = load(spark, data_dir, name)
        sample_df = preview_df.filter(preview_df["layer"] == name.split("_")[0]).select(
            stored_df.columns
        )
        counts = Counter(map(repr, collect_tuples(sample_df)))
        assert counts.total() == 10 and counts <= Counter(
            map(repr, collect_tuples(stored_df))
        )


def test_audit_detects_rerun_duplicates_and_upsert_removes_them(spark, source):
    ticks = source("silver_ticks")
    bars = new_scratch_table(spark, GOLD)

    def get_findings():
        return {
            row["finding"]
            for row in collect_records(
                find_stale_bars(bars.create().read(), ticks.read())
            )
        }

    assert get_findings() == {"missing"}
    for _ in range(2):
        gold.summarise(ticks, bars)
    assert get_findings() == {"duplicated"}
    gold.upsert_bars(ticks, bars)
    assert not get_findings()


@pytest.mark.parametrize("day", ["2025-03-24", "1969-12-31"])
def test_open_and_close_ties_are_broken_by_exact_price(spark, day):
    prices = [
        1e-9,
        0.01,
        99.999,
        100.0,
        100.001,
        100.01,
        671088.63,
        671088.64,
        5e6,
        1e308,
    ]
    pairs = list(combinations(prices, 2))
    ticks = [
        (at(f"{day} {time}"), str(pair), price, 1, "NSE", "api", None)
        for pair in pairs
        for time, prices in [
            ("00:00", pair[::-1]),
            ("00:00:00.000001", pair),
            ("23:59:59", pair),
        ]
        for price in prices
    ]
    bars = daily_bars(filter_usable_ticks(create_df(spark, SILVER.schema, ticks)))
    expected = [(str(pair), *pair) for pair in pairs]
    assert_same_rows(bars.select("symbol", "open_price", "close_price"), expected)


def test_refresh_detects_late_loads_removed_duplicates_and_emptied_partitions(spark):
    ticks = new_scratch_table(spark, SILVER)
    bars = new_scratch_table(spark, GOLD)

    def load_tick(traded_at, price, loaded_at):
        tick = (at(traded_at), "INFY", price, 10, "NSE", "api", at(loaded_at))
        ticks.append(create_df(spark, SILVER.schema, [tick]))

    def assert_refresh_changes(*expected_changes):
        refreshed_df = refresh(ticks, bars)
        assert_same_rows(bars.read(), daily_bars(filter_usable_ticks(ticks.read())))
        assert_same_rows(
            refreshed_df.selectExpr("day(date)", "change"),
            list(enumerate(expected_changes, 1)),
        )

    load_tick("2026-06-01 09:30", 100.0, loaded_at="2026-06-03 04:00")
    load_tick("2026-06-02 09:30", 101.0, loaded_at="2026-06-03 04:00")
    assert_refresh_changes("inserted", "inserted")
    files_before = bars.read(["2026-06-01"]).inputFiles()

    # This load starts before the others but commits after their refresh, and it runs twice.
    for _ in range(2):
        load_tick("2026-06-02 09:45", 103.0, loaded_at="2026-06-03 03:30")
    assert_refresh_changes("kept", "updated")
    silver.deduplicate(ticks, ticks, [date(2026, 6, 2)])
    assert_refresh_changes("kept", "updated")
    assert_refresh_changes("kept", "kept")
    ticks.overwrite(ticks.read().limit(0), dates=[date(2026, 6, 2)])
    assert_refresh_changes("kept")
    assert bars.read(["2026-06-01"]).inputFiles() == files_before


@pytest.mark.parametrize(
    "query", [queries.backfill_gold_dates, queries.refresh_changed_bars]
)
def test_date_range_filters_are_pushed_down_to_parquet_scan(
    spark, awkward_dir, plans, query
):
    query(spark, awkward_dir)
    rebuild_plans = [
        plan for plan in plans if "silver_ticks" in plan and "open_price" in plan
    ]
    assert rebuild_plans
    for plan in rebuild_plans:
        assert "GreaterThanOrEqual(timestamp," in plan and "LessThan(timestamp," in plan
