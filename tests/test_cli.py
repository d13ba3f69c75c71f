import json
from datetime import date
from pathlib import Path

import pytest

from tests.support import assert_same_rows, run_reference_sql
from tickloom.cli import COMMANDS, main
from tickloom.plans import retry
from tickloom.plans.gold import BAR_HISTORY
from tickloom.plans.release import HELD_BARS
from tickloom.quality.layers import SUMMARY_QUARANTINE
from tickloom.quality.vendor_files import LINE_QUARANTINE, LOAD_AUDIT
from tickloom.sources.layers import BRONZE, GOLD, SILVER
from tickloom.sources.ledger import LEDGER
from tickloom.streaming.prices import LATEST_PRICES

VENDOR_CSV = """timestamp,symbol,price,volume,exchange,data_source
2026-06-01 09:30:00,WIPRO,420.5,100,NSE,api
2026-06-01 11:00:00,WIPRO,418.25,300,BSE,api
2026-06-01 11:00:00,ACME,5,300,BSE,api
"""
EXPECTED_BARS = [(date(2026, 6, 1), "WIPRO", 420.5, 420.5, 418.25, 418.25, 400)]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@` to the test's temporary directory."""
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "prices.csv").write_text(VENDOR_CSV)
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda table_spec, name: table_spec.at(spark, str(tmp_path / name)).read()


def test_batch_commands_load_aggregate_and_clean_up_after_rerun(run, stored):
    for _ in range(2):
        run("load-csv --input @in --silver @silver")
    run("deduplicate --silver @silver")
    run("merge-csv --input @in --silver @silver")
    run("compact --ticks @silver --dates 2026-06-01")
    run("compact --ticks @silver --dates 2026-06-02")
    for _ in range(2):
        run("summarise --silver @silver --gold @gold")
    assert_same_rows(stored(GOLD, "gold"), EXPECTED_BARS * 2)

    run("repair --gold @gold --quarantine @rejects")
    run("upsert --silver @silver --gold @gold")
    run("refresh --silver @silver --gold @gold --loaded-before 2100-01-01")
    run(
        "backfill --silver @silver --gold @gold --first-date 2026-06-01 --last-date 2026-06-02"
    )
    assert_same_rows(stored(GOLD, "gold"), EXPECTED_BARS)

    run("archive --silver @silver --gold @gold --archive @archive --before 2026-06-02")
    run("refresh --silver @silver --gold @gold")
    assert (stored(SILVER, "silver").count(), stored(SILVER, "archive").count()) == (
        0,
        2,
    )
    assert_same_rows(stored(GOLD, "gold"), EXPECTED_BARS)


def test_replayed_history_is_deduplicated_by_id_and_recorded_in_ledger(run, stored):
    run("load-csv --input @in --silver @history --ledger @ledger")
    for _ in range(2):
        run("publish --silver @history --target @deliveries --format parquet")
    layer_args = "--bronze @bronze --silver @silver --gold @gold"
    run(
        f"stream-gold --source @deliveries {layer_args} --checkpoint @state --ledger @ledger"
    )
    assert_same_rows(stored(GOLD, "gold"), EXPECTED_BARS)
    load_counts = [
        ("load", "accepted", 2),
        ("load", "header", 1),
        ("load", "unknown_symbol", 1),
    ]
    stream_counts = [("stream", "accepted", 2), ("stream", "redelivery", 2)]
    assert_same_rows(
        stored(LEDGER, "ledger").drop("counted_at"), load_counts + stream_counts
    )


def test_release_holds_bars_for_non_trading_day(run, stored, awkward_dir):
    run("load-csv --input @in --silver @silver")
    listed_arg = f"--listed {awkward_dir}/listed_symbols.parquet"
    calendar_arg = f"--calendar {awkward_dir}/trading_days.parquet"
    run(
        f"release --silver @silver --gold @gold --held @held {listed_arg} {calendar_arg}"
    )
    assert stored(GOLD, "gold").isEmpty()
    assert_same_rows(stored(HELD_BARS, "held"), [(*EXPECTED_BARS[0], "closed_day")])


def test_daily_run_reports_status(run, stored, capsys, monkeypatch):
    assert (
        run("daily-run --input @in --silver @silver --gold @gold --checkpoint @state")
        == 0
    )
    assert json.loads(capsys.readouterr().out)["status"] == "success"
    assert_same_rows(stored(GOLD, "gold"), EXPECTED_BARS)

    monkeypatch.setattr(retry, "sleep", lambda seconds: None)
    assert (
        run(
            "daily-run --input @absent --silver @silver --gold @gold --checkpoint @other"
        )
        == 1
    )
    assert json.loads(capsys.readouterr().out) == {
        "status": "error",
        "attempts": {"silver": 3},
    }


def test_publish_stream_and_promote_end_to_end(run, stored, capsys):
    run("load-csv --input @in --silver @history --symbols WIPRO ACME")
    run("publish --silver @history --target @messages")
    run(
        "stream-bronze --source @messages --format json-lines --bronze @bronze --checkpoint @state"
    )
    run("promote --bronze @bronze --silver @silver --quarantine @rejects")
    run("summarise --silver @silver --gold @gold")
    assert (stored(BRONZE, "bronze").count(), stored(SILVER, "silver").count()) == (
        3,
        2,
    )
    assert_same_rows(stored(GOLD, "gold"), EXPECTED_BARS)
    run("preview --bronze @bronze --silver @silver --gold @gold")
    assert capsys.readouterr().out.count("WIPRO") == 5


def test_check_csv_writes_quarantine_and_audit(run, stored, capsys):
    run("check-csv --input @in --quarantine @rejects --audit @audit")
    assert json.loads(capsys.readouterr().out) == {"unknown_symbol": 1}
    rejected = ("prices.csv", 4, VENDOR_CSV.splitlines()[3], "unknown_symbol")
    assert_same_rows(stored(LINE_QUARANTINE, "rejects"), [rejected])
    assert_same_rows(
        stored(LOAD_AUDIT, "audit").select("line_count", "accepted"), [(4, 2)]
    )


def test_check_silver_and_record_revisions_match_reference(run, stored, awkward_dir):
    silver_arg = f"--silver {awkward_dir}/silver_ticks.parquet"
    run(f"check-silver {silver_arg} --quarantine @rejects")
    run(f"record-revisions {silver_arg} --history @history")
    rejects = stored(SUMMARY_QUARANTINE, "rejects")
    assert_same_rows(rejects, run_reference_sql(awkward_dir, "summary_guard_rejects"))
    assert_same_rows(
        stored(BAR_HISTORY, "history"),
        run_reference_sql(awkward_dir, "bar_revision_history"),
    )


def test_sketches_are_refreshed_per_date(run, spark, tmp_path):
    run("load-csv --input @in --silver @silver")
    run("sketch --silver @silver --sketches @sketches")
    (tmp_path / "in" / "next.csv").write_text("2026-06-02 09:30:00,TCS,3480,5,NSE,api")
    run("load-csv --input @in --silver @silver")
    for _ in range(2):
        run("sketch --silver @silver --sketches @sketches --dates 2026-06-02")
    run("distinct-counts --sketches @sketches --output @counts")
    monthly_counts = spark.read.parquet(str(tmp_path / "counts")).filter(
        "period = 'month'"
    )
    assert_same_rows(monthly_counts, [("month", date(2026, 6, 1), 3, 2, 3)])


def test_inference_commands_use_saved_models(run, spark, awkward_dir, tmp_path, capsys):
    bronze_args = f"--bronze {awkward_dir}/bronze_ticks.parquet --model @misprints"
    gold_args = f"--gold {awkward_dir}/gold_bars.parquet --model @forecasts"
    for command in f"score-misprints {bronze_args}", f"outlook {gold_args}":
        with pytest.raises(FileNotFoundError, match="no model"):
            run(command)

    reviews_arg = f"--reviews {awkward_dir}/tick_reviews.parquet"
    run(f"train-misprints {bronze_args} {reviews_arg} --cutoff 2025-03-19")
    assert set(json.loads(capsys.readouterr().out)) == {"auc", "baseline_auc"}
    run(f"score-misprints {bronze_args} --dates 2025-03-24 --output @scores")
    scores = spark.read.parquet(str(tmp_path / "scores"))
    checks = scores.selectExpr(
        BRONZE.partition_name, "bad_score BETWEEN 0 AND 1"
    ).distinct()
    assert_same_rows(checks, [("2025-03-24", True)])

    run(f"train-forecasts {gold_args} --cutoff 2024-12-01")
    assert set(json.loads(capsys.readouterr().out)) == {"direction", "volume"}
    run(f"outlook {gold_args}")
    assert "predicted_volume" in capsys.readouterr().out


def test_readme_lists_every_command():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        command.name for command in COMMANDS if f"`{command.name}" not in readme
    ] == []
