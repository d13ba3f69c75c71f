"""Test that task size stays bounded as input grows and that task count does not affect results."""

from collections import Counter

import pytest

from tests.support import assert_same_rows, run_reference_sql
from tests.test_recurrences import reference_range_bars
from tickloom.analytics.liquidity import order_flow
from tickloom.analytics.resampling import build_time_bars
from tickloom.catalog import get_query_registry
from tickloom.operators import ordered

QUERIES = get_query_registry()


def max_rows_per_task(df):
    rows = df.selectExpr("*", "spark_partition_id() AS task").collect()
    return max(Counter(row.task for row in rows).values())


@pytest.mark.parametrize("count", [10_000, 60_000])
def test_time_bars_per_task_stay_bounded_as_input_grows(spark, monkeypatch, count):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 1_000)
    ticks_df = spark.range(count).selectExpr(
        "timestamp_seconds(id) AS timestamp",
        "string(id) AS symbol",
        "1D AS price",
        "1L AS volume",
    )
    # Each of these ticks produces one bar for each of the four bar intervals.
    assert max_rows_per_task(build_time_bars(ticks_df)) < 4 * 1_300


@pytest.mark.usefixtures("small_slices")
def test_time_bars_are_independent_of_partitioning(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 200)
    bars_df = QUERIES["intraday_bars"](spark, awkward_dir)
    assert_same_rows(bars_df, run_reference_sql(awkward_dir, "intraday_bars"))


def test_order_flow_distributes_large_input_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 1_000)
    ticks_df = spark.range(60_000).selectExpr(
        "timestamp_seconds(id) AS timestamp",
        "string(id) AS symbol",
        "1D AS price",
        "1L AS volume",
    )
    assert max_rows_per_task(order_flow(ticks_df)) < 1_300


@pytest.mark.parametrize("prepare", [ordered.in_order, ordered.distinct_in_order])
def test_key_exceeding_task_size_is_split_despite_small_row_share(
    spark, monkeypatch, prepare
):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 1_000)
    df = spark.range(100_000).selectExpr(
        "IF(id % 20 = 0, 0, id) AS key", "id AS position"
    )
    assert max_rows_per_task(prepare(df, ["key"], ["position"]).with_previous()) < 3_000


@pytest.mark.usefixtures("small_slices")
@pytest.mark.parametrize("name", ["order_flow_imbalance", "price_range_bars"])
def test_ordered_results_are_independent_of_partitioning(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 200)
    if name == "price_range_bars":
        expected = list(reference_range_bars(awkward_dir, 1.005))
    else:
        expected = run_reference_sql(awkward_dir, name)
    assert_same_rows(QUERIES[name](spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "repeated", ["7D", "NULL", "double('NaN')", "IF(id % 2 = 0, 0D, -0D)"]
)
def test_heavily_duplicated_row_does_not_skew_aggregation_tasks(
    spark, monkeypatch, repeated
):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 1_000)
    df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0 OR id < 100, NULL, id) AS key",
        f"IF(id % 3 = 0, {repeated}, id - 50.5D) AS position",
    )
    deduplicated_rows = ordered.distinct_in_order(
        df, ["key"], ["position"], copies="count(*)", grouped_in="spark_partition_id()"
    ).rows.collect()
    assert Counter(row.copies for row in deduplicated_rows) == {1: 20_000, 10_000: 1}
    assert max(Counter(row.grouped_in for row in deduplicated_rows).values()) < 1_300
