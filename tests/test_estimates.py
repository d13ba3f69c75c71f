"""Test that approximate results are within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import sqrt
from statistics import fmean

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    at,
    centred_returns,
    run_reference_sql,
    create_df,
    group_records,
    collect_records,
)
from tickloom.analytics import queries
from tickloom.analytics.sampling import sample_per_day
from tickloom.analytics.sketches import find_heavy_hitters
from tickloom.operators import neighbours
from tickloom.sources.dataset import load
from tickloom.sources.layers import TICK_COLUMNS, TICK_SCHEMA, TRADE_KEY
from tickloom.sources.scratch import materialize


def assert_near_percentile(estimate, values, percent):
    values = sorted(values)
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    target = len(values) * percent / 100
    tolerance = 0.001 * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank <= target + tolerance
        and max_rank >= target - tolerance
    )


def test_trade_quantiles(spark, data_dir):
    ticks = group_records(run_reference_sql(data_dir, "ticks"), ["symbol"])
    actual = group_records(
        queries.approx_trade_quantiles(spark, data_dir),
        ["symbol", "measure"],
        ["percent"],
    )
    assert len(actual) == 2 * len(ticks)
    for (symbol, measure), rows in actual.items():
        values = [tick[measure] for tick in ticks[symbol,]]
        estimates = [row["estimate"] for row in rows]
        assert [row["percent"] for row in rows] == [1, 25, 50, 75, 99]
        assert estimates == sorted(estimates) and rows[0]["tick_count"] == len(values)
        for row in rows:
            assert_near_percentile(row["estimate"], values, row["percent"])


def test_feed_latency(spark, data_dir):
    latencies = defaultdict(list)
    for row in collect_records(run_reference_sql(data_dir, "decoded_messages")):
        if row["timestamp"] and not row["reason"]:
            hour = row["publish_time"].replace(minute=0, second=0, microsecond=0)
            latency = row["publish_time"] - row["timestamp"]
            latencies[hour, row["data_source"]].append(latency // latency.resolution)
    for row in collect_records(queries.approx_feed_latency(spark, data_dir)):
        values = latencies.pop((row["hour_start"], row["data_source"]))
        assert (row["messages"], row["max_micros"]) == (len(values), max(values))
        for percent in (50, 95, 99):
            assert_near_percentile(row[f"p{percent}_micros"], values, percent)
    assert not latencies


def test_distinct_trades(spark, data_dir):
    trades_by_period = defaultdict(list)
    for tick in collect_records(run_reference_sql(data_dir, "ticks")):
        day = tick["date"]
        week_start = day - day.weekday() * day.resolution
        for period in ("day", day), ("week", week_start), ("month", day.replace(day=1)):
            trades_by_period[period].append(tuple(tick[column] for column in TRADE_KEY))
    for row in collect_records(queries.approx_distinct_trades(spark, data_dir)):
        trades = trades_by_period.pop((row["period"], row["period_start"]))
        assert row["tick_count"] == len(trades)
        assert row["trades"] == pytest.approx(len(set(trades)), rel=0.03)
        assert row["symbols"] == pytest.approx(
            len({trade[1] for trade in trades}), rel=0.03
        )
    assert not trades_by_period


def assert_heavy_hitters(result, counts):
    total = counts.total()
    actual = {row["symbol"]: row for row in collect_records(result)}
    assert {symbol for symbol, count in counts.items() if count > 0.01 * total} <= set(
        actual
    )
    for symbol, row in actual.items():
        assert row["total_rows"] == total and counts[symbol] >= 0.005 * total
        assert abs(row["estimated_rows"] - counts[symbol]) <= 0.005 * total


def test_heavy_hitters(spark, data_dir):
    rows = collect_records(
        load(spark, data_dir, "silver_ticks").select("symbol").dropna()
    )
    counts = Counter(row["symbol"] for row in rows)
    assert_heavy_hitters(queries.approx_heavy_symbols(spark, data_dir), counts)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    symbol_expr = "CASE WHEN id % 99 = 0 THEN 'heavy' WHEN id % 211 = 0 THEN 'light' ELSE string(id) END"
    ticks = spark.range(200_000).selectExpr(f"{symbol_expr} AS symbol")
    assert_heavy_hitters(
        find_heavy_hitters(ticks),
        Counter(row["symbol"] for row in collect_records(ticks)),
    )


def neighbour_recall(result, data_dir):
    symbols, vectors = centred_returns(data_dir)
    norms = np.linalg.norm(vectors, axis=1)
    symbols, unit_vectors = (
        list(np.array(symbols)[norms > 0]),
        vectors[norms > 0] / norms[norms > 0, None],
    )
    similarity_matrix = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarity_matrix, -np.inf)
    actual = group_records(result, ["symbol"], ["place"])
    assert len(actual) == len(symbols)
    hits = []
    for symbol, similarities in zip(symbols, similarity_matrix):
        rows = actual[symbol,]
        scores = [similarities[symbols.index(row["neighbour"])] for row in rows]
        assert [row["place"] for row in rows] == [1, 2, 3, 4, 5]
        assert len({row["neighbour"] for row in rows}) == 5
        assert [row["similarity"] for row in rows] == pytest.approx(
            sorted(scores, reverse=True)
        )
        hits += [score >= np.sort(similarities)[-5] for score in scores]
    return fmean(hits)


@pytest.mark.parametrize("tile_vectors", [3, 1_000])
def test_neighbour_search_is_exact_for_small_inputs(
    spark, data_dir, monkeypatch, tile_vectors
):
    monkeypatch.setattr(neighbours, "TILE_VECTORS", tile_vectors)
    assert (
        neighbour_recall(queries.approx_similar_symbols(spark, data_dir), data_dir) == 1
    )


def test_approximate_neighbour_search_meets_recall_target(spark, large_dir):
    assert (
        0.93
        <= neighbour_recall(queries.approx_similar_symbols(spark, large_dir), large_dir)
        < 1
    )


def materialize_vectors(spark, vectors):
    rows = [
        (f"S{n:04}", row.tolist(), float(np.linalg.norm(row)))
        for n, row in enumerate(vectors)
    ]
    schema = "symbol string, vector array<double>, norm double"
    return materialize(spark.createDataFrame(rows, schema).coalesce(2))


def test_vectors_are_shuffled_once_regardless_of_cells_probed(
    spark, monkeypatch, plans
):
    monkeypatch.setattr(neighbours, "BLOCK_BYTES", 20_000)
    vectors = np.random.default_rng(1).normal(size=(400, 16))
    vectors_df = materialize_vectors(spark, vectors)
    plans.clear()
    actual = neighbours.nearest_neighbours(vectors_df, 5, min_gain=0)
    assert sum("Exchange" in plan for plan in plans) == 1

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = [
        (f"S{index:04}", rank, f"S{neighbour:04}", float(similarities[neighbour]))
        for index, similarities in enumerate(unit_vectors @ unit_vectors.T)
        for rank, neighbour in enumerate(np.argsort(-similarities)[1:6], 1)
    ]
    assert_same_rows(actual, expected)


def test_duplicate_vectors_across_blocks_break_ties_by_lowest_symbol(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_BYTES", 100)
    actual = neighbours.nearest_neighbours(
        materialize_vectors(spark, np.eye(2)[np.arange(70) % 2]), 5
    )
    expected = [
        (f"S{index:04}", rank, f"S{neighbour:04}", 1.0)
        for index in range(70)
        for rank, neighbour in enumerate(
            [n for n in range(index % 2, 70, 2) if n != index][:5], 1
        )
    ]
    assert_same_rows(actual, expected)


def test_sample_is_stratified_and_unbiased_in_time(spark, data_dir):
    strata = group_records(
        run_reference_sql(data_dir, "ticks"), ["date", "symbol"], ["timestamp"]
    )
    samples = group_records(
        queries.stratified_tick_sample(spark, data_dir), ["date", "symbol"]
    )
    assert samples.keys() == strata.keys()

    def count_ticks(rows):
        return Counter(tuple(row[column] for column in TICK_COLUMNS) for row in rows)

    percentile_ranks = []
    for key, ticks in strata.items():
        size = min(len(ticks), 5)
        times = [tick["timestamp"] for tick in ticks]
        assert [row["weight"] for row in samples[key]] == [len(ticks) / size] * size
        assert count_ticks(samples[key]) <= count_ticks(ticks)
        for time in (row["timestamp"] for row in samples[key]):
            percentile_ranks.append(
                (bisect_left(times, time) + bisect_right(times, time)) / 2 / len(times)
            )
    assert abs(fmean(percentile_ranks) - 0.5) <= 1 / sqrt(len(percentile_ranks))


def test_sample_depends_on_seed_but_not_row_order(spark, awkward_dir):
    ticks = load(spark, awkward_dir, "silver_ticks")
    assert_same_rows(
        sample_per_day(ticks.orderBy("price").repartition(5)), sample_per_day(ticks)
    )
    assert not sample_per_day(ticks, seed=1).exceptAll(sample_per_day(ticks)).isEmpty()


@pytest.mark.parametrize("distinct", [10, 400])
def test_sampling_is_uniform_over_rows_including_duplicates(spark, distinct):
    prices = [1.0] * 3 * distinct + [2.0 + offset for offset in range(distinct)]
    base_ticks = create_df(
        spark,
        TICK_SCHEMA,
        [(at("2025-03-24"), "", price, 1, "NSE", "") for price in prices],
    )
    ticks = base_ticks.selectExpr(
        "* EXCEPT (symbol)", "explode(sequence(1, 400)) AS symbol"
    )
    sample = collect_records(sample_per_day(ticks))
    assert len(sample) == 2_000
    assert fmean(row["price"] == 1 for row in sample) == pytest.approx(0.75, abs=0.03)
