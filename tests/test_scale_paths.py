"""Force large-input execution plans on small datasets and verify that results are unchanged."""

from itertools import combinations
from random import Random

import pytest

from tests.support import assert_same_rows, run_reference_sql, create_df
from tickloom.catalog import get_query_registry
from tickloom.operators import correlation, lookup, ordered
from tickloom.operators.components import connected_components
from tickloom.operators.validation import Whitelist
from tickloom.quality import vendor_files
from tickloom.sources.scratch import new_scratch_path

QUERIES = get_query_registry()


@pytest.fixture
def without_broadcasts(monkeypatch, setting):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


def max_row_share(df, *keys):
    counts = [row["count"] for row in df.groupBy(*keys).count().collect()]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("name", ["peer_correlations", "comovement_clusters"])
def test_results_are_independent_of_tile_size(spark, data_dir, monkeypatch, name):
    monkeypatch.setattr(correlation, "BLOCK_SYMBOLS", 4)
    monkeypatch.setattr(correlation, "STRIP_SYMBOLS", 2)
    assert_same_rows(QUERIES[name](spark, data_dir), run_reference_sql(data_dir, name))


@pytest.mark.usefixtures("without_broadcasts")
def test_large_lookup_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(30_000).selectExpr("id AS key", "id * 2 AS value")
    joined_df = (
        lookup.LookupTable(lookup_df, ["key"])
        .join(skewed_df)
        .selectExpr("*", "spark_partition_id() AS task")
    )
    assert joined_df.filter("value = key * 2").count() == 30_000
    assert max_row_share(joined_df, "task") < 0.25


@pytest.mark.parametrize("hot_position", ["id", "0"], ids=["burst", "copies"])
def test_hot_key_is_split_into_slices(spark, hot_position):
    skewed_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS key",
        f"IF(id % 3 = 0, {hot_position}, id) AS position",
    )
    sliced_df = ordered.in_order(skewed_df, ["key"], ["position"]).rows
    assert max_row_share(sliced_df, "key", "slice") < 0.1
    assert sliced_df.filter("key IS NOT NULL AND slice > 0").isEmpty()


def test_near_duplicate_files_are_paired_once_with_full_overlap_count(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "BLOCK_ROWS", 7)
    files = [f"copy-{idx:02}" for idx in range(30)]
    lines = [
        (name, f"2026-06-01,TCS,1,{volume},NSE,api")
        for idx, name in enumerate(files)
        for volume in (*range(200), 1_000 + idx)
    ]
    lines = create_df(spark, "file_name string, line string", lines)
    collapsed_df = vendor_files._collapse_shared_ticks(
        lines.withColumnRenamed("line", "tick")
    )
    assert collapsed_df.count() == len(files)
    expected = [(*pair, 201, 201, 200, False) for pair in combinations(files, 2)]
    assert_same_rows(vendor_files.find_resent_files(lines, Whitelist()), expected)


def test_each_long_chain_forms_one_connected_component(spark):
    nodes = Random(5).sample(range(300), 300)
    chains = nodes[:200], nodes[200:298], nodes[298:]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(
        connected_components(create_df(spark, "node int, root int", edges)), expected
    )


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "rows").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
