"""Stock co-movement: peer correlations, correlation clusters and market-wide similarity search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.functions.columns import named
from tickloom.operators.bars import plausible_returns
from tickloom.operators.components import connected_components
from tickloom.operators.correlation import (
    find_component_roots,
    map_tiles,
    correlate_tile,
)
from tickloom.operators.lookup import LookupTable
from tickloom.operators.neighbours import nearest_neighbours
from tickloom.operators.series import Columns
from tickloom.operators.vectors import centred_return_vectors


def compute_peer_correlations(gold_df: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Compute pairwise return correlations within each peer group over each pair's shared dates."""

    def compute_pair_correlations(tile: pa.Table) -> Iterator[Columns]:
        groups = tile["group"].combine_chunks()
        symbols = tile["symbol"].combine_chunks()
        for pairs in correlate_tile(tile):
            yield {
                "peer_group_id": groups.take(pairs.first),
                "symbol_a": symbols.take(pairs.first),
                "symbol_b": symbols.take(pairs.second),
                "shared_days": pairs.shared_days,
                "correlation": pa.array(
                    pairs.correlation, mask=np.isnan(pairs.correlation)
                ),
            }

    schema = (
        "peer_group_id bigint, symbol_a string, symbol_b string, shared_days bigint, "
        "correlation double"
    )
    members_df = listings_df.selectExpr("symbol", "peer_group_id AS group")
    return map_tiles(
        plausible_returns(gold_df), members_df, compute_pair_correlations, schema
    )


def cluster_by_correlation(
    gold_df: DataFrame, listings_df: DataFrame, min_correlation: float = 0.6
) -> DataFrame:
    """Cluster each sector's listed symbols into connected components of highly correlated pairs.

    The number of pairs can be quadratic, so each tile emits at most one edge per symbol,
    pointing to the smallest symbol in its component within that tile.
    """

    def build_spanning_edges(tile: pa.Table) -> Iterator[Columns]:
        roots = find_component_roots(tile, min_correlation)
        nodes = np.flatnonzero(roots != np.arange(tile.num_rows))
        symbols = tile["symbol"].combine_chunks()
        yield {"node": symbols.take(nodes), "root": symbols.take(roots[nodes])}

    edges_df = map_tiles(
        plausible_returns(gold_df),
        listings_df.selectExpr("symbol", "sector AS group"),
        build_spanning_edges,
        "node string, root string",
    )
    non_roots_df = connected_components(edges_df).selectExpr(
        "node AS symbol", "root AS cluster_symbol"
    )
    non_root_counts_df = non_roots_df.groupBy("cluster_symbol").agg(
        *named(followers="count(*)")
    )
    members_df = listings_df.join(non_roots_df, "symbol", "left").selectExpr(
        "symbol", "coalesce(cluster_symbol, symbol) AS cluster_symbol"
    )
    return (
        LookupTable(non_root_counts_df, ["cluster_symbol"])
        .join(members_df, "left")
        .selectExpr(
            "symbol", "cluster_symbol", "coalesce(followers, 0) + 1 AS cluster_size"
        )
    )


def find_similar_symbols(gold_df: DataFrame, k: int = 5) -> DataFrame:
    """Find each symbol's `k` nearest neighbours by cosine similarity of centred returns.

    Symbols with constant returns are excluded.
    """
    return nearest_neighbours(centred_return_vectors(gold_df).filter("norm > 0"), k)
