"""Approximate nearest neighbour search by cosine similarity, using an inverted file (IVF) index.

The n vectors are clustered into about sqrt(n) cells, and each is compared only with the vectors in
its nearest cells. The number of cells to probe depends on the data, so it is not configurable: it
doubles until the most recently added cells contribute almost no neighbours.

Query vectors are not replicated to every cell they probe. The vectors are materialized once, sorted
by cell and packed into blocks of bounded size, and tasks read pairs of blocks. The search therefore
shuffles only candidates, and a skewed cell is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickloom.operators.lookup import LookupTable
from tickloom.operators.vectors import to_matrix
from tickloom.sources.scratch import materialize

# Approximate size of an index block, and the maximum number of vectors per side of a tile.
BLOCK_BYTES = 16 << 20
TILE_VECTORS = 2_048

_INITIAL_PROBES = 8
_SIMILARITY_WINDOW = "(PARTITION BY symbol ORDER BY similarity DESC, neighbour)"


def nearest_neighbours(
    vectors: DataFrame, count: int, min_gain: float = 0.02
) -> DataFrame:
    """Return `symbol`, `place`, `neighbour` and exact `similarity` for each symbol's top matches.

    The vectors must be materialized and have a positive norm. The search stops once every symbol
    has `count` neighbours and the farther half of the probed cells contributes less than the
    fraction `min_gain` of all neighbours.
    """
    total = vectors.count()
    centroids = _compute_centroids(vectors, total)
    blocks = materialize(_build_index_blocks(vectors, total, centroids))
    probe_depths = range(_INITIAL_PROBES)
    candidates = _search_index(blocks, centroids, probe_depths, count)
    while True:
        ranked = candidates.selectExpr(
            "*", f"row_number() OVER {_SIMILARITY_WINDOW} AS place"
        )
        top_k = materialize(ranked.filter(f"place <= {count}"))
        row_count, far_count = top_k.selectExpr(
            "count(*)", f"count_if(2 * depth >= {probe_depths.stop})"
        ).first()
        if (
            probe_depths.stop >= len(centroids)
            or row_count == total * count
            and far_count < min_gain * row_count
        ):
            return top_k.select("symbol", "place", "neighbour", "similarity")
        probe_depths = range(probe_depths.stop, 2 * probe_depths.stop)
        thresholds = top_k.filter(f"place = {count}").selectExpr(
            "symbol", "similarity AS to_match"
        )
        new_candidates = LookupTable(thresholds, ["symbol"]).join(
            _search_index(blocks, centroids, probe_depths, count), "left"
        )
        qualifying = new_candidates.filter(
            "to_match IS NULL OR similarity >= to_match"
        ).drop("to_match")
        candidates = top_k.drop("place").unionByName(qualifying)


def _unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return to_matrix(rows["vector"]) / rows["norm"].to_numpy()[:, None]


def _compute_centroids(vectors: DataFrame, total: int) -> np.ndarray:
    """Return about sqrt(total) k-means centroids, normalized to unit length."""
    if not total:
        return np.empty((0, 0))
    unit_vector = array_to_vector(expr("transform(vector, x -> x / norm)"))
    features = vectors.select(unit_vector.alias("features"))
    kmeans = KMeans(k=max(isqrt(total), 2), initMode="random", maxIter=10, seed=1)
    centroids = np.array(kmeans.fit(features).clusterCenters())
    return centroids / np.linalg.norm(centroids, axis=1, keepdims=True).clip(min=1e-12)


def _iter_tiles(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + TILE_VECTORS]
        for start in range(0, len(rows), TILE_VECTORS)
    )


def _rank_cells(units: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return a (cells, vectors) matrix of probe depths: each cell's 0-based rank by distance."""
    depths = np.empty((len(centroids), len(units)), dtype=np.int32)
    for rows in _iter_tiles(np.arange(len(units))):
        nearest = np.argsort(-units[rows] @ centroids.T, axis=1, kind="stable")
        depths[nearest, rows[:, None]] = np.arange(len(centroids))
    return depths


def _build_index_blocks(
    vectors: DataFrame, total: int, centroids: np.ndarray
) -> DataFrame:
    """Build one row per block with its `symbols`, `cells` and `units`, sorted by cell and symbol.

    `reach` holds, for each cell, the minimum depth at which any vector in the block probes it.
    """

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [
                (units @ centroids.T).argmax(axis=1)
                for units in _iter_tiles(_unit_vectors(batch))
            ]
            yield batch.append_column("cell", pa.array(np.concatenate(cells)))

    def pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            rows = pa.Table.from_batches(buffered)
            units = _unit_vectors(rows)
            yield pa.record_batch(
                {
                    "symbols": [rows["symbol"].to_pylist()],
                    "cells": [rows["cell"].to_numpy()],
                    "units": [units.tobytes()],
                    "reach": [_rank_cells(units, centroids).min(axis=1)],
                }
            )

    block_count = max(ceil(total * centroids[:1].nbytes / BLOCK_BYTES), 1)
    return (
        vectors.select("symbol", "vector", "norm")
        .mapInArrow(
            assign_cells,
            "symbol string, vector array<double>, norm double, cell bigint",
        )
        .repartitionByRange(block_count, "cell", "symbol")
        .sortWithinPartitions("cell", "symbol")
        .mapInArrow(
            pack_block,
            "symbols array<string>, cells array<bigint>, units binary, reach array<int>",
        )
    )


def _search_index(
    blocks: DataFrame, centroids: np.ndarray, probe_depths: range, count: int
) -> DataFrame:
    """Return each symbol's per-task top candidates from the cells at the given probe depths."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            pair
            for batch in batches
            for pair in zip(batch["seekers"], batch["members"])
        )
        for _, group in groupby(pairs, lambda pair: pair[0]["symbols"][0].as_py()):
            query_block, first_block = next(group)
            candidate_blocks = chain([first_block], (block for _, block in group))
            yield from _top_k_in_blocks(
                query_block, candidate_blocks, centroids, probe_depths, count
            )

    return (
        blocks.selectExpr("struct(*) AS seekers")
        .hint("shuffle_replicate_nl")
        .join(
            blocks.selectExpr("struct(*) AS members"),
            expr(
                f"exists(members.cells, cell -> seekers.reach[int(cell)] < {probe_depths.stop})"
            ),
        )
        .mapInArrow(
            search_partition,
            "symbol string, neighbour string, similarity double, depth int",
        )
    )


def _unpack_block(block: pa.StructScalar) -> tuple[pa.Array, np.ndarray]:
    symbols = block["symbols"].values
    return symbols, np.frombuffer(block["units"].as_buffer()).reshape(len(symbols), -1)


def _top_k_in_blocks(
    query_block: pa.StructScalar,
    blocks: Iterable[pa.StructScalar],
    centroids: np.ndarray,
    probe_depths: range,
    count: int,
) -> Iterator[pa.RecordBatch]:
    """Yield a superset of each query's top `count` matches in the blocks, ties broken by symbol."""
    query_symbols, query_units = _unpack_block(query_block)
    depth = _rank_cells(query_units, centroids)
    top_scores = np.full((len(query_symbols), count), -np.inf)
    candidates = []
    for block in blocks:
        (symbols, units), cells = _unpack_block(block), block["cells"].values.to_numpy()
        for rows, columns in _iter_probed_tiles(depth, cells, probe_depths):
            similarity = query_units[rows] @ units[columns].T
            if symbols[0] == query_symbols[0]:
                similarity[rows[:, None] == columns] = -np.inf
            query_idx, column_idx, scores = _update_top_k(similarity, rows, top_scores)
            candidate_idx = columns[column_idx]
            candidates.append(
                (
                    query_idx,
                    symbols.take(candidate_idx),
                    scores,
                    depth[cells[candidate_idx], query_idx],
                )
            )
    if candidates:
        query_idx, neighbours, scores, candidate_depths = zip(*candidates)
        query_idx = np.concatenate(query_idx)
        scores = np.concatenate(scores)
        in_top_k = scores >= top_scores[query_idx, 0]
        yield pa.record_batch(
            {
                "symbol": query_symbols.take(query_idx[in_top_k]),
                "neighbour": pa.concat_arrays(neighbours).filter(in_top_k),
                "similarity": scores[in_top_k],
                "depth": np.concatenate(candidate_depths)[in_top_k],
            }
        )


def _iter_probed_tiles(
    depth: np.ndarray, cells: np.ndarray, probe_depths: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query indices, candidate indices) tiles for each cell probed at the given depths."""
    for cell in np.unique(cells):
        probe_mask = (depth[cell] >= probe_depths.start) & (
            depth[cell] < probe_depths.stop
        )
        for rows in _iter_tiles(np.flatnonzero(probe_mask)):
            for columns in _iter_tiles(np.flatnonzero(cells == cell)):
                yield rows, columns


def _update_top_k(
    similarity: np.ndarray, rows: np.ndarray, top_scores: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge a tile into `top_scores` in place; return each new entry's query, column and score.

    `top_scores` holds each query's best scores so far in ascending order. `rows` holds the tile's
    query indices.
    """
    active, inserted = np.arange(len(rows)), []
    for rank in range(top_scores.shape[1]):
        best_columns = (similarity[active] if rank else similarity).argmax(axis=1)
        unclipped = similarity[active, best_columns]
        scores = unclipped.clip(-1, 1)
        in_top_k = np.isfinite(unclipped) & (scores >= top_scores[rows[active], 0])
        active = active[in_top_k]
        best_columns = best_columns[in_top_k]
        scores = scores[in_top_k]
        query_idx = rows[active]
        top_scores[query_idx] = np.sort(
            np.column_stack([scores, top_scores[query_idx, 1:]])
        )
        similarity[active, best_columns] = -np.inf
        inserted.append((query_idx, best_columns, scores))
    return tuple(map(np.concatenate, zip(*inserted)))
