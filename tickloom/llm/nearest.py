"""Approximate nearest-neighbour search by cosine similarity, with one HNSW graph per shard.

Vectors are hash-partitioned by id and embedding into shards of bounded size, so dense regions and
duplicate vectors do not cause skew. Queries run against every shard in blocks of bounded size, and
the results are merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tickloom.llm.batches import list_array
from tickloom.llm.hnsw import NO_NODE, HnswGraph
from tickloom.llm.words import group_start_indices
from tickloom.session import shuffle_partitions
from tickloom.sources.scratch import materialize

QUERY_BLOCK = 4_096

INDEX_SCHEMA = (
    "shard long, dimension int, degree int, vectors array<double>, neighbours array<int>, "
    "vec_ids array<long>, first_ids array<int>"
)
_VALID_VECTOR_FILTER = (
    "vec_id IS NOT NULL AND exists(embedding, x -> x != 0) "
    "AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
)


def build_index(
    vectors: DataFrame, shard_size: int = 5_000, degree: int = 16, beam: int = 64
) -> DataFrame:
    """Index every valid `vec_id` and `embedding`, materializing one row of flat arrays per shard.

    Rows are skipped if their id is null, or their vector is null, zero, or has a null or non-finite
    component. Rows are deduplicated. Identical vectors in a shard share a node, and `first_ids`
    holds each node's start offset into `vec_ids`. Each vector dimension has its own shards.
    """
    if degree < 2 or beam < 2 * degree:
        raise ValueError(
            "degree must be at least 2, and beam at least twice the degree"
        )
    shards, shard_count = _shard_vectors(vectors, shard_size)
    partitioned = shards.repartitionById(shard_count, col("bundle").cast("int"))
    return materialize(
        partitioned.mapInArrow(
            partial(_build_shard_indexes, degree=degree, beam=beam), INDEX_SCHEMA
        )
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int = 5, beam: int = 96
) -> DataFrame:
    """Return the top `k` neighbours found per valid query: `query_id`, `rank`, `vec_id`, `score`.

    The score is cosine similarity in double precision, with ties broken by lowest id. Rows with the
    query's own id or a different dimension are excluded. An id with several vectors gets its
    highest score.
    """
    blocks, block_count = _shard_vectors(queries, QUERY_BLOCK)
    shard_count = (index.agg(F.max("shard")).first()[0] or 0) + 1
    shards = index.withColumn("bundle", explode(sequence(lit(0), lit(block_count - 1))))
    blocks = blocks.withColumn("shard", explode(sequence(lit(0), lit(shard_count - 1))))
    join_keys = ["shard", "bundle", "dimension"]
    # Rows are few but expensive to process, so the partition count must not depend on data size.
    shards, blocks = (
        side.withColumns({key: col(key).cast("long") for key in join_keys}).repartition(
            shuffle_partitions(index.sparkSession), *join_keys
        )
        for side in (shards, blocks)
    )
    search = partial(_search_shards, k=k, beam=max(beam, k + 1))
    hits = shards.join(blocks.hint("merge"), join_keys).mapInArrow(
        search, "query_id long, vec_id long, score double"
    )
    pairs = hits.repartition("query_id").groupBy("query_id", "vec_id")
    best_hits = pairs.agg(F.max("score").alias("score"))
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = best_hits.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _shard_vectors(vectors: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Hash valid rows into shards of about `size` `members`; return the shards and their count."""
    valid = vectors.filter(_VALID_VECTOR_FILTER).selectExpr(
        "bigint(vec_id) AS vec_id", "embedding"
    )
    shard_count = max(ceil(valid.count() / size), 1)
    shard_id = pmod(xxhash64("vec_id", "embedding"), lit(shard_count)).alias("bundle")
    groups = valid.groupBy(shard_id, F.size("embedding").alias("dimension"))
    return (
        groups.agg(collect_set(struct("vec_id", "embedding")).alias("members")),
        shard_count,
    )


def _unpack_shard(members: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's ids and vectors, scaled losslessly by powers of two to avoid overflow."""
    ids, vectors = members.values.flatten()
    vectors = vectors.flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return ids.to_numpy(), np.ldexp(vectors, -exponents)


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / _l2_norms(vectors)[:, None]


def _build_shard_indexes(
    batches: Iterable[pa.RecordBatch], degree: int, beam: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            ids, vectors = _unpack_shard(row["members"])
            vectors, nodes = np.unique(vectors, axis=0, return_inverse=True)
            # Use a deterministic seed so that a retried task builds the same graph.
            permutation = np.random.default_rng(len(vectors)).permutation(len(vectors))
            vectors = vectors[permutation]
            nodes = np.argsort(permutation)[nodes]
            sort_order = np.lexsort((ids, nodes))
            id_offsets = np.searchsorted(nodes[sort_order], np.arange(len(vectors) + 1))
            arrays = {
                "vectors": vectors.ravel(),
                "neighbours": HnswGraph.build(
                    _l2_normalize(vectors), degree, beam
                ).flat_neighbours(),
                "vec_ids": ids[sort_order],
                "first_ids": id_offsets.astype(np.int32),
            }
            metadata = {
                "shard": pa.array([row["bundle"]]),
                "dimension": pa.array([row["dimension"]]),
                "degree": pa.array([degree], pa.int32()),
            }
            list_cols = {
                name: list_array(values, [len(values)])
                for name, values in arrays.items()
            }
            yield pa.record_batch(metadata | list_cols)


def _search_shards(
    batches: Iterable[pa.RecordBatch], k: int, beam: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            query_ids, queries = _unpack_shard(row["members"])
            vectors, neighbours, vec_ids, id_offsets = (
                row[name].values.to_numpy()
                for name in ("vectors", "neighbours", "vec_ids", "first_ids")
            )
            vectors = vectors.reshape(-1, queries.shape[1])
            graph = HnswGraph.from_flat(
                _l2_normalize(vectors), neighbours, row["degree"].as_py()
            )
            # Over-fetch candidates for exact rescoring, in case rounding has changed their order.
            candidates = graph.search(_l2_normalize(queries), beam)[:, : 3 * (k + 1)]
            hits = []
            for column in candidates.T:
                query_indices = np.flatnonzero(column != NO_NODE)
                nodes = column[query_indices]
                query_vecs = queries[query_indices]
                node_vecs = vectors[nodes]
                scores = (query_vecs * node_vecs).sum(axis=1) / (
                    _l2_norms(query_vecs) * _l2_norms(node_vecs)
                )
                # A node's ids all tie, so take the lowest k, plus one in case the query's is there.
                positions = id_offsets[nodes, None] + np.arange(k + 1)
                rows, columns = np.nonzero(positions < id_offsets[nodes + 1, None])
                hits.append(
                    (
                        query_ids[query_indices[rows]],
                        vec_ids[positions[rows, columns]],
                        scores[rows],
                    )
                )
            yield _top_k_hits(*map(np.concatenate, zip(*hits)), k)


def _top_k_hits(query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int):
    hits = pa.table({"query_id": query_ids, "vec_id": vec_ids, "score": scores})
    pairs = hits.filter(query_ids != vec_ids).group_by(
        ["query_id", "vec_id"], use_threads=False
    )
    best_hits = pairs.aggregate([("score", "max")]).rename_columns(hits.column_names)
    sort_keys = {"query_id": "ascending", "score": "descending", "vec_id": "ascending"}
    best_hits = best_hits.sort_by(list(sort_keys.items()))
    ranks = np.arange(len(best_hits)) - group_start_indices(
        best_hits["query_id"].to_numpy()
    )
    return pa.record_batch(
        {name: best_hits[name].to_numpy()[ranks < k] for name in hits.column_names}
    )
