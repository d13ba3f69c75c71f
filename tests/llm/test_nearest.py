"""Test sharded HNSW search against brute-force nearest neighbour search."""

from math import inf, nan

import numpy as np
import pytest

from tests.llm.support import read_table_rows, with_conflicting_columns
from tests.support import assert_same_rows, collect_tuples
from tickloom.llm import nearest, queries
from tickloom.llm.hnsw import NO_NODE, HnswGraph


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return with_conflicting_columns(df)


def exact_neighbours(rows, query_ids, k=5):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], float)
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    neighbours = []
    for query_idx in np.flatnonzero(np.isin(ids, query_ids)):
        scores = (vectors * vectors[query_idx]).sum(axis=1) / (norms * norms[query_idx])
        top_k = [
            idx for idx in np.lexsort((ids, -scores))[: k + 1] if idx != query_idx
        ][:k]
        neighbours += [
            (ids[query_idx], rank, ids[idx], scores[idx])
            for rank, idx in enumerate(top_k, 1)
        ]
    return neighbours


def recall(actual, expected):
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in expected}
    hits = [
        (score, scores[query_id, vec_id])
        for query_id, _, vec_id, score in actual
        if (query_id, vec_id) in scores
    ]
    assert len(actual) == len(expected) and all(
        a == pytest.approx(b, abs=1e-14) for a, b in hits
    )
    return len(hits) / len(expected)


def test_query_meets_recall_threshold(spark, large_dir):
    rows = read_table_rows(large_dir, "embeddings", "vec_id", "embedding")
    expected = exact_neighbours(
        rows, [vec_id for vec_id, _ in rows if vec_id % 50 == 0]
    )
    assert (
        recall(collect_tuples(queries.nearest_embeddings(spark, large_dir)), expected)
        >= 0.97
    )


def test_recall_on_full_shard_of_random_vectors():
    vectors = np.random.default_rng(1).normal(size=(5_200, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index_vectors = vectors[:5_000]
    query_vectors = vectors[5_000:]
    graph = HnswGraph.build(index_vectors, degree=16, beam=64)
    assert [layer.shape for layer in graph.layers] == [(5_000, 32), (312, 16), (19, 16)]
    assert len(np.setdiff1d(graph.layers[0], [NO_NODE])) == len(index_vectors)
    actual = HnswGraph.from_flat(index_vectors, graph.flat_neighbours(), 16).search(
        query_vectors, beam=96
    )[:, :5]
    expected = np.argsort(-query_vectors @ index_vectors.T, axis=1)[:, :5]
    assert (actual[:, :, None] == expected[:, None, :]).any(axis=2).mean() >= 0.95


def test_recall_across_shards_and_blocks_with_duplicates_and_dense_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 30)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1_500, 16))
    vectors[::3] = vectors[0]
    vectors[1::6] = vectors[1] + 1e-4 * rng.normal(size=(250, 16))
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = embeddings(spark, rows)
    index_df = nearest.build_index(embeddings_df, shard_size=400)
    assert index_df.selectExpr("count(*)", "sum(size(vec_ids))").first() == (4, 1_500)
    actual = collect_tuples(
        nearest.search_index(index_df, embeddings_df.filter("vec_id % 20 = 0"))
    )
    assert recall(actual, exact_neighbours(rows, range(0, 1_500, 20))) >= 0.97
    assert [vec_id for query_id, _, vec_id, _ in sorted(actual) if query_id == 0] == [
        3,
        6,
        9,
        12,
        15,
    ]


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    valid_rows = [(1, [1.0, 0.0]), (4, [1.0, 1.0]), (3, [1.0, -1.0]), (2, [-3.0, 0.0])]
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [-inf, 1.0]]
    edge_case_rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 0.0]),
        valid_rows[1],
        (20, [1e300, 1e300, 1.0]),
    ]
    embeddings_df = embeddings(spark, valid_rows + edge_case_rows)
    actual_df = nearest.search_index(nearest.build_index(embeddings_df), embeddings_df)
    assert_same_rows(actual_df, exact_neighbours(valid_rows, [1, 2, 3, 4]))
