"""Test SimHash clustering against a brute-force all-pairs reference."""

import re
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import EDGE_CASE_ROWS, create_corpus_df, prose, read_table_rows
from tests.support import assert_same_rows, create_df, collect_tuples
from tickloom.llm import queries, simhash


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - 3, 1) if words else 0)
    shingles = (" ".join(words[start : start + 4]).encode() for start in starts)
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], "u8")
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def reference_cluster_roots(fingerprints, max_distance):
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return reference_connected_components(fingerprints, edges)


def reference_duplicate_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    roots = reference_cluster_roots({value for _, value in fingerprints}, 4)
    min_id_by_root = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        min_id_by_root.setdefault(roots[value], doc_id)
    return [
        (doc_id, value, min_id_by_root.get(roots[value]))
        for doc_id, value in fingerprints
    ]


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    words, edit_chain = prose(rng, 600).split(), []
    for doc_id in range(40, 0, -1):
        words[rng.randrange(600)] = f"edit{doc_id}"
        edit_chain.append((doc_id, " ".join(words)))
    duplicates = [
        (doc_id, "Same TEXT " * 3 + " " * doc_id) for doc_id in range(100, 140)
    ]
    return [*edit_chain, *duplicates, (200, prose(rng, 70_000)), *EDGE_CASE_ROWS]


def test_query_matches_all_pairs_reference(spark, market_dir):
    expected = reference_duplicate_groups(
        read_table_rows(market_dir, "documents", "doc_id", "text")
    )
    expected_hex = [
        (doc_id, f"{value:016x}", component) for doc_id, value, component in expected
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, market_dir), expected_hex)


def test_clusters_edit_chains_duplicates_and_edge_cases(spark, rows):
    actual = collect_tuples(simhash.cluster_by_simhash(create_corpus_df(spark, rows)))
    assert_same_rows(
        [(doc_id, value % 2**64, component) for doc_id, value, component in actual],
        reference_duplicate_groups(rows),
    )


def test_keeps_exactly_one_row_per_cluster(spark, rows):
    docs = create_corpus_df(spark, rows)
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = {
        row
        for row, (doc_id, _, min_id) in zip(rows, reference_duplicate_groups(rows))
        if doc_id == min_id
    }
    assert_same_rows(deduped_df.select("doc_id", "text"), list(expected))


@pytest.mark.parametrize(
    "distance, route_variants", [(4, 20_000), (3, 1 << 21), (1, 1 << 21)]
)
def test_edges_preserve_components_at_max_distance_and_under_skew(
    spark, monkeypatch, distance, route_variants
):
    monkeypatch.setattr(simhash, "ROUTE_VARIANTS", route_variants)
    rng = Random(distance)

    def flip_bits(value, num_flips, bits=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(bits, num_flips))

    centres = [rng.getrandbits(64) for _ in range(90)]
    neighbours = [
        flip_bits(centre, 1 + index % 6) for index, centre in enumerate(centres)
    ]
    skewed_values = [
        flip_bits(0, rng.randrange(2, 7), range(20, 64)) for _ in range(120)
    ]
    fingerprints = set(
        np.array([*centres, *neighbours, *skewed_values], "u8").view("i8").tolist()
    )
    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(value,) for value in fingerprints]
    )
    edges = collect_tuples(simhash.find_near_duplicate_edges(fingerprints_df, distance))
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_cluster_roots(fingerprints, distance)
