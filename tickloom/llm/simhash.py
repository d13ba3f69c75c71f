"""Near-duplicate detection by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints within a Hamming radius share a variant that is within half the radius of both.
Each distinct fingerprint therefore emits all such variants (2,081 for a radius of 4), equal
variants are grouped, and colliding fingerprints are verified and connected by edges.

Variants are shuffled by a bucket key made of their low bits (the `route` column). A fingerprint's
variants in the same bucket go to the same task, so they are shuffled as one row and expanded there.
Key length grows with the corpus, and skewed buckets are split until their variants fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, lit, struct
from xxhash import xxh64_intdigest

from tickloom.llm.batches import map_texts
from tickloom.llm.documents import DOCUMENT_KEY, with_document_key
from tickloom.llm.words import HASH_MULTIPLIER, group_start_indices
from tickloom.operators.components import connected_components, merge_roots
from tickloom.operators.lookup import LookupTable
from tickloom.session import shuffle_partitions
from tickloom.sources.scratch import materialize

SHINGLE_SEED = 42
# Maximum number of variants a task expands at once. Affects the query plan, never the result.
ROUTE_VARIANTS = 1 << 21
_STEP_BITS = 4


def fingerprint(shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of `text` as a signed long.

    ASCII letters are lowercased, and each shingle of `shingle_words` words is hashed with XXH64.
    Each bit is a majority vote over the hashes, with ties set to zero. Shorter texts form a single
    shingle, and texts without words have fingerprint zero.
    """

    def hash_batch(texts: list[bytes]) -> np.ndarray:
        return np.frombuffer(
            b"".join(_simhash(text, shingle_words) for text in texts), np.int64
        )

    return map_texts(hash_batch, pa.int64())


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its cluster's minimum id).

    Clusters are connected components, with edges between fingerprints that differ in at most
    `max_distance` bits. Duplicate rows are preserved, all texts without words share one cluster,
    and a cluster with only null ids has a null `component_id`.
    """
    fingerprints_df = _with_fingerprints(docs, shingle_words)
    members_df = _cluster_fingerprints(fingerprints_df, max_distance)
    clusters_df = members_df.groupBy("root").agg(
        F.min("first").doc_id.alias("component_id")
    )
    # Materialize both sides so AQE can split the skewed partition of a large cluster.
    components_df = members_df.join(
        materialize(clusters_df).hint("merge"), "root"
    ).drop("root", "first")
    joined_df = fingerprints_df.join(
        materialize(components_df).hint("merge"), "fingerprint"
    )
    return joined_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per cluster, with the minimum `doc_id`, preserving all columns."""
    members_df = _cluster_fingerprints(
        _with_fingerprints(docs, shingle_words), max_distance
    )
    representatives_df = (
        members_df.groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    )
    distinct_df = with_document_key(docs).dropDuplicates(DOCUMENT_KEY)
    return distinct_df.join(representatives_df, DOCUMENT_KEY, "semi").select("row.*")


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return edges (`node`, smaller `root`) connecting distinct fingerprints within `max_distance`."""
    half = (max_distance + 1) // 2
    by_bucket = _assign_buckets(fingerprints_df, half).groupBy("bits", "route")
    buckets_df = by_bucket.agg(collect_list("fingerprint").alias("fingerprints"))
    find_edges = partial(_collision_edges, half=half, max_distance=max_distance)
    return buckets_df.mapInArrow(find_edges, "node long, root long").distinct()


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = [
        xxh64_intdigest(shingle, SHINGLE_SEED) for shingle in map(b" ".join, shingles)
    ]
    bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8)).reshape(-1, 64)
    return np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2).tobytes()


def _with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    keyed_df = with_document_key(docs).select(*DOCUMENT_KEY, "row.doc_id", "row.text")
    return materialize(
        keyed_df.withColumn("fingerprint", fingerprint(shingle_words)).drop("text")
    )


def _cluster_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint with its `first` document and `root` (the cluster minimum)."""
    first_doc = F.min(struct(*DOCUMENT_KEY, "doc_id")).alias("first")
    distinct_df = materialize(fingerprints_df.groupBy("fingerprint").agg(first_doc))
    roots_df = connected_components(
        find_near_duplicate_edges(distinct_df.select("fingerprint"), max_distance)
    )
    members_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return materialize(members_df.withColumn("root", coalesce("root", "fingerprint")))


def _hamming_ball_size(num_bits: int, radius: int) -> int:
    return sum(comb(num_bits, flips) for flips in range(radius + 1))


def _hamming_ball_masks(positions: range, radius: int) -> np.ndarray:
    """Return all bitmasks with at most `radius` of the given bit positions set."""
    bit_subsets = (
        bits for flips in range(radius + 1) for bits in combinations(positions, flips)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_subsets], np.uint64)


def _assign_buckets(fingerprints_df: DataFrame, half: int) -> DataFrame:
    """Return one row per fingerprint and bucket that contains any of its variants."""
    num_variants = fingerprints_df.count() * _hamming_ball_size(64, half)
    rows = fingerprints_df.repartition(
        shuffle_partitions(fingerprints_df.sparkSession), "fingerprint"
    )
    rows = rows.selectExpr("fingerprint", "0L AS route", f"{half} AS spare_flips")
    # Keep the average bucket size well below the limit, so that only dense clusters exceed it.
    key_bits, target_bits = 0, max(
        (8 * num_variants // ROUTE_VARIANTS).bit_length(), 2 * _STEP_BITS
    )
    assigned_dfs = []
    while True:
        rows, key_bits = (
            _extend_bucket_keys(rows, range(key_bits, target_bits), half),
            target_bits,
        )
        ball_sizes = lit(
            [_hamming_ball_size(64 - key_bits, radius) for radius in range(half + 1)]
        )
        bucket_sizes_df = rows.groupBy("route").agg(
            F.sum(ball_sizes[col("spare_flips")]).alias("load")
        )
        skewed_keys_df = bucket_sizes_df.filter(col("load") > ROUTE_VARIANTS).select(
            "route"
        )
        if key_bits == 64 or skewed_keys_df.isEmpty():
            return reduce(
                DataFrame.unionByName,
                assigned_dfs,
                rows.withColumn("bits", lit(key_bits)),
            )
        lookup = LookupTable(materialize(skewed_keys_df), ["route"])
        assigned_dfs.append(lookup.join(rows, "anti").withColumn("bits", lit(key_bits)))
        rows = materialize(lookup.join(rows, "semi"))
        target_bits = min(key_bits + 4 * _STEP_BITS, 64)


def _extend_bucket_keys(rows: DataFrame, positions: range, half: int) -> DataFrame:
    """Extend bucket keys with the given bits, emitting every flip pattern `spare_flips` allows."""
    for start in range(0, len(positions), _STEP_BITS):
        bit_range = positions[start : start + _STEP_BITS]
        balls = (
            _hamming_ball_masks(bit_range, radius).view(np.int64)
            for radius in range(half + 1)
        )
        flip_masks = ", ".join(
            f"array({', '.join(f'{mask}L' for mask in ball)})" for ball in balls
        )
        fingerprint_bits = (
            f"fingerprint & shiftleft({(1 << len(bit_range)) - 1}L, {bit_range.start})"
        )
        rows = rows.selectExpr(
            "*", f"explode(array({flip_masks})[spare_flips]) AS flip"
        ).selectExpr(
            "fingerprint",
            f"route | (({fingerprint_bits}) ^ flip) AS route",
            "spare_flips - bit_count(flip) AS spare_flips",
        )
    return rows


def _collision_edges(
    batches: Iterable[pa.RecordBatch], half: int, max_distance: int
) -> Iterator[pa.RecordBatch]:
    mask_cache = {}
    for batch in batches:
        bucket_keys = batch["route"].to_numpy().view(np.uint64)
        for key_bits, bucket_key, members in zip(
            batch["bits"].to_pylist(), bucket_keys, batch["fingerprints"]
        ):
            if key_bits not in mask_cache:
                mask_cache[key_bits] = [
                    _hamming_ball_masks(range(key_bits, 64), half - flips)
                    for flips in range(half + 1)
                ]
            nodes = np.sort(members.values.to_numpy())
            fingerprints = nodes.view(np.uint64)
            flipped = (fingerprints ^ bucket_key) & np.uint64((1 << key_bits) - 1)
            variants, source_indices = _expand_variants(
                fingerprints ^ flipped, np.bitwise_count(flipped), mask_cache[key_bits]
            )
            left, right = _find_colliding_pairs(fingerprints, variants, source_indices)
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            roots = nodes[
                merge_roots(np.arange(len(nodes)), left[is_match], right[is_match])
            ]
            if (is_non_root := roots != nodes).any():
                yield pa.record_batch(
                    {"node": nodes[is_non_root], "root": roots[is_non_root]}
                )


def _expand_variants(
    centres: np.ndarray, flip_counts: np.ndarray, masks_by_flip_count: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return all variants in one bucket and the index of each variant's source fingerprint."""
    variants, source_indices = [], []
    for flip_count, masks in enumerate(masks_by_flip_count):
        indices = np.flatnonzero(flip_counts == flip_count).astype(np.int32)
        variants.append((centres[indices, None] ^ masks).ravel())
        source_indices.append(np.repeat(indices, len(masks)))
    return np.concatenate(variants), np.concatenate(source_indices)


def _find_colliding_pairs(
    fingerprints: np.ndarray, variants: np.ndarray, source_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct index pairs linking each source of a variant to that variant's nearest source.

    Any two fingerprints within the radius also share a variant whose nearest source is within the
    radius of both, so these star graphs yield the same connected components as all pairs would.
    """
    candidates = _find_duplicate_candidates(variants)
    variants = variants[candidates]
    source_indices = source_indices[candidates].astype(np.int64)
    order = np.lexsort(
        (
            source_indices,
            np.bitwise_count(variants ^ fingerprints[source_indices]),
            variants,
        )
    )
    source_indices = source_indices[order]
    pairs = np.unique(
        source_indices[group_start_indices(variants[order])] * len(fingerprints)
        + source_indices
    )
    return np.divmod(pairs, len(fingerprints))


def _find_duplicate_candidates(values: np.ndarray) -> np.ndarray:
    """Return a superset of the indices of all duplicate values, using a single in-place sort."""
    index_mask = np.uint64((1 << len(values).bit_length()) - 1)
    sort_keys = values * HASH_MULTIPLIER
    sort_keys ^= sort_keys >> np.uint64(32)
    sort_keys *= HASH_MULTIPLIER
    sort_keys &= ~index_mask
    sort_keys |= np.arange(len(values), dtype=np.uint64)
    sort_keys.sort()
    collisions = np.flatnonzero((sort_keys[1:] ^ sort_keys[:-1]) <= index_mask)
    return (sort_keys[np.union1d(collisions, collisions + 1)] & index_mask).astype(
        np.int64
    )
