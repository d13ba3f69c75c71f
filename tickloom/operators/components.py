"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge list never
grows, and the number of iterations is roughly logarithmic in the path length.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tickloom.functions.columns import named
from tickloom.operators.lookup import LookupTable
from tickloom.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges with `node` > `root` to one edge per `node`, to its component's minimum node."""
    edges = materialize(edges)
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node has at most one root and no root points to another root."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, false, root, 0, true) AS (node, roots, is_root)"
    )
    return (
        endpoints.groupBy("node")
        .agg(*named(unsettled="sum(roots) + int(max(is_root)) > 1"))
        .filter("unsettled")
        .isEmpty()
    )


def _min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*named(least_root="min(root)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = LookupTable(
        _min_roots(edges).withColumnRenamed("node", "root"), ["root"]
    )
    new_edges = min_roots.join(edges, "left").selectExpr(
        "node", "coalesce(least_root, root) AS root"
    )
    return new_edges.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = LookupTable(_min_roots(edges), ["node"]).join(edges)
    new_edges = joined.selectExpr(
        "IF(root = least_root, node, root) AS node", "least_root AS root"
    )
    return new_edges.distinct()


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Reduce a task's local edges by union-find, returning each node's minimum connected index."""
    while (unmerged := roots[src] != roots[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        src_roots, dst_roots = roots[src], roots[dst]
        roots = roots.copy()
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
