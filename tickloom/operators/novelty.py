"""Deduplication of incoming records against existing ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions.columns import named


def find_new_records(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return one row per incoming key absent from `existing`, with aggregates over its rows.

    Key comparison is null-safe. A single aggregation replaces the distinct and the anti join, so
    both sides are shuffled once, after map-side deduplication.
    """
    combined = incoming.selectExpr("*", "false AS is_stored").unionByName(
        existing.selectExpr(*keys, "true AS is_stored"), allowMissingColumns=True
    )
    grouped = combined.groupBy(*keys).agg(
        *named(**aggregates, is_stored="max(is_stored)")
    )
    return grouped.filter("NOT is_stored").drop("is_stored")
