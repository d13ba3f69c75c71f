"""Helpers for keying and updating documents while preserving their original columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, struct, xxhash64

# Composite key that distinguishes documents with duplicate or null ids. Sorts by id, nulls last.
DOCUMENT_KEY = ["id_key", "text_key"]


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add the document key and nest the input columns in a `row` struct to avoid name clashes."""
    return docs.select(
        coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("id_key"),
        xxhash64("text").alias("text_key"),
        struct("*").alias("row"),
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace `text`, and recompute `n_chars` if that column exists."""
    updated_df = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated_df
    return updated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
