"""Queries that run the operators with production settings on the tables in a data directory.

The directory contains `documents`, `labels`, `pages` and `embeddings`, each as `<name>.parquet`.
For operators with large outputs, the query reports sizes and digests so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tickloom.llm import bpe, nearest, packing, quality, simhash, suffix_dedup, toxicity
from tickloom.llm.main_text import extract_main_text
from tickloom.llm.pii.candidates import CANDIDATE_GENERATORS, PII_KINDS
from tickloom.llm.pii.model import starter_model
from tickloom.llm.pii.redaction import detect_pii
from tickloom.llm.vocabulary import resolve_tokenizer_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_RULES = packing.PackingRules(end_id=1, capacity=2048)
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of document ids held out to evaluate the toxicity model."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def build_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout set."""
    labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.train_toxicity(read_table(spark, data_dir, "documents"), labels_df)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule-based PII span counts and digest, and a list of all its spans."""
    spans_df = detect_pii(
        read_table(spark, data_dir, "documents"), starter_model(spark)
    )
    rule_spans = F.filter("spans", lambda span: span.by_rule)

    def count_rule_spans(kind: str) -> Column:
        matching_spans = F.filter(rule_spans, lambda span: span.kind == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    def to_sortable_struct(span: Column) -> Column:
        label = concat_ws(":", span.kind, span.start, span.end).alias("label")
        return struct(array_position(lit(PII_KINDS), span.kind), span.start, label)

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(transform(spans, to_sortable_struct)).label, ",")

    return spans_df.select(
        "doc_id",
        *(
            count_rule_spans(generator.kind)
            for generator in CANDIDATE_GENERATORS
            if generator.rule
        ),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of 50 or more words from documents, keeping the first occurrence."""
    return suffix_dedup.trim_duplicate_spans(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding, excluding self-matches."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return nearest.search_index(
        nearest.build_index(vectors_df), vectors_df.filter("vec_id % 50 = 0"), k=5
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate cluster."""
    clusters_df = simhash.cluster_by_simhash(read_table(spark, data_dir, "documents"))
    return clusters_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    sequences_df = packing.pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_RULES
    )
    return packing.explode_pieces(sequences_df).select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32")),
        *("doc_tokens", "sequence_id", "offset"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, perplexity and quality filter decision."""
    return quality.evaluate_quality(read_table(spark, data_dir, "documents"))


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is in the holdout set."""
    score = build_toxicity_model(spark, data_dir).score()
    docs = read_table(spark, data_dir, "documents")
    scored_df = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))
