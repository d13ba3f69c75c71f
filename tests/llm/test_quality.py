"""Test quality rules against the reference SQL, labels and injected low-quality documents."""

import string
from importlib import resources
from random import Random

import duckdb
import pyarrow.parquet as pq

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    create_corpus_df,
    prose,
    read_table_rows,
)
from tests.support import arrow_table, assert_same_rows, collect_records, collect_tuples
from tickloom.llm import quality, queries

BASE_COLUMNS = ["doc_id", *quality.STATISTICS, "base_failed"]


def compute_reference_statistics(documents):
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        sql = (
            resources.files("tickloom.llm") / "sql" / "text_statistics.sql"
        ).read_text()
        return collect_tuples(connection.sql(sql).to_arrow_table())


def test_query_keeps_high_quality_and_rejects_low_quality_documents(spark, market_dir):
    results = queries.quality_verdicts(spark, market_dir).toArrow()
    documents = pq.read_table(f"{market_dir}/documents.parquet")
    assert_same_rows(
        results.select(BASE_COLUMNS), compute_reference_statistics(documents)
    )

    labels = dict(read_table_rows(market_dir, "labels", "doc_id", "quality"))
    kept_by_label = {0: [], 1: []}
    for row in collect_records(results):
        assert not (row["base_failed"] and row["kept"])
        if not row["base_failed"] and row["doc_id"] in labels:
            kept_by_label[labels[row["doc_id"]]].append(row["kept"])
    assert sum(kept_by_label[1]) > 0.97 * len(kept_by_label[1])
    assert sum(kept_by_label[0]) < 0.6 * len(kept_by_label[0])


def test_applies_upper_and_lower_perplexity_thresholds_per_language(spark):
    rng = Random(5)

    def generate_noise(num_words):
        return " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(num_words)
        )

    low_perplexity_text = " ".join(
        rng.choices(["ka", "lo", "mi", "ne", "ru", "or", "pe"], k=200)
    )
    rows = [
        *((doc_id, prose(rng, 200), "prose") for doc_id in range(60)),
        *((doc_id, generate_noise(200), None) for doc_id in range(60, 120)),
        (120, generate_noise(200), "prose"),
        (121, low_perplexity_text, "prose"),
        (122, "a line of five words\n \n" * 30_000, "prose"),
        *((doc_id, text, "odd") for doc_id, text in EDGE_CASE_ROWS),
    ]
    schema = f"{DOCUMENT_SCHEMA}, lang string"
    rules = quality.QualityRules(order=3, deviations=4)
    results = quality.evaluate_quality(
        create_corpus_df(spark, rows, schema), rules
    ).toArrow()
    assert_same_rows(
        results.select(BASE_COLUMNS),
        compute_reference_statistics(arrow_table(schema, rows)),
    )
    reasons = {
        row["doc_id"]: row["reason"]
        for row in collect_records(results)
        if not row["kept"]
    }
    expected_reasons = {
        120: "high_perplexity",
        121: "low_perplexity",
        122: "repetitive",
    }
    assert reasons == expected_reasons | {
        doc_id: "too_short" for doc_id, _ in EDGE_CASE_ROWS
    }
