"""Test substring deduplication against a brute-force sliding-window reference."""

import re
from random import Random

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    get_query_plan,
    prose,
    read_table_rows,
)
from tests.support import assert_same_rows, collect_records
from tickloom.llm import queries, suffix_dedup


def reference_suffix_dedup(rows, window_size):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        matches = list(re.finditer(r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D]*", text or ""))
        words, removed_indices = [match[1] for match in matches], set()
        for start in range(len(words) - window_size + 1):
            window_hash = hash(tuple(words[start : start + window_size]))
            if window_hash in seen:
                removed_indices.update(range(start, start + window_size))
            seen.add(window_hash)
        retained_text = "".join(
            match[0]
            for index, match in enumerate(matches)
            if index not in removed_indices
        )
        trimmed_text = text[: matches[0].start()] + retained_text if matches else text
        results[doc_id, text] = (doc_id, trimmed_text, len(removed_indices))
    return [results[row] for row in rows]


def test_query_matches_brute_force_reference(spark, market_dir):
    expected = reference_suffix_dedup(
        read_table_rows(market_dir, "documents", "doc_id", "text"), 50
    )
    assert (
        0 < sum(removed_words > 0 for *_, removed_words in expected) < len(expected) / 2
    )
    assert_same_rows(
        queries.repeated_passages(spark, market_dir).drop("spans"), expected
    )


@pytest.mark.parametrize(
    "length, seed, slice_suffixes", [(12, 3, 2_000), (12, 4, 5), (10, 10, 3)]
)
def test_trims_overlapping_duplicates_regardless_of_slice_size(
    spark, monkeypatch, length, seed, slice_suffixes
):
    monkeypatch.setattr(suffix_dedup, "SLICE_SUFFIXES", slice_suffixes)
    rng = Random(seed)
    rows = [(n, " ".join(rng.choices("aé", k=rng.randrange(60)))) for n in range(80)]
    rows += [rows[7], (None, rows[9][1]), (99, "again " * 300), *EDGE_CASE_ROWS]
    trimmed_df = suffix_dedup.trim_duplicate_spans(
        create_corpus_df(spark, rows), length, seed
    )
    assert_same_rows(trimmed_df.drop("spans"), reference_suffix_dedup(rows, length))


def test_minimum_span_is_fifty_words_even_in_long_documents(spark):
    rng = Random(2)
    passage = prose(rng, 50)
    long_text = prose(rng, 150_000)
    short_passage = passage.rsplit(" ", 1)[0]
    rows = [
        (1, f"a {passage} b"),
        (2, f"é😀 {long_text}\n{passage}\nc"),
        (3, f"d {short_passage} e"),
    ]
    results = {
        row["doc_id"]: row
        for row in collect_records(
            suffix_dedup.trim_duplicate_spans(create_corpus_df(spark, rows))
        )
    }
    assert [results[doc_id]["removed_words"] for doc_id in (1, 2, 3)] == [0, 50, 0]
    assert results[2]["text"] == f"é😀 {long_text}\nc"
    assert [
        rows[1][1][span["start"] : span["end"]] for span in results[2]["spans"]
    ] == [passage]


def test_dedup_preserves_schema_and_drops_only_fully_trimmed_documents(spark):
    passage = prose(Random(3), 60)
    texts = [passage, f" {passage}", f"own {passage}", None, ""]
    rows = [(doc_id, text, 1) for doc_id, text in enumerate(texts, 1)]
    docs = create_corpus_df(spark, rows, "doc_id bigint, text string, n_chars bigint")
    deduped_df = suffix_dedup.deduplicate_substrings(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [(1, passage, len(passage)), (3, "own ", 4), (4, None, None), (5, "", 0)]
    assert_same_rows(deduped_df.select("doc_id", "text", "n_chars"), expected)


def test_texts_are_shuffled_once(spark, market_dir, capsys):
    deduped_df = suffix_dedup.deduplicate_substrings(
        queries.read_table(spark, market_dir, "documents")
    )
    deduped_df.collect()
    assert "ReusedExchange" in get_query_plan(deduped_df, capsys)
