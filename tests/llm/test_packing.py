"""Test that sequence packing preserves every document's token IDs with little padding."""

import zlib
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import edge_case_texts, create_corpus_df, prose, read_table_rows
from tests.support import group_records, collect_records
from tickloom.llm import packing, queries
from tickloom.llm.vocabulary import resolve_tokenizer_path


def pack(spark, rows, **rules):
    tokenizer_path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    return packing.pack_documents(
        create_corpus_df(spark, rows), tokenizer_path, packing.PackingRules(1, **rules)
    )


def assert_exact_cover(pieces, rows, capacity):
    """Assert that the pieces cover every token exactly once, and return the mean fill ratio."""
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    )
    pieces_by_doc = group_records(pieces, ["doc_id"], ["start"])
    assert len(pieces_by_doc) == len(rows)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        start = 0
        for piece in pieces_by_doc[doc_id,]:
            assert (piece["start"], piece["doc_tokens"]) == (start, len(ids)), ascii(
                text
            )[:300]
            assert piece["ids_crc32"] == zlib.crc32(
                ids[start : start + piece["length"]]
            )
            start += piece["length"]
        assert start == len(ids)
    fill_ratios = []
    for sequence in group_records(pieces, ["sequence_id"], ["offset"]).values():
        end_offsets = np.cumsum([piece["length"] for piece in sequence]).tolist()
        assert [piece["offset"] for piece in sequence] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= capacity
        assert all(piece["length"] > 0 for piece in sequence)
        fill_ratios.append(end_offsets[-1] / capacity)
    return np.mean(fill_ratios)


def pieces_with_checksums(sequences_df):
    return (
        packing.explode_pieces(sequences_df)
        .selectExpr("*", "crc32(ids) AS ids_crc32")
        .toArrow()
    )


def test_query_packs_all_documents_with_high_fill_ratio(spark, market_dir):
    pieces = queries.packed_pieces(spark, market_dir).toArrow()
    rows = read_table_rows(market_dir, "documents", "doc_id", "text")
    assert assert_exact_cover(pieces, rows, 2048) > 0.995


def test_edge_case_token_ids_match_reference_tokenizer(spark):
    rows = list(enumerate(edge_case_texts()))
    assert (
        assert_exact_cover(pieces_with_checksums(pack(spark, rows)), rows, 2048) > 0.99
    )


@pytest.mark.parametrize(
    "open_windows, least_fill", [(1, 0.6), (8, 0.9), (1_000, 0.99)]
)
def test_best_fit_alone_splits_few_documents(spark, open_windows, least_fill):
    rng = Random(10)
    rows = [(doc_id, prose(rng, rng.randrange(25))) for doc_id in range(900)]
    sequences_df = pack(
        spark, rows, capacity=100, open_windows=open_windows, max_padding=100
    )
    pieces = pieces_with_checksums(sequences_df)
    assert assert_exact_cover(pieces, rows, 100) > least_fill
    assert (
        sum(
            len(doc_pieces) > 1
            for doc_pieces in group_records(pieces, ["doc_id"]).values()
        )
        < 40
    )


def test_packs_duplicate_rows_and_null_doc_ids(spark):
    (sequence,) = collect_records(
        pack(spark, [(1, None), (1, None), (None, ""), (2, "")])
    )
    assert (sequence["n_tokens"], sequence["padded_tokens"]) == (4, 4)
    assert sorted(str(piece["doc_id"]) for piece in sequence["pieces"]) == [
        "1",
        "1",
        "2",
        "None",
    ]
    assert (
        collect_records(pack(spark, [(1, ""), (2, ""), (3, "")]))[0]["padded_tokens"]
        == 2048
    )
