"""Test the backtracking BPE encoder and the decoder against the `tokenizers` library."""

from hashlib import sha256
from random import Random

import pytest
from tokenizers import Tokenizer

from tests.llm.support import edge_case_texts, create_corpus_df, read_table_rows
from tests.support import assert_same_rows, collect_records, collect_tuples
from tickloom.llm import bpe, queries
from tickloom.llm.vocabulary import Vocabulary, to_byte_level, resolve_tokenizer_path

TOKENIZER_FILES = [queries.WORD_TOKENIZER, queries.PACKING_TOKENIZER]


def load_reference_tokenizer(name):
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))


def round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_query_matches_reference_tokenizer(spark, market_dir):
    tokenizer = load_reference_tokenizer(queries.WORD_TOKENIZER)
    expected = []
    for doc_id, text in read_table_rows(market_dir, "documents", "doc_id", "text"):
        ids, decoded = round_trip(tokenizer, text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), decoded)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.token_round_trips(spark, market_dir), expected)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_texts_match_reference_tokenizer(spark, name):
    rows = list(enumerate(edge_case_texts()))
    tokenizer = load_reference_tokenizer(name)
    docs = create_corpus_df(spark, [*rows, rows[5]])
    actual = collect_records(
        bpe.encode_documents(docs, resolve_tokenizer_path(name), round_trip=True)
    )
    assert len(actual) == len(rows) + 1
    for row in actual:
        text = rows[row["doc_id"]][1]
        assert (row["ids"], row["decoded"]) == round_trip(tokenizer, text), ascii(text)[
            :300
        ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encodes_words_that_require_backtracking(spark, name):
    vocabulary = Vocabulary.load(spark, resolve_tokenizer_path(name))
    rng = Random(7)
    encoder = bpe.WordEncoder(vocabulary.spec["model"])
    reference_model = load_reference_tokenizer(name).model
    for alphabet in ["a", "ab", "ha", "!.-", "0", "etaoins", "éa😀"] * 1_500:
        word = to_byte_level("".join(rng.choices(alphabet, k=rng.randrange(1, 40))))
        assert encoder.encode(word) == [
            token.id for token in reference_model.tokenize(word)
        ], word


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_decode_handles_random_null_and_invalid_ids(spark, name):
    ids = Random(8).choices(range(400), k=300)
    rows = [(1, ids), (2, None), (3, []), (4, [None, -1, 10**6, 70])]
    ids_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    decode = load_reference_tokenizer(name).decode
    expected = {1: decode(ids), 2: "", 3: "", 4: decode([70])}
    assert (
        dict(collect_tuples(bpe.decode_documents(ids_df, resolve_tokenizer_path(name))))
        == expected
    )


def test_rejects_unsupported_tokenizer_models(spark, tmp_path):
    (tmp_path / "other.json").write_text(
        '{"model": {"type": "WordPiece"}, "pre_tokenizer": null}'
    )
    with pytest.raises(ValueError, match="byte-level BPE"):
        Vocabulary.load(spark, tmp_path / "other.json")
