"""End-to-end corpus pipeline tests and empty-input query tests. All texts are synthetic."""

from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import prose
from tests.llm.test_chat import EVENT_SCHEMA
from tests.support import arrow_table, create_df, group_records
from tickloom.llm import chat, queries
from tickloom.llm.vocabulary import resolve_tokenizer_path


def test_pipeline_applies_all_stages(spark, tmp_path):
    rng = Random(14)
    clean = {doc_id: prose(rng, 120) for doc_id in range(100)}
    toxic = {
        n: f"{prose(rng, 40)} grolb {prose(rng, 40)} grolb" for n in range(100, 130)
    }
    passage = " ".join(clean[1].split()[10:70])
    texts = (
        clean
        | toxic
        | {
            200: clean[0].upper(),
            201: f"{prose(rng, 70)} start {passage} end",
            202: "mail me: someone@example.org today",
            203: None,
            204: "",
        }
    )
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    documents = arrow_table(schema, [(*row, None, None, None) for row in texts.items()])
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in range(20, 125)]
    pq.write_table(documents, tmp_path / "documents.parquet")
    pq.write_table(
        arrow_table("doc_id bigint, toxic int", labels), tmp_path / "labels.parquet"
    )

    pieces_by_doc = group_records(
        corpus_pipeline.run(spark, str(tmp_path)), ["doc_id"], ["start"]
    )
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    )
    decoded_texts = {
        doc_id: tokenizer.decode(
            np.frombuffer(b"".join(p["ids"] for p in pieces), "<u4")[:-1]
        )
        for (doc_id,), pieces in pieces_by_doc.items()
    }
    modified = {
        201: texts[201].replace(f"{passage} ", ""),
        202: "mail me: [EMAIL] today",
        203: "",
    }
    assert decoded_texts == clean | modified


@pytest.fixture(scope="module")
def empty_corpus(market_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "labels", "pages", "embeddings"):
        schema = pq.read_schema(f"{market_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.personal_data_spans,
        queries.page_main_texts,
        queries.repeated_passages,
        queries.nearest_embeddings,
        queries.near_duplicate_groups,
        queries.packed_pieces,
        queries.quality_verdicts,
        queries.token_round_trips,
        queries.toxicity_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_empty_event_log_returns_no_chats(spark):
    assert (
        chat.audit_chats(
            chat.format_chats(create_df(spark, EVENT_SCHEMA, []))
        ).collect()
        == []
    )
