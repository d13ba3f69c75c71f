"""Test CLI commands chained through their saved outputs. All texts and addresses are synthetic."""

import pyarrow.parquet as pq
import pytest

from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_ROWS
from tests.support import assert_same_rows
from tickloom.llm import queries
from tickloom.llm.cli import COMMANDS, main
from tickloom.llm.pii.candidates import PII_KINDS
from tickloom.llm.pii.model import PiiModel
from tickloom.llm.vocabulary import resolve_tokenizer_path


@pytest.fixture
def run(spark, tmp_path):
    def run_command(name, *args, **paths):
        path_args = [f"--{option}={tmp_path / path}" for option, path in paths.items()]
        assert main([name, *args, *path_args]) == 0
        return pq.read_table(tmp_path / paths["output"]) if "output" in paths else None

    return run_command


@pytest.fixture
def store(spark, tmp_path):
    path = str(tmp_path / "rows")
    return (
        lambda schema, rows: spark.createDataFrame(rows, schema)
        .coalesce(2)
        .write.parquet(path)
    )


@pytest.mark.parametrize("name", [command.name for command in COMMANDS])
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert "--input" in capsys.readouterr().out


def test_encode_decode_round_trip(store, run):
    tokenizer_path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    store(DOCUMENT_SCHEMA, EDGE_CASE_ROWS)
    run("encode", input="rows", tokenizer=tokenizer_path, output="ids")
    decoded = run("decode", input="ids", tokenizer=tokenizer_path, output="texts")
    assert_same_rows(decoded, [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS])


def test_search_uses_saved_index(store, run):
    vectors = [(1, [1.0, 0.0]), (2, [9.0, 1.0]), (3, [0.0, 1.0])]
    store("vec_id bigint, embedding array<double>", vectors)
    run("index-embeddings", input="rows", index="index")
    neighbours = run(
        "search-embeddings",
        "--neighbours=1",
        input="rows",
        index="index",
        output="found",
    )
    assert_same_rows(
        neighbours.select(["query_id", "vec_id"]), [(1, 2), (2, 1), (3, 2)]
    )


def test_redaction_uses_saved_model(spark, tmp_path, store, run):
    PiiModel("1D", dict.fromkeys(PII_KINDS, 0.0)).save(spark, str(tmp_path / "wary"))
    store(DOCUMENT_SCHEMA, [(1, "order 2025550143 for jo@example.org")])
    redacted = run("redact", input="rows", model="wary", output="redacted")
    assert_same_rows(redacted, [(1, "order [PHONE] for [EMAIL]")])
