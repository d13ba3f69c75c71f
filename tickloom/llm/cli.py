"""CLI for the LLM operators. Each command reads Parquet and writes a new Parquet directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.cli import run_command
from tickloom.cli.options import Call, Command, command
from tickloom.llm import (
    bpe,
    chat,
    main_text,
    nearest,
    packing,
    quality,
    simhash,
    suffix_dedup,
)
from tickloom.llm.pii import redaction
from tickloom.llm.pii.model import PiiModel, starter_model, train_pii_model
from tickloom.llm.toxicity import ToxicityModel, train_toxicity


def _numeric_option(default: float) -> dict:
    return {"type": type(default), "default": default, "help": "default: %(default)s"}


def _read_parquet(call: Call, option: str = "input") -> DataFrame:
    return call.spark.read.parquet(getattr(call, option))


@command("input", "output")
def extract_text(call: Call) -> None:
    """Extract the main text of web pages."""
    call.deliver(main_text.extract_main_text(_read_parquet(call)))


@command("input", "labels", "model")
def learn_toxicity(call: Call) -> None:
    """Train a toxicity model on labelled documents and save it."""
    train_toxicity(_read_parquet(call), _read_parquet(call, "labels")).save(
        call.spark, call.model
    )


@command("input", "model", "output", threshold=_numeric_option(0.5))
def drop_toxic(call: Call) -> None:
    """Drop documents that a saved model classifies as toxic."""
    call.deliver(
        ToxicityModel.load(call.spark, call.model).drop_toxic(
            _read_parquet(call), call.threshold
        )
    )


@command("input", "output", order=_numeric_option(quality.QualityRules.order))
def judge_quality(call: Call) -> None:
    """Compute quality statistics, perplexity and a keep/drop flag for each document."""
    call.deliver(
        quality.evaluate_quality(
            _read_parquet(call), quality.QualityRules(order=call.order)
        )
    )


@command("input", "output", words=_numeric_option(4), distance=_numeric_option(4))
def drop_near_duplicates(call: Call) -> None:
    """Keep one document from each cluster of near duplicates."""
    call.deliver(
        simhash.drop_near_duplicates(_read_parquet(call), call.words, call.distance)
    )


@command("input", "output", words=_numeric_option(50))
def drop_repeats(call: Call) -> None:
    """Deduplicate passages of at least the given word count, keeping the first occurrence."""
    call.deliver(suffix_dedup.deduplicate_substrings(_read_parquet(call), call.words))


@command("input", "model")
def learn_personal_data(call: Call) -> None:
    """Train a PII detection model on texts with annotated spans and save it."""
    train_pii_model(_read_parquet(call)).save(call.spark, call.model)


@command(
    "input",
    "output",
    model={"help": "folder of a stored model; default: the starter model"},
)
def redact(call: Call) -> None:
    """Redact PII by replacing it with its entity type."""
    model = (
        PiiModel.load(call.spark, call.model)
        if call.model
        else starter_model(call.spark)
    )
    call.deliver(redaction.redact(_read_parquet(call), model))


@command("input", "tokenizer", "output")
def encode(call: Call) -> None:
    """Encode documents as token ids."""
    call.deliver(bpe.encode_documents(_read_parquet(call), call.tokenizer))


@command("input", "tokenizer", "output")
def decode(call: Call) -> None:
    """Decode token ids back into documents."""
    call.deliver(bpe.decode_documents(_read_parquet(call), call.tokenizer))


@command(
    "input",
    "tokenizer",
    "output",
    end={"type": int, "required": True, "help": "the id that ends each document"},
    capacity=_numeric_option(packing.PackingRules.capacity),
)
def pack(call: Call) -> None:
    """Pack documents into training sequences."""
    rules = packing.PackingRules(call.end, call.capacity)
    call.deliver(packing.pack_documents(_read_parquet(call), call.tokenizer, rules))


@command("input", "output")
def format_chats(call: Call) -> None:
    """Convert a chat service's event log into training text with loss spans."""
    call.deliver(chat.format_chats(_read_parquet(call)))


@command("input", "index")
def index_embeddings(call: Call) -> None:
    """Build a nearest-neighbour index and save it."""
    nearest.build_index(_read_parquet(call)).write.parquet(call.index)


@command("input", "index", "output", neighbours=_numeric_option(5))
def search_embeddings(call: Call) -> None:
    """Find each embedding's nearest neighbours in a saved index."""
    call.deliver(
        nearest.search_index(
            _read_parquet(call, "index"), _read_parquet(call), call.neighbours
        )
    )


COMMANDS = [
    member for member in list(globals().values()) if isinstance(member, Command)
]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    return run_command("tickloom.llm", COMMANDS, argv)
