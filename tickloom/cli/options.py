"""Helpers to declare commands and resolve their options to tables, whitelists and streams."""

from __future__ import annotations

import argparse
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.validation import DEFAULT_EXCHANGES, DEFAULT_SYMBOLS, Whitelist
from tickloom.sources import streams
from tickloom.sources.layers import BRONZE, GOLD, SILVER
from tickloom.sources.ledger import LEDGER
from tickloom.sources.table import Layout, Table
from tickloom.streaming.run import StreamRun

LAYERS = {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}

WHITELIST_OPTIONS = ("symbols", "symbol-table", "exchanges")


def _utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


# Any option not listed here defaults to a required path.
_SHARED_OPTIONS = {
    "symbols": {"nargs": "+", "default": DEFAULT_SYMBOLS, "help": "accepted symbols"},
    "symbol-table": {"help": "Parquet table whose symbol column replaces --symbols"},
    "exchanges": {
        "nargs": "+",
        "default": DEFAULT_EXCHANGES,
        "help": "accepted exchanges",
    },
    "source": {
        "required": True,
        "help": "folder of messages, or SERVERS/TOPIC for Kafka",
    },
    "format": {"choices": ["parquet", "json-lines", "kafka"], "default": "parquet"},
    "files-per-batch": {
        "type": int,
        "help": "work off a backlog in steps of this many files",
    },
    "interval": {
        "help": "such as '5 seconds'; without it, stop once nothing is waiting"
    },
    "dead-letters": {"help": "table for the messages that cannot be decoded"},
    "ledger": {"help": "table that counts the accepted and dropped rows by reason"},
    "before": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the first date that stays",
    },
    "first-date": {"required": True, "type": date.fromisoformat},
    "last-date": {"required": True, "type": date.fromisoformat},
    "dates": {
        "nargs": "+",
        "type": date.fromisoformat,
        "default": (),
        "help": "default: all",
    },
    "loaded-before": {"type": _utc_time, "help": "leave later loads to the next run"},
    "layer": {"required": True, "choices": list(LAYERS)},
    "cutoff": {
        "required": True,
        "type": _utc_time,
        "help": "train before it, test from it on",
    },
    "output": {
        "help": "new Parquet folder for the result; without it, the first rows are shown"
    },
}


class Call(argparse.Namespace):
    """Parsed options for one invocation, with helpers to build the objects they refer to."""

    spark: SparkSession

    def table(self, option: str, spec: Layout | None = None) -> Table:
        """Return the table at an option's path. `spec` defaults to the layer named by `option`."""
        return (spec or LAYERS[option]).at(self.spark, getattr(self, option))

    def ledger_table(self) -> Table | None:
        return self.table("ledger", LEDGER) if self.ledger else None

    def whitelist(self) -> Whitelist:
        symbols = (
            self.spark.read.parquet(self.symbol_table)
            if self.symbol_table
            else self.symbols
        )
        return Whitelist(symbols, self.exchanges)

    def run(self) -> StreamRun:
        return StreamRun(self.checkpoint, self.interval)

    def stream(self, *, needs_ids: bool = True) -> DataFrame:
        """Return a streaming DataFrame of messages from --source in the given --format."""
        if self.format == "kafka":
            return streams.stream_kafka_topic(self.spark, *self.source.rsplit("/", 1))
        if self.format == "parquet":
            return streams.stream_message_files(
                self.spark, self.source, self.files_per_batch
            )
        if needs_ids:
            raise SystemExit(
                "JSON lines have no message ids, so only stream-bronze can read them"
            )
        return streams.stream_json_lines(self.spark, self.source, self.files_per_batch)

    def deliver(self, result: DataFrame) -> None:
        """Write the result to --output, or show its first rows."""
        if self.output:
            result.write.parquet(self.output)
        else:
            result.show(truncate=False)


@dataclass(frozen=True)
class Command:
    """A subcommand. Its action may return an exit status or a streaming query to await."""

    action: Callable[[Call], int | StreamingQuery | None]
    options: dict[str, dict]

    @property
    def name(self) -> str:
        return self.action.__name__.replace("_", "-")


def command(
    *shared_options: str, **extra_options: dict
) -> Callable[[Callable], Command]:
    """Declare a subcommand from shared option names and argparse settings for extra options."""
    required_path = {"required": True, "metavar": "PATH"}
    options = {
        **extra_options,
        **{name: _SHARED_OPTIONS.get(name, required_path) for name in shared_options},
    }
    return lambda action: Command(action, options)
