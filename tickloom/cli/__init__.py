"""Command-line interface: one subcommand per job, plus `report` to run any named query."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.cli import batch, live, reports
from tickloom.cli.options import Call, Command
from tickloom.session import build_session

COMMANDS = [
    member
    for module in (batch, live, reports)
    for member in vars(module).values()
    if isinstance(member, Command)
]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    return run_command("tickloom", COMMANDS, argv)


def run_command(
    program: str, commands: Sequence[Command], argv: Sequence[str] | None
) -> int:
    """Parse `argv`, run the selected subcommand and return its exit status."""
    call = _build_parser(program, commands).parse_args(argv, Call())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    call.spark = SparkSession.getActiveSession() or build_session()
    result = call.action(call)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
        return 0
    return result or 0


def _build_parser(program: str, commands: Sequence[Command]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands:
        help_text = command.action.__doc__
        subparser = subparsers.add_parser(
            command.name, help=help_text, description=help_text
        )
        subparser.set_defaults(action=command.action)
        for option, settings in command.options.items():
            subparser.add_argument(f"--{option}", **settings)
    return parser
