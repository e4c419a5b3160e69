"""CLI with one subcommand per job. Master, memory and cores are configured through `spark-submit`."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from casebook.cli import batch, streams
from casebook.cli.commands import add_command
from casebook.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. The selected command's function is stored in `run`."""
    parser = argparse.ArgumentParser(
        prog="casebook", description="Explain card payments by similar past ones."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in (*batch.COMMANDS, *streams.COMMANDS):
        add_command(subparsers, function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` and run the selected command in the active Spark session, creating one if needed."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("casebook").setLevel(logging.INFO)
    options.pop("run")(SparkSession.getActiveSession() or build_session(), **options)
