"""Shared CLI helpers. A command is a function that takes a Spark session followed by its options."""

import argparse
import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

from casebook import schemas
from casebook.functions.prompts import SHORT_TEMPLATE, long_template
from casebook.models.encoders import open_encoder
from casebook.models.writers import open_writer
from casebook.operators.justify import Justifier
from casebook.sources import catalog
from casebook.sources.versions import Version

_HELP = {
    "table": "catalog name of the transaction table",
    "location": "folder of the transaction table; declares the table there if the catalog lacks it",
    "source": "Parquet file or folder to read",
    "output": "folder to write to",
    "index": "folder of a stored index",
    "model": "folder of a saved model",
    "checkpoint": "folder in which the stream keeps its progress",
    "interval": "keep running and look for input this often, such as '1 minute'; else stop when caught up",
    "encoder": "'hashed', 'model:<name or path>[@<device>]' or the folder of a trained encoder",
    "encoder_batch": "how many texts a neural model encodes at once",
    "partitions": "how many tasks share the encoding; by default the table's splits, and one per core at least",
    "chunk_rows": "how many rows a task encodes at most",
    "ranges_per_commit": "how many id ranges are published together",
    "commits_at_once": "how many commits are worked on side by side; a stop loses only these",
    "files_per_increment": "how many files an increment takes at most; a backlog is worked off in several",
    "time_column": "the source's name for txn_ts; a column with a time zone is stored as UTC",
    "derive_ids": "make pair_id from text1, text2 and label, for a source that has none",
    "encoder_name": "name of the encoder that made the source's vectors",
    "layout": "'approximate', 'cells', 'packed', 'reduced' or 'neighbours'",
    "writer": "'evidence' or 'model:<name or path>'",
    "template": "'short', 'long' or a text file with the slots {transaction} and {examples}",
}


def add_command(
    subparsers: argparse._SubParsersAction, function: Callable[..., None]
) -> None:
    """Register `function` as a subcommand, with one option per parameter after the Spark session."""
    summary = inspect.getdoc(function)
    parser = subparsers.add_parser(
        function.__name__.replace("_", "-"), help=summary, description=summary
    )
    parser.set_defaults(run=function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        required = parameter.default is parameter.empty
        kwargs = {"required": True} if required else {"default": parameter.default}
        if parameter.annotation is bool:
            kwargs["action"] = "store_true"
        elif parameter.annotation == list[str]:
            kwargs["nargs"] = "+"
        elif parameter.annotation in (int, int | None):
            kwargs["type"] = int
        help_parts = [
            _HELP.get(parameter.name),
            None if required or not parameter.default else "(default: %(default)s)",
        ]
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            help=" ".join(filter(None, help_parts)),
            **kwargs,
        )


def resolve_table(spark: SparkSession, table: str, location: str | None) -> str:
    """Return `table`, registering it at `location` if given; tables don't outlive a session without a metastore."""
    if location:
        catalog.create_external_table(spark, table, schemas.TRANSACTIONS, location)
    return table


def build_justifier(
    spark: SparkSession, encoder: str, writer: str, template: str
) -> Justifier:
    """Build a `Justifier` from the CLI options."""
    template_text = {"short": SHORT_TEMPLATE, "long": long_template()}.get(template)
    template_text = template_text or Path(template).read_text(encoding="utf-8")
    return Justifier(
        open_encoder(spark, encoder), open_writer(writer), template=template_text
    )


def print_published_version(version: Version) -> None:
    """Print the path and metadata of a published version."""
    print(f"published {version.path}")
    for name, value in version.facts.items():
        print(f"  {name}: {value}")
