"""Shared helpers for defining subcommands."""

import argparse
from collections.abc import Callable

from pyspark.sql import SparkSession

Subparsers = argparse._SubParsersAction
CommandHandler = Callable[[SparkSession, argparse.Namespace], None]


def add_command(
    subparsers: Subparsers, handler: CommandHandler, **required_options: str
) -> argparse.ArgumentParser:
    """Add a subcommand that uses the name and docstring of ``handler``.

    ``required_options`` maps each required option to its help text.
    """
    name = handler.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    for option, help_text in required_options.items():
        parser.add_argument(f"--{option}", required=True, help=help_text)
    parser.set_defaults(run=handler)
    return parser


def add_snapshot_option(parser: argparse.ArgumentParser) -> None:
    """Add ``--snapshot``, which exports the full table after the command updates it."""
    parser.add_argument(
        "--snapshot", help="new plain Parquet table for the result as it then is"
    )
