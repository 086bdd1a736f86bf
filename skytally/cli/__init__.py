"""Command-line interface: one subcommand per job, reading input paths and writing to a folder."""

import argparse
import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from skytally.cli import incidents, queries, scoring, streams, training, words
from skytally.session import get_session

log = logging.getLogger("skytally")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = argparse.ArgumentParser(prog="skytally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (words, incidents, training, scoring, streams, queries):
        module.register(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code, which is non-zero if the job failed."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(get_session(f"skytally {args.command}"), args)
    except (OSError, ValueError, PySparkException, Py4JJavaError) as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    return 0
