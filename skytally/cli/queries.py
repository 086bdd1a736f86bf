"""Command for running a named query."""

from argparse import Namespace, RawDescriptionHelpFormatter

from pyspark.sql import SparkSession

from skytally.cli.command import Subparsers, add_command
from skytally.plans import named_queries


def register(subparsers: Subparsers) -> None:
    """Register the ``query`` subcommand."""
    queries = named_queries()
    parser = add_command(subparsers, query, data="folder that holds the Parquet tables")
    parser.add_argument("name", choices=queries, metavar="NAME")
    parser.add_argument(
        "--output", help="new Parquet table for the result; else it is previewed"
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in queries.items()
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a data folder."""
    result = named_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
