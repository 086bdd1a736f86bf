"""Commands for counting words and managing saved counts."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from skytally.cli.command import Subparsers, add_command, add_snapshot_option
from skytally.jobs import words as jobs
from skytally.operators.count_files import audit_tab_runs
from skytally.operators.word_counts import TOP_WORDS
from skytally.sources.tables import read_with_table_schema, write_table
from skytally.sources.text_files import read_numbered_lines

_TEXT = "text file, folder or glob"
_RUNS = "glob of folders, each holding the word<TAB>count files of one run"
_TUPLES = "file of ('word', count) lines, or one folder of such files"


def register(subparsers: Subparsers) -> None:
    """Register the word count subcommands."""
    parser = add_command(subparsers, count_words, input=_TEXT, output="new folder")
    parser.add_argument(
        "--format",
        choices=("tab", "tuple"),
        default="tab",
        help="tab cuts at whitespace and sorts; tuple cuts at every single space",
    )
    for parser in (
        add_command(
            subparsers, top_words, input=_TEXT, output="folder; a rerun resumes there"
        ),
        add_command(
            subparsers,
            rank_counts,
            input=_TUPLES,
            output="new folder for damaged lines",
        ),
    ):
        parser.add_argument(
            "--top", type=int, default=TOP_WORDS, help="length of the list"
        )
    add_command(subparsers, load_counts, input=_TUPLES, output="new folder")
    add_command(subparsers, merge_counts, input=_RUNS, output="new folder")
    add_command(subparsers, audit_counts, input=_RUNS, output="new Parquet table")
    add_command(
        subparsers, start_totals, input=_RUNS, table="folder of the word totals"
    )
    parser = add_command(
        subparsers,
        add_text,
        input="Parquet table with line_text and loaded_at",
        table="folder of the word totals",
        delivery="name of this text; under the same name it is added only once",
    )
    add_snapshot_option(parser)


def count_words(spark: SparkSession, args: Namespace) -> None:
    """Count the words in text files and write the counts in tab or tuple format."""
    job = jobs.count_to_tab_files if args.format == "tab" else jobs.count_to_tuple_files
    job(spark, args.input, args.output)


def top_words(spark: SparkSession, args: Namespace) -> None:
    """Save the word counts of text files in tuple format and print the most frequent words."""
    ranking = jobs.count_and_rank(spark, args.input, args.output, args.top)
    ranking.show(args.top, truncate=False)


def rank_counts(spark: SparkSession, args: Namespace) -> None:
    """Print the most frequent words in tuple-format files, using the last count for each word."""
    lines = read_numbered_lines(spark, args.input, per="input")
    jobs.rank_tuple_file(lines, args.output, args.top).show(args.top, truncate=False)


def load_counts(spark: SparkSession, args: Namespace) -> None:
    """Parse tuple-format counts into a typed table, quarantining malformed lines."""
    jobs.load_tuple_file(
        read_numbered_lines(spark, args.input, per="input"), args.output
    )


def merge_counts(spark: SparkSession, args: Namespace) -> None:
    """Sum tab-separated word counts across runs."""
    jobs.merge_tab_files(_read_runs(spark, args.input), args.output)


def audit_counts(spark: SparkSession, args: Namespace) -> None:
    """Check that each run's counts are well-formed, sorted and free of duplicate words."""
    audit = write_table(audit_tab_runs(_read_runs(spark, args.input)), args.output)
    audit.orderBy("n_out_of_order", "n_malformed", ascending=False).show(truncate=False)


def start_totals(spark: SparkSession, args: Namespace) -> None:
    """Initialize the word totals table from the counts of previous runs."""
    jobs.WordTotals(spark, args.table).start_from(_read_runs(spark, args.input))


def add_text(spark: SparkSession, args: Namespace) -> None:
    """Merge the word counts of new text into the totals table, week by week."""
    totals = jobs.WordTotals(spark, args.table)
    totals.add_text(
        read_with_table_schema(spark, args.input, "text_lines"), args.delivery
    )
    if args.snapshot:
        write_table(totals.table.read(), args.snapshot)


def _read_runs(spark: SparkSession, path: str) -> DataFrame:
    return read_numbered_lines(spark, path, per="folder").withColumnRenamed(
        "source", "run_id"
    )
