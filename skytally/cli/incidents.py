"""Commands for hour histograms and the incident collection."""

from argparse import Namespace

from pyspark.sql import SparkSession

from skytally.cli.command import Subparsers, add_command, add_snapshot_option
from skytally.jobs import incidents as jobs
from skytally.operators.histograms import HOURS_PER_DAY
from skytally.sources.tables import read_with_table_schema, write_table
from skytally.sources.text_files import read_lines, read_numbered_lines

_EXPORT = "JSON-lines files of incident documents"
_COLLECTION = "folder of the merged collection"


def register(subparsers: Subparsers) -> None:
    """Register the histogram and incident subcommands."""
    parser = add_command(
        subparsers, hour_histogram, input="table of documents", output="new folder"
    )
    parser.add_argument("--format", choices=("parquet", "json"), default="parquet")
    parser.add_argument(
        "--field", default="cdatetime", help="a date, text or epoch-millis column"
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on an unreadable time"
    )
    parser.add_argument(
        "--layout", help="datetime pattern of the text, such as 'dd.MM.yyyy HH:mm'"
    )
    parser = add_command(
        subparsers, export_histogram, input=_EXPORT, output="new folder"
    )
    parser.add_argument(
        "--any-id", action="store_true", help="count documents of any _id, as $oid"
    )
    add_command(subparsers, load_export, input=_EXPORT, output="new folder")
    add_command(
        subparsers,
        dump_incidents,
        input="Parquet table of incidents",
        output="new folder",
    )
    add_command(subparsers, restore_incidents, input=_EXPORT, output="new folder")
    add_command(
        subparsers,
        start_incidents,
        input="Parquet table of incidents",
        table=_COLLECTION,
    )
    parser = add_command(
        subparsers,
        add_reports,
        input="Parquet table of incident reports",
        table=_COLLECTION,
        batch="name of these reports; under the same name they are merged only once",
    )
    add_snapshot_option(parser)


def hour_histogram(spark: SparkSession, args: Namespace) -> None:
    """Count the rows of a table per UTC hour of day, busiest hour first."""
    report = jobs.publish_hour_histogram(
        spark.read.load(args.input, args.format),
        args.field,
        args.output,
        args.strict,
        args.layout,
    )
    report.histogram.show(HOURS_PER_DAY + 1)
    print(f"unreadable times: {report.n_unreadable}")


def export_histogram(spark: SparkSession, args: Namespace) -> None:
    """Count exported JSON documents per UTC hour of day, quarantining malformed lines."""
    lines = read_lines(spark, args.input)
    jobs.publish_export_histogram(lines, args.output, args.any_id).show(
        HOURS_PER_DAY + 1
    )


def load_export(spark: SparkSession, args: Namespace) -> None:
    """Load exported JSON documents into a typed table, quarantining malformed lines."""
    jobs.load_export(read_numbered_lines(spark, args.input), args.output)


def dump_incidents(spark: SparkSession, args: Namespace) -> None:
    """Write incidents as a JSON Lines document store dump, with object ids and wrapped dates."""
    jobs.dump_incidents(
        read_with_table_schema(spark, args.input, "incidents"), args.output
    )


def restore_incidents(spark: SparkSession, args: Namespace) -> None:
    """Load a JSON Lines document store dump into a typed table and count rows per UTC hour."""
    jobs.restore_incidents(spark, args.input, args.output)


def start_incidents(spark: SparkSession, args: Namespace) -> None:
    """Initialize the merged collection from an existing incidents table."""
    collection = jobs.IncidentCollection(spark, args.table)
    collection.start_from(read_with_table_schema(spark, args.input, "incidents"))


def add_reports(spark: SparkSession, args: Namespace) -> None:
    """Upsert reports into the collection, keeping the latest version of each incident."""
    collection = jobs.IncidentCollection(spark, args.table)
    collection.add_reports(
        read_with_table_schema(spark, args.input, "incident_reports"), args.batch
    )
    if args.snapshot:
        write_table(collection.table.read(), args.snapshot)
