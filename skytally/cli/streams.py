"""Command for running the streaming jobs."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from skytally.cli.command import Subparsers, add_command, add_snapshot_option
from skytally.jobs.registry import ModelRegistry
from skytally.jobs.scoring import open_model
from skytally.learning.classifier import FOREST
from skytally.sources.inboxes import read_body_inbox, read_inbox, read_text_inbox
from skytally.sources.tables import SCHEMAS, write_table
from skytally.streaming import incidents, scoring, words
from skytally.streaming.job import StreamJob

JOBS = {
    "word-counts": words.RunningWordCounts,
    "daily-top-words": words.DailyTopWords,
    "word-history": words.WordHistory,
    "report-histogram": incidents.ReportHistogram,
    "corrected-histogram": incidents.CorrectedHistogram,
    "hourly-incidents": incidents.HourlyIncidents,
    "answer-log": scoring.AnswerLog,
    "answer-once": scoring.AnswerOnce,
    "outcome-windows": scoring.OutcomeWindows,
    "answer-with-latest-model": scoring.AnswerWithLatestModel,
}


def register(subparsers: Subparsers) -> None:
    """Register the ``stream`` subcommand."""
    parser = add_command(
        subparsers,
        stream,
        input="folder in which files arrive",
        output="folder of the result and its checkpoints; a rerun resumes there",
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--models", help="for scoring jobs: saved models, or the model registry"
    )
    parser.add_argument(
        "--model-id", default=FOREST, help="which of the saved models answers"
    )
    parser.add_argument(
        "--format",
        choices=("parquet", "json", "text", "lines", "files"),
        default="parquet",
        help="rows as Parquet or JSON lines; plain text; or request bodies, one per line or file",
    )
    parser.add_argument(
        "--every", help="keep running at an interval such as '1 minute'"
    )
    add_snapshot_option(parser)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job once over the available files, or keep it running on an interval."""
    job = _make_job(spark, args)
    job.run(_read_stream(spark, args, job.input_table), args.every)
    if args.snapshot:
        write_table(job.result(), args.snapshot)


def _read_stream(spark: SparkSession, args: Namespace, table: str) -> DataFrame:
    match args.format, table:
        case "parquet" | "json", _:
            return read_inbox(spark, args.input, SCHEMAS[table], args.format)
        case "text", "text_lines":
            return read_text_inbox(spark, args.input)
        case "lines" | "files", "score_requests":
            return read_body_inbox(
                spark, args.input, whole_files=args.format == "files"
            )
    raise ValueError(f"{args.job} cannot read the format {args.format}")


def _make_job(spark: SparkSession, args: Namespace) -> StreamJob:
    job_cls = JOBS[args.job]
    if job_cls.input_table != "score_requests":
        return job_cls(spark, args.output)
    if not args.models:
        raise ValueError(f"{args.job} needs --models")
    if job_cls is scoring.AnswerWithLatestModel:
        return job_cls(spark, args.output, ModelRegistry(spark, args.models))
    model = open_model(spark, args.models, args.model_id)
    if job_cls is scoring.AnswerLog:
        return job_cls(spark, args.output, model, args.model_id)
    return job_cls(spark, args.output, model)
