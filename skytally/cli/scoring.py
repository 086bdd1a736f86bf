"""Commands that apply a saved or deployed model."""

from argparse import Namespace

from pyspark.sql import SparkSession

from skytally.cli.command import Subparsers, add_command, add_snapshot_option
from skytally.jobs import scoring as jobs
from skytally.jobs.promotion import prune_tree
from skytally.learning.classifier import FOREST
from skytally.learning.deployed import load_model
from skytally.operators.catalogue import Catalogue
from skytally.sources.request_files import REQUEST_FORMATS, read_requests
from skytally.sources.tables import write_table

_MODELS = "output folder of select-models or of deploy"
_DEPLOYED = "output folder of deploy"


def register(subparsers: Subparsers) -> None:
    """Register the scoring subcommands."""
    parser = add_command(
        subparsers, score, models=_MODELS, input="requests", output="new folder"
    )
    parser.add_argument("--model-id", default=FOREST)
    parser.add_argument(
        "--format",
        choices=REQUEST_FORMATS,
        default="log",
        help="a Parquet request log, one JSON body per line, or one JSON body per file",
    )

    parser = add_command(
        subparsers,
        classify,
        models=_MODELS,
        input="Parquet table",
        output="new Parquet table",
    )
    parser.add_argument("--model-id", default=FOREST)

    parser = add_command(
        subparsers,
        rescore,
        models=_MODELS,
        input="Parquet request log",
        table="folder of answers",
    )
    parser.add_argument("--model-id", default=FOREST)
    parser.add_argument(
        "--revision", type=int, required=True, help="rises with each new model"
    )
    add_snapshot_option(parser)

    parser = add_command(
        subparsers,
        explain,
        models=_DEPLOYED,
        input="Parquet table",
        output="new Parquet table",
    )
    parser.add_argument("--model-id", default=FOREST)

    add_command(
        subparsers,
        prune,
        models=_DEPLOYED,
        input="Parquet catalogue",
        output="new folder",
    )


def score(spark: SparkSession, args: Namespace) -> None:
    """Score each JSON request, writing its predicted class or an error."""
    model = jobs.open_model(spark, args.models, args.model_id)
    jobs.write_predictions(
        read_requests(spark, args.input, args.format), model, args.output
    )


def classify(spark: SparkSession, args: Namespace) -> None:
    """Classify every row of a feature table."""
    model = jobs.open_model(spark, args.models, args.model_id)
    jobs.classify_objects(spark.read.parquet(args.input), model, args.output)


def rescore(spark: SparkSession, args: Namespace) -> None:
    """Rescore requests and upsert the predictions, recording which ones changed."""
    model = jobs.open_model(spark, args.models, args.model_id)
    predictions = jobs.PredictionTable(spark, args.table)
    predictions.rescore(read_requests(spark, args.input), model, args.revision)
    if args.snapshot:
        write_table(predictions.table.read(), args.snapshot)


def explain(spark: SparkSession, args: Namespace) -> None:
    """Compute feature contributions to each row's predicted star probability."""
    model = load_model(spark, args.models, args.model_id)
    jobs.explain_objects(spark.read.parquet(args.input), model, args.output)


def prune(spark: SparkSession, args: Namespace) -> None:
    """Prune branches of the deployed tree that do not improve results on a labelled catalogue."""
    catalogue = Catalogue.of(spark.read.parquet(args.input))
    print(f"nodes left: {prune_tree(catalogue, args.models, args.output).count()}")
