"""Commands that load and split catalogues, and train models on them."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from skytally.cli.command import Subparsers, add_command
from skytally.jobs import catalogue as catalogue_jobs
from skytally.jobs import selection, training
from skytally.jobs.registry import ModelRegistry
from skytally.learning import export
from skytally.learning.model_folder import ModelFolder
from skytally.learning.tuning import FAMILIES, Search
from skytally.operators.catalogue import GALAXY, STAR, Catalogue
from skytally.sources.catalogue_files import read_catalogue_files
from skytally.sources.text_files import read_numbered_lines

_CATALOGUE = "semicolon-separated files with a header"


def register(subparsers: Subparsers) -> None:
    """Register the catalogue and training subcommands."""
    add_command(
        subparsers, load_catalogue, input="raw catalogue files", output="new folder"
    )

    parser = add_command(subparsers, split, input="Parquet table", output="new folder")
    parser.add_argument(
        "--key", default="object_id", help="column that identifies a row"
    )
    parser.add_argument(
        "--weights", nargs=2, type=float, default=(70, 30), help="train and test"
    )
    parser.add_argument("--seed", type=int, default=123)

    _add_catalogue_options(
        add_command(subparsers, train_tree, input=_CATALOGUE, output="new folder")
    )

    parser = add_command(
        subparsers, select_models, input=_CATALOGUE, output="folder for the models"
    )
    _add_catalogue_options(parser)
    _add_search_options(parser)
    parser.add_argument("--families", nargs="+", choices=FAMILIES, default=FAMILIES)
    parser.add_argument(
        "--if-exists",
        choices=("refuse", "resume", "replace"),
        default="refuse",
        help="what to do about saved models in the output folder",
    )

    parser = add_command(
        subparsers, retrain, input=_CATALOGUE, registry="folder of model versions"
    )
    _add_catalogue_options(parser)
    _add_search_options(parser)

    add_command(
        subparsers, deploy, models="output folder of select-models", output="new folder"
    )


def load_catalogue(spark: SparkSession, args: Namespace) -> None:
    """Load raw catalogue files into a typed table, quarantining invalid lines."""
    lines = read_numbered_lines(spark, args.input).withColumnRenamed(
        "source", "file_id"
    )
    catalogue_jobs.load_raw_catalogue(lines, args.output)


def split(spark: SparkSession, args: Namespace) -> None:
    """Write a reproducible random train/test split of a table."""
    df = spark.read.parquet(args.input)
    weights = dict(zip(("train", "test"), args.weights))
    catalogue_jobs.write_random_split(df, args.key, args.output, weights, args.seed)


def train_tree(spark: SparkSession, args: Namespace) -> None:
    """Fit a decision tree and print sample predictions and its test AUC."""
    report = training.train_tree(_read_catalogue(spark, args), args.output)
    print(f"test AUC: {report.auc}")


def select_models(spark: SparkSession, args: Namespace) -> None:
    """Tune, evaluate and save a decision tree and a random forest."""
    result = selection.select_models(
        _read_catalogue(spark, args),
        args.output,
        _build_search_config(args),
        args.families,
        args.if_exists,
    )
    result.models.reports().show()


def retrain(spark: SparkSession, args: Namespace) -> None:
    """Tune and register a new random forest version for a running scoring stream to load."""
    registry = ModelRegistry(spark, args.registry)
    print(
        f"new version: {registry.retrain(_read_catalogue(spark, args), _build_search_config(args))}"
    )


def deploy(spark: SparkSession, args: Namespace) -> None:
    """Export saved models as the feature scale and tree node tables used by model reports."""
    export.export_models(ModelFolder(spark, args.models), args.output)


def _add_catalogue_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--key", default="object_id", help="id column; made if the files lack it"
    )
    parser.add_argument("--label", default="type", help="class column")
    parser.add_argument(
        "--classes", nargs=2, default=(GALAXY, STAR), help="the two class names"
    )
    parser.add_argument(
        "--schema", help="column types in DDL, which spares a pass to infer them"
    )


def _add_search_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--depths", nargs="+", type=int, default=Search.depths, help="to try"
    )
    parser.add_argument(
        "--bins", nargs="+", type=int, default=Search.bins, help="to try"
    )
    parser.add_argument(
        "--seed", type=int, default=Search.seed, help="of splits and forests"
    )
    parser.add_argument(
        "--rank-by",
        choices=("rawPrediction", "probability"),
        default=Search.rank_by,
        help="the score whose AUC decides between candidates",
    )


def _read_catalogue(spark: SparkSession, args: Namespace) -> Catalogue:
    return read_catalogue_files(
        spark, args.input, args.key, args.label, tuple(args.classes), args.schema
    )


def _build_search_config(args: Namespace) -> Search:
    return Search(tuple(args.depths), tuple(args.bins), args.seed, rank_by=args.rank_by)
