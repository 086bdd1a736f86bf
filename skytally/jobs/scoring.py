"""Batch scoring of logged requests and catalogues with saved models."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.learning.classifier import FOREST
from skytally.learning.deployed import DeployedModel, load_model
from skytally.learning.model_folder import PIPELINE_DIR, ModelFolder
from skytally.operators.requests import Model, score_requests
from skytally.sources import folders
from skytally.sources.merge_table import MergeTable
from skytally.sources.tables import write_table


def open_model(spark: SparkSession, model_dir: str, model_id: str = FOREST) -> Model:
    """Load a model from the output of a training run, falling back to deployed tables."""
    if folders.exists(spark, f"{model_dir}/{PIPELINE_DIR}"):
        return ModelFolder(spark, model_dir).load_classifier(model_id)
    return load_model(spark, model_dir, model_id)


def write_predictions(
    requests: DataFrame, model: Model, output: str, drop_copies: bool = False
) -> DataFrame:
    """Write and return one JSON response per request, containing ``prediction`` or ``error``.

    Columns other than ``body`` are passed through so that responses can be joined to requests.
    """
    responses = score_requests(requests, model)
    if drop_copies:
        responses = responses.distinct()
    responses.write.json(output, ignoreNullFields=True)
    return requests.sparkSession.read.json(output, responses.schema)


def classify_objects(objects: DataFrame, model: Model, output: str) -> DataFrame:
    """Write the prediction for each row along with its non-feature columns."""
    return write_table(model.classify(objects).drop(*model.request_keys), output)


def explain_objects(objects: DataFrame, model: DeployedModel, output: str) -> DataFrame:
    """Write each feature's contribution to ``star_share`` for every complete row."""
    return write_table(model.explain(objects), output)


class PredictionTable:
    """The latest ``prediction`` for each valid request, with change tracking across revisions.

    ``previous`` is the prediction it replaced, and ``change_kind`` is ``inserted``, ``changed``
    or ``kept``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "request_id BIGINT, prediction STRING, previous STRING, change_kind STRING, "
            "revision INT"
        )
        self.table = MergeTable(spark, path, schema, ["request_id"], self._keep_latest)

    def rescore(self, requests: DataFrame, model: Model, revision: int) -> bool:
        """Upsert a model's predictions, unless this or a later ``revision`` is already merged."""
        responses = score_requests(requests.select("request_id", "body"), model)
        updates = (
            responses.where(F.isnull("error"))
            .select("request_id", "prediction")
            .distinct()
        )
        defaults = {
            "previous": F.lit(None).cast("string"),
            "change_kind": F.lit("inserted"),
            "revision": F.lit(revision),
        }
        return self.table.merge(updates.withColumns(defaults), "answers", revision)

    @staticmethod
    def _keep_latest(predictions: DataFrame) -> DataFrame:
        # A request has at most one row in each part of the table, so window partitions are small.
        window = Window.partitionBy("request_id").orderBy("revision")
        previous = F.coalesce("previous", F.lag("prediction").over(window))
        change_kind = (
            F.when(F.isnull("previous"), "inserted")
            .when(F.col("previous") == F.col("prediction"), "kept")
            .otherwise("changed")
        )
        return (
            predictions.withColumn("previous", previous)
            .withColumn("successor", F.lead("revision").over(window))
            .where(F.isnull("successor"))
            .withColumn("change_kind", change_kind)
            .drop("successor")
        )
