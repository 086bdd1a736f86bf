"""Queries that validate, score and monitor logged prediction requests."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.jobs.scoring import PredictionTable, write_predictions
from skytally.learning.classifier import FOREST, TREE
from skytally.learning.deployed import load_model, load_models
from skytally.operators import requests as operators
from skytally.operators.catalogue import Catalogue
from skytally.operators.layout import repartition_for_parallelism
from skytally.plans.sql_parts import (
    DECODED_REQUESTS,
    FOREST_RESPONSES,
    REQUEST_FIELDS,
    REQUEST_PREDICTIONS,
    USABLE_VALUES,
    to_utc_sql,
)
from skytally.sources.folders import work_folder
from skytally.sources.tables import read_table

# Requests sent before this timestamp were scored by the decision tree.
TREE_RETIRED_AT = datetime(2024, 10, 27, tzinfo=UTC)


def requests_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct request into ten float features and a validation status."""
    request_bodies = _read_requests(spark, data_dir).select("request_id", "body")
    return operators.decode_requests(request_bodies).distinct()


REQUESTS_DECODE_SQL = DECODED_REQUESTS


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each logged request with the deployed forest, returning a class label or an error."""
    request_bodies = _read_requests(spark, data_dir).select("request_id", "body")
    return write_predictions(
        request_bodies, load_model(spark, data_dir), work_folder(spark, "answers")
    )


SCORE_REQUESTS_BATCH_SQL = f"""
    SELECT request_id, prediction, error
    FROM score_requests JOIN ({FOREST_RESPONSES}) USING (request_id)"""


def rescore_with_new_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore requests with the forest and compare each stored prediction with the tree's."""
    requests = _read_requests(spark, data_dir)
    models = load_models(spark, data_dir)
    predictions = PredictionTable(spark, work_folder(spark, "answers"))
    predictions.rescore(
        requests.where(F.col("sent_at") < TREE_RETIRED_AT), models[TREE], revision=1
    )
    predictions.rescore(requests, models[FOREST], revision=2)
    predictions.table.compact()
    return predictions.table.read().drop("revision")


RESCORE_WITH_NEW_MODEL_SQL = f"""
    SELECT request_id, forest AS prediction, previous,
           CASE WHEN previous IS NULL THEN 'inserted' WHEN previous = forest THEN 'kept'
                ELSE 'changed' END AS change_kind
    FROM (SELECT request_id, max(prediction) FILTER (model_id = 'rf') AS forest,
                 max(prediction) FILTER (model_id = 'dt' AND sent_at < '{TREE_RETIRED_AT}')
                     AS previous
          FROM score_requests JOIN ({REQUEST_PREDICTIONS}) ON id = request_id GROUP BY request_id)"""


def request_outcomes_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and their outcomes per UTC hour of day, ranked by descending request count."""
    return operators.outcomes_by_hour(
        _read_requests(spark, data_dir), load_model(spark, data_dir)
    )


REQUEST_OUTCOMES_BY_HOUR_SQL = f"""
    SELECT hour, count(*) AS n, count(*) FILTER (prediction = 'star') AS n_star,
           count(*) FILTER (prediction = 'galaxy') AS n_galaxy, count(error) AS n_error,
           row_number() OVER (ORDER BY count(*) DESC, hour)::INT AS rank
    FROM (SELECT DISTINCT request_id, hour({to_utc_sql("sent_at")})::INT AS hour FROM score_requests)
    JOIN ({FOREST_RESPONSES}) USING (request_id) GROUP BY hour"""


def request_faults_by_caller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation errors by caller, field and error type, with the latest occurrence."""
    return operators.count_errors_by_caller(_read_requests(spark, data_dir))


REQUEST_FAULTS_BY_CALLER_SQL = f"""
    SELECT caller, if(fault = 'not_an_object', NULL, feature) AS feature, fault,
           count(DISTINCT request_id) AS n, {to_utc_sql("max(sent_at)")} AS last_sent_at
    FROM ({REQUEST_FIELDS}) WHERE fault IS NOT NULL GROUP BY ALL"""


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift per caller against the training data's 5th-95th percentile range."""
    catalogue = Catalogue.of(read_table(spark, data_dir, "sky_objects"))
    return operators.feature_drift(_read_requests(spark, data_dir), catalogue)


REQUEST_FEATURE_DRIFT_SQL = f"""
    WITH ranges AS (
        SELECT feature, sorted[(len(sorted) + 19) // 20]::FLOAT AS low,
               sorted[(19 * len(sorted) + 19) // 20]::FLOAT AS high
        FROM (SELECT feature, list(value ORDER BY value) AS sorted
              FROM ({USABLE_VALUES}) GROUP BY feature)
    )
    SELECT caller, feature, low, high, count(*) AS n, count(*) FILTER (value < low) AS n_below,
           count(*) FILTER (value > high) AS n_above, (n_below + n_above) / n AS outside_share
    FROM (SELECT * FROM ({REQUEST_FIELDS}) QUALIFY count(fault) OVER (PARTITION BY request_id) = 0)
    JOIN ranges USING (feature) GROUP BY caller, feature, low, high"""


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(read_table(spark, data_dir, "score_requests"))
