"""Queries that train, tune and evaluate decision trees and random forests on the catalogue.

Training is stochastic, so these have no reference SQL; tests validate them on held-out rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.jobs.promotion import train_and_compare_challenger
from skytally.jobs.scoring import open_model, write_predictions
from skytally.jobs.selection import select_models
from skytally.jobs.training import save_and_verify, train_tree
from skytally.learning import experiments, export, tuning
from skytally.learning.classifier import FOREST, TREE
from skytally.learning.deployed import load_model
from skytally.operators.catalogue import Catalogue
from skytally.operators.layout import repartition_for_parallelism
from skytally.sources.catalogue_files import through_catalogue_files
from skytally.sources.folders import work_folder
from skytally.sources.tables import read_table, write_table


def tree_train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a decision tree from catalogue files and return its predictions and test AUC."""
    with through_catalogue_files(_read_catalogue(spark, data_dir)) as catalogue:
        report = train_tree(catalogue, work_folder(spark, "tree"))
    return report.predictions.select(
        F.col("object_id").cast("bigint"),
        "type",
        "split",
        "leaf",
        "score",
        "prediction",
        F.lit(report.auc).cast("double").alias("test_auc"),
    )


def model_selection_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, test and save the best tree and forest from catalogue files; return predictions."""
    output_dir = work_folder(spark, "models")
    with through_catalogue_files(_read_catalogue(spark, data_dir)) as catalogue:
        selection = select_models(catalogue, output_dir)
        predictions = write_table(
            selection.predictions(catalogue), f"{output_dir}/predictions"
        )
    return predictions.withColumn("object_id", F.col("object_id").cast("bigint"))


def model_reports_after_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop model selection after the tree, resume it and return the saved reports."""
    catalogue = _read_catalogue(spark, data_dir)
    output_dir = work_folder(spark, "models")
    select_models(catalogue, output_dir, families=[TREE])
    resumed = select_models(catalogue, output_dir, if_exists="resume")
    return resumed.models.reports().withColumn(
        "reused", F.col("model_id").isin(*resumed.reused)
    )


def train_save_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and save a forest, then score deduplicated requests using only the saved artifacts."""
    model_dir = work_folder(spark, "models")
    select_models(
        _read_catalogue(spark, data_dir),
        model_dir,
        families=[FOREST],
        prepare_on_test_rows=False,
    )
    requests = repartition_for_parallelism(
        read_table(spark, data_dir, "score_requests").select("request_id", "body")
    )
    output_dir = work_folder(spark, "answers")
    return write_predictions(
        requests, open_model(spark, model_dir), output_dir, drop_copies=True
    )


def classify_with_reloaded_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every complete object with a tree and a forest after a save/load round trip."""
    return save_and_verify(
        _read_catalogue(spark, data_dir), work_folder(spark, "models")
    )


def retrained_forest_vs_deployed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the AUC of the deployed forest and a deployable challenger on held-out rows."""
    output_dir = work_folder(spark, "challenger")
    return train_and_compare_challenger(
        load_model(spark, data_dir), _read_catalogue(spark, data_dir), output_dir
    )


def forest_train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest on 70% of the usable objects, score all of them and report the test AUC."""
    predictions = experiments.score_with_hold_out(_read_catalogue(spark, data_dir))
    return predictions.withColumnRenamed("share", "star_share")


def grid_search_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation AUC of each grid point for both model families, flagging the best."""
    return tuning.grid_scores(_read_catalogue(spark, data_dir))


def cross_validated_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's out-of-fold ``star_share`` and the fold AUC for each usable object."""
    predictions = experiments.cross_validate(_read_catalogue(spark, data_dir))
    return predictions.withColumnRenamed("share", "star_share")


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the gain from using the full training set rather than 10%, 25% or 50% of it."""
    return experiments.learning_curve(_read_catalogue(spark, data_dir))


def fitted_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a fitted decision tree as readable rules with thresholds in the original units."""
    return export.tree_rules(_read_catalogue(spark, data_dir))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their importance in a fitted forest."""
    return experiments.feature_importance(_read_catalogue(spark, data_dir))


def backward_feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find how few features a request needs: drop the least important and refit, down to three."""
    return experiments.eliminate_features(_read_catalogue(spark, data_dir))


def _read_catalogue(spark: SparkSession, data_dir: str) -> Catalogue:
    return Catalogue.of(read_table(spark, data_dir, "sky_objects"))
