"""Train with fixed hyperparameters: evaluate a single tree, or save a model of each family."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.jobs.catalogue import write_unusable_rows
from skytally.learning.classifier import (
    TREE,
    Classifier,
    ModelSpec,
    fit_binary_preprocessor,
    in_cache,
    run_in_parallel,
    cache_training_rows,
    predicted_label,
    with_raw_predictions,
)
from skytally.learning.experiments import fit_with_hold_out
from skytally.learning.model_folder import ModelFolder
from skytally.learning.preparation import CLASS_INDEX, FEATURES
from skytally.learning.tuning import FAMILIES
from skytally.operators.catalogue import Catalogue
from skytally.sources import folders
from skytally.sources.tables import write_table

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class TreeReport:
    """Every usable row with ``split``, ``leaf``, ``score`` and ``prediction``, and the test AUC."""

    predictions: DataFrame
    auc: float


def train_tree(
    catalogue: Catalogue, output: str, spec: ModelSpec = ModelSpec(TREE)
) -> TreeReport:
    """Fit a tree on a random 70% of usable rows, preview test predictions, and report test AUC.

    The score is the number of minority-class training rows in the leaf. Writes
    ``output/predictions`` and ``output/unusable``.
    """
    folders.fail_if_exists(catalogue.rows.sparkSession, output)
    with in_cache(catalogue) as cached:
        write_unusable_rows(cached, output)
        fit_result = fit_with_hold_out(cached.usable(), spec)
        tree = fit_result.classifier
        raw_scores_df = with_raw_predictions(
            tree.preparation.apply(fit_result.rows), tree.model
        )
        scored_df = tree.model.transform(
            raw_scores_df, {tree.model.leafCol: "leaf"}
        ).select(
            cached.key,
            cached.label,
            CLASS_INDEX,
            FEATURES,
            "split",
            F.col("leaf").cast("int").alias("leaf"),
            F.col("votes")[1].alias("score"),
            predicted_label(tree.preparation).alias("prediction"),
        )
        predictions = write_table(scored_df.drop(FEATURES), f"{output}/predictions")
        test_df = scored_df.where(F.col("split") == "test")
        test_df.select("prediction", CLASS_INDEX, FEATURES).show(
            PREVIEW_ROWS, truncate=False
        )
    log.info("test AUC of the tree: %s", fit_result.test_auc)
    return TreeReport(predictions, fit_result.test_auc)


def save_and_verify(catalogue: Catalogue, output: str) -> DataFrame:
    """Fit and save one model per family on all usable rows, then predict with the reloaded models.

    Returns one row per ``model_id`` and complete input row, labelled or not, with ``prediction``
    and ``same_as_fitted``, which is true if the save/load round trip preserved the prediction.
    """
    spark = catalogue.rows.sparkSession
    folders.fail_if_exists(spark, output)
    models = ModelFolder(spark, output)
    # Rename the label column to prevent label leakage.
    unlabelled_df = catalogue.rows.where(catalogue.is_complete).select(
        catalogue.key, F.col(catalogue.label).alias("given"), *catalogue.features
    )
    with cache_training_rows(catalogue) as usable:
        preprocessor = fit_binary_preprocessor(usable)
        models.save_preparation(preprocessor)

        def fit_and_verify(family: str) -> DataFrame:
            fitted = Classifier(
                preprocessor, ModelSpec(family).fit(preprocessor.apply(usable.rows))
            )
            models.save_model(family, fitted.model)
            before_df = fitted.predict(unlabelled_df).withColumnRenamed(
                "prediction", "before"
            )
            after_df = models.load_classifier(family).predict(before_df.drop("votes"))
            return after_df.select(
                F.lit(family).alias("model_id"),
                catalogue.key,
                F.col("given").alias(catalogue.label),
                "prediction",
                (F.col("prediction") == F.col("before")).alias("same_as_fitted"),
            )

        return reduce(
            DataFrame.unionByName, run_in_parallel(spark, fit_and_verify, FAMILIES)
        )
