"""Queries that score the catalogue with the deployed tree and forest, and evaluate both models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.jobs.promotion import prune_tree
from skytally.jobs.scoring import classify_objects, explain_objects
from skytally.learning import diagnostics
from skytally.learning.classifier import FOREST, TREE
from skytally.learning.deployed import load_model, load_models
from skytally.operators import roc
from skytally.operators.catalogue import Catalogue
from skytally.operators.catalogue_lines import check_headers, decode_catalogue_lines
from skytally.plans.catalogue import CSV_CATALOGUE_LOAD_SQL
from skytally.plans.sql_parts import (
    COMPLETE_OBJECTS,
    USABLE_OBJECTS,
    auc_sql,
    for_each_feature,
    predictions_sql,
    visited_nodes_sql,
)
from skytally.sources.folders import work_folder
from skytally.sources.tables import read_table

_SCORED = f"""
    SELECT *, round(star_share, 9) AS share
    FROM ({predictions_sql(USABLE_OBJECTS)}) JOIN sky_objects ON id = object_id"""
_VISITS = f"SELECT * FROM ({visited_nodes_sql(USABLE_OBJECTS)}) JOIN sky_objects ON id = object_id"


def score_objects_saved_forest(
    spark: SparkSession, data_dir: str, model_id: str = FOREST
) -> DataFrame:
    """Predict each object's score and class with a deployed model; null if a feature is missing."""
    model = load_model(spark, data_dir, model_id)
    objects = _read_catalogue(spark, data_dir).rows.select("object_id", *model.features)
    return classify_objects(objects, model, work_folder(spark, "classified"))


SCORE_OBJECTS_SAVED_FOREST_SQL = f"""
    SELECT object_id, star_share, prediction
    FROM sky_objects LEFT JOIN ({predictions_sql(COMPLETE_OBJECTS)})
        ON id = object_id AND model_id = 'rf'"""


def classify_raw_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each data line of the raw catalogue files with the deployed forest."""
    lines = read_table(spark, data_dir, "sky_csv_lines")
    check_headers(lines)
    predictions = load_model(spark, data_dir).classify(decode_catalogue_lines(lines))
    return predictions.select(
        "file_id", "line_no", "status", "catalog_no", "type", "star_share", "prediction"
    )


_COMPLETE_LINES = f"FROM typed WHERE {for_each_feature('isfinite({f})', ' AND ')}"

CLASSIFY_RAW_CATALOGUE_SQL = f"""
    WITH typed AS (SELECT file_id || ':' || line_no AS id, * FROM ({CSV_CATALOGUE_LOAD_SQL}))
    SELECT file_id, line_no, status, catalog_no, type, star_share, prediction
    FROM typed LEFT JOIN (FROM ({predictions_sql(_COMPLETE_LINES)}) WHERE model_id = 'rf') USING (id)"""


def saved_models_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC of each deployed model on both ``star_share`` and raw scores."""
    models = list(load_models(spark, data_dir).values())
    return diagnostics.compare_auc(_read_catalogue(spark, data_dir), models)


SAVED_MODELS_AUC_SQL = f"""
    WITH scored AS (
        SELECT model_id AS part, type, share, if(model_id = 'dt', star_weight, share) AS raw
        FROM ({_SCORED})
    )
    SELECT part AS model_id, a.n_star + a.n_galaxy AS n, a.auc AS auc_share, b.auc AS auc_raw
    FROM ({auc_sql("SELECT *, share AS score FROM scored")}) a
    JOIN ({auc_sql("SELECT *, raw AS score FROM scored")}) b USING (part)"""


def saved_forest_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the deployed forest's AUC from at most 1,000 score bins."""
    catalogue = _read_catalogue(spark, data_dir)
    auc_df = roc.binned_auc(
        diagnostics.score_objects(catalogue, load_model(spark, data_dir, FOREST))
    )
    renamed_df = catalogue.name_classes(auc_df).withColumnRenamed("auc", "auc_estimate")
    return renamed_df.select(F.lit(FOREST).alias("model_id"), "*")


def saved_forest_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed forest's ROC curve and precision in 1,000 steps for threshold tuning."""
    scored_df = diagnostics.score_objects(
        _read_catalogue(spark, data_dir), load_model(spark, data_dir)
    )
    return roc.roc_curve(scored_df).withColumnRenamed("precision", "star_precision")


SAVED_FOREST_ROC_CURVE_SQL = f"""
    SELECT step_no::INT AS step_no, count(*) FILTER (type = 'star') AS n_true,
           count(*) FILTER (type = 'galaxy') AS n_false,
           n_true / nullif(max(n_true) OVER (), 0) AS true_rate,
           n_false / nullif(max(n_false) OVER (), 0) AS false_rate,
           n_true / nullif(n_true + n_false, 0) AS star_precision
    FROM range(1001) steps(step_no)
    LEFT JOIN (SELECT * FROM ({_SCORED}) WHERE model_id = 'rf') ON share >= step_no / 1000
    GROUP BY step_no"""


def saved_forest_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the deployed forest's calibration: mean score vs. observed star rate per bin."""
    catalogue = _read_catalogue(spark, data_dir)
    bins = roc.calibration(
        diagnostics.score_objects(catalogue, load_model(spark, data_dir))
    )
    return catalogue.name_classes(bins).withColumnRenamed("mean_score", "mean_share")


SAVED_FOREST_CALIBRATION_SQL = f"""
    SELECT least((share * 1e9)::BIGINT // 50000000, 19)::INT AS band_no, count(*) AS n,
           avg(star_share) AS mean_share, avg((type = 'star')::INT) AS star_rate
    FROM ({_SCORED}) WHERE model_id = 'rf' GROUP BY band_no"""


def saved_models_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a joint confusion matrix for the deployed tree and forest."""
    models = load_models(spark, data_dir)
    models_by_column = {
        "tree_prediction": models[TREE],
        "forest_prediction": models[FOREST],
    }
    return diagnostics.confusion_matrix(
        _read_catalogue(spark, data_dir), models_by_column
    )


SAVED_MODELS_CONFUSION_SQL = f"""
    SELECT type, tree_prediction, forest_prediction, count(id) AS n,
           n / nullif(sum(n) OVER (PARTITION BY type), 0) AS class_share
    FROM (SELECT *, unnest(['galaxy', 'star']) AS forest_prediction
          FROM (SELECT *, unnest(['galaxy', 'star']) AS tree_prediction
                FROM (SELECT unnest(['galaxy', 'star']) AS type)))
    LEFT JOIN (SELECT id, type, max(prediction) FILTER (model_id = 'dt') AS tree_prediction,
                      max(prediction) FILTER (model_id = 'rf') AS forest_prediction
               FROM ({_SCORED}) GROUP BY ALL) USING (type, tree_prediction, forest_prediction)
    GROUP BY type, tree_prediction, forest_prediction"""


def saved_forest_auc_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed forest's accuracy and exact AUC per sky field."""
    catalogue = _read_catalogue(spark, data_dir)
    metrics = diagnostics.evaluate_by_group(
        catalogue, load_model(spark, data_dir), "sky_field"
    )
    return catalogue.name_classes(metrics)


SAVED_FOREST_AUC_BY_FIELD_SQL = f"""
    WITH scored AS (
        SELECT *, sky_field AS part, share AS score FROM ({_SCORED}) WHERE model_id = 'rf'
    )
    SELECT sky_field, n_star, n_galaxy, accuracy, auc
    FROM (SELECT sky_field, avg((prediction = type)::INT) AS accuracy FROM scored GROUP BY ALL)
    JOIN ({auc_sql("FROM scored")}) ON part IS NOT DISTINCT FROM sky_field"""


def saved_tree_node_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count galaxies and stars per deployed tree node to find unused or overfitted branches."""
    models = list(load_models(spark, data_dir).values())
    return diagnostics.count_rows_per_node(_read_catalogue(spark, data_dir), models)


SAVED_TREE_NODE_TRAFFIC_SQL = f"""
    WITH RECURSIVE levels AS (
        SELECT *, 0 AS depth FROM saved_nodes WHERE node_no = 0
        UNION ALL
        SELECT child.*, depth + 1 FROM levels parent JOIN saved_nodes child
            ON child.model_id = parent.model_id AND child.tree_no = parent.tree_no
           AND child.node_no IN (parent.left_no, parent.right_no)
    )
    SELECT model_id, tree_no, node_no, levels.depth, left_no = -1 AS is_leaf,
           count(*) FILTER (type = 'galaxy') AS n_galaxy, count(*) FILTER (type = 'star') AS n_star
    FROM levels LEFT JOIN ({_VISITS}) USING (model_id, tree_no, node_no) GROUP BY ALL"""


def forest_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the deployed forest's accuracy when truncated to fewer or shallower trees."""
    return diagnostics.evaluate_model_sizes(
        _read_catalogue(spark, data_dir), load_model(spark, data_dir)
    )


FOREST_SIZE_CURVE_SQL = f"""
    SELECT n_trees, max_depth, count(*) FILTER (says_star) AS n_star,
           count(*) FILTER (says_star = (type = 'star')) AS n_correct,
           n_correct / count(*) AS accuracy
    FROM (SELECT type, tree_no + 1 AS n_trees, max_depth,
                 round(avg(star_fraction) OVER (PARTITION BY id, max_depth ORDER BY tree_no), 9)
                     > 0.5 AS says_star
          FROM (SELECT *, unnest([3, 5, 10]) AS max_depth FROM ({_VISITS}) WHERE model_id = 'rf')
          WHERE depth = max_depth OR is_leaf AND depth < max_depth)
    GROUP BY n_trees, max_depth"""


def prune_deployed_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune the deployed tree and report its errors before and after pruning."""
    return prune_tree(
        _read_catalogue(spark, data_dir), data_dir, work_folder(spark, "pruned")
    )


def explain_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions to the deployed forest's score for each complete object."""
    model = load_model(spark, data_dir)
    objects = _read_catalogue(spark, data_dir).rows.select("object_id", *model.features)
    return explain_objects(objects, model, work_folder(spark, "explanations"))


def _read_catalogue(spark: SparkSession, data_dir: str) -> Catalogue:
    return Catalogue.of(read_table(spark, data_dir, "sky_objects"))
