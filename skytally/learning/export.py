"""Export fitted MLlib models as node tables for deployment and as readable decision rules."""

from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from skytally.learning.classifier import (
    FOREST,
    TREE,
    Classifier,
    ModelSpec,
    cache_training_rows,
)
from skytally.learning.model_folder import ModelFolder
from skytally.learning.preparation import Preprocessor
from skytally.learning.tree_arrays import LEAF
from skytally.operators.catalogue import GALAXY, STAR, Catalogue
from skytally.operators.layout import create_small_dataframe
from skytally.operators.requests import request_keys_for
from skytally.sources.folders import fail_if_exists, scratch_folder
from skytally.sources.tables import SCHEMAS, table_path

_RULES_SCHEMA = (
    "node_no INT, feature STRING, threshold DOUBLE, n_galaxy BIGINT, n_star BIGINT, "
    "prediction STRING"
)


def export_models(models: ModelFolder, output_dir: str) -> None:
    """Export a folder's finished models to the ``saved_scales`` and ``saved_nodes`` tables."""
    spark = models.spark
    fail_if_exists(spark, output_dir)
    families = models.finished_families()
    if not families:
        raise ValueError(f"{models.path} holds no finished model")
    preprocessor = models.load_preparation()
    if set(preprocessor.classes) != {GALAXY, STAR}:
        raise ValueError(
            f"deployed tables hold only the classes {GALAXY} and {STAR}, "
            f"not {preprocessor.classes}; score with {models.path} itself"
        )
    request_keys = request_keys_for(preprocessor.features)
    # Trees never split on a constant feature, so any nonzero divisor is safe for it.
    scale_rows = [
        (name, i, request_keys[name], divisor or 1.0)
        for i, (name, divisor) in enumerate(
            zip(preprocessor.features, preprocessor.divisors)
        )
    ]
    nodes_df = reduce(
        DataFrame.union,
        [_read_model_nodes(models, family, preprocessor) for family in families],
    )
    nodes_df.write.parquet(table_path(output_dir, "saved_nodes"))
    create_small_dataframe(spark, scale_rows, SCHEMAS["saved_scales"]).coalesce(
        1
    ).write.parquet(table_path(output_dir, "saved_scales"))


def tree_rules(
    catalogue: Catalogue, max_depth: int = 5, max_bins: int = 32
) -> DataFrame:
    """Fit a tree on all usable rows and return its nodes, with thresholds in the original units.

    Node 1 is the root; node k routes values <= its threshold to 2k and the rest to 2k + 1. Features
    are left unscaled, because inverse-scaling a threshold could round it past a data value.
    """
    spark = catalogue.rows.sparkSession
    with cache_training_rows(catalogue) as usable:
        tree = Classifier.fit(usable, ModelSpec(TREE, max_depth, max_bins), scale=False)
    with scratch_folder(spark) as scratch_dir:
        models = ModelFolder(spark, scratch_dir)
        models.save_model(TREE, tree.model)
        nodes = {
            node.node_no: node
            for node in _read_model_nodes(models, TREE, tree.preparation).collect()
        }

    def build_rules(node: Row, node_no: int) -> list[tuple]:
        n_galaxy = int(node.galaxy_weight)
        n_star = int(node.star_weight)
        outcome = n_galaxy, n_star, STAR if n_star > n_galaxy else GALAXY
        if node.left_no == LEAF:
            return [(node_no, None, None, *outcome)]
        return [
            (node_no, catalogue.features[node.feature_no], node.threshold, *outcome),
            *build_rules(nodes[node.left_no], 2 * node_no),
            *build_rules(nodes[node.right_no], 2 * node_no + 1),
        ]

    return create_small_dataframe(
        spark, sorted(build_rules(nodes[0], 1)), _RULES_SCHEMA
    )


def _read_model_nodes(
    models: ModelFolder, family: str, preprocessor: Preprocessor
) -> DataFrame:
    """Read the nodes from a saved model's Parquet files; the model object does not expose them."""
    nodes_df = models.spark.read.parquet(f"{models.path}/{family}/data")
    if family == FOREST:
        nodes_df = nodes_df.select("treeID", "nodeData.*")
    else:
        nodes_df = nodes_df.withColumn("treeID", F.lit(0))
    weights = F.col("impurityStats")
    return nodes_df.select(
        F.lit(family).alias("model_id"),
        F.col("treeID").alias("tree_no"),
        F.col("id").alias("node_no"),
        F.col("split.featureIndex").alias("feature_no"),
        F.coalesce(F.get("split.leftCategoriesOrThreshold", 0), F.lit(0.0)).alias(
            "threshold"
        ),
        F.col("leftChild").alias("left_no"),
        F.col("rightChild").alias("right_no"),
        weights[preprocessor.classes.index(GALAXY)].alias("galaxy_weight"),
        weights[preprocessor.classes.index(STAR)].alias("star_weight"),
    )
