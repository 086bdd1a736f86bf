"""Deployed models: trees and forests stored as a feature scaling table and a node table."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.numbers import SCORE_SCALE, is_finite, quantize_score
from skytally.learning.tree_arrays import TreeArrays
from skytally.operators.catalogue import GALAXY, STAR
from skytally.sources.tables import read_table

DEFAULT_MODEL = "rf"
# Every task loads the full model into memory. This many nodes take about 140 MB.
MAX_NODES = 2_000_000


@dataclass(frozen=True)
class DeployedModel:
    """A tree or forest with its feature scaling. Inference requires no shuffle."""

    model_id: str
    request_keys: dict[str, str]
    trees: TreeArrays

    @property
    def features(self) -> tuple[str, ...]:
        """The model's input columns, in feature order."""
        return tuple(self.request_keys)

    @property
    def n_trees(self) -> int:
        """The number of trees in the model."""
        return len(self.trees.roots)

    def star_share(self) -> Column:
        """Return the leaf star probability averaged over trees; null for an incomplete row."""
        return self._mean_at_leaves(self.trees.star_fraction)

    def star_weight(self) -> Column:
        """Return the leaf star weight averaged over trees; MLlib's raw score for a single tree."""
        return self._mean_at_leaves(self.trees.star_weight)

    def classify(self, rows: DataFrame) -> DataFrame:
        """Add ``star_share`` and ``prediction``, both null where a feature is not finite."""
        scored_df = rows.withColumn("star_share", self.star_share())
        return scored_df.withColumn("prediction", predicted_class(F.col("star_share")))

    def explain(self, rows: DataFrame) -> DataFrame:
        """Return complete rows with each feature replaced by its contribution to ``star_share``.

        Each split on the decision path attributes the change in star probability to its feature.
        The contributions plus ``base_share``, the mean root probability, sum to ``star_share``.
        """
        trees = self.trees
        field_names = ["star_share", *self.features]
        node_values = np.column_stack((trees.star_fraction, trees.path_credits()))

        @F.arrow_udf(", ".join(f"`{name}` DOUBLE" for name in field_names))
        def compute_contributions(*features: pa.Array) -> pa.Array:
            means = trees.mean_rows_at_leaves(node_values, features)
            return pa.StructArray.from_arrays(means.T, field_names)

        complete_df = rows.where(is_finite(*self.features))
        contributions = F.col("parts")
        return complete_df.withColumn(
            "parts", compute_contributions(*self.features)
        ).select(
            *rows.drop(*self.features).columns,
            predicted_class(contributions["star_share"]).alias("prediction"),
            contributions["star_share"].alias("star_share"),
            F.lit(float(trees.star_fraction[trees.roots].mean())).alias("base_share"),
            *[contributions[name].alias(name) for name in self.features],
        )

    def _mean_at_leaves(self, node_values: np.ndarray) -> Column:
        trees = self.trees

        @F.arrow_udf("double")
        def walk_trees(*features: pa.Array) -> pa.Array:
            return trees.mean_at_leaves(node_values, features)

        return walk_trees(*self.features)


def predicted_class(star_share: Column) -> Column:
    """Return ``star`` for a score above 0.5 at nine decimals, else ``galaxy``; preserve nulls."""
    quantized = quantize_score(star_share)
    return F.when(quantized > SCORE_SCALE / 2, STAR).when(quantized.isNotNull(), GALAXY)


def load_model(
    spark: SparkSession, model_dir: str, model_id: str = DEFAULT_MODEL
) -> DeployedModel:
    """Load one model from the tables ``saved_scales`` and ``saved_nodes`` in ``model_dir``."""
    nodes = read_table(spark, model_dir, "saved_nodes").where(
        F.col("model_id") == model_id
    )
    models = models_from_tables(read_table(spark, model_dir, "saved_scales"), nodes)
    if model_id not in models:
        raise ValueError(f"{model_dir} holds no model {model_id!r}")
    return models[model_id]


def load_models(spark: SparkSession, model_dir: str) -> dict[str, DeployedModel]:
    """Load every model in ``model_dir``, keyed by model ID."""
    return models_from_tables(
        read_table(spark, model_dir, "saved_scales"),
        read_table(spark, model_dir, "saved_nodes"),
    )


def models_from_tables(
    scales: DataFrame, nodes: DataFrame, max_nodes: int = MAX_NODES
) -> dict[str, DeployedModel]:
    """Build models from scaling and node tables, failing above ``max_nodes`` to limit task size."""
    sorted_scales = sorted(scales.collect(), key=lambda scale: scale.feature_no)
    request_keys = {scale.feature: scale.json_key for scale in sorted_scales}
    std_dev = [scale.std_dev for scale in sorted_scales]
    table = nodes.limit(max_nodes + 1).toArrow()
    if len(table) > max_nodes:
        raise ValueError(f"the models have more than {max_nodes} nodes")
    return {
        model_id: DeployedModel(
            model_id,
            request_keys,
            TreeArrays(table.filter(pc.field("model_id") == model_id), std_dev),
        )
        for model_id in sorted(table["model_id"].unique().to_pylist())
    }
