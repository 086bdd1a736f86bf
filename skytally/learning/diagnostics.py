"""Evaluate deployed models on the usable rows of a catalogue, with one scan per report."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.learning.deployed import DeployedModel, predicted_class
from skytally.operators import roc
from skytally.operators.catalogue import GALAXY, STAR, Catalogue
from skytally.operators.layout import create_small_dataframe

BatchCounter = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def score_objects(
    catalogue: Catalogue, model: DeployedModel, *extra_cols: str
) -> DataFrame:
    """Return each usable object's star probability (``score``) and true label (``positive``)."""
    return catalogue.usable().rows.select(
        *extra_cols,
        model.star_share().alias("score"),
        catalogue.is_positive.alias("positive"),
    )


def compare_auc(catalogue: Catalogue, models: Sequence[DeployedModel]) -> DataFrame:
    """Compute each model's exact AUC from its star probability and from MLlib's raw score.

    For a forest, both scores give the same ranking. A single tree's raw score is the leaf's star
    weight, which favours large leaves over pure ones and so understates the tree's performance.
    """

    def build_score_struct(model: DeployedModel, kind: str, score: Column) -> Column:
        key_cols = F.lit(model.model_id).alias("model_id"), F.lit(kind).alias("kind")
        return F.struct(*key_cols, score.alias("score"))

    scores = [
        build_score_struct(model, "share", model.star_share()) for model in models
    ]
    scores += [
        build_score_struct(model, "raw", model.star_weight())
        for model in models
        if model.n_trees == 1
    ]
    scored_df = catalogue.usable().rows.select(
        catalogue.is_positive.alias("positive"), F.inline(F.array(*scores))
    )
    # Unlabelled placeholder rows keep every model in the report without affecting its metrics.
    placeholder_df = create_small_dataframe(
        scored_df.sparkSession,
        [(model.model_id,) for model in models],
        "model_id STRING",
    )
    auc_df = roc.roc_auc(
        scored_df.unionByName(placeholder_df, allowMissingColumns=True),
        ["model_id", "kind"],
    )
    auc_share, auc_raw = (
        F.max(F.when(F.col("kind") == kind, F.col("auc"))) for kind in ("share", "raw")
    )
    return auc_df.groupBy("model_id").agg(
        F.max(F.col("n_positive") + F.col("n_negative")).alias("n"),
        auc_share.alias("auc_share"),
        F.coalesce(auc_raw, auc_share).alias("auc_raw"),
    )


def confusion_matrix(
    catalogue: Catalogue, models: dict[str, DeployedModel]
) -> DataFrame:
    """Return ``n`` and ``class_share`` for every combination of true label and predictions.

    Zero counts are included. The keys of ``models`` are used as the prediction column names.
    """
    group_cols = [catalogue.label, *models]
    scored_df = catalogue.usable().rows.select(
        catalogue.label,
        *[model.star_share().alias(name) for name, model in models.items()],
    )
    predictions = scored_df.withColumns(
        {name: predicted_class(F.col(name)) for name in models}
    )
    combinations = create_small_dataframe(
        scored_df.sparkSession,
        product((GALAXY, STAR), repeat=len(group_cols)),
        ", ".join(f"`{name}` STRING" for name in group_cols),
    )
    counts = (
        predictions.withColumn("n", F.lit(1))
        .unionByName(combinations.withColumn("n", F.lit(0)))
        .groupBy(*group_cols)
        .agg(F.sum("n").alias("n"))
    )
    class_size = F.sum("n").over(Window.partitionBy(catalogue.label))
    return counts.withColumn("class_share", F.try_divide("n", class_size))


def evaluate_by_group(
    catalogue: Catalogue, model: DeployedModel, group_col: str
) -> DataFrame:
    """Compute class counts, ``accuracy`` and exact ``auc`` for each value of ``group_col``."""
    scored_df = score_objects(catalogue, model, group_col)
    is_correct = (predicted_class(F.col("score")) == STAR) == F.col("positive")
    auc_df = roc.roc_auc(scored_df, [group_col], also_count={"n_correct": is_correct})
    accuracy = F.col("n_correct") / (F.col("n_positive") + F.col("n_negative"))
    return auc_df.select(
        group_col, "n_positive", "n_negative", accuracy.alias("accuracy"), "auc"
    )


def count_rows_per_node(
    catalogue: Catalogue, models: Sequence[DeployedModel]
) -> DataFrame:
    """Count the galaxies and stars reaching each node, along with its ``depth`` and ``is_leaf``.

    Counts are pre-aggregated per partition, so at most one row per task and node is shuffled.
    """
    forests = [model.trees for model in models]
    nodes = pa.concat_tables(
        pa.table(
            {
                "model_id": [model.model_id] * len(trees.node_no),
                "tree_no": trees.tree_no,
                "node_no": trees.node_no,
                "depth": trees.depth,
                "is_leaf": trees.is_leaf,
            }
        )
        for model, trees in zip(models, forests)
    )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(nodes), 2), dtype=np.int64)
        for batch in batches:
            counts += np.concatenate(
                [trees.count_traffic([batch]) for trees in forests]
            )
        node_counts = nodes.append_column("n_galaxy", [counts[:, 0]])
        yield from node_counts.append_column("n_star", [counts[:, 1]]).to_batches()

    return _aggregate_partitions(
        _select_labelled_rows(catalogue, models[0]), count_partition, nodes.column_names
    )


def evaluate_model_sizes(
    catalogue: Catalogue, model: DeployedModel, depths: Sequence[int] = (3, 5, 10)
) -> DataFrame:
    """Report predicted stars and accuracy for the first ``n_trees`` truncated at ``max_depth``."""
    trees = model.trees
    max_depth, n_trees = zip(*product(depths, range(1, model.n_trees + 1)))

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, n_star, n_correct = trees.count_cut_down_votes(batches, depths).reshape(
            3, -1
        )
        model_sizes = {"n_trees": np.int32(n_trees), "max_depth": np.int32(max_depth)}
        yield pa.record_batch(
            {**model_sizes, "n_star": n_star, "n_correct": n_correct, "n": n}
        )

    totals = _aggregate_partitions(
        _select_labelled_rows(catalogue, model),
        count_partition,
        ["n_trees", "max_depth"],
    )
    return totals.withColumn("accuracy", F.try_divide("n_correct", "n")).drop("n")


def _select_labelled_rows(catalogue: Catalogue, model: DeployedModel) -> DataFrame:
    return catalogue.usable().rows.select(
        *model.features, catalogue.is_positive.alias("is_star")
    )


def _aggregate_partitions(
    rows: DataFrame, count_partition: BatchCounter, keys: Sequence[str]
) -> DataFrame:
    """Apply ``count_partition`` to each partition, group by ``keys`` and sum the other columns.

    Its output for empty input provides the schema, and zero counts when there are no partitions.
    """
    zero_counts = rows.sparkSession.createDataFrame(
        pa.Table.from_batches(count_partition([]))
    )
    partial_counts = rows.mapInArrow(count_partition, zero_counts.schema).unionByName(
        zero_counts
    )
    sums = [F.sum(name).alias(name) for name in zero_counts.columns if name not in keys]
    return partial_counts.groupBy(*keys).agg(*sums)
