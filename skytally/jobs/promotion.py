"""Build candidates to replace a deployed model: a retrained forest or a pruned tree."""

from dataclasses import replace

from pyspark.sql import DataFrame

from skytally.jobs.selection import select_models
from skytally.learning.classifier import FOREST, TREE
from skytally.learning.deployed import DeployedModel, load_model
from skytally.learning.diagnostics import compare_auc
from skytally.learning.export import export_models
from skytally.learning.pruning import prune
from skytally.learning.tuning import Search
from skytally.operators.catalogue import Catalogue
from skytally.sources.folders import fail_if_exists
from skytally.sources.tables import read_table, table_path


def train_and_compare_challenger(
    champion: DeployedModel,
    catalogue: Catalogue,
    output: str,
    search: Search = Search(),
) -> DataFrame:
    """Train a challenger forest, export it to ``output/tables``, and compare it to the champion.

    Returns ``n`` and the exact ``auc`` for the models ``deployed`` and ``retrained``. Both are
    evaluated in their serving format on the challenger's held-out test split.
    """
    selection = select_models(catalogue, f"{output}/models", search, families=[FOREST])
    export_models(selection.models, f"{output}/tables")
    challenger = load_model(catalogue.rows.sparkSession, f"{output}/tables")
    models = [
        replace(champion, model_id="deployed"),
        replace(challenger, model_id="retrained"),
    ]
    test_set = catalogue.where(search.part(catalogue.key) == "test")
    return compare_auc(test_set, models).selectExpr(
        "model_id AS model", "n", "auc_share AS auc"
    )


def prune_tree(
    catalogue: Catalogue, model_dir: str, output: str, model_id: str = TREE
) -> DataFrame:
    """Prune a tree from ``model_dir``, write it as deployable tables and return its nodes."""
    spark = catalogue.rows.sparkSession
    fail_if_exists(spark, output)
    nodes = prune(catalogue, load_model(spark, model_dir, model_id))
    export_df = nodes.drop("n", "n_wrong_before", "n_wrong_after").coalesce(1)
    export_df.write.parquet(table_path(output, "saved_nodes"))
    read_table(spark, model_dir, "saved_scales").write.parquet(
        table_path(output, "saved_scales")
    )
    return nodes.drop("model_id", "tree_no")
