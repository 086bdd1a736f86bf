"""Reduced-error pruning of a deployed tree. Only per-node counts are collected to the driver."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skytally.learning.deployed import DeployedModel
from skytally.learning.diagnostics import count_rows_per_node
from skytally.learning.tree_arrays import LEAF
from skytally.operators.catalogue import Catalogue


def prune(catalogue: Catalogue, model: DeployedModel) -> DataFrame:
    """Replace each subtree that does not reduce errors with a leaf and return the remaining nodes.

    The result has the saved node columns, plus the number of usable rows reaching each node
    (``n``) and how many of them are misclassified before and after pruning.
    """
    if model.n_trees != 1:
        raise ValueError(
            f"only a single tree can be pruned; {model.model_id} has {model.n_trees}"
        )
    tree = model.trees
    node_counts = count_rows_per_node(catalogue, [model]).toArrow().sort_by("node_no")
    n_galaxy = node_counts["n_galaxy"].to_numpy()
    n_star = node_counts["n_star"].to_numpy()
    leaf_errors = np.where(tree.star_fraction.round(9) > 0.5, n_galaxy, n_star)
    errors_before = leaf_errors.copy()
    errors_after = leaf_errors.copy()
    for parents in reversed(tree.inner_levels()):
        errors_before[parents] = errors_before[tree.children[parents]].sum(axis=1)
        errors_after[parents] = np.minimum(
            leaf_errors[parents], errors_after[tree.children[parents]].sum(axis=1)
        )
    keep_split = errors_after < leaf_errors
    keep_node = tree.depth == 0
    for parents in tree.inner_levels():
        keep_node[tree.children[parents[keep_split[parents] & keep_node[parents]]]] = (
            True
        )
    left_no, right_no = np.where(keep_split, tree.node_no[tree.children.T], LEAF)
    nodes = pa.table(
        {
            "model_id": [model.model_id] * len(keep_split),
            "tree_no": tree.tree_no,
            "node_no": tree.node_no,
            "feature_no": np.where(keep_split, tree.feature_no, LEAF).astype(np.int32),
            "threshold": np.where(keep_split, tree.threshold, 0.0),
            "left_no": left_no,
            "right_no": right_no,
            "galaxy_weight": tree.galaxy_weight,
            "star_weight": tree.star_weight,
            "n": n_galaxy + n_star,
            "n_wrong_before": errors_before,
            "n_wrong_after": errors_after,
        }
    )
    return catalogue.rows.sparkSession.createDataFrame(nodes.filter(keep_node))
