"""Deterministic decision tree training based on exact counts, with no sampling.

MLlib derives its split thresholds from a sample, so its results depend on partitioning.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from skytally.functions.numbers import GAIN_TOLERANCE, gini_gain
from skytally.operators.catalogue import Catalogue
from skytally.operators.layout import cached, create_small_dataframe
from skytally.operators.order_statistics import exact_quantiles, with_buckets
from skytally.operators.roc import class_counts

ROOT = 1
# Each level collects counts per (node, feature, bin) to the driver; cap them at a few million rows.
MAX_DEPTH = 14

_TREE_SCHEMA = "node_no INT, depth INT, feature STRING, threshold DOUBLE, n_negative BIGINT, n_positive BIGINT"


@dataclass
class _Node:
    n_negative: int
    n_positive: int
    feature_no: int | None = None
    last_left_bucket: int | None = None


def grow_tree(catalogue: Catalogue, max_depth: int = 5, n_bins: int = 32) -> DataFrame:
    """Fit a decision tree on the usable rows using Gini impurity and return one row per node.

    Candidate thresholds are each feature's exact quantiles. Node 1 is the root, and node k has
    children 2k (value <= threshold) and 2k + 1. Ties in gain are broken by feature order, then by
    smaller threshold. Rows are binned once; each level takes one pass that shuffles only counts.
    """
    if not 1 <= max_depth <= MAX_DEPTH:
        raise ValueError(
            f"max_depth must lie between 1 and {MAX_DEPTH}, not {max_depth}"
        )
    usable = catalogue.usable()
    quantiles = exact_quantiles(usable, n_bins, range(1, n_bins))
    bin_edges = [sorted(set(values)) for values in quantiles.values()]
    nodes = _grow_levels(usable, bin_edges, max_depth) if bin_edges else {}

    def node_to_row(node_no: int, node: _Node) -> tuple:
        feature = threshold = None
        if node.feature_no is not None:
            feature = usable.features[node.feature_no]
            threshold = bin_edges[node.feature_no][node.last_left_bucket]
        depth = node_no.bit_length() - 1
        return node_no, depth, feature, threshold, node.n_negative, node.n_positive

    node_rows = [node_to_row(node_no, node) for node_no, node in sorted(nodes.items())]
    return create_small_dataframe(usable.rows.sparkSession, node_rows, _TREE_SCHEMA)


def _grow_levels(
    usable: Catalogue, bin_edges: list[list[float]], max_depth: int
) -> dict[int, _Node]:
    bucket_cols = [f"bucket_{i}" for i in range(len(bin_edges))]
    binned_df = with_buckets(usable, bin_edges).select(
        *bucket_cols, usable.is_positive.alias("positive")
    )
    with cached(binned_df):
        root_counts = binned_df.agg(*class_counts()).first()
        nodes = {ROOT: _Node(root_counts.n_negative, root_counts.n_positive)}
        level = [ROOT]
        for _ in range(max_depth):
            routed_df = binned_df.selectExpr(
                "*", f"{_routing_sql(nodes, ROOT)} AS node_no"
            )
            histograms = _compute_histograms(
                routed_df.where(f"node_no >= {min(level)}"), bucket_cols
            )
            level = [
                child for k in level for child in _split_node(nodes, k, histograms[k])
            ]
            if not level:
                break
    return nodes


def _routing_sql(nodes: dict[int, _Node], node_no: int) -> str:
    node = nodes[node_no]
    if node.feature_no is None:
        return str(node_no)
    left = _routing_sql(nodes, 2 * node_no)
    right = _routing_sql(nodes, 2 * node_no + 1)
    return f"if(bucket_{node.feature_no} <= {node.last_left_bucket}, {left}, {right})"


def _compute_histograms(
    routed_df: DataFrame, bucket_cols: list[str]
) -> dict[int, np.ndarray]:
    """Return each node's row counts, indexed by class (negative, positive), feature and bucket."""
    structs_sql = ", ".join(
        f"struct(node_no, {i} AS feature_no, {name} AS bucket)"
        for i, name in enumerate(bucket_cols)
    )
    count_rows = (
        routed_df.selectExpr(f"inline(array({structs_sql}))", "positive")
        .groupBy("node_no", "feature_no", "bucket")
        .agg(*class_counts())
        .collect()
    )
    shape = 2, len(bucket_cols), max(row.bucket for row in count_rows) + 1
    histograms = defaultdict(lambda: np.zeros(shape, np.int64))
    for node_no, feature_no, bucket, n_positive, n_negative in count_rows:
        histograms[node_no][:, feature_no, bucket] = n_negative, n_positive
    return histograms


def _split_node(
    nodes: dict[int, _Node], node_no: int, histogram: np.ndarray
) -> list[int]:
    """Split a node in place if that reduces Gini impurity, and return the child node numbers."""
    node = nodes[node_no]
    left_negative, left_positive = histogram.cumsum(axis=2)
    gains = gini_gain(left_positive, left_negative, node.n_positive, node.n_negative)
    has_empty_child = np.isin(
        left_negative + left_positive, (0, node.n_negative + node.n_positive)
    )
    gains[has_empty_child] = -np.inf
    if gains.max() <= GAIN_TOLERANCE:
        return []
    best_idx = tuple(np.argwhere(gains >= gains.max() - GAIN_TOLERANCE)[0].tolist())
    node.feature_no, node.last_left_bucket = best_idx
    left = nodes[2 * node_no] = _Node(
        int(left_negative[best_idx]), int(left_positive[best_idx])
    )
    nodes[2 * node_no + 1] = _Node(
        node.n_negative - left.n_negative, node.n_positive - left.n_positive
    )
    return [2 * node_no, 2 * node_no + 1]
