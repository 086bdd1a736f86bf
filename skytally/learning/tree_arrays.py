"""Vectorized decision tree traversal over Arrow batches, level by level for all rows and trees.

A forest with thousands of splits could be expressed as nested CASE expressions, but Spark would
spend seconds planning and compiling it for every query and micro-batch, and run it no faster.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

LEAF = -1
# Process rows in blocks small enough for the working arrays to fit in the CPU cache.
_CELLS_PER_BLOCK = 16_000


class TreeArrays:
    """Array representation of a model's nodes, sorted by ``tree_no`` and ``node_no``."""

    def __init__(self, nodes: pa.Table, std_dev: Sequence[float]) -> None:
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        self.tree_no = nodes["tree_no"].to_numpy()
        self.node_no = nodes["node_no"].to_numpy()
        self.is_leaf = nodes["left_no"].to_numpy() == LEAF
        self.feature_no = np.where(
            self.is_leaf, 0, nodes["feature_no"].to_numpy()
        ).astype(np.intp)
        self.threshold = nodes["threshold"].to_numpy()
        self.galaxy_weight = nodes["galaxy_weight"].to_numpy()
        self.star_weight = nodes["star_weight"].to_numpy()
        self.star_fraction = self.star_weight / (self.galaxy_weight + self.star_weight)
        self.std_dev = np.asarray(std_dev, dtype=np.float64)
        self.roots = np.flatnonzero(self.node_no == 0)
        self.children = np.column_stack(
            [
                self._child_indexes(nodes[side].to_numpy())
                for side in ("left_no", "right_no")
            ]
        )
        self.depth = self._depths()

    def inner_levels(self) -> list[np.ndarray]:
        """Return the indexes of the internal nodes at each depth, starting from the roots."""
        return [
            np.flatnonzero((self.depth == d) & ~self.is_leaf)
            for d in range(self.depth.max())
        ]

    def path_credits(self) -> np.ndarray:
        """Return each feature's contribution to the star fraction along the path to each node."""
        contributions = np.zeros((len(self.depth), len(self.std_dev)))
        for parents in self.inner_levels():
            for children in self.children[parents].T:
                contributions[children] = contributions[parents]
                delta = self.star_fraction[children] - self.star_fraction[parents]
                contributions[children, self.feature_no[parents]] += delta
        return contributions

    def mean_rows_at_leaves(
        self, node_values: np.ndarray, features: Sequence[pa.Array]
    ) -> np.ndarray:
        """Average each row's leaf vectors in ``node_values`` over trees. Rows must be complete."""
        feature_matrix = _as_matrix(features)
        means = np.empty((len(feature_matrix), node_values.shape[1]))
        for block, (leaves,) in self._walk(feature_matrix, [self.depth.max()]):
            means[block] = node_values.take(leaves, axis=0).sum(axis=0) / len(
                self.roots
            )
        return means

    def mean_at_leaves(
        self, node_values: np.ndarray, features: Sequence[pa.Array]
    ) -> pa.Array:
        """Average each row's leaf values in ``node_values`` over trees; null for incomplete rows."""
        feature_matrix = _as_matrix(features)
        means = np.empty(len(feature_matrix))
        for block, (leaves,) in self._walk(feature_matrix, [self.depth.max()]):
            means[block] = node_values.take(leaves).cumsum(axis=0)[-1] / len(self.roots)
        return pa.array(means, mask=~np.isfinite(feature_matrix).all(axis=1))

    def count_traffic(self, batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        """Count the galaxies and stars that reach each node.

        Each batch holds the feature columns followed by a boolean star label.
        """
        counts = np.zeros((len(self.depth), 2), dtype=np.int64)
        for is_star, (leaves,) in self._walk_labelled(batches, [self.depth.max()]):
            np.add.at(counts.ravel(), (2 * leaves + is_star).ravel(), 1)
        for parents in reversed(self.inner_levels()):
            counts[parents] = counts[self.children[parents]].sum(axis=1)
        return counts

    def count_cut_down_votes(
        self, batches: Iterable[pa.RecordBatch], depths: Sequence[int]
    ) -> np.ndarray:
        """Count rows, predicted stars and correct predictions by depth limit and ensemble size."""
        n_trees = np.arange(1, len(self.roots) + 1)[:, None]
        counts = np.zeros((3, len(depths), len(n_trees)), dtype=np.int64)
        for is_star, nodes_by_depth in self._walk_labelled(batches, depths):
            probabilities = (
                self.star_fraction.take(nodes_by_depth).cumsum(axis=1) / n_trees
            )
            predicted_star = probabilities.round(9) > 0.5
            counts[0] += len(is_star)
            counts[1] += predicted_star.sum(axis=2)
            counts[2] += (predicted_star == is_star).sum(axis=2)
        return counts

    def _walk_labelled(
        self, batches: Iterable[pa.RecordBatch], depths: Sequence[int]
    ) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        for batch in batches:
            *features, labels = batch.columns
            is_star = labels.to_numpy(zero_copy_only=False)
            for block, nodes_by_depth in self._walk(_as_matrix(features), depths):
                yield is_star[block], nodes_by_depth

    def _walk(
        self, feature_matrix: np.ndarray, depths: Sequence[int]
    ) -> Iterator[tuple[slice, list[np.ndarray]]]:
        """Yield each block's slice and, for each depth limit, the node reached per tree and row."""
        n_steps = min(max(depths), self.depth.max())
        children = self.children.ravel()
        block_size = max(1, _CELLS_PER_BLOCK // len(self.roots))
        for start in range(0, len(feature_matrix), block_size):
            block = slice(start, start + block_size)
            with np.errstate(over="ignore"):
                scaled = (feature_matrix[block] / self.std_dev).ravel()
            row_offsets = np.arange(0, len(scaled), len(self.std_dev))
            path = [np.repeat(self.roots[:, None], len(row_offsets), axis=1)]
            for _ in range(n_steps):
                nodes = path[-1]
                values = _pick(scaled, row_offsets + _pick(self.feature_no, nodes))
                path.append(
                    _pick(children, 2 * nodes + (values > _pick(self.threshold, nodes)))
                )
            yield block, [path[min(depth, n_steps)] for depth in depths]

    def _child_indexes(self, child_no: np.ndarray) -> np.ndarray:
        """Map child node numbers to array indexes.

        Leaves point to themselves so that all rows can take the same number of steps.
        """
        prefix = self.tree_no.astype(np.int64) << 32
        node_keys = prefix + self.node_no
        child_keys = prefix + np.where(self.is_leaf, self.node_no, child_no)
        if not np.isin(child_keys, node_keys).all():
            raise ValueError("a node names a child that its tree does not have")
        return np.searchsorted(node_keys, child_keys)

    def _depths(self) -> np.ndarray:
        depth = np.full(len(self.node_no), -1, dtype=np.int32)
        level, level_no = self.roots, 0
        while len(level):
            if (depth[level] >= 0).any():
                raise ValueError("the nodes do not form trees: one is reached twice")
            depth[level] = level_no
            level = self.children[level[~self.is_leaf[level]]].ravel()
            level_no = level_no + 1
        if (depth < 0).any():
            raise ValueError(
                "the nodes do not form trees: one is not reached from a root"
            )
        return depth


def _pick(values: np.ndarray, indexes: np.ndarray) -> np.ndarray:
    # The indexes are always in range, and clipping is cheaper than bounds checking.
    return values.take(indexes, mode="clip")


def _as_matrix(features: Sequence[pa.Array]) -> np.ndarray:
    """Stack features into a float64 matrix of shape (rows, features), with nulls as NaN."""
    columns = [column.to_numpy(zero_copy_only=False) for column in features]
    return np.column_stack(columns).astype(np.float64, copy=False)


# Serialize this module with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
