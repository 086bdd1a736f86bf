"""A conditional random field on trees, with exact inference by sum-product message passing.

Every node has a state. The potential of an edge depends on the parent's state, the child's state
and the child's features, so evidence about one node propagates to its whole neighbourhood.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A wrapper is an ancestor of content nodes that is not content itself.
BOILERPLATE, WRAPPER, CONTENT = STATES = range(3)

# Indexed by [parent state, child state].
_ALLOWED_TRANSITIONS = np.array([[1, 0, 0], [1, 1, 1], [1, 0, 1]], bool)
_LOG_ZERO = -1e9


@dataclass(frozen=True)
class Forest:
    """Trees concatenated into flat arrays. ``features`` has one row of feature ids per node."""

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray

    def levels(self) -> list[np.ndarray]:
        """Return node indices grouped by depth, starting with the roots."""
        order = np.argsort(self.depths, kind="stable")
        return np.split(order, np.cumsum(np.bincount(self.depths))[:-1])


@dataclass(frozen=True)
class TreeCRF:
    """Tree-structured CRF with one log-potential per (feature, parent state, child state)."""

    weights: np.ndarray

    def potentials(self, forest: Forest) -> np.ndarray:
        """Return the log-potentials of each node's parent edge. Roots get a virtual wrapper parent."""
        scores = sum(self.weights[column] for column in forest.features.T)
        scores[:, ~_ALLOWED_TRANSITIONS] = _LOG_ZERO
        is_leaf = np.ones(len(scores), bool)
        is_leaf[forest.parents[forest.depths > 0]] = False
        scores[is_leaf, :, WRAPPER] = _LOG_ZERO
        return scores

    def edge_marginals(self, forest: Forest) -> np.ndarray:
        """Return the joint distribution of (parent state, node state) for each node."""
        scores, (roots, *child_levels) = self.potentials(forest), forest.levels()
        subtree_scores = np.zeros((len(scores), len(STATES)))
        for nodes in reversed(child_levels):
            messages = _logsumexp(scores[nodes] + subtree_scores[nodes, None, :])
            np.add.at(subtree_scores, forest.parents[nodes], messages)
        scores += subtree_scores[:, None, :]
        # Normalizing each row gives P(child state | parent state). The downward pass then
        # multiplies it by the parent's marginal.
        joint = np.exp(scores - _logsumexp(scores)[:, :, None])
        joint[roots] *= np.eye(len(STATES))[WRAPPER][:, None]
        for nodes in child_levels:
            joint[nodes] *= joint[forest.parents[nodes]].sum(axis=1)[:, :, None]
        return joint

    def content_marginals(self, forest: Forest) -> np.ndarray:
        """Return the probability that each node is content."""
        return self.edge_marginals(forest)[:, :, CONTENT].sum(axis=1)


def fit_tree_crf(
    batches: Sequence[tuple[Forest, np.ndarray]],
    n_features: int,
    epochs: int = 8,
    learning_rate: float = 0.25,
    weight_decay: float = 0.02,
) -> TreeCRF:
    """Fit a CRF to labelled forests by maximum likelihood, using AdaGrad with weight decay.

    Weights are averaged over the last epoch's steps to avoid bias towards the final batch.
    """
    model = TreeCRF(np.zeros((n_features, *_ALLOWED_TRANSITIONS.shape)))
    grad_sq_sum = np.ones_like(model.weights)
    batch_features = [
        np.unique(forest.features.T.ravel(), return_inverse=True)
        for forest, _ in batches
    ]
    avg_weights = np.zeros_like(model.weights)
    for epoch in range(1, epochs + 1):
        for (forest, labels), (feature_ids, inverse) in zip(batches, batch_features):
            errors = model.edge_marginals(forest)
            parent_labels = np.where(forest.depths > 0, labels[forest.parents], WRAPPER)
            errors[np.arange(len(labels)), parent_labels, labels] -= 1
            tiled_errors = np.tile(
                errors.reshape(len(labels), -1).T, forest.features.shape[1]
            )
            error_sums = np.column_stack(
                [np.bincount(inverse, pair_errors) for pair_errors in tiled_errors]
            )
            gradient = (
                error_sums.reshape(-1, *_ALLOWED_TRANSITIONS.shape)
                + weight_decay * model.weights[feature_ids]
            )
            grad_sq_sum[feature_ids] += gradient**2
            model.weights[feature_ids] -= (
                learning_rate * gradient / np.sqrt(grad_sq_sum[feature_ids])
            )
            if epoch == epochs:
                avg_weights += model.weights / len(batches)
    return TreeCRF(avg_weights)


def _logsumexp(scores: np.ndarray) -> np.ndarray:
    """Compute a numerically stable log-sum-exp over the child-state axis."""
    by_state = np.moveaxis(scores, 2, 0).copy()
    max_scores = by_state.max(axis=0)
    return max_scores + np.log(np.exp(by_state - max_scores).sum(axis=0))
