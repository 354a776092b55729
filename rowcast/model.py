"""Data classes for a fitted model: its feature scaling and its weights or trees.

Model size depends on the hyperparameters rather than the data volume, so a model is held in memory
and serialised to the executors as part of the query plans that use it.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from functools import cached_property

import numpy as np

from rowcast.spec import FeatureSpec

LOGISTIC = "LogisticRegression"
FOREST = "RandomForest"
TREE = "DecisionTree"

# Score ties are broken in favour of the family listed first.
FAMILIES = (LOGISTIC, FOREST, TREE)

# Reserved slot for the intercept in weight tables, alongside the feature slots.
INTERCEPT_SLOT = -1

# The mean and the standard deviation of each standardised column.
type Scaling = Mapping[str, tuple[float, float]]


@dataclass(frozen=True, eq=False)
class Weights:
    """Multinomial logistic regression weights: each class's intercept and per-slot coefficients."""

    intercepts: np.ndarray
    coefficients: np.ndarray


@dataclass(frozen=True, eq=False)
class Trees:
    """The nodes of one or more trees, stored as parallel arrays sorted by tree and node number.

    A feature vector goes to `left` if its value at `slot` is at most `threshold`, otherwise to
    `right`. Children are array indices. A leaf has slot -1 and points to itself, so traversing past
    it is a no-op. `counts` holds the training row counts, with one column per class.
    """

    tree_no: np.ndarray
    node_no: np.ndarray
    slot: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_nodes(
        cls,
        tree_no: np.ndarray,
        node_no: np.ndarray,
        slot: np.ndarray,
        threshold: np.ndarray,
        left_node: np.ndarray,
        right_node: np.ndarray,
        counts: np.ndarray,
    ) -> Trees:
        """Build trees from unordered nodes that reference children by number. Node 0 is a root."""
        root_id = tree_no.astype(np.int64) << 32
        order = np.argsort(root_id + node_no)
        sorted_ids = (root_id + node_no)[order]

        def find_child_indices(child_node: np.ndarray) -> np.ndarray:
            child_ids = (root_id + np.where(slot < 0, node_no, child_node))[order]
            if not np.isin(child_ids, sorted_ids).all():
                raise ValueError("a tree refers to a node that is missing")
            return np.searchsorted(sorted_ids, child_ids)

        return cls(
            tree_no[order],
            node_no[order],
            slot[order],
            threshold[order],
            find_child_indices(left_node),
            find_child_indices(right_node),
            counts[order],
        )

    def __len__(self) -> int:
        return len(self.slot)

    @cached_property
    def roots(self) -> np.ndarray:
        return np.flatnonzero(self.node_no == 0)

    @cached_property
    def is_leaf(self) -> np.ndarray:
        return self.slot < 0

    @cached_property
    def shares(self) -> np.ndarray:
        return self.counts / self.counts.sum(axis=1, keepdims=True)

    @cached_property
    def depth(self) -> np.ndarray:
        """Each node's distance from its root."""
        depth = np.full(len(self), -1)
        frontier, level = self.roots, 0
        while frontier.size:
            if (depth[frontier] >= 0).any():
                raise ValueError("a tree leads back to one of its own nodes")
            depth[frontier] = level
            internal = frontier[~self.is_leaf[frontier]]
            frontier = np.concatenate([self.left[internal], self.right[internal]])
            level = level + 1
        return depth

    def ancestry(self) -> list[list[int]]:
        """Return the path from the root to each node as array indices, including the node."""
        paths = [[node_idx] for node_idx in range(len(self))]
        for node_idx in np.argsort(self.depth, kind="stable"):
            if not self.is_leaf[node_idx]:
                for child in (self.left[node_idx], self.right[node_idx]):
                    paths[child] = paths[node_idx] + paths[child]
        return paths

    def first(self, n_trees: int) -> Trees:
        """Return the trees whose `tree_no` is less than `n_trees`."""
        end = np.searchsorted(self.tree_no, n_trees)
        return Trees(*(getattr(self, column.name)[:end] for column in fields(self)))

    def cut(self, max_depth: int) -> Trees:
        """Return the trees pruned as if they had been trained with `max_depth`.

        Trees are grown greedily, so the upper levels do not depend on the depth limit. As in Spark
        ML, sibling leaves that predict the same class are merged into their parent.
        """
        is_leaf = self.is_leaf | (self.depth >= max_depth)
        keep_mask = self.depth <= max_depth
        majority_class = self.counts.argmax(axis=1)
        same_prediction = majority_class[self.left] == majority_class[self.right]
        for level in reversed(range(max_depth)):
            merge_mask = (self.depth == level) & ~is_leaf & same_prediction
            merge_mask &= is_leaf[self.left] & is_leaf[self.right]
            is_leaf |= merge_mask
            keep_mask[self.left[merge_mask]] = keep_mask[self.right[merge_mask]] = False
        return Trees.from_nodes(
            self.tree_no[keep_mask],
            self.node_no[keep_mask],
            np.where(is_leaf, -1, self.slot)[keep_mask],
            np.where(is_leaf, 0.0, self.threshold)[keep_mask],
            self.node_no[self.left][keep_mask],
            self.node_no[self.right][keep_mask],
            self.counts[keep_mask],
        )


@dataclass(frozen=True, eq=False)
class Model:
    """Everything needed to score unscaled rows. The model id and timestamp are set on save."""

    spec: FeatureSpec = field(repr=False)
    family: str
    params: str
    scaling: Scaling
    classifier: Weights | Trees = field(repr=False)
    model_id: int | None = None
    saved_at_micros: int | None = None
