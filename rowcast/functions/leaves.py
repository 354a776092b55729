"""Vectorized leaf lookup for a batch of rows in a tree ensemble.

Trees share few distinct splits, so each is evaluated once per batch into a bitmask with one bit per
row. In the upper levels, node membership is also a bitmask, so a node routes eight rows per byte.
Once there are too many nodes or splits for this to be efficient, traversal continues per row.
"""

from collections.abc import Callable, Iterator

import numpy as np

from rowcast.model import Trees

_MAX_BIT_LEVELS = 10
# Evaluating this many splits costs about as much as traversing one level of one tree.
_TESTS_PER_STEP = 16

type LeafFinder = Callable[[np.ndarray], Iterator[np.ndarray]]
_Steps = list[tuple[np.ndarray, np.ndarray]]


def make_leaf_finder(trees: Trees) -> LeafFinder:
    """Build a function that takes (n_features, n_rows) values and yields leaf indices per tree.

    The closure captures only plain values, so executors do not need this package installed.
    """
    slots = np.maximum(trees.slot, 0).astype(np.int64)
    thresholds = trees.threshold
    children = np.column_stack([trees.left, trees.right])
    bit_levels, splits, node_split_ids = _upper_level_splits(trees)
    remaining_levels = int(trees.depth.max()) - bit_levels

    def plan_upper_levels(root: int) -> tuple[_Steps, np.ndarray]:
        """Return each level's internal nodes and split IDs, and the end node of each path code."""
        steps = []
        level = np.array([root])
        end_nodes = np.array([root])
        while (
            len(steps) < bit_levels
            and (internal := np.flatnonzero(~trees.is_leaf[level])).size
        ):
            steps.append((internal, node_split_ids[level[internal]]))
            level = children[level[internal]].T.ravel()
            end_nodes = children[end_nodes].ravel()
        return steps, end_nodes

    plans = [plan_upper_levels(root) for root in trees.roots]

    def encode_paths(steps: _Steps, split_masks: np.ndarray, n_rows: int) -> np.ndarray:
        n_bytes = -(-n_rows // 8)
        path_codes = np.zeros(n_rows, np.uint16)
        node_masks = np.full((1, n_bytes), 255, np.uint8)
        for internal, split_ids in steps:
            child_masks = np.empty((2 * len(internal), n_bytes), np.uint8)
            left = node_masks.take(
                internal, axis=0, out=child_masks[: len(internal)], mode="wrap"
            )
            right = split_masks.take(
                split_ids, axis=0, out=child_masks[len(internal) :], mode="wrap"
            )
            right &= left
            left ^= right
            path_codes += path_codes
            path_codes += np.unpackbits(np.bitwise_or.reduce(right), count=n_rows)
            node_masks = child_masks
        return path_codes

    def find_leaves(values: np.ndarray) -> Iterator[np.ndarray]:
        n_rows, flat = values.shape[1], values.ravel()
        split_masks = np.array(
            [np.packbits(values[slot] > threshold) for slot, threshold in splits]
        )
        for steps, end_nodes in plans:
            # Indices are always in range, and mode="wrap" costs a third of a bounds check.
            node = end_nodes.take(encode_paths(steps, split_masks, n_rows), mode="wrap")
            for _ in range(remaining_levels):
                features = flat.take(
                    slots.take(node, mode="wrap") * n_rows + np.arange(n_rows)
                )
                goes_right = features > thresholds.take(node, mode="wrap")
                node = children.take(2 * node + goes_right, mode="wrap")
            yield node

    return find_leaves


def _upper_level_splits(
    trees: Trees,
) -> tuple[int, list[tuple[int, float]], np.ndarray]:
    """Return the number of bitmask levels, their distinct splits, and each node's split ID."""
    levels = min(int(trees.depth.max()), _MAX_BIT_LEVELS)
    while True:
        is_upper, split_ids = ~trees.is_leaf & (trees.depth < levels), {}
        splits = zip(trees.slot[is_upper].tolist(), trees.threshold[is_upper].tolist())
        node_split_ids = np.zeros(len(trees), np.int64)
        node_split_ids[is_upper] = [
            split_ids.setdefault(split, len(split_ids)) for split in splits
        ]
        if len(split_ids) <= _TESTS_PER_STEP * levels * len(trees.roots):
            return levels, list(split_ids), node_split_ids
        levels -= 1
