import numpy as np
import pytest

from rowcast.functions.leaves import make_leaf_finder
from tests.builders import make_trees


def generate_random_trees(rng, thresholds, depths):
    nodes = []
    for tree, max_depth in enumerate(depths):
        node_depths = [0]
        for node, depth in enumerate(node_depths):
            if depth == max_depth or (depth > 2 and rng.random() < 0.2):
                nodes.append((tree, node, -1, 0.0, -1, -1, (1, 0, 0)))
                continue
            split = (rng.integers(3), rng.choice(thresholds))
            left_child = len(node_depths)
            nodes.append((tree, node, *split, left_child, left_child + 1, (1, 0, 0)))
            node_depths += [depth + 1] * 2
    return make_trees(*nodes)


@pytest.mark.parametrize("n_rows", [0, 1, 203])
@pytest.mark.parametrize("n_thresholds", [5, 5000])
@pytest.mark.parametrize("depths", [(0,), (13,), (3, 0, 12)])
def test_leaf_finder_matches_naive_tree_traversal(n_rows, n_thresholds, depths):
    rng = np.random.default_rng(0)
    thresholds = rng.normal(size=n_thresholds)
    forest = generate_random_trees(rng, thresholds, depths)
    features = rng.choice([*thresholds, np.inf, -np.inf], (3, n_rows))

    def traverse_to_leaf(node, row):
        while not forest.is_leaf[node]:
            goes_left = row[forest.slot[node]] <= forest.threshold[node]
            node = forest.left[node] if goes_left else forest.right[node]
        return node

    expected = [
        [traverse_to_leaf(root, row) for row in features.T] for root in forest.roots
    ]
    assert [
        leaves.tolist() for leaves in make_leaf_finder(forest)(features)
    ] == expected
