"""Fit one small Gini decision tree per group (e.g. per site), for any number and size of groups.

Spark ML fits one model at a time, which does not scale to thousands of groups. Here, a group known
to fit in one task is shuffled once and trained in memory. All larger groups are trained together,
level by level, from distributed counts. Both strategies evaluate every value as a threshold and
break ties the same way, so they produce identical trees.

The trees are stored in a DataFrame, since their number grows with the data. Nodes use binary heap
indexing: the root is 1, and node n has children 2n (value <= threshold) and 2n + 1.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowcast.distributed.execution import evaluate_once, run_concurrently
from rowcast.distributed.joins import join_group_summary
from rowcast.distributed.workspace import checkpoint_rows
from rowcast.functions.measures import TIE_TOLERANCE, class_counts, argmax
from rowcast.model import TREE
from rowcast.operators.scoring import score_with_leaf
from rowcast.operators.thresholds import find_best_thresholds
from rowcast.spec import FeatureSpec
from rowcast.training.fitting import fit_model, held_for_fitting

MAX_ROWS_PER_TASK = 500_000

_NODE_FIELDS = "node int, slot int, threshold double, prediction int"


def score_by_group(
    rows: DataFrame, spec: FeatureSpec, by: str, *, min_rows: int, max_depth: int
) -> DataFrame:
    """Fit per-group trees and add `leaf` and `prediction` to each trainable row.

    Groups without their own tree (`own_tree` is false) fall back to a global tree fitted on all rows.
    """
    with held_for_fitting(rows, spec) as cached_df:
        global_model, trees = run_concurrently(
            rows.sparkSession,
            [
                lambda: fit_model(
                    cached_df, spec, TREE, {"maxDepth": max_depth}, scaling={}
                ),
                lambda: fit_group_trees(
                    cached_df, spec, by, min_rows=min_rows, max_depth=max_depth
                ),
            ],
        )
    fallbacks = {"leaf": "_shared_leaf", "prediction": "_shared_prediction"}
    scored_df = (
        score_with_leaf(rows, global_model)
        .drop("probability")
        .withColumnsRenamed(fallbacks)
    )
    return (
        apply_group_trees(scored_df, trees, spec, by, max_depth)
        .withColumn("own_tree", F.col("leaf").isNotNull())
        .withColumns(
            {name: F.coalesce(name, fallback) for name, fallback in fallbacks.items()}
        )
        .drop(*fallbacks.values())
    )


def fit_group_trees(
    rows: DataFrame,
    spec: FeatureSpec,
    by: str,
    *,
    min_rows: int,
    max_depth: int,
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Fit a tree for each non-null value of `by` that has at least `min_rows` trainable rows.

    Returns one row per group with `by`, `n_rows` and `tree`, which is null for ineligible groups.
    A tree maps node IDs to their `slot` (feature index, -1 in a leaf), `threshold` and `prediction`.
    """
    rows = rows.select(by, spec.key, "label", *spec.feature_columns)
    majority = argmax(class_counts("label", spec.classes))
    groups = checkpoint_rows(
        rows.groupBy(by).agg(F.count("*").alias("n_rows"), majority.alias("prediction"))
    )
    eligible_groups = groups.where(
        F.col(by).isNotNull() & (F.col("n_rows") >= min_rows)
    )
    fits_in_task = F.col("n_rows") <= max_rows_per_task

    nodes = _grow_in_tasks(
        rows, eligible_groups.where(fits_in_task), spec, by, max_depth
    )
    if not eligible_groups.where(~fits_in_task).isEmpty():
        large_group_nodes = _grow_by_level(
            rows, eligible_groups.where(~fits_in_task), spec, by, max_depth
        )
        nodes = nodes.unionByName(large_group_nodes)
    return checkpoint_rows(
        groups.select(by, "n_rows").join(_collect_node_maps(nodes, by), by, "left")
    )


def apply_group_trees(
    rows: DataFrame, trees: DataFrame, spec: FeatureSpec, by: str, max_depth: int
) -> DataFrame:
    """Add each row's `leaf` and `prediction` from its group's tree, or null if the group has none."""
    feature_values = F.array(*spec.feature_columns)

    def descend(node: Column, _: Column) -> Column:
        split = F.col("tree")[node]
        goes_right = F.get("_values", split["slot"]) > split["threshold"]
        return F.coalesce(2 * node + goes_right.cast("int"), node)

    root = F.when(F.col("tree").isNotNull(), 1)
    return (
        join_group_summary(rows, trees, [by], size="n_rows", spread_by=spec.key)
        .withColumn("_values", F.explode(F.array(feature_values)))
        .withColumn(
            "leaf", F.aggregate(F.array_repeat(F.lit(0), max_depth), root, descend)
        )
        .withColumn("prediction", F.col("tree")[F.col("leaf")]["prediction"])
        .drop("_values", "tree", "n_rows")
    )


def _collect_node_maps(nodes: DataFrame, by: str) -> DataFrame:
    """Aggregate each group's nodes into a map with fewer than 2 ** (max_depth + 1) entries."""
    entry = F.struct("node", F.struct("slot", "threshold", "prediction"))
    tree = F.map_from_entries(F.sort_array(F.collect_list(entry)))
    return nodes.groupBy(by).agg(tree.alias("tree"))


def _grow_in_tasks(
    rows: DataFrame, groups: DataFrame, spec: FeatureSpec, by: str, max_depth: int
) -> DataFrame:
    # The closures below capture only plain values, so executors don't need this package installed.
    features = spec.feature_columns
    n_classes = spec.n_classes
    tolerance = TIE_TOLERANCE

    def compute_purity(counts: np.ndarray) -> np.ndarray:
        return (counts * counts).sum(axis=-1) / np.maximum(counts.sum(axis=-1), 1)

    def compute_gains(
        bins: np.ndarray, labels: np.ndarray, slots: np.ndarray
    ) -> np.ndarray:
        """Return the Gini gain of splitting after each bin. Each feature's bins cover all rows."""
        flat_indices = (bins * n_classes + labels).ravel()
        counts = np.bincount(flat_indices, minlength=len(slots) * n_classes).reshape(
            -1, n_classes
        )
        total = np.bincount(labels, minlength=n_classes)
        left = counts.cumsum(axis=0) - np.outer(slots, total)
        return (
            compute_purity(left) + compute_purity(total - left) - compute_purity(total)
        ) / len(labels)

    def grow_tree(group: pd.DataFrame) -> pd.DataFrame:
        # Use one bin per distinct value of each feature, ordered by feature index and then by value.
        columns = group[features].to_numpy().T
        distinct, codes = zip(
            *(np.unique(column, return_inverse=True) for column in columns)
        )
        values = np.concatenate(distinct)
        slots = np.repeat(range(len(features)), list(map(len, distinct)))
        bin_offsets = np.searchsorted(slots, range(len(features)))[:, np.newaxis]

        nodes = []
        pending = [(1, np.stack(codes) + bin_offsets, group["label"].to_numpy())]
        while pending:
            node, bins, labels = pending.pop()
            slot, threshold = -1, 0.0
            if (
                node < 2**max_depth
                and (gains := compute_gains(bins, labels, slots)).max() > tolerance
            ):
                best_bin = np.argmax(gains >= gains.max() - tolerance)
                slot = slots[best_bin]
                threshold = values[best_bin]
                goes_left = bins[slot] <= best_bin
                pending.append((2 * node, bins[:, goes_left], labels[goes_left]))
                pending.append((2 * node + 1, bins[:, ~goes_left], labels[~goes_left]))
            nodes.append((node, slot, threshold, np.bincount(labels).argmax()))
        group_key = group[by].iloc[0]
        return pd.DataFrame([(group_key, *node) for node in nodes])

    joined_df = join_group_summary(
        rows, groups.select(by, "n_rows"), [by], size="n_rows", spread_by=spec.key
    )
    schema = f"`{by}` {rows.schema[by].dataType.simpleString()}, {_NODE_FIELDS}"
    return (
        joined_df.select(by, "label", *features)
        .groupBy(by)
        .applyInPandas(grow_tree, schema)
    )


def _grow_by_level(
    rows: DataFrame, groups: DataFrame, spec: FeatureSpec, by: str, max_depth: int
) -> DataFrame:
    def build_leaf(node: Column, prediction: Column) -> list[Column]:
        no_split_columns = [F.lit(-1).alias("slot"), F.lit(0.0).alias("threshold")]
        return [node.alias("node"), *no_split_columns, prediction.alias("prediction")]

    def build_child(node: Column, counts_column: str) -> Column:
        majority = argmax([F.get(counts_column, class_id) for class_id in spec.classes])
        return F.struct(*build_leaf(node, majority))

    nodes = groups.select(by, *build_leaf(F.lit(1), F.col("prediction")))
    for depth in range(max_depth):
        trees = groups.select(by, "n_rows").join(_collect_node_maps(nodes, by), by)
        scored_df = apply_group_trees(rows, trees, spec, by, depth)
        node_assignments = evaluate_once(scored_df.withColumnRenamed("leaf", "node"))
        splits = _best_split_per_node(
            node_assignments.where(F.col("node") >= 2**depth), spec, by
        )
        children = F.array(
            build_child(2 * F.col("node"), "left_counts"),
            build_child(2 * F.col("node") + 1, "right_counts"),
        )
        split_conditions = splits.select(
            by, "node", F.struct("slot", "threshold").alias("test")
        )
        parents = nodes.join(split_conditions, [by, "node"], "left").withColumns(
            {name: F.coalesce(f"test.{name}", name) for name in ("slot", "threshold")}
        )
        nodes = checkpoint_rows(
            parents.drop("test").unionByName(splits.select(by, F.inline(children)))
        )
    return nodes


def _best_split_per_node(rows: DataFrame, spec: FeatureSpec, by: str) -> DataFrame:
    """Return each node's highest-gain split, breaking ties by the lowest feature index.

    Each window partition contains only one row per feature.
    """
    node_window = Window.partitionBy(by, "node")
    return (
        find_best_thresholds(rows, spec, [by, "node"])
        .withColumn("peak", F.max("gain").over(node_window))
        .where(
            (F.col("peak") > TIE_TOLERANCE)
            & (F.col("gain") >= F.col("peak") - TIE_TOLERANCE)
        )
        .withColumn("first_slot", F.min("slot").over(node_window))
        .where(F.col("slot") == F.col("first_slot"))
    )
