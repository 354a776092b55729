"""Model inspection on new data: feature contributions, node counts and permutation importance."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowcast.distributed.execution import evaluate_once
from rowcast.functions.classifiers import tree_credits
from rowcast.functions.draws import integer_draw, uniform_draw
from rowcast.functions.literals import array_literal
from rowcast.functions.measures import sum_columns, class_counts, weighted_f1
from rowcast.functions.vectors import vector_to_columns
from rowcast.model import Model
from rowcast.operators.scoring import leaf_position, score
from rowcast.operators.splits import DEFAULT_SEED

_ROWS_PER_PERMUTATION_GROUP = 10_000


def explain(rows: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Compute each feature's contribution to the prediction, per scorable row and tree model.

    Returns `model_id`, the key, `prediction`, `confidence`, `base` and one column per feature, in a
    single pass without a shuffle. `base` and the feature contributions sum to `confidence`.
    """
    spec = models[0].spec
    explanations = F.array(*map(tree_credits, models))
    model_ids = array_literal([model.model_id for model in models], "bigint")
    return rows.select(
        spec.key, F.posexplode_outer(explanations).alias("place", "found")
    ).select(
        F.get(model_ids, "place").alias("model_id"),
        spec.key,
        *(f"found.{name}" for name in ("prediction", "confidence", "base")),
        *vector_to_columns("found.credits", spec),
    )


def count_rows_per_node(rows: DataFrame, model: Model) -> DataFrame:
    """Count the trainable rows that reach each node of a single tree, by label.

    Rows are counted only at the leaves, and those counts are then rolled up to their ancestors.
    """
    tree = model.classifier
    classes = model.spec.classes
    count_cols = [f"n{label}" for label in classes]
    ancestor_paths = array_literal(tree.ancestry(), "array<int>")
    node_counts = (
        rows.select("label", leaf_position(model).alias("leaf"))
        .groupBy("leaf")
        .agg(*class_counts("label", classes))
        .select(F.explode(F.get(ancestor_paths, "leaf")).alias("position"), *count_cols)
        .groupBy("position")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    training_counts = tree.counts.sum(axis=1)
    nodes = rows.sparkSession.createDataFrame(
        pa.table(
            {
                "position": range(len(tree)),
                "node_no": tree.node_no,
                "depth": tree.depth,
                "is_leaf": tree.is_leaf,
                "training_share": training_counts / training_counts[tree.roots[0]],
            }
        ),
        "position int, node_no int, depth int, is_leaf boolean, training_share double",
    )
    node_total = sum_columns(map(F.col, count_cols))
    traffic_share = F.try_divide(
        node_total, F.max(node_total).over(Window.partitionBy())
    )
    return (
        nodes.join(node_counts, "position", "left")
        .fillna(0, count_cols)
        .withColumn("traffic_share", traffic_share)
        .select(
            "node_no",
            "depth",
            "is_leaf",
            *count_cols,
            "traffic_share",
            "training_share",
        )
    )


def permutation_importance(
    rows: DataFrame,
    model: Model,
    seed: int = DEFAULT_SEED,
    at_most_rows: int | None = None,
) -> DataFrame:
    """Compute the drop in weighted F1 when each feature is permuted across the trainable rows.

    Rows are randomly assigned to groups of bounded size, and values are cyclically shifted by one
    row within each group. This gives a random permutation without a global sort, using one shuffle
    for all features. Pass an upper bound as `at_most_rows`, such as the row count before cleaning,
    to avoid an extra pass to determine the number of groups.
    """
    spec = model.spec
    features = spec.feature_columns
    n_groups = max(
        1, math.ceil((at_most_rows or rows.count()) / _ROWS_PER_PERMUTATION_GROUP)
    )
    window = Window.partitionBy("ring").orderBy("seat")
    paired = rows.select(
        "label",
        F.array(*features).alias("own"),
        integer_draw(spec.key, "ring", seed, n_groups).alias("ring"),
        uniform_draw(spec.key, "seat", seed).alias("seat"),
    ).withColumn(
        "donor", F.coalesce(F.lead("own").over(window), F.first("own").over(window))
    )

    # Variant -1 is the unpermuted baseline.
    variant = F.explode(F.sequence(F.lit(-1), F.lit(len(features) - 1))).alias(
        "variant"
    )
    permuted_exprs = (
        f"get(IF(variant = {index}, donor, own), {index}) AS `{column}`"
        for index, column in enumerate(features)
    )
    variants = paired.select("*", variant).selectExpr(
        "label", "variant", *permuted_exprs
    )
    scores = (
        score(evaluate_once(variants), model)
        .groupBy("variant", "label", "prediction")
        .count()
        .groupBy("variant")
        .agg(weighted_f1(spec.classes, weight="count").alias("shuffled_f1"))
    )
    f1_if_baseline = F.when(F.col("variant") < 0, F.col("shuffled_f1"))
    baseline_f1 = F.max(f1_if_baseline).over(Window.partitionBy())
    return (
        scores.withColumn("base_f1", baseline_f1)
        .filter(F.col("variant") >= 0)
        .select(
            F.get(array_literal(features, "string"), "variant").alias("feature"),
            "base_f1",
            "shuffled_f1",
            (F.col("base_f1") - F.col("shuffled_f1")).alias("importance"),
        )
    )
