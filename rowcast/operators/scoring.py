"""Apply models to typed batch or streaming DataFrames without a shuffle or a join."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcast.functions import classifiers
from rowcast.functions.literals import array_literal, double_sql
from rowcast.functions.measures import TIE_TOLERANCE
from rowcast.model import Model, Trees, Weights

# Above this many tree nodes, planning expressions in Catalyst is slower than traversal in NumPy.
MAX_EXPRESSION_NODES = 2047
_MAX_EXPRESSION_DEPTH = 30
# More nodes than this can make a generated method too large for the JVM to compile.
_MAX_COMPILED_NODES = 127


def score(rows: DataFrame, model: Model) -> DataFrame:
    """Add `probability` (an array indexed by class) and `prediction` to scorable rows."""
    scored = _with_probabilities(rows, {"probability": model})
    return scored.withColumn(
        "prediction", predicted_class("probability", model.spec.classes)
    )


def score_with_leaf(rows: DataFrame, model: Model) -> DataFrame:
    """Like `score` for a single tree, but also add `leaf`, the node number of the leaf reached."""
    leaf_index = leaf_position(model)
    node_probs = array_literal(model.classifier.shares.tolist(), "array<double>")
    node_ids = array_literal(model.classifier.node_no.tolist(), "int")
    return (
        rows.withColumn("leaf", leaf_index)
        .withColumns(
            {"probability": F.get(node_probs, "leaf"), "leaf": F.get(node_ids, "leaf")}
        )
        .withColumn("prediction", predicted_class("probability", model.spec.classes))
    )


def with_predictions(
    rows: DataFrame, models: Sequence[Model]
) -> tuple[DataFrame, list[str]]:
    """Add a prediction column per model in one pass. Return the DataFrame and new column names."""
    predictions, compiled = {}, []
    for index, model in enumerate(models):
        name = f"prediction_{index}"
        clf = model.classifier
        if isinstance(clf, Trees) and _fit_in_expressions(
            [*compiled, clf], _MAX_COMPILED_NODES
        ):
            compiled.append(clf)
            predictions[name] = classifiers.predict_class_expr(model)
        else:
            predictions[name] = classifiers.predict_class_batched(model)
    return rows.withColumns(predictions), list(predictions)


def score_with_selected_model(
    rows: DataFrame, models: Sequence[Model], model_index: Column
) -> DataFrame:
    """Score each row with the model at `model_index`. Outputs are null if no model matches."""
    models_by_col = {
        f"_probability_{index}": model for index, model in enumerate(models)
    }
    return (
        _with_probabilities(rows, models_by_col, model_index)
        .withColumn("probability", F.coalesce(*models_by_col))
        .withColumn(
            "prediction", predicted_class("probability", models[0].spec.classes)
        )
        .drop(*models_by_col)
    )


def score_as_of(rows: DataFrame, models: Sequence[Model], time_col: str) -> DataFrame:
    """Score each row with the latest model saved as of `time_col`, and add its `model_id`."""
    versions = sorted(models, key=lambda model: (model.saved_at_micros, model.model_id))
    save_times = array_literal([model.saved_at_micros for model in versions], "bigint")
    model_index = (
        F.size(F.filter(save_times, lambda ts: ts <= F.unix_micros(time_col))) - 1
    )
    model_ids = array_literal([model.model_id for model in versions], "bigint")
    scored = score_with_selected_model(
        rows.withColumn("_in_force", model_index), versions, F.col("_in_force")
    )
    return scored.withColumn("model_id", F.get(model_ids, "_in_force")).drop(
        "_in_force"
    )


def predicted_class(probability: str, classes: range) -> Column:
    """Return the most probable class, breaking ties by lowest class number."""
    cutoff = f"array_max({probability}) - {double_sql(TIE_TOLERANCE)}"
    branches = (
        f"WHEN get({probability}, {class_no}) >= {cutoff} THEN {class_no}"
        for class_no in classes
    )
    return F.expr(f"CASE {' '.join(branches)} END")


def probability_columns(classes: range) -> list[Column]:
    """Expand the `probability` array into the columns `p0`, `p1`, ..."""
    return [
        F.get("probability", class_no).alias(f"p{class_no}") for class_no in classes
    ]


def confidence() -> Column:
    """Return the probability of the predicted class."""
    return F.get("probability", "prediction")


def leaf_position(model: Model) -> Column:
    """Return the array index of the leaf that a row reaches in a single tree."""
    tree = model.classifier
    if not isinstance(tree, Trees) or len(tree.roots) != 1:
        raise ValueError("only a single tree sends a row to one leaf")
    if _fit_in_expressions([tree], MAX_EXPRESSION_NODES):
        return classifiers.tree_leaf_expr(model)
    node_indices = np.arange(len(tree), dtype=float)[:, np.newaxis]
    return F.get(classifiers.mean_over_trees(model, node_indices, F.lit(True)), 0).cast(
        "int"
    )


def _with_probabilities(
    rows: DataFrame, models: dict[str, Model], model_index: Column | None = None
) -> DataFrame:
    """Add a class probability column for each model, named by its key in `models`.

    If `model_index` is given, only the selected model's column is populated for each row.
    """
    outputs, normalised, inlined_trees = {}, {}, []
    for index, (name, model) in enumerate(models.items()):
        selected = F.lit(True) if model_index is None else model_index == index
        if isinstance(model.classifier, Weights):
            outputs[name] = F.when(selected, classifiers.margins(model))
            normalised[name] = F.when(
                selected, classifiers.softmax(name, model.spec.classes)
            )
        elif _fit_in_expressions(
            [*inlined_trees, model.classifier], MAX_EXPRESSION_NODES
        ):
            inlined_trees.append(model.classifier)
            node_probs = array_literal(
                model.classifier.shares.tolist(), "array<double>"
            )
            outputs[name] = F.when(
                selected, F.get(node_probs, classifiers.tree_leaf_expr(model))
            )
        else:
            outputs[name] = classifiers.mean_over_trees(
                model, model.classifier.shares, selected
            )
    return rows.withColumns(outputs).withColumns(normalised)


def _fit_in_expressions(all_trees: Sequence[Trees], max_nodes: int) -> bool:
    return sum(map(len, all_trees)) <= max_nodes and all(
        len(trees.roots) == 1 and trees.depth.max() <= _MAX_EXPRESSION_DEPTH
        for trees in all_trees
    )
