"""Classifier inference as column expressions over unscaled feature columns.

Logistic models and single trees compile to SQL and run in the JVM. Ensembles are too large for
that, so they are traversed with NumPy on Arrow batches, one level of one tree at a time. When only
the predicted classes of several models are needed, NumPy is faster for all but small trees.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rowcast.functions.leaves import make_leaf_finder
from rowcast.functions.literals import double_sql
from rowcast.functions.measures import TIE_TOLERANCE
from rowcast.functions.vectors import make_scaler, scaled_feature_sql
from rowcast.model import Model, Weights

# Margins are summed at this scale to avoid overflow. Scaling by a power of two loses no precision.
_MARGIN_SCALE = 2.0**-64


def margins(model: Model) -> Column:
    """Return the margins of a logistic model as the array that `softmax` expects."""
    features = [
        scaled_feature_sql(column, model.scaling)
        for column in model.spec.feature_columns
    ]
    weights = model.classifier
    margin_exprs = []
    for intercept, coefficients in zip(
        weights.intercepts, weights.coefficients, strict=True
    ):
        terms = (
            f"{double_sql(coefficient * _MARGIN_SCALE)} * {feature}"
            for coefficient, feature in zip(coefficients, features, strict=True)
        )
        margin_exprs.append(
            _balanced_sum([double_sql(intercept * _MARGIN_SCALE), *terms])
        )
    return F.expr(f"array({', '.join(margin_exprs)})")


def _balanced_sum(terms: Sequence[str]) -> str:
    """Build a pairwise sum, which keeps the expression tree shallow even with many features."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({_balanced_sum(terms[:middle])} + {_balanced_sum(terms[middle:])})"


def softmax(column: str, classes: range) -> Column:
    """Convert a column of `margins` to class probabilities with a numerically stable softmax."""
    inverse_scale = double_sql(1 / _MARGIN_SCALE)
    odds = f"transform({column}, _margin -> exp((_margin - array_max({column})) * {inverse_scale}))"
    total = " + ".join(f"_odds[{class_id}]" for class_id in classes)
    probabilities = f"transform(_odds, _odd -> _odd / ({total}))"
    return F.expr(f"transform(array({odds}), _odds -> {probabilities})[0]")


def tree_leaf_expr(model: Model) -> Column:
    """Return the node index of the leaf a row reaches in a single tree, using nested IFs."""
    tree = model.classifier
    columns = model.spec.feature_columns
    scaled_cols = [column for column in columns if column in model.scaling]
    inputs = [
        (
            f"_scaled[{scaled_cols.index(column)}]"
            if column in scaled_cols
            else f"`{column}`"
        )
        for column in columns
    ]

    def node_to_sql(node: int) -> str:
        if tree.is_leaf[node]:
            return str(node)
        condition = f"{inputs[tree.slot[node]]} <= {double_sql(tree.threshold[node])}"
        return f"IF({condition}, {node_to_sql(tree.left[node])}, {node_to_sql(tree.right[node])})"

    # The lambda scales each feature once. It also keeps the tree out of codegen, where hundreds
    # of branches would produce a method too large for the JVM to compile.
    values = ", ".join(
        scaled_feature_sql(column, model.scaling) for column in scaled_cols
    )
    return F.expr(
        f"transform(array(array({values})), _scaled -> {node_to_sql(tree.roots[0])})[0]"
    )


def mean_over_trees(model: Model, node_values: np.ndarray, condition: Column) -> Column:
    """Average `node_values` over the leaves a row reaches; null unless `condition` is true.

    Features are sent to Python unscaled, so all models in a projection share one Arrow transfer.
    """
    leaf_mean_fn = _make_leaf_mean_fn(model, node_values)
    columns = model.spec.feature_columns
    width = node_values.shape[1]

    @F.arrow_udf("array<double>")
    def walk_trees(features: pa.Array, condition: pa.Array) -> pa.Array:
        selected = condition.fill_null(False).to_numpy(zero_copy_only=False)
        flat_values = features.filter(selected).flatten().to_numpy(zero_copy_only=False)
        means = leaf_mean_fn(flat_values.reshape(-1, len(columns)).T)
        offsets = np.concatenate([[0], np.cumsum(selected) * width]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, means.ravel(), mask=pa.array(~selected)
        )

    return walk_trees(F.array(*columns), condition)


def predict_class_expr(model: Model) -> Column:
    """Return the class predicted by a small single tree, as nested IFs that Spark compiles."""
    tree = model.classifier
    inputs = [
        scaled_feature_sql(column, model.scaling)
        for column in model.spec.feature_columns
    ]
    labels = (
        tree.shares >= tree.shares.max(axis=1, keepdims=True) - TIE_TOLERANCE
    ).argmax(axis=1)

    def node_to_sql(node: int) -> str:
        if tree.is_leaf[node]:
            return str(labels[node])
        condition = f"{inputs[tree.slot[node]]} <= {double_sql(tree.threshold[node])}"
        return f"IF({condition}, {node_to_sql(tree.left[node])}, {node_to_sql(tree.right[node])})"

    return F.expr(node_to_sql(tree.roots[0]))


def predict_class_batched(model: Model) -> Column:
    """Predict the class for any model type. All models in a projection share one Arrow transfer."""
    predict = make_predictor(model)
    columns = model.spec.feature_columns

    @F.arrow_udf("int")
    def predict_classes(features: pa.Array) -> pa.Array:
        flat_values = features.flatten().to_numpy(zero_copy_only=False)
        return pa.array(predict(flat_values.reshape(-1, len(columns)).T))

    return predict_classes(F.array(*columns))


def make_predictor(model: Model) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function mapping unscaled (n_features, n_rows) values to each row's predicted class.

    Ties go to the lowest class. The closure captures only plain values, so it can run on executors.
    """
    if isinstance(model.classifier, Weights):
        predict_proba = _make_logistic_proba_fn(model)
    else:
        predict_proba = _make_leaf_mean_fn(model, model.classifier.shares)
    tolerance = TIE_TOLERANCE

    def predict(values: np.ndarray) -> np.ndarray:
        proba = np.ascontiguousarray(predict_proba(values).T)
        return (proba >= proba.max(axis=0) - tolerance).argmax(axis=0).astype(np.int32)

    return predict


def _make_logistic_proba_fn(model: Model) -> Callable[[np.ndarray], np.ndarray]:
    """Build `margins` and `softmax` in NumPy, with the same summation order to preserve ties."""
    scaler = make_scaler(model.spec, model.scaling)
    weights = model.classifier
    scale = _MARGIN_SCALE
    coefficients = (
        np.vstack([weights.intercepts, weights.coefficients.T])[..., np.newaxis] * scale
    )

    def predict_proba(values: np.ndarray) -> np.ndarray:
        inputs = [1.0, *scaler(values)]

        def sum_pairwise(start: int, end: int) -> np.ndarray:
            if end - start == 1:
                return coefficients[start] * inputs[start]
            return sum_pairwise(start, (start + end) // 2) + sum_pairwise(
                (start + end) // 2, end
            )

        with np.errstate(over="ignore", invalid="ignore"):
            scaled_margins = sum_pairwise(0, len(inputs))
            odds = np.exp((scaled_margins - scaled_margins.max(axis=0)) / scale)
        # The recursive closure is a reference cycle that would keep these arrays alive until GC.
        inputs.clear()
        return (odds / odds.sum(axis=0)).T

    return predict_proba


def _make_leaf_mean_fn(
    model: Model, node_values: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function from unscaled (n_features, n_rows) values to mean `node_values` per row."""
    scaler = make_scaler(model.spec, model.scaling)
    find_leaves = make_leaf_finder(model.classifier)
    n_trees = len(model.classifier.roots)

    def average_leaf_values(values: np.ndarray) -> np.ndarray:
        total = np.zeros((len(values[0]), node_values.shape[1]))
        for leaf_indices in find_leaves(scaler(values)):
            total += node_values.take(leaf_indices, axis=0, mode="wrap")
        return total / n_trees

    return average_leaf_values


def tree_credits(model: Model) -> Column:
    """Return a struct of `prediction`, `confidence`, `base` and feature contributions (`credits`).

    Each split on the decision path attributes the change in the predicted class's probability to
    the split feature. Averaged over the trees, the root probability (`base`) and the contributions
    sum to the confidence.
    """
    traverse = _make_tree_traverser(model)
    columns = model.spec.feature_columns
    node_proba = model.classifier.shares
    roots = model.classifier.roots
    slots = np.maximum(model.classifier.slot, 0)

    @F.arrow_udf(
        "prediction int, confidence double, base double, credits array<double>"
    )
    def compute_contributions(features: pa.Array) -> pa.Array:
        proba = sum(
            node_proba.take(path[-1], axis=0) for path in traverse(features)
        ) / len(roots)
        tie_threshold = proba.max(axis=1, keepdims=True) - TIE_TOLERANCE
        preds = (proba >= tie_threshold).argmax(axis=1)
        offsets = np.arange(len(preds) + 1, dtype=np.int32) * len(columns)
        contributions = np.zeros(offsets[-1])
        for path in traverse(features):
            deltas = np.diff(
                node_proba.take(path * node_proba.shape[1] + preds), axis=0
            ) / len(roots)
            indices = offsets[:-1] + slots.take(path[:-1])
            contributions += np.bincount(
                indices.ravel(), deltas.ravel(), len(contributions)
            )
        contributions[np.abs(contributions) < TIE_TOLERANCE] = 0
        fields = {
            "prediction": preds.astype(np.int32),
            "confidence": proba[np.arange(len(preds)), preds],
            "base": node_proba[roots].mean(axis=0)[preds],
            "credits": pa.ListArray.from_arrays(offsets, contributions),
        }
        return pa.record_batch(fields).to_struct_array()

    return compute_contributions(F.array(*columns))


def _make_tree_traverser(model: Model) -> Callable[[pa.Array], Iterator[np.ndarray]]:
    """Build a function that yields each tree's decision paths: every row's node at every level.

    The closure captures only arrays, so executors do not need this package installed.
    """
    trees = model.classifier
    columns = model.spec.feature_columns
    roots = trees.roots
    max_depth = int(trees.depth.max())
    thresholds = trees.threshold
    slots = np.maximum(trees.slot, 0).astype(np.int64)
    children = np.column_stack([trees.left, trees.right]).ravel()
    means, stds = np.array(
        [model.scaling.get(column, (0.0, 1.0)) for column in columns]
    ).T

    def traverse(features: pa.Array) -> Iterator[np.ndarray]:
        raw = features.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(means))
        with np.errstate(over="ignore"):
            values = np.divide(
                raw - means, stds, out=np.zeros_like(raw), where=stds != 0
            ).ravel()
        row_offsets = np.arange(len(raw)) * len(means)
        for root in roots:
            path = np.full((max_depth + 1, len(raw)), root)
            for node, next_node in zip(path, path[1:]):
                # Indices are always in range, and mode="wrap" costs a third of a bounds check.
                feature_values = values.take(
                    row_offsets + slots.take(node, mode="wrap")
                )
                goes_right = feature_values > thresholds.take(node, mode="wrap")
                next_node[:] = children.take(2 * node + goes_right, mode="wrap")
            yield path

    return traverse
