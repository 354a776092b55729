"""Convert model weights and tree nodes to human-readable DataFrames."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rowcast.model import INTERCEPT_SLOT, Model


def weight_table(spark: SparkSession, model: Model) -> DataFrame:
    """Return the `weight` for each `class_no` and `slot` of a logistic regression model."""
    weights = model.classifier
    rows = [
        {"class_no": class_no, "slot": slot, "weight": float(weight)}
        for class_no in model.spec.classes
        for slot, weight in enumerate(
            [weights.intercepts[class_no], *weights.coefficients[class_no]],
            start=INTERCEPT_SLOT,
        )
    ]
    schema = "class_no int, slot int, weight double"
    return spark.createDataFrame(pa.Table.from_pylist(rows), schema)


def node_table(spark: SparkSession, model: Model) -> DataFrame:
    """Return one row per node of a single tree, with thresholds in unscaled feature units.

    `node_path` is 'T' for the root, followed by 'L' or 'R' for each branch taken. `n0`, `n1`, ...
    count the training rows by class, and `prediction` is the majority class.
    """
    tree, spec = model.classifier, model.spec
    rows = []
    for node, path in enumerate(tree.ancestry()):
        steps = (
            "L" if tree.left[parent] == child else "R"
            for parent, child in zip(path, path[1:])
        )
        feature = None if tree.is_leaf[node] else spec.feature_columns[tree.slot[node]]
        mean, std = model.scaling.get(feature, (0.0, 1.0))
        rows.append(
            {
                "node_path": "T" + "".join(steps),
                "feature": feature,
                "threshold": feature and float(tree.threshold[node] * std + mean),
                **{
                    f"n{class_no}": int(tree.counts[node, class_no])
                    for class_no in spec.classes
                },
                "prediction": int(tree.counts[node].argmax()),
            }
        )
    count_ddl = ", ".join(f"n{class_no} bigint" for class_no in spec.classes)
    schema = f"node_path string, feature string, threshold double, {count_ddl}, prediction int"
    return spark.createDataFrame(pa.Table.from_pylist(rows), schema)
