"""Feature vectors for model input: features in slot order, with continuous ones standardised."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql import functions as F

from rowcast.functions.literals import array_literal, double_sql
from rowcast.model import Scaling
from rowcast.spec import FeatureSpec


def scaled_feature_sql(column: str, scaling: Scaling) -> str:
    """Return SQL applying a feature's scaling. Constants scale to 0; null and NaN are preserved."""
    value = f"`{column}`"
    if column not in scaling:
        return value
    mean, std = scaling[column]
    if std == 0:
        return f"IF({value} IS NULL OR isnan({value}), {value}, 0D)"
    return f"(({value} - {double_sql(mean)}) / {double_sql(std)})"


def scaled_columns(scaling: Scaling) -> Mapping[str, Column]:
    """Map each scaled column to its standardised expression, for use with `withColumns`."""
    return {column: F.expr(scaled_feature_sql(column, scaling)) for column in scaling}


def make_scaler(
    spec: FeatureSpec, scaling: Scaling
) -> Callable[[ArrayLike], np.ndarray]:
    """Build a NumPy `scaled_feature_sql` for executors. Copies its (n_features, n_rows) input."""
    indexed_cols = enumerate(spec.feature_columns)
    stats = [
        (slot, *scaling[column]) for slot, column in indexed_cols if column in scaling
    ]

    def scale(values: ArrayLike) -> np.ndarray:
        scaled = np.array(values, np.float64, order="C")
        with np.errstate(over="ignore"):
            for slot, mean, std in stats:
                scaled[slot] = (scaled[slot] - mean) / std if std else 0
        return scaled

    return scale


def feature_vector(spec: FeatureSpec, scaling: Scaling) -> Column:
    """Assemble binary, ordinal, then scaled continuous features into an array. Nulls become NaN."""
    feature_exprs = (
        f"coalesce({scaled_feature_sql(column, scaling)}, double('NaN'))"
        for column in spec.feature_columns
    )
    return F.expr(f"array({', '.join(feature_exprs)})")


def vector_to_columns(vector_col: str, spec: FeatureSpec) -> list[Column]:
    """Expand a vector column into one named column per feature."""
    indexed_cols = enumerate(spec.feature_columns)
    return [
        F.expr(f"{vector_col}[{slot}] AS `{column}`") for slot, column in indexed_cols
    ]


def unpivot_features(columns: Sequence[str]) -> Column:
    """Unpivot columns into (`slot`, `value`) rows. Grouping by index is faster than by name."""
    return F.posexplode(F.array(*columns)).alias("slot", "value")


def slot_feature_name(columns: Sequence[str]) -> Column:
    """Look up the `feature` name for the index in `slot`."""
    return F.get(array_literal(columns, "string"), "slot").alias("feature")
