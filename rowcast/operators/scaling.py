"""Compute feature moments and use them to fit standard scaling for continuous features."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from rowcast.functions.measures import (
    mean,
    ratio_or_zero,
    overflow_safe_scale,
    sample_std,
)
from rowcast.functions.vectors import slot_feature_name, unpivot_features
from rowcast.model import Scaling
from rowcast.spec import FeatureSpec


def moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `n_rows`, `mean` and the sample `std` for each `feature`, even for empty input."""
    return (
        _unpivot_values(df, columns)
        .groupBy("slot")
        .agg(*_moments(F.col("value"), "n_rows"))
        .select(slot_feature_name(columns), "n_rows", "mean", "std")
    )


def fold_moments(df: DataFrame, columns: Sequence[str], n_folds: int) -> DataFrame:
    """For each `fold` and `feature`, compute the moments of the other folds' rows in one pass."""
    is_validation = F.col("own_fold") == F.col("fold")
    return (
        _unpivot_values(df, columns, F.col("fold").alias("own_fold"))
        .withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))))
        .groupBy("fold", "slot")
        .agg(
            F.count_if(is_validation).alias("n_validation"),
            *_moments(F.when(~is_validation, F.col("value")), "n_fit"),
        )
        .select(
            "fold", slot_feature_name(columns), "n_fit", "n_validation", "mean", "std"
        )
    )


def class_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each feature's moments per `label`, along with the standardised class mean."""
    unpivoted = df.select("label", unpivot_features(columns))
    by_class = unpivoted.groupBy("label", "slot").agg(*partial_moments(F.col("value")))
    # Derive the overall moments from the per-class moments to avoid a second pass.
    mean_diff = F.col("mean") - F.col("pooled.mean")
    return with_pooled_moments(by_class, Window.partitionBy("slot")).select(
        "label",
        slot_feature_name(columns),
        "n_rows",
        "mean",
        "std",
        ratio_or_zero(mean_diff, F.col("pooled.std")).alias("scaled_mean"),
    )


def partial_moments(value: Column) -> list[Column]:
    """Return aggregates that can be pooled later: `n_rows`, `mean`, `std`, `low` and `high`."""
    return [
        *_moments(value, "n_rows"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    ]


def with_pooled_moments(partials: DataFrame, window: WindowSpec) -> DataFrame:
    """Add `pooled`, a struct that merges the `partial_moments` of all rows in the window."""
    n_rows = F.col("n_rows")
    n_total = F.sum("n_rows").over(window)
    low = F.min("low").over(window)
    high = F.max("high").over(window)
    scale = F.col("_unit")
    grand_mean = F.col("_centre")
    group_mean = F.col("mean") / scale
    group_std = F.zeroifnull("std") / scale
    sum_sq = F.sum(
        (n_rows - 1) * group_std**2 + n_rows * (group_mean - grand_mean) ** 2
    ).over(window)
    variance = F.try_divide(F.when(low < high, sum_sq).otherwise(0.0), n_total - 1)
    pooled = F.struct(
        n_total.alias("n_rows"),
        (grand_mean * scale).alias("mean"),
        (F.sqrt(variance) * scale).alias("std"),
        low.alias("low"),
        high.alias("high"),
    )
    return (
        partials.withColumn("_unit", overflow_safe_scale(low, high))
        .withColumn("_centre", F.sum(n_rows * group_mean).over(window) / n_total)
        .withColumn("pooled", pooled)
        .drop("_unit", "_centre")
    )


def _unpivot_values(
    df: DataFrame, columns: Sequence[str], *id_cols: Column
) -> DataFrame:
    """Unpivot to `slot` and `value`, adding one null value per slot so every slot is present."""
    slots = df.sparkSession.range(0, len(columns), 1, 1).selectExpr("int(id) AS slot")
    return df.select(*id_cols, unpivot_features(columns)).unionByName(
        slots, allowMissingColumns=True
    )


def _moments(value: Column, count_name: str) -> list[Column]:
    return [
        F.count(value).alias(count_name),
        mean(value).alias("mean"),
        sample_std(value).alias("std"),
    ]


def fit_scaling(df: DataFrame, spec: FeatureSpec) -> Scaling:
    """Fit the mean and standard deviation of each continuous feature on cleaned rows."""
    if not spec.continuous:
        return {}
    return _as_scaling(moments(df, spec.continuous_columns).collect())


def fit_fold_scalings(df: DataFrame, spec: FeatureSpec, n_folds: int) -> list[Scaling]:
    """Fit each fold's scaling on the other folds to prevent leakage from validation rows."""
    stats = (
        fold_moments(df, spec.continuous_columns, n_folds).collect()
        if spec.continuous
        else []
    )
    return [
        _as_scaling([row for row in stats if row.fold == fold])
        for fold in range(n_folds)
    ]


def _as_scaling(stats: Sequence[Row]) -> Scaling:
    scaling = {row.feature: (row.mean or 0.0, row.std or 0.0) for row in stats}
    if non_finite := [
        name for name, pair in scaling.items() if not all(map(math.isfinite, pair))
    ]:
        raise ValueError(
            f"cannot standardise, the moments are not finite: {', '.join(non_finite)}"
        )
    return scaling
