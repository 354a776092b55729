"""Find the best Gini split for each feature by exact search over all of its values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcast.distributed.joins import join_group_summary
from rowcast.distributed.ordered import with_running_aggregates, with_range_blocks
from rowcast.distributed.workspace import checkpoint_rows
from rowcast.functions.measures import TIE_TOLERANCE, sum_columns, class_counts, gini
from rowcast.functions.vectors import unpivot_features
from rowcast.spec import FeatureSpec


def find_best_thresholds(
    df: DataFrame, spec: FeatureSpec, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the best split of trainable rows per group and `slot` with at least 2 distinct values.

    Rows at or below `threshold` go left. The threshold is the lowest value that ties for the best
    Gini `gain`. `left_counts` and `right_counts` hold the row counts per class on each side.
    A feature may have as many distinct values as rows, so cumulative sums are computed in blocks.
    """
    keys = [*group_cols, "slot"]
    histogram = (
        df.select(*group_cols, "label", unpivot_features(spec.feature_columns))
        .groupBy(*keys, F.col("value").alias("threshold"))
        .agg(*class_counts("label", spec.classes))
    )
    running_counts = with_running_aggregates(
        with_range_blocks(histogram, [*keys, "threshold"]),
        keys,
        ["threshold"],
        F.sum,
        {f"below{class_no}": F.col(f"n{class_no}") for class_no in spec.classes},
    )
    total = [F.col(f"below{class_no}_total") for class_no in spec.classes]
    left = [
        F.zeroifnull(f"below{class_no}") + F.col(f"n{class_no}")
        for class_no in spec.classes
    ]
    right = [n_total - n_left for n_total, n_left in zip(total, left, strict=True)]
    weighted_gini = (
        sum_columns(left) * gini(left) + sum_columns(right) * gini(right)
    ) / sum_columns(total)
    candidates = checkpoint_rows(
        running_counts.filter(sum_columns(right) > 0).select(
            *keys,
            "threshold",
            (gini(total) - weighted_gini).alias("gain"),
            F.array(*left).alias("left_counts"),
            F.array(*right).alias("right_counts"),
        )
    )
    max_gains = candidates.groupBy(*keys).agg(
        F.max("gain").alias("peak"), F.count("*").alias("n_values")
    )
    return (
        join_group_summary(
            candidates, max_gains, keys, size="n_values", spread_by="threshold"
        )
        .filter(F.col("gain") >= F.col("peak") - TIE_TOLERANCE)
        .groupBy(*keys)
        .agg(
            F.min(F.struct("threshold", "gain", "left_counts", "right_counts")).alias(
                "best"
            )
        )
        .select(*keys, "best.*")
    )
