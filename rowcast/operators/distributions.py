"""Feature distributions and drift between traffic and a baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcast.distributed.execution import run_concurrently
from rowcast.distributed.joins import join_group_summary
from rowcast.distributed.ordered import exact_quantiles
from rowcast.distributed.workspace import checkpoint_rows
from rowcast.functions.measures import floor_as_double
from rowcast.functions.vectors import slot_feature_name, unpivot_features


def bin_edges(rows: DataFrame, columns: Sequence[str], bins: int = 32) -> DataFrame:
    """Compute equal-frequency bin edges for each `feature`. Ties can produce duplicate edges."""
    return (
        exact_quantiles(rows.select(unpivot_features(columns)), ["slot"], bins)
        .filter(F.col("part") < bins)
        .withColumnsRenamed({"part": "edge_no", "value": "edge"})
        .select(slot_feature_name(columns), "edge_no", "edge", "n_rows")
    )


def distribution_shift(
    baseline: DataFrame, traffic: DataFrame, columns: Sequence[str], group_col: str
) -> DataFrame:
    """Compare each traffic group's distribution of floored feature values with the baseline.

    `distance` is the total variation distance, and `n_unseen` counts records whose value is absent
    from the baseline. Both distributions sum to 1, so the distance equals the sum of the positive
    differences (traffic minus baseline), and baseline-only values need not be joined to each group.
    """
    baseline_counts = _histogram(baseline, columns, [], "n_baseline")
    traffic_counts = _histogram(traffic, columns, [group_col], "n_traffic")
    expected, observed = run_concurrently(
        baseline.sparkSession,
        [
            lambda: checkpoint_rows(baseline_counts),
            lambda: checkpoint_rows(traffic_counts),
        ],
    )
    n_baseline_rows = (
        expected.filter("slot = 0").agg(F.sum("n_baseline")).collect()[0][0] or 0
    )

    totals = observed.groupBy(group_col, "slot").agg(
        F.sum("n_traffic").alias("n_records"), F.count("*").alias("n_values")
    )
    baseline_share = F.zeroifnull("n_baseline") / max(n_baseline_rows, 1)
    excess = F.greatest(
        F.col("n_traffic") / F.col("n_records") - baseline_share, F.lit(0.0)
    )
    unseen = F.when(F.col("n_baseline").isNull(), F.col("n_traffic")).otherwise(0)
    return (
        join_group_summary(
            observed, totals, [group_col, "slot"], size="n_values", spread_by="value"
        )
        .filter(F.lit(n_baseline_rows > 0))
        .join(expected, ["slot", "value"], "left")
        .groupBy(group_col, slot_feature_name(columns), "n_records")
        .agg(
            F.least(F.sum(excess), F.lit(1.0)).alias("distance"),
            F.sum(unseen).alias("n_unseen"),
        )
    )


def _histogram(
    rows: DataFrame, columns: Sequence[str], group_cols: Sequence[str], count_col: str
) -> DataFrame:
    values = rows.select(*group_cols, unpivot_features(columns))
    floored = floor_as_double(F.col("value")).alias("value")
    return values.groupBy(*group_cols, "slot", floored).agg(
        F.count("*").alias(count_col)
    )
