"""Model evaluation metrics. Inputs have `label`, `prediction` and, where needed, `probability`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowcast.functions.measures import (
    TIE_TOLERANCE,
    class_counts,
    argmax,
    ratio_or_zero,
    weighted_count_if,
    weighted_f1,
)

_BLOCKS_PER_LOG_ODDS = 4096


def confusion_matrix(scored: DataFrame, classes: range) -> DataFrame:
    """Return one row per `label` and `prediction` pair, including pairs with a zero count."""

    def build_cell(label: int, prediction: int) -> Column:
        has_label = F.col("label") == label
        n_rows = F.count_if(has_label & (F.col("prediction") == prediction))
        return F.struct(
            F.lit(label).alias("label"),
            F.lit(prediction).alias("prediction"),
            n_rows.alias("n_rows"),
            F.try_divide(n_rows, F.count_if(has_label)).alias("label_share"),
        )

    cells = F.array(
        *(build_cell(label, prediction) for label in classes for prediction in classes)
    )
    return scored.agg(cells.alias("cells")).select(F.inline("cells"))


def class_scores(scored: DataFrame, classes: range) -> DataFrame:
    """Compute per-class precision, recall and F1, along with the overall `weighted_f1`."""

    def build_metrics(label: int) -> Column:
        has_label = F.col("label") == label
        is_predicted = F.col("prediction") == label
        support = F.count_if(has_label)
        n_predicted = F.count_if(is_predicted)
        n_correct = F.count_if(has_label & is_predicted)
        return F.struct(
            F.lit(label).alias("label"),
            support.alias("support"),
            n_predicted.alias("n_predicted"),
            n_correct.alias("n_correct"),
            ratio_or_zero(n_correct, n_predicted).alias("class_precision"),
            ratio_or_zero(n_correct, support).alias("class_recall"),
            ratio_or_zero(2 * n_correct, support + n_predicted).alias("f1"),
        )

    totals = scored.agg(
        F.array(*map(build_metrics, classes)).alias("classes"),
        weighted_f1(classes).alias("weighted_f1"),
    )
    return totals.select(F.inline("classes"), "weighted_f1")


def group_scores(scored: DataFrame, classes: range, group_col: str) -> DataFrame:
    """Compute accuracy, weighted F1 and a majority-class baseline F1 for each group."""
    groups = scored.groupBy(group_col).agg(
        F.count("*").alias("n_rows"),
        F.avg((F.col("label") == F.col("prediction")).cast("int")).alias("accuracy"),
        weighted_f1(classes).alias("weighted_f1"),
        *class_counts("label", classes),
    )
    supports = [F.col(f"n{label}") for label in classes]
    n_majority = F.greatest(*supports)
    n_rows = F.col("n_rows")
    return groups.select(
        group_col,
        "n_rows",
        "accuracy",
        "weighted_f1",
        argmax(supports).alias("majority_label"),
        (n_majority / n_rows * 2 * n_majority / (n_majority + n_rows)).alias(
            "baseline_f1"
        ),
    )


def subgroup_rates(
    scored: DataFrame, classes: range, features: Sequence[str], positive: int
) -> DataFrame:
    """Compute true and false positive rates of class `positive` for each value of each feature."""
    outcomes = (
        scored.unpivot(
            ["label", "prediction"], list(features), "feature", "feature_value"
        )
        .groupBy("feature", "feature_value", "label", "prediction")
        .count()
    )
    is_positive = F.col("label") == positive
    is_flagged = F.col("prediction") == positive
    tpr = F.try_divide(
        weighted_count_if(is_positive & is_flagged), weighted_count_if(is_positive)
    )
    fpr = F.try_divide(
        weighted_count_if(~is_positive & is_flagged), weighted_count_if(~is_positive)
    )
    return outcomes.groupBy("feature", "feature_value").agg(
        F.sum("count").alias("n_rows"),
        weighted_count_if(is_positive).alias("n_positive"),
        tpr.alias("true_positive_rate"),
        fpr.alias("false_positive_rate"),
        weighted_f1(classes, weight="count").alias("weighted_f1"),
    )


def class_auc(scored: DataFrame, classes: range) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for each class, counting tied pairs as 0.5.

    A positive row forms a concordant pair with each negative row of lower probability, so
    cumulative counts over the distinct probabilities avoid enumerating all pairs. Probabilities
    are sorted within fixed, narrow log-odds blocks, finest near 0 and 1 where values cluster.
    """
    counts_by_probability = (
        _explode_by_class(scored)
        .groupBy("class_no", "p")
        .agg(
            F.count_if("is_label").alias("positives"),
            F.count_if(~F.col("is_label")).alias("negatives"),
        )
    )
    log_odds = F.log((F.col("p") + 1e-300) / (1 - F.col("p") + 1e-300))
    block = F.floor(log_odds * _BLOCKS_PER_LOG_ODDS)

    def count_negatives_below(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.zeroifnull(F.sum("negatives").over(preceding)).cast("double")

    concordant_in_block = F.col("positives") * (
        count_negatives_below("p", "class_no", "block") + F.col("negatives") / 2
    )
    block_stats = (
        counts_by_probability.withColumn("block", block)
        .withColumn("wins", concordant_in_block)
        .groupBy("class_no", "block")
        .agg(*(F.sum(name).alias(name) for name in ("positives", "negatives", "wins")))
        .withColumn(
            "wins",
            F.col("wins")
            + F.col("positives") * count_negatives_below("block", "class_no"),
        )
    )

    def build_metrics(label: int) -> Column:
        n_positive, n_negative, n_concordant = (
            F.zeroifnull(F.sum(F.when(F.col("class_no") == label, value)))
            for value in map(F.col, ("positives", "negatives", "wins"))
        )
        return F.struct(
            F.lit(label).alias("class_no"),
            n_positive.alias("n_positive"),
            n_negative.alias("n_negative"),
            F.try_divide(n_concordant, n_positive.cast("double") * n_negative).alias(
                "auc"
            ),
        )

    return block_stats.agg(
        F.array(*map(build_metrics, classes)).alias("classes")
    ).select(F.inline("classes"))


def calibration(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Compute mean predicted probability and observed frequency per class and probability bin."""
    bin_no = F.least(F.floor(F.col("p") * bins), F.lit(bins - 1)).cast("int")
    return (
        _explode_by_class(scored)
        .groupBy("class_no", bin_no.alias("bin"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("p").alias("mean_probability"),
            F.avg(F.col("is_label").cast("int")).alias("observed_share"),
        )
    )


def threshold_metrics(scored: DataFrame, positive: int, steps: int = 20) -> DataFrame:
    """Compute precision and recall for class `positive` at each inclusive probability `cutoff`.

    Cutoffs start at 0 and increase by 1 / `steps`. Rows are pre-aggregated by the highest cutoff
    they meet, so each is counted only once.
    """
    max_step = F.floor((F.get("probability", positive) + TIE_TOLERANCE) * steps).alias(
        "reached"
    )
    is_flagged = F.col("reached") >= F.col("step")
    is_positive = F.col("label") == positive
    n_flagged = weighted_count_if(is_flagged)
    n_true_positive = weighted_count_if(is_flagged & is_positive)
    return (
        scored.groupBy(max_step, "label")
        .count()
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))))
        .groupBy((F.col("step") / steps).alias("cutoff"))
        .agg(
            n_flagged.alias("n_flagged"),
            n_true_positive.alias("n_found"),
            F.try_divide(n_true_positive, n_flagged).alias("flag_precision"),
            F.try_divide(n_true_positive, weighted_count_if(is_positive)).alias(
                "flag_recall"
            ),
        )
    )


def _explode_by_class(scored: DataFrame) -> DataFrame:
    # posexplode_outer avoids the inferred non-empty filter, which would evaluate the model twice.
    exploded = scored.select(
        "label", F.posexplode_outer("probability").alias("class_no", "p")
    )
    return exploded.withColumn("is_label", F.col("label") == F.col("class_no"))
