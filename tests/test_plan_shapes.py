"""Tests for the physical plan properties that determine query performance on large tables."""

import pytest
from pyspark.sql import functions as F

from rowcast import HEALTH_SURVEY
from rowcast.operators.messages import score_messages
from rowcast.plans import handover, inputs
from rowcast.plans.catalogue import QUERIES
from tests.comparisons import get_physical_plan


@pytest.fixture(autouse=True)
def many_splits(configure):
    """Use tiny input splits to mimic large tables, which are not repartitioned to fill idle cores."""
    configure("spark.sql.files.maxPartitionBytes", 256)
    configure("spark.sql.maxMetadataStringLength", 10_000)


@pytest.mark.parametrize(
    "name",
    [
        "coerce_numeric",
        "csv_scan",
        "holdout_split",
        "nested_fold_assignment",
        "stratified_split_by_site",
        "feature_vectors",
        "logistic_batch_score",
        "forest_batch_score",
    ],
)
def test_rows_are_not_shuffled(spark, sample_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert plan.count("Exchange") == plan.count("BroadcastExchange")


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("class_distribution", "bmi"),
        ("stratified_split_by_site", "bmi"),
        ("confusion_matrix", "note"),
        ("row_counts_by_site", "note"),
        ("late_messages", "msg_value"),
    ],
)
def test_unused_columns_are_pruned(spark, sample_dir, name, unread):
    assert unread not in get_physical_plan(QUERIES[name](spark, sample_dir))


def test_tree_scoring_parses_json_once_without_python_udf_or_shuffle(spark, sample_dir):
    model = inputs.get_latest_model(spark, sample_dir, "DecisionTree")
    scored_df = score_messages(inputs.feed_messages(spark, sample_dir), model)
    plan = get_physical_plan(
        scored_df.select(*HEALTH_SURVEY.feature_columns, "prediction")
    )
    assert plan.count("from_json(StructField") == 1
    assert "Python" not in plan and "Exchange" not in plan


def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(QUERIES["top_risk_by_site"](spark, sample_dir))
    assert plan.index("Exchange") < plan.rindex("WindowGroupLimit")


def test_coercion_preserves_predicate_pushdown_and_column_pruning(spark, sample_dir):
    df = (
        QUERIES["coerce_numeric"](spark, sample_dir)
        .filter("site_id = 3")
        .select("row_id", "bmi")
    )
    plan = get_physical_plan(df)
    assert "EqualTo(site_id,3)" in plan and "highbp" not in plan


def test_auc_scans_once_and_shuffles_distinct_probabilities_twice(spark, sample_dir):
    plan = get_physical_plan(QUERIES["class_auc"](spark, sample_dir))
    assert plan.count("FileScan") == 1 and "rangepartitioning" not in plan
    assert plan[plan.rindex("Window") :].count("Exchange") == 2


def test_latency_quantiles_prune_features_before_shuffle_and_use_percentile_approx(
    spark, sample_dir
):
    plan = get_physical_plan(QUERIES["scoring_latency_quantiles"](spark, sample_dir))
    first_shuffle_input = plan[plan.rindex("Exchange") :].splitlines()[1]
    assert "Aggregate" in first_shuffle_input and "bmi" not in first_shuffle_input
    assert "partial_percentile_approx" in plan


def test_export_scoring_limits_rows_per_task(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(handover, "_SCORED_ROWS_PER_TASK", 200)
    scored_df = handover.export_saved_models(spark, sample_dir)
    partition_sizes_df = scored_df.groupBy("model_id", F.spark_partition_id()).count()
    assert max(row["count"] for row in partition_sizes_df.collect()) < 300
