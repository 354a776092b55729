import pytest
from pyspark.sql import functions as F

from rowcast.training.group_trees import fit_group_trees, apply_group_trees
from tests.builders import SMALL_SPEC, TYPED_SCHEMA, make_training_rows, table
from tests.comparisons import to_sorted_tuples


def test_distributed_and_single_task_fits_produce_same_trees(spark):
    row_id = F.col("row_id")
    site = F.when(row_id < 400, 1).when(row_id < 550, 2).when(row_id < 555, 3)
    training_df = table(spark, make_training_rows(700), TYPED_SCHEMA).withColumn(
        "site", site
    )

    def fit_trees_by_site(max_rows_per_task):
        limits = {
            "min_rows": 100,
            "max_depth": 3,
            "max_rows_per_task": max_rows_per_task,
        }
        trees_df = fit_group_trees(training_df, SMALL_SPEC, "site", **limits)
        return {row.site: row.tree for row in trees_df.collect()}

    single_task_trees = fit_trees_by_site(1_000)
    assert (
        single_task_trees[3] is None
        and single_task_trees[None] is None
        and len(single_task_trees[1]) > 7
    )
    assert fit_trees_by_site(200) == single_task_trees


@pytest.mark.parametrize("max_rows_per_task", [100, 0])
def test_each_tree_is_trained_only_on_its_own_group(spark, max_rows_per_task):
    labels_by_site = {
        "rising": [0, 0, 2, 2],
        "falling": [2, 0, 0, 0],
        "pure": [1, 1, 1, 1],
    }
    records = [
        (site, c, label, 0.0, 1.0, float(c))
        for site in labels_by_site
        for c, label in enumerate(labels_by_site[site])
    ]
    training_df = table(spark, records, f"site string, {TYPED_SCHEMA}")
    limits = {"min_rows": 1, "max_depth": 2, "max_rows_per_task": max_rows_per_task}
    trees_df = fit_group_trees(training_df, SMALL_SPEC, "site", **limits)
    predictions_df = apply_group_trees(
        training_df, trees_df, SMALL_SPEC, "site", 2
    ).select("site", "row_id", "prediction", "leaf")
    expected_leaves = [2, 2, 3, 3, 2, 3, 3, 3, 1, 1, 1, 1]
    assert to_sorted_tuples(predictions_df) == sorted(
        (*row[:3], leaf) for row, leaf in zip(records, expected_leaves)
    )
