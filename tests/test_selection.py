import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowcast.jobs.train import train
from rowcast.model import FOREST, LOGISTIC, TREE
from rowcast.operators import scoring, splits
from rowcast.sources.model_store import load_latest_model
from rowcast.training.fitting import (
    NoTrainableRowsError,
    fit_model,
    held_for_fitting,
)
from tests.builders import SMALL_SPEC, TYPED_SCHEMA, make_training_rows, table
from tests.comparisons import to_pandas, weighted_f1

PARAM_GRIDS = {
    LOGISTIC: {"regParam": (0.0, 0.1), "elasticNetParam": (0.0, 0.5), "maxIter": (5,)},
    TREE: {"maxDepth": (1, 4), "minInstancesPerNode": (1, 30)},
}


@pytest.fixture
def rows(spark):
    return table(spark, make_training_rows(900), TYPED_SCHEMA)


def test_fit_partition_count_depends_only_on_valid_rows(spark, rows, path):
    with held_for_fitting(rows, SMALL_SPEC, rows_per_partition=200) as train_df:
        assert train_df.rdd.getNumPartitions() == 5

    def train_forest_counts(raw_df):
        grids = {FOREST: {"numTrees": (2,), "maxDepth": (2,)}}
        train(
            spark,
            raw_df,
            path("model"),
            folds=2,
            spec=SMALL_SPEC,
            grids=grids,
            rows_per_partition=500,
        )
        return load_latest_model(spark, path("model"), SMALL_SPEC).classifier.counts

    valid_df = rows.withColumnRenamed("label", "y")
    invalid_df = spark.range(1000, 50_000).toDF("row_id")
    mixed_df = valid_df.unionByName(invalid_df, allowMissingColumns=True)
    np.testing.assert_equal(
        train_forest_counts(valid_df), train_forest_counts(mixed_df)
    )


def test_training_logs_progress_and_respects_sample_rows(spark, rows, path, caplog):
    caplog.set_level("INFO", "rowcast")
    settings = {
        "folds": 2,
        "spec": SMALL_SPEC,
        "grids": {TREE: {"maxDepth": (2,)}},
        "sample_rows": 300,
    }
    report = train(
        spark, rows.withColumnRenamed("label", "y"), path("model"), **settings
    )
    assert 250 < report.n_rows < 350
    messages = [
        "points of DecisionTree",
        "fitted DecisionTree",
        f"s: {report.winner}",
        "saved",
    ]
    assert sorted(messages, key=caplog.text.index) == messages


def test_truncated_tree_matches_tree_trained_to_same_depth(rows):
    with held_for_fitting(rows, SMALL_SPEC) as train_df:
        deep, shallow = (
            fit_model(train_df, SMALL_SPEC, TREE, {"maxDepth": depth})
            for depth in (8, 3)
        )
    truncated = deep.classifier.cut(max_depth=3)
    for field in ("slot", "threshold", "left", "right", "counts"):
        np.testing.assert_equal(
            getattr(truncated, field), getattr(shallow.classifier, field)
        )


def test_forest_is_independent_of_row_order_and_shuffle_partitions(rows, configure):
    def fit_forest_counts(df):
        with held_for_fitting(df, SMALL_SPEC) as train_df:
            return fit_model(
                train_df, SMALL_SPEC, FOREST, {"numTrees": 3, "maxDepth": 3}
            ).classifier.counts

    expected = fit_forest_counts(rows)
    configure("spark.sql.shuffle.partitions", 3)
    np.testing.assert_equal(
        expected, fit_forest_counts(rows.repartition(5).orderBy(F.desc("c")))
    )


def test_training_from_csv_saves_best_model_and_report(spark, path):
    lines = [f"{c},{a},{label},{b}" for _, label, a, b, c in make_training_rows(600)]
    lines += ["1,0,0.5,1", "inf,0,1,1", ",0,1,1"]
    Path(path("offline.csv")).write_text("\n".join(["C,A,Y,B", *lines]))
    report = train(
        spark,
        path("offline.csv"),
        path("model"),
        folds=2,
        spec=SMALL_SPEC,
        grids=PARAM_GRIDS,
    )

    assert (report.n_rows, report.n_set_aside, report.n_train + report.n_holdout) == (
        600,
        3,
        600,
    )
    assert report.winner.cv_f1 == max(family.cv_f1 for family in report.families)
    [report_file] = Path(path("model/report")).glob("part-*")
    assert (
        json.loads(report_file.read_text())["winner"]["params"] == report.winner.params
    )

    model = load_latest_model(spark, path("model"), SMALL_SPEC)
    input_df = table(spark, make_training_rows(600), TYPED_SCHEMA).withColumn(
        "row_id", F.col("row_id") + 1
    )
    scored_pdf = to_pandas(
        scoring.score(input_df, model).withColumn("out", splits.in_holdout("row_id"))
    )
    holdout_pdf = scored_pdf[scored_pdf["out"]]
    train_pdf = scored_pdf[~scored_pdf["out"]]
    assert (model.family, len(holdout_pdf)) == (
        report.winner.model_family,
        report.n_holdout,
    )
    assert model.scaling["c"] == pytest.approx(
        (train_pdf["c"].mean(), train_pdf["c"].std())
    )
    expected_f1 = weighted_f1(holdout_pdf["label"], holdout_pdf["prediction"])
    assert report.winner.test_f1 == pytest.approx(expected_f1)


def test_holdout_does_not_affect_model_selection(spark, rows, path):
    corrupted_label = F.when(splits.in_holdout("row_id"), 1).otherwise(F.col("label"))
    settings = {"folds": 2, "spec": SMALL_SPEC, "grids": {TREE: {"maxDepth": (1, 4)}}}
    baseline, corrupted = (
        train(spark, rows.withColumn("y", label), path("model"), **settings).winner
        for label in (F.col("label"), corrupted_label)
    )
    assert (corrupted.params, corrupted.cv_f1) == (baseline.params, baseline.cv_f1)
    assert corrupted.test_f1 < baseline.test_f1


@pytest.mark.parametrize("family", [LOGISTIC, FOREST, TREE])
def test_model_trained_on_one_class_returns_probabilities_for_all_classes(rows, family):
    with held_for_fitting(rows.where("label = 1").limit(2), SMALL_SPEC) as train_df:
        scored_row = scoring.score(
            rows, fit_model(train_df, SMALL_SPEC, family, {})
        ).first()
    assert (scored_row.probability, scored_row.prediction) == ([0, 1, 0], 1)


@pytest.mark.parametrize("n_rows", [0, 1])
def test_training_raises_on_too_few_rows(spark, rows, path, n_rows):
    small_df = rows.withColumnRenamed("label", "y").limit(n_rows)
    with pytest.raises(NoTrainableRowsError):
        train(spark, small_df, path("model"), spec=SMALL_SPEC)
