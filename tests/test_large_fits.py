"""Tests for the large-table training path, run on small tables and compared with Spark ML."""

import numpy as np
import pytest
from pyspark.ml import Estimator
from pyspark.sql import functions as F

from rowcast.distributed.execution import BlockCache
from rowcast.jobs.end_to_end import run_all
from rowcast.jobs.retrain import retrain
from rowcast.jobs.train import train
from rowcast.model import FOREST, LOGISTIC, TREE
from rowcast.operators import scoring
from rowcast.sources import staging
from rowcast.sources.model_store import load_latest_model, save_model
from rowcast.training.fitting import LARGE_FIT_SETTING, fit_model, held_for_fitting
from tests.builders import (
    SMALL_SPEC,
    TYPED_SCHEMA,
    make_training_rows,
    spy_on_calls,
    make_stump,
    table,
)
from tests.comparisons import get_physical_plan

PARAM_GRIDS = {
    LOGISTIC: {"regParam": (0.1,)},
    FOREST: {"numTrees": (3,), "maxDepth": (1, 3)},
    TREE: {"maxDepth": (1, 3)},
}


@pytest.fixture(scope="module")
def held(spark):
    df = table(spark, make_training_rows(2000), TYPED_SCHEMA)
    with held_for_fitting(df, SMALL_SPEC, rows_per_partition=1000) as training_df:
        yield training_df


@pytest.fixture
def as_large(configure, monkeypatch):
    """Return a function that forces the large-table path and makes any Spark ML fit fail the test."""

    def force_large_fit() -> None:
        configure(LARGE_FIT_SETTING, 0)
        monkeypatch.setattr(
            Estimator, "fit", lambda *_: pytest.fail("Spark ML got the rows")
        )

    return force_large_fit


def to_nested_tree(trees, node):
    """Return the subtree at `node` as a nested structure that is independent of node numbering."""
    children = () if trees.is_leaf[node] else (trees.left[node], trees.right[node])
    split = trees.slot[node], round(trees.threshold[node], 9)
    return (
        *split,
        list(trees.counts[node]),
        [to_nested_tree(trees, child) for child in children],
    )


@pytest.mark.parametrize(("penalty", "l1_share"), [(0.0, 0.0), (0.1, 0.0), (0.1, 0.5)])
def test_logistic_weights_match_converged_spark_ml_fit(
    held, as_large, penalty, l1_share
):
    params = {"regParam": penalty, "elasticNetParam": l1_share}
    expected = fit_model(
        held, SMALL_SPEC, LOGISTIC, params | {"tol": 1e-9}, scaling={}
    ).classifier
    as_large()
    actual = fit_model(held, SMALL_SPEC, LOGISTIC, params, scaling={}).classifier
    np.testing.assert_allclose(actual.coefficients, expected.coefficients, atol=1e-3)
    np.testing.assert_allclose(actual.intercepts, expected.intercepts, atol=1e-2)


def test_weights_are_finite_with_constant_feature_outlier_and_missing_class(
    held, as_large
):
    outlier_col = F.when(F.col("row_id") == 0, 1e300).otherwise(F.col("b"))
    edge_case_df = held.withColumns(
        {"a": F.lit(0.1), "b": outlier_col, "label": F.least("label", F.lit(1))}
    )
    as_large()
    model = fit_model(edge_case_df, SMALL_SPEC, LOGISTIC, {}, scaling={})
    assert np.isfinite(model.classifier.coefficients).all()
    assert not model.classifier.coefficients[:, 0].any()
    assert {row.prediction for row in scoring.score(edge_case_df, model).collect()} == {
        0,
        1,
    }


def test_closing_block_cache_does_not_unpersist_shared_blocks(spark):
    with BlockCache() as outer_cache:
        blocks_df = outer_cache.hold(spark.range(10), 10)
        with BlockCache() as inner_cache:
            inner_cache.hold(spark.range(10), 10)
        assert "InMemoryTableScan" in get_physical_plan(blocks_df.select("id"))


def test_large_table_model_is_promoted(spark, held, as_large, path):
    as_large()
    save_model(spark, make_stump(), path("store"))
    raw_df = held.withColumnRenamed("label", "y")
    result = retrain(
        spark, raw_df, path("store"), spec=SMALL_SPEC, grids={TREE: {"maxDepth": (2,)}}
    )
    assert result.decision.promoted
    np.testing.assert_equal(
        result.served.classifier.counts, result.new.classifier.counts
    )


def test_large_table_model_scores_stream(spark, held, as_large, path):
    as_large()
    raw_df = held.withColumnRenamed("label", "y")
    result_df = run_all(
        spark, raw_df, path("run"), spec=SMALL_SPEC, grids={TREE: {"maxDepth": (2,)}}
    )
    scored_rows = result_df.filter("outcome = 'scored'").collect()
    assert len(scored_rows) == 400
    assert sum(row.prediction == row.label for row in scored_rows) > 0.6 * len(
        scored_rows
    )


def test_best_large_table_model_is_fit_on_all_training_rows(
    spark, held, as_large, path
):
    as_large()
    raw_df = held.withColumnRenamed("label", "y")
    report = train(
        spark,
        raw_df,
        path("model"),
        folds=2,
        spec=SMALL_SPEC,
        grids={TREE: {"maxDepth": (1,)}},
    )
    saved_model = load_latest_model(spark, path("model"), SMALL_SPEC)
    assert (
        saved_model.classifier.counts[0].sum()
        == report.n_train
        == 2000 - report.n_holdout
    )


@pytest.mark.parametrize("family", PARAM_GRIDS)
def test_large_table_model_predictions_match_after_reload(held, as_large, path, family):
    as_large()
    params = {name: values[-1] for name, values in PARAM_GRIDS[family].items()}
    fitted = fit_model(held, SMALL_SPEC, family, params)
    save_model(held.sparkSession, fitted, path("model"))
    reloaded = load_latest_model(held.sparkSession, path("model"), SMALL_SPEC)
    scored_df, (fitted_col, reloaded_col) = scoring.with_predictions(
        held, [fitted, reloaded]
    )
    assert scored_df.filter(F.col(fitted_col) == F.col(reloaded_col)).count() == 2000


def test_retraining_stages_cleaned_rows_once(spark, held, as_large, path, monkeypatch):
    as_large()
    save_model(spark, make_stump(), path("store"))
    staging_calls = spy_on_calls(monkeypatch, staging.StagingArea, "table")
    raw_df = held.withColumnRenamed("label", "y")
    retrain(
        spark, raw_df, path("store"), spec=SMALL_SPEC, grids={TREE: {"maxDepth": (1,)}}
    )
    assert sum("c" in df.columns for _, df in staging_calls) == 1


def test_multi_model_predictions_match_score_without_interpreted_lambdas(
    held, as_large
):
    as_large()
    model_configs = [
        (LOGISTIC, {}),
        (FOREST, {"numTrees": 3, "maxDepth": 2}),
        (TREE, {"maxDepth": 3}),
    ]
    models = [fit_model(held, SMALL_SPEC, *config) for config in model_configs]
    extreme_col = F.get(
        F.lit([float("inf"), float("-inf"), 1e300, -1e300]), F.expr("int(row_id)")
    )
    df = held.withColumn("c", F.coalesce(extreme_col, "c"))
    predictions_df, prediction_cols = scoring.with_predictions(df, models)
    assert "lambda" not in get_physical_plan(predictions_df)
    for col_name, model in zip(prediction_cols, models, strict=True):
        assert (
            scoring.score(predictions_df, model)
            .filter(f"prediction = {col_name}")
            .count()
            == 2000
        )


def test_training_reads_input_once(spark, held, as_large, path):
    as_large()
    n_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    raw_df = held.withColumn("y", F.when(F.col("row_id") >= 7, F.col("label")))
    train_kwargs = {"folds": 2, "spec": SMALL_SPEC, "grids": {TREE: {"maxDepth": (1,)}}}
    report = train(
        spark,
        raw_df.mapInArrow(count_rows_read, raw_df.schema),
        path("model"),
        **train_kwargs,
    )
    assert (n_read.value, report.n_rows, report.n_set_aside) == (2000, 1993, 7)
