from dataclasses import replace
from math import inf

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, VectorAssembler

from rowcast.model import FOREST, LOGISTIC, Model, Weights
from rowcast.operators import scoring
from tests.builders import SMALL_SPEC, TYPED_SCHEMA, make_stump, table, make_trees
from tests.comparisons import to_sorted_tuples, get_physical_plan


def create_feature_df(spark, *values):
    return table(
        spark, [(index, 0, 0.0, 1.0, c) for index, c in enumerate(values)], TYPED_SCHEMA
    )


def fit_spark_ml_pipeline(df, classifier, feature_cols=("a", "b", "scaled")):
    stages = [
        VectorAssembler(inputCols=["c"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="scaled", withMean=True),
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
    ]
    return Pipeline(stages=[*stages, classifier]).fit(df)


@pytest.mark.parametrize("expression_nodes", [scoring.MAX_EXPRESSION_NODES, 0])
def test_threshold_value_routes_to_left_child(spark, monkeypatch, expression_nodes):
    monkeypatch.setattr(scoring, "MAX_EXPRESSION_NODES", expression_nodes)
    model = replace(make_stump(threshold=1.5), scaling={"c": (4.0, 2.0)})
    scored_df = scoring.score_with_leaf(
        create_feature_df(spark, -inf, 7.0, 7.000001, inf), model
    )
    left = (1, [0.75, 0.25, 0], 0)
    right = (2, [0, 0.25, 0.75], 2)
    assert to_sorted_tuples(
        scored_df.select("row_id", "leaf", "probability", "prediction")
    ) == [
        (index, *expected) for index, expected in enumerate([left, left, right, right])
    ]


def test_scoring_supports_very_deep_trees(spark):
    split_nodes = [
        (0, 2 * depth, 2, depth, 2 * depth + 1, 2 * depth + 2, (1, 1, 1))
        for depth in range(900)
    ]
    leaves = [
        (0, node, -1, 0.0, -1, -1, (1, 1, 1)) for node in [*range(1, 1800, 2), 1800]
    ]
    model = replace(make_stump(), classifier=make_trees(*split_nodes, *leaves))
    scored_df = scoring.score_with_leaf(
        create_feature_df(spark, 0.0, 500.0, inf), model
    )
    assert to_sorted_tuples(scored_df.select("leaf")) == [(1,), (1001,), (1800,)]


def test_forest_averages_probabilities_instead_of_majority_voting(spark):
    leaf_counts = [(51, 0, 49), (51, 0, 49), (0, 0, 1)]
    forest = make_trees(
        *((tree, 0, -1, 0.0, -1, -1, counts) for tree, counts in enumerate(leaf_counts))
    )
    row = scoring.score(
        create_feature_df(spark, 1.0), Model(SMALL_SPEC, FOREST, "{}", {}, forest)
    ).first()
    assert (row.probability, row.prediction) == (pytest.approx([0.34, 0, 0.66]), 2)


def test_extreme_margins_give_finite_probabilities_and_ties_select_lowest_class(spark):
    weights = Weights(
        np.array([-1, 0, 1e-13]), np.array([[0, 0, -9.0], [0, 0, 0], [0, 0, 9.0]])
    )
    model = Model(SMALL_SPEC, LOGISTIC, "{}", {}, weights)
    scored_rows = (
        scoring.score(create_feature_df(spark, -1e308, 0.0, 1e308), model)
        .orderBy("row_id")
        .collect()
    )
    assert [row.prediction for row in scored_rows] == [0, 1, 2]
    assert (scored_rows[0].probability, scored_rows[2].probability) == (
        [1, 0, 0],
        [0, 0, 1],
    )


def test_score_as_of_uses_latest_model_saved_at_or_before_row_timestamp(spark):
    models = [
        make_stump(threshold, model_id=model_id, saved_at_micros=micros)
        for threshold, model_id, micros in [(0.0, 9, 20), (5.0, 3, 20), (5.0, 7, 10)]
    ]
    df = spark.range(9, 21).selectExpr(
        "timestamp_micros(id) AS at", "id", "0D a", "0D b", "1D c"
    )
    scored_df = scoring.score_as_of(df, models, "at")
    actual = to_sorted_tuples(scored_df.select("id", "model_id", "prediction"))
    assert actual == [
        (9, None, None),
        *((micros, 7, 0) for micros in range(10, 20)),
        (20, 9, 2),
    ]


def test_single_tree_avoids_python_udf_when_scored_alongside_forest(spark):
    leaves = [(tree, 0, -1, 0.0, -1, -1, (1, 0, 0)) for tree in range(2)]
    forest = Model(SMALL_SPEC, FOREST, "{}", {}, make_trees(*leaves))
    scored_df, prediction_cols = scoring.with_predictions(
        create_feature_df(spark, 11.0), [forest, make_stump()]
    )
    assert tuple(scored_df.select(prediction_cols).first()) == (0, 2)
    assert "Python" not in get_physical_plan(scored_df.select(prediction_cols[1]))
