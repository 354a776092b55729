from dataclasses import replace

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC, NaiveBayes
from pyspark.sql import functions as F

from rowcast.jobs.handover import export_model, train_custom_classifier
from rowcast.training.fitting import NoTrainableRowsError
from tests.builders import (
    SMALL_SPEC,
    TYPED_SCHEMA,
    make_training_rows,
    make_stump,
    table,
)


@pytest.fixture
def rows(spark):
    return table(spark, make_training_rows(300), TYPED_SCHEMA).toDF(
        "row_id", "Y", "A", "B", "C"
    )


def test_export_overwrites_previous_export_and_routes_threshold_value_left(spark, path):
    value, std = 3.0, 10.0
    assert value * (1 / std) > value / std
    export_model(spark, make_stump(-1.0), path("export"))
    export_model(
        spark,
        replace(make_stump(value / std), scaling={"c": (0.0, std)}),
        path("export"),
    )
    features = [(0.0, 1.0, value), (0.0, 1.0, value + 1e-9)]
    df = table(spark, features, "A double, B double, C double")
    scored_df = PipelineModel.load(path("export")).transform(df)
    assert [row.prediction for row in scored_df.collect()] == [0, 2]


def test_export_does_not_overwrite_non_export_directory(spark, stump_dir):
    with pytest.raises(ValueError, match="is not replaced"):
        export_model(spark, make_stump(), stump_dir)


@pytest.mark.parametrize(
    ("classifier", "settings"),
    [(NaiveBayes, {"modelType": "gaussian"}), (LinearSVC, {"maxIter": 5})],
)
def test_custom_classifier_predicts_original_labels_when_a_class_is_missing(
    spark, rows, path, classifier, settings
):
    rows = rows.filter("Y != 1")
    train_custom_classifier(
        spark, rows, classifier(**settings), path("model"), SMALL_SPEC
    )
    scored_rows = PipelineModel.load(path("model")).transform(rows).collect()
    assert {row.prediction for row in scored_rows} == {0, 2}
    assert sum(row.prediction == row.Y for row in scored_rows) > 0.9 * len(scored_rows)


def test_training_raises_when_all_features_are_constant(spark, rows, path):
    constant_df = rows.withColumns(dict.fromkeys("ABC", F.lit(0.1)))
    with pytest.raises(NoTrainableRowsError, match="the same features"):
        train_custom_classifier(
            spark, constant_df, NaiveBayes(), path("model"), SMALL_SPEC
        )
