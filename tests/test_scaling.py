from math import inf

import numpy as np
import pytest
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from rowcast import FeatureSpec
from rowcast.functions.vectors import feature_vector
from rowcast.operators.scaling import class_moments, fit_fold_scalings, fit_scaling
from tests.builders import SMALL_SPEC, TYPED_SCHEMA, make_training_rows, table


def create_feature_df(spark, values):
    return table(
        spark, [(index, 0, 7.0, 2.0, c) for index, c in enumerate(values)], TYPED_SCHEMA
    )


def collect_scaled_vectors(df, scaling):
    vectors_df = df.orderBy("row_id").select(feature_vector(SMALL_SPEC, scaling))
    return [row[0] for row in vectors_df.collect()]


@pytest.mark.parametrize(
    ("values", "scaled"),
    [([1.0, 2.0, 3.0], [-1, 0, 1]), ([0.1] * 11, [0] * 11), ([5.0], [0])],
)
def test_only_continuous_features_are_standardised(spark, values, scaled):
    df = create_feature_df(spark, values)
    assert collect_scaled_vectors(df, fit_scaling(df, SMALL_SPEC)) == [
        [7, 2, value] for value in scaled
    ]


@pytest.mark.parametrize(("std", "infinite"), [(2.0, -inf), (0.0, 0.0)])
def test_fitted_scaling_maps_missing_values_to_nan(spark, std, infinite):
    vectors = collect_scaled_vectors(
        create_feature_df(spark, [None, np.nan, -inf]), {"c": (1.0, std)}
    )
    np.testing.assert_equal(
        [vector[2] for vector in vectors], [np.nan, np.nan, infinite]
    )


def test_moments_match_spark_ml_standard_scaler(spark):
    df = table(spark, make_training_rows(200), TYPED_SCHEMA)
    scaler = StandardScaler(inputCol="v").fit(
        df.select(array_to_vector(F.array("c")).alias("v"))
    )
    assert fit_scaling(df, SMALL_SPEC)["c"] == pytest.approx(
        (scaler.mean[0], scaler.std[0])
    )


def test_fit_scaling_raises_on_non_finite_moments(spark):
    with pytest.raises(ValueError, match="not finite: c"):
        fit_scaling(create_feature_df(spark, [1.0, 2.0, inf]), SMALL_SPEC)


@pytest.mark.parametrize("huge", [1e200, -1.5e308])
def test_extreme_values_have_finite_moments(spark, huge):
    df = create_feature_df(spark, [1.0, huge, 2.0, huge]).withColumn(
        "label", F.col("row_id") % 2
    )
    assert fit_scaling(df, SMALL_SPEC)["c"] == pytest.approx(
        (huge / 2, abs(huge) / 3**0.5)
    )
    abs_scaled_means = [
        abs(row.scaled_mean) for row in class_moments(df, ["c"]).collect()
    ]
    assert abs_scaled_means == pytest.approx([3**0.5 / 2] * 2)


def test_fold_scaling_excludes_validation_fold(spark):
    df = create_feature_df(spark, [1e9, 1.0, -1e9, 3.0]).withColumn(
        "fold", F.col("row_id") % 2
    )
    assert fit_fold_scalings(df, SMALL_SPEC, 2)[0]["c"] == pytest.approx((2.0, 2**0.5))


def test_scaling_is_empty_without_continuous_features(spark):
    spec = FeatureSpec("Y", binary=["A"])
    assert fit_scaling(create_feature_df(spark, [1.0]), spec) == {}
