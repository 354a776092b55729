import pytest

from rowcast import HEALTH_SURVEY, FeatureSpec


def test_features_are_ordered_binary_then_ordinal_then_continuous():
    spec = FeatureSpec(
        "Y", continuous=["Body Mass"], binary=["Smoker"], ordinal=["Age"]
    )
    assert spec.feature_names == ("Smoker", "Age", "Body Mass")
    assert spec.known_columns == ["y", "smoker", "age", "body_mass"]


def test_spec_round_trips_through_json():
    assert FeatureSpec.from_json(HEALTH_SURVEY.to_json()) == HEALTH_SURVEY


@pytest.mark.parametrize(
    ("fields", "complaint"),
    [
        ({}, "at least one feature"),
        ({"binary": ["a", "y"]}, "cannot also be a feature"),
        ({"binary": ["a"], "continuous": ["A"]}, "more than once: a"),
        (
            {"binary": ["Prediction", "row_id"]},
            "cannot be features: prediction, row_id",
        ),
        ({"binary": ["a"], "n_classes": 1}, "two classes"),
    ],
)
def test_invalid_specs_are_rejected(fields, complaint):
    with pytest.raises(ValueError, match=complaint):
        FeatureSpec(label="Y", **fields)
