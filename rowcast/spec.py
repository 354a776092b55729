"""Feature specification for a labelled table, shared by all operators, models and jobs."""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass

# Columns added by the library, which cannot be used as feature names.
RESERVED_COLUMNS = frozenset(
    {
        "label",
        "split",
        "fold",
        "leaf",
        "probability",
        "prediction",
        "model_id",
        "ingest_timestamp",
    }
)


def column_name(name: str) -> str:
    """Normalise a CSV or JSON field name to lower case, replacing non-word characters with `_`."""
    return re.sub(r"\W", "_", name.lower())


@dataclass(frozen=True)
class FeatureSpec:
    """The label and features of a table, named as in CSV headers and JSON messages.

    The feature vector contains the binary, ordinal and continuous features, in that order. The
    feature type only determines this order and whether the feature is standardised (continuous ones
    are); value ranges are never validated. Any of the three groups may be empty. Labels are class
    indices from 0 to `n_classes` - 1. `key` is the row identifier column, also used for seeded splits.
    """

    label: str
    binary: tuple[str, ...] = ()
    ordinal: tuple[str, ...] = ()
    continuous: tuple[str, ...] = ()
    n_classes: int = 3
    key: str = "row_id"

    def __post_init__(self) -> None:
        for feature_type in ("binary", "ordinal", "continuous"):
            object.__setattr__(self, feature_type, tuple(getattr(self, feature_type)))
        columns = self.feature_columns
        if not columns:
            raise ValueError("a specification needs at least one feature")
        if self.label_column in columns:
            raise ValueError(f"the label {self.label!r} cannot also be a feature")
        if duplicates := sorted(
            {column for column in columns if columns.count(column) > 1}
        ):
            raise ValueError(
                f"features are listed more than once: {', '.join(duplicates)}"
            )
        if conflicts := sorted((RESERVED_COLUMNS | {self.key}).intersection(columns)):
            raise ValueError(f"these names cannot be features: {', '.join(conflicts)}")
        if self.n_classes < 2:
            raise ValueError("a specification needs at least two classes")

    @property
    def feature_names(self) -> tuple[str, ...]:
        return self.binary + self.ordinal + self.continuous

    @property
    def known_names(self) -> tuple[str, ...]:
        return (self.label, *self.feature_names)

    @property
    def label_column(self) -> str:
        return column_name(self.label)

    @property
    def feature_columns(self) -> list[str]:
        return [column_name(name) for name in self.feature_names]

    @property
    def continuous_columns(self) -> list[str]:
        return [column_name(name) for name in self.continuous]

    @property
    def known_columns(self) -> list[str]:
        return [column_name(name) for name in self.known_names]

    @property
    def classes(self) -> range:
        return range(self.n_classes)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> FeatureSpec:
        return cls(**json.loads(text))


# The fields of the diabetes health indicators survey. Classes: 0 no diabetes, 1 prediabetes,
# 2 diabetes.
HEALTH_SURVEY = FeatureSpec(
    label="Diabetes_012",
    binary=(
        "HighBP",
        "HighChol",
        "CholCheck",
        "Smoker",
        "Stroke",
        "HeartDiseaseorAttack",
        "PhysActivity",
        "Fruits",
        "Veggies",
        "HvyAlcoholConsump",
        "AnyHealthcare",
        "NoDocbcCost",
        "DiffWalk",
        "Sex",
    ),
    ordinal=("GenHlth", "Age", "Education", "Income"),
    continuous=("BMI", "MentHlth", "PhysHlth"),
)


def vector_spec(
    n_features: int, n_classes: int, key: str, label: str = "label"
) -> FeatureSpec:
    """Build a specification for dense vectors with `n_features` features, all continuous."""
    feature_names = tuple(f"slot_{i}" for i in range(n_features))
    return FeatureSpec(
        label=label, continuous=feature_names, n_classes=n_classes, key=key
    )
