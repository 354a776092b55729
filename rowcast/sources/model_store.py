"""Model store backed by three plain Parquet tables that any tool can read.

* `saved_models.parquet`: one row per model, with its family, parameters, timestamp and scaling;
* `model_nodes.parquet`: the nodes of trees and forests;
* `model_weights.parquet`: the weights of logistic models.

`save_model` writes these tables to a new `version=N` subfolder, then adds a completion marker.
The current version is the highest complete one, or the folder's top-level tables if there is none.
Replacing a model is therefore atomic: a scorer that starts during a save, or after a crash, still
loads the previous model intact.
"""

import time
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rowcast.model import INTERCEPT_SLOT, LOGISTIC, Model, Trees, Weights
from rowcast.sources import storage
from rowcast.spec import FeatureSpec

# Models are loaded into driver memory, so limit the number of rows collected from a table.
MAX_ROWS = 5_000_000

_CATALOGUE = "saved_models.parquet"
_NODES = "model_nodes.parquet"
_WEIGHTS = "model_weights.parquet"
_FINISHED = "_finished"
_NODE_FIELDS = {
    "tree_no": "int",
    "node_no": "int",
    "slot": "int",
    "threshold": "double",
    "left_node": "int",
    "right_node": "int",
}


class ModelNotFoundError(LookupError):
    """Raised when a folder contains no matching saved model."""


def save_model(spark: SparkSession, model: Model, folder: str) -> Model:
    """Save `model` as the only current model in `folder` and return it with its id and timestamp."""
    version = (
        max(storage.list_partition_numbers(spark, folder, "version"), default=0) + 1
    )
    if model.model_id is None:
        model_id = max(version, _highest_served_id(spark, folder) + 1)
        model = replace(
            model, model_id=model_id, saved_at_micros=time.time_ns() // 1000
        )

    def write_table(table_name: str, columns: dict) -> None:
        df = spark.createDataFrame(pa.table(columns), _schema(table_name, model.spec))
        df.coalesce(1).write.parquet(f"{folder}/version={version}/{table_name}")

    if isinstance(model.classifier, Weights):
        write_table(_WEIGHTS, _weight_columns(model))
    else:
        write_table(_NODES, _node_columns(model))
    write_table(_CATALOGUE, _catalogue_columns(model))
    storage.write_marker(spark, f"{folder}/version={version}/{_FINISHED}")
    return model


def load_models(
    spark: SparkSession,
    folder: str,
    spec: FeatureSpec,
    *,
    family: str | None = None,
    newest: int | None = None,
) -> list[Model]:
    """Load the current models, newest first. `family` filters them; `newest` limits the count."""
    current_dir = next(_iter_complete_versions(spark, folder), None)
    return (
        []
        if current_dir is None
        else _load_version(spark, current_dir, spec, family, newest)
    )


def load_history(spark: SparkSession, folder: str, spec: FeatureSpec) -> list[Model]:
    """Load models from all versions, deduplicated by id. Raise if they exceed `MAX_ROWS`."""
    models_by_id = {}
    for version_dir in _iter_complete_versions(spark, folder):
        for model in _load_version(spark, version_dir, spec):
            models_by_id.setdefault(model.model_id, model)
        classifiers = (model.classifier for model in models_by_id.values())
        if sum(len(clf) for clf in classifiers if isinstance(clf, Trees)) > MAX_ROWS:
            raise ValueError(
                f"the models in {folder} have more than {MAX_ROWS} rows in all"
            )
    return list(models_by_id.values())


def load_latest_model(
    spark: SparkSession, folder: str, spec: FeatureSpec, family: str | None = None
) -> Model:
    """Load the latest model in the current version, optionally filtered by `family`."""
    models = load_models(spark, folder, spec, family=family, newest=1)
    if not models:
        raise ModelNotFoundError(
            f"no saved {family or 'model'} in {folder}; train one first"
        )
    return models[0]


def _load_version(
    spark: SparkSession,
    version_dir: str,
    spec: FeatureSpec,
    family: str | None = None,
    newest: int | None = None,
) -> list[Model]:
    catalogue_df = spark.read.schema(_schema(_CATALOGUE, spec)).parquet(
        f"{version_dir}/{_CATALOGUE}"
    )
    entries = _collect_as_arrow(
        catalogue_df.withColumn("saved_at", F.unix_micros("saved_at"))
    ).to_pylist()
    matches = [
        Row(**entry) for entry in entries if family in (None, entry["model_family"])
    ]
    matches = sorted(
        matches, key=lambda entry: (entry.saved_at, entry.model_id), reverse=True
    )
    return _build_models(spark, version_dir, spec, matches[:newest])


def _iter_complete_versions(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the path of each complete version, starting with the current one."""
    for version in reversed(storage.list_partition_numbers(spark, folder, "version")):
        if storage.exists(spark, f"{folder}/version={version}/{_FINISHED}"):
            yield f"{folder}/version={version}"
    if storage.exists(spark, f"{folder}/{_CATALOGUE}"):
        yield folder


def _schema(table: str, spec: FeatureSpec) -> str:
    if table == _NODES:
        fields = [f"{name} {data_type}" for name, data_type in _NODE_FIELDS.items()]
        fields += [f"count_{class_id} bigint" for class_id in spec.classes]
    elif table == _WEIGHTS:
        fields = [
            "slot int",
            *(f"weight_{class_id} double" for class_id in spec.classes),
        ]
    else:
        fields = [
            "model_family string",
            "params string",
            "saved_at timestamp",
            "spec string",
        ]
        for column in spec.continuous_columns:
            fields += [f"`{column}_mean` double", f"`{column}_std` double"]
    return ", ".join(["model_id bigint", *fields])


def _catalogue_columns(model: Model) -> dict:
    columns = {
        "model_id": [model.model_id],
        "model_family": [model.family],
        "params": [model.params],
        "saved_at": pa.array([model.saved_at_micros], pa.timestamp("us", "UTC")),
        "spec": [model.spec.to_json()],
    }
    for column in model.spec.continuous_columns:
        mean, std = model.scaling.get(column, (0.0, 1.0))
        columns |= {f"{column}_mean": [mean], f"{column}_std": [std]}
    return columns


def _weight_columns(model: Model) -> dict:
    weight_matrix = np.column_stack(
        [model.classifier.intercepts, model.classifier.coefficients]
    )
    slots = np.arange(INTERCEPT_SLOT, len(model.spec.feature_columns))
    weights = {
        f"weight_{class_id}": weight_matrix[class_id] for class_id in model.spec.classes
    }
    return {"model_id": np.full(len(slots), model.model_id), "slot": slots, **weights}


def _node_columns(model: Model) -> dict:
    trees = model.classifier
    return {
        "model_id": np.full(len(trees), model.model_id),
        "tree_no": trees.tree_no,
        "node_no": trees.node_no,
        "slot": trees.slot,
        "threshold": trees.threshold,
        "left_node": np.where(trees.is_leaf, -1, trees.node_no[trees.left]),
        "right_node": np.where(trees.is_leaf, -1, trees.node_no[trees.right]),
        **{
            f"count_{class_id}": trees.counts[:, class_id]
            for class_id in model.spec.classes
        },
    }


def _build_models(
    spark: SparkSession, version_dir: str, spec: FeatureSpec, entries: Sequence[Row]
) -> list[Model]:
    """Build models from catalogue entries, reading the weight and node tables at most once each."""
    table_by_id = {
        entry.model_id: _WEIGHTS if entry.model_family == LOGISTIC else _NODES
        for entry in entries
    }
    arrow_tables = {}
    for name in set(table_by_id.values()):
        df = spark.read.schema(_schema(name, spec)).parquet(f"{version_dir}/{name}")
        arrow_tables[name] = _collect_as_arrow(
            df.filter(F.col("model_id").isin(*table_by_id))
        )

    models = []
    for entry in entries:
        _require_matching_spec(entry, spec)
        name = table_by_id[entry.model_id]
        rows = arrow_tables[name].filter(pc.field("model_id") == entry.model_id)
        classifier = (
            _read_weights(rows, spec) if name == _WEIGHTS else _read_trees(rows, spec)
        )
        scaling = {
            column: (entry[f"{column}_mean"], entry[f"{column}_std"])
            for column in spec.continuous_columns
        }
        metadata = (spec, entry.model_family, entry.params)
        models.append(
            Model(*metadata, scaling, classifier, entry.model_id, entry.saved_at)
        )
    return models


def _highest_served_id(spark: SparkSession, folder: str) -> int:
    """Return the highest model id in the current version, or 0 if there is none.

    A model copied from another store keeps its id, which may exceed this store's version number.
    """
    current_dir = next(_iter_complete_versions(spark, folder), None)
    if current_dir is None:
        return 0
    ids_df = spark.read.schema("model_id bigint").parquet(f"{current_dir}/{_CATALOGUE}")
    return ids_df.agg(F.max("model_id")).first()[0] or 0


def _collect_as_arrow(rows: DataFrame) -> pa.Table:
    arrow_table = rows.limit(MAX_ROWS + 1).toArrow()
    if len(arrow_table) > MAX_ROWS:
        raise ValueError(
            f"the requested models have more than {MAX_ROWS} rows; load fewer at once"
        )
    return arrow_table


def _require_matching_spec(entry: Row, spec: FeatureSpec) -> None:
    if (
        entry.spec is not None
        and replace(FeatureSpec.from_json(entry.spec), key=spec.key) != spec
    ):
        raise ValueError(
            f"model {entry.model_id} was fitted under another feature specification"
        )


def _read_weights(rows: pa.Table, spec: FeatureSpec) -> Weights:
    rows = rows.sort_by("slot")
    if rows["slot"].to_pylist() != list(
        range(INTERCEPT_SLOT, len(spec.feature_columns))
    ):
        raise ValueError(
            "a saved logistic model does not have one weight for every slot"
        )
    weight_matrix = np.stack(
        [rows[f"weight_{class_id}"].to_numpy() for class_id in spec.classes]
    )
    return Weights(weight_matrix[:, 0], weight_matrix[:, 1:])


def _read_trees(rows: pa.Table, spec: FeatureSpec) -> Trees:
    if len(rows) == 0:
        raise ValueError("a saved tree model has no nodes")
    counts = np.column_stack(
        [rows[f"count_{class_id}"].to_numpy() for class_id in spec.classes]
    )
    return Trees.from_nodes(
        **{name: rows[name].to_numpy() for name in _NODE_FIELDS}, counts=counts
    )
