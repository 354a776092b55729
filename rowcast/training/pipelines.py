"""Export this library's preprocessing and models as standard Spark ML pipeline stages."""

import json
import time
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    ClassificationModel,
    DecisionTreeClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorAssembler
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.model import LOGISTIC, TREE, Model, Trees
from rowcast.sources import staging, storage
from rowcast.spec import FeatureSpec


def feature_stages(spec: FeatureSpec) -> list[VectorAssembler | StandardScaler]:
    """Return stages that build the `features` vector from clean rows, for use before any estimator.

    Feature order and scaling match this library's models. Missing values become NaN.
    """
    input_columns = [*spec.binary, *spec.ordinal]
    stages = []
    if spec.continuous:
        stages.append(_build_assembler(list(spec.continuous), "unscaled"))
        stages.append(
            StandardScaler(inputCol="unscaled", outputCol="standardised", withMean=True)
        )
        input_columns.append("standardised")
    return [*stages, _build_assembler(input_columns, "features")]


def to_pipeline_model(spark: SparkSession, model: Model) -> PipelineModel:
    """Convert a model to a `PipelineModel` with no dependency on this library. Persist it with `save`.

    PySpark can load fitted stages but cannot construct them, so each stage is first written in
    Spark ML's persistence format.
    """
    with staging.scratch(spark, "stages") as scratch:
        stages = [
            (
                _build_scaler_model(spark, model, stage, f"{scratch.folder}/scaler")
                if isinstance(stage, StandardScaler)
                else stage
            )
            for stage in feature_stages(model.spec)
        ]
        build_classifier = _logistic if model.family == LOGISTIC else _trees
        return PipelineModel(
            [*stages, build_classifier(spark, model, f"{scratch.folder}/classifier")]
        )


def _build_assembler(input_columns: list[str], output_column: str) -> VectorAssembler:
    return VectorAssembler(
        inputCols=input_columns, outputCol=output_column, handleInvalid="keep"
    )


def _build_scaler_model(
    spark: SparkSession, model: Model, scaler: StandardScaler, path: str
) -> StandardScalerModel:
    moments = (
        model.scaling.get(column, (0.0, 1.0))
        for column in model.spec.continuous_columns
    )
    data = spark.createDataFrame(
        [tuple(map(DenseVector, zip(*moments)))], ["mean", "std"]
    )
    params = {param.name: value for param, value in scaler.extractParamMap().items()}
    return _load_stage(StandardScalerModel, data, path, params)


def _logistic(spark: SparkSession, model: Model, path: str) -> LogisticRegressionModel:
    weights = model.classifier
    shape = model.classifier.coefficients.shape
    matrix = DenseMatrix(*shape, weights.coefficients.ravel(), isTransposed=True)
    data = spark.createDataFrame(
        [(*shape, DenseVector(weights.intercepts), matrix, True)],
        [
            "numClasses",
            "numFeatures",
            "interceptVector",
            "coefficientMatrix",
            "isMultinomial",
        ],
    ).withColumns(
        {name: F.col(name).cast("int") for name in ("numClasses", "numFeatures")}
    )
    return _load_stage(LogisticRegressionModel, data, path, {"family": "multinomial"})


def _trees(spark: SparkSession, model: Model, path: str) -> ClassificationModel:
    trees = replace(model.classifier, threshold=_thresholds_for_scaler(model))
    nodes = _to_spark_ml_nodes(spark, trees)
    params = {"impurity": "gini"}
    shape = {
        "numFeatures": len(model.spec.feature_columns),
        "numClasses": model.spec.n_classes,
    }
    if model.family == TREE:
        data = nodes.select("nodeData.*")
        return _load_stage(DecisionTreeClassificationModel, data, path, params, **shape)

    forest_size = {"numTrees": len(model.classifier.roots)}
    spark.range(0, forest_size["numTrees"], 1, 1).select(
        F.col("id").cast("int").alias("treeID"),
        F.lit(_build_metadata(spark, DecisionTreeClassificationModel, params)).alias(
            "metadata"
        ),
        F.lit(1.0).alias("weights"),
    ).write.parquet(f"{path}/treesMetadata")
    return _load_stage(
        RandomForestClassificationModel,
        nodes,
        path,
        params | forest_size,
        **shape,
        **forest_size,
    )


def _thresholds_for_scaler(model: Model) -> np.ndarray:
    """Adjust split thresholds so that a value exactly on a threshold still goes to the left child.

    Spark ML's scaler multiplies by 1 / std, which can round differently from dividing by std.
    """
    thresholds = model.classifier.threshold.astype(float)
    for column, (_, std) in model.scaling.items():
        if std:
            mask = model.classifier.slot == model.spec.feature_columns.index(column)
            offsets = thresholds[mask] * std
            candidates = offsets + np.outer(np.arange(-4, 5), np.spacing(offsets))
            left_values = np.where(
                candidates / std <= thresholds[mask], candidates * (1 / std), -np.inf
            )
            thresholds[mask] = left_values.max(axis=0)
    return thresholds


def _to_spark_ml_nodes(spark: SparkSession, trees: Trees) -> DataFrame:
    """Convert trees to Spark ML's node schema: contiguous IDs per tree, parents before children."""
    tree_id = np.searchsorted(trees.tree_no[trees.roots], trees.tree_no)
    node_id = np.argsort(np.lexsort([trees.depth, tree_id])) - trees.roots[tree_id]
    columns = {
        "tree": tree_id,
        "id": node_id,
        "majority": trees.counts.argmax(axis=1),
        "impurity": 1 - (trees.shares**2).sum(axis=1),
        "counts": list(trees.counts),
        "n_rows": trees.counts.sum(axis=1),
        "left_id": np.where(trees.is_leaf, -1, node_id[trees.left]),
        "right_id": np.where(trees.is_leaf, -1, node_id[trees.right]),
        "slot": trees.slot,
        "threshold": trees.threshold,
    }
    weighted_gini = columns["impurity"] * columns["n_rows"]
    gain = (
        weighted_gini - weighted_gini[trees.left] - weighted_gini[trees.right]
    ) / columns["n_rows"]
    columns["gain"] = np.where(trees.is_leaf, -1.0, gain)
    return spark.createDataFrame(pa.table(columns)).selectExpr(
        "int(tree) AS treeID",
        """struct(
            int(id) AS id, double(majority) AS prediction, impurity,
            CAST(counts AS array<double>) AS impurityStats, n_rows AS rawCount, gain,
            int(left_id) AS leftChild, int(right_id) AS rightChild,
            struct(
                int(slot) AS featureIndex, array(double(threshold)) AS leftCategoriesOrThreshold,
                -1 AS numCategories
            ) AS split
        ) AS nodeData""",
    )


def _build_metadata(
    spark: SparkSession, stage_cls: type, params: dict, **extra_metadata: int
) -> str:
    package = stage_cls.__module__.replace("pyspark", "org.apache.spark")
    metadata = {
        "class": f"{package}.{stage_cls.__name__}",
        "uid": stage_cls.__name__,
        "timestamp": time.time_ns() // 1_000_000,
        "sparkVersion": spark.version,
        "paramMap": params,
        "defaultParamMap": {},
    }
    return json.dumps(metadata | extra_metadata)


def _load_stage[T](
    stage_cls: type[T], data: DataFrame, path: str, params: dict, **extra_metadata: int
) -> T:
    spark = data.sparkSession
    data.coalesce(1).write.parquet(f"{path}/data")
    metadata = _build_metadata(spark, stage_cls, params, **extra_metadata)
    storage.publish_bytes(spark, f"{path}/metadata/part-00000", metadata.encode())
    return stage_cls.load(path)
