"""Jobs that export a `PipelineModel` that Spark can load without this library.

Exported models expect unscaled features as double columns named after each feature.
"""

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rowcast.model import Model
from rowcast.operators import cleaning
from rowcast.sources import storage, tables
from rowcast.spec import HEALTH_SURVEY, FeatureSpec
from rowcast.training.fitting import NoTrainableRowsError, held_for_fitting
from rowcast.training.pipelines import feature_stages, to_pipeline_model


def export_model(spark: SparkSession, model: Model, path: str) -> None:
    """Export a model's scaling and classifier without refitting, overwriting any prior export."""
    _require_replaceable(spark, path)
    to_pipeline_model(spark, model).write().overwrite().save(path)


def train_custom_classifier(
    spark: SparkSession,
    source: tables.Rows,
    classifier: Estimator,
    path: str,
    spec: FeatureSpec = HEALTH_SURVEY,
) -> None:
    """Fit a pipeline of the shared preprocessing and any Spark ML classifier on all trainable rows.

    Overwrites any prior model at `path`. `prediction` is always the original class number;
    `probability` covers the classes present in the training data, in ascending order.
    """
    _require_replaceable(spark, path)
    raw_df = tables.read_keyed_rows(spark, source, spec)
    cleaning.require_columns(raw_df, spec, label=True)
    clean_df = cleaning.get_trainable_rows(
        raw_df.select(spec.key, *spec.known_columns), spec
    )
    with held_for_fitting(clean_df, spec) as train_df:
        vector = F.array(*spec.feature_columns)
        agg_exprs = F.sort_array(F.collect_set("label")), F.min(vector) < F.max(vector)
        classes, features_vary = train_df.agg(*agg_exprs).first()
        if not features_vary:
            raise NoTrainableRowsError("all trainable rows have the same features")
        # Some classifiers index only the observed classes, so always train on contiguous indices.
        label_index = F.array_position(F.lit(classes), F.col("label")) - 1.0
        indexed_df = tables.with_header_names(train_df, spec).withColumn(
            "label", label_index
        )
        stages = (
            Pipeline(stages=[*feature_stages(spec), classifier]).fit(indexed_df).stages
        )
    if classes != list(range(len(classes))):
        label_sql = f"double(array({', '.join(map(str, classes))})[int(prediction)])"
        statement = (
            f"SELECT * EXCEPT (prediction), {label_sql} AS prediction FROM __THIS__"
        )
        stages.append(SQLTransformer(statement=statement))
    PipelineModel(stages).write().overwrite().save(path)


def _require_replaceable(spark: SparkSession, path: str) -> None:
    is_export = all(
        storage.exists(spark, f"{path}/{subdir}") for subdir in ("metadata", "stages")
    )
    if storage.exists(spark, path) and not is_export:
        raise ValueError(
            f"{path} exists and is no saved PipelineModel, so it is not replaced"
        )
