"""Export models in native Spark ML format, then load and score them as an external consumer would."""

import math
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.distributed.execution import (
    default_parallelism,
    run_concurrently,
    repartition_if_small,
)
from rowcast.distributed.workspace import new_work_dir
from rowcast.functions.vectors import scaled_columns
from rowcast.jobs.handover import export_model, train_custom_classifier
from rowcast.model import Model
from rowcast.operators import cleaning, scoring
from rowcast.plans import inputs
from rowcast.plans import sql_terms as sql
from rowcast.plans.inputs import SPEC, return_empty_on_error
from rowcast.sources.model_store import ModelNotFoundError, load_models
from rowcast.sources.tables import with_header_names
from rowcast.sources.topics import RECORD_KEY
from rowcast.training.fitting import NoTrainableRowsError

# Clip features so the per-class squared distances don't overflow. The posterior saturates far earlier.
_FARTHEST_VALUE = 1e100

# Spark ML's row-by-row scoring is slow, and one split of a compressed file can hold millions of rows.
_SCORED_ROWS_PER_TASK = 250_000


@return_empty_on_error(
    ModelNotFoundError,
    "model_id bigint, row_id bigint, p0 double, p1 double, p2 double, prediction int",
)
def export_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every saved model, and score the finite survey rows using only the reloaded pipelines."""
    models = load_models(spark, data_dir, SPEC)
    export_dir = new_work_dir(spark, "exports")
    if not models:
        raise ModelNotFoundError(f"no saved model in {data_dir}")

    def export_and_reload(model: Model) -> PipelineModel:
        export_model(spark, model, f"{export_dir}/{model.model_id}")
        return PipelineModel.load(f"{export_dir}/{model.model_id}")

    pipelines = run_concurrently(
        spark, [partial(export_and_reload, model) for model in models], parallelism=8
    )
    raw_df = inputs.read_raw_survey(spark, data_dir, "row_id")
    tasks_per_core = max(
        math.ceil(raw_df.count() / _SCORED_ROWS_PER_TASK / default_parallelism(spark)),
        1,
    )
    finite_df = cleaning.get_scorable_rows(
        repartition_if_small(raw_df, "row_id"), SPEC
    ).filter(cleaning.is_finite(SPEC))
    input_df = with_header_names(finite_df, SPEC).repartition(
        tasks_per_core * default_parallelism(spark), "row_id"
    )

    # Each pipeline reads the shuffled rows separately, which keeps its generated code small.
    def score_with_pipeline(model: Model, pipeline: PipelineModel) -> DataFrame:
        scored_df = pipeline.transform(input_df).withColumn(
            "probability", vector_to_array("probability")
        )
        return scored_df.select(
            F.lit(model.model_id).cast("bigint").alias("model_id"),
            "row_id",
            *scoring.probability_columns(SPEC.classes),
            F.col("prediction").cast("int"),
        )

    return reduce(DataFrame.union, map(score_with_pipeline, models, pipelines))


EXPORT_SAVED_MODELS_SQL = f"""
    WITH RECURSIVE {sql.SURVEY_CTES}, finite AS (SELECT * FROM typed WHERE {sql.IS_FINITE}),
    {sql.scored("finite", "saved_models")}
    SELECT model_id, row_id, p0, p1, p2, prediction FROM scored"""


@return_empty_on_error(
    NoTrainableRowsError,
    "partition_id bigint, msg_offset bigint, bmi_scaled double, menthlth_scaled double, "
    "physhlth_scaled double, prediction int, confidence double",
)
def own_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Gaussian naive Bayes with the shared preprocessing stages, and score each finite record."""
    model_dir = new_work_dir(spark, "own-classifier")
    survey_path = inputs.table_path(data_dir, "survey_rows")
    train_custom_classifier(
        spark, survey_path, NaiveBayes(modelType="gaussian"), model_dir
    )
    pipeline = PipelineModel.load(model_dir)

    scaler = pipeline.stages[1]
    scaling = dict(zip(SPEC.continuous_columns, zip(scaler.mean, scaler.std)))
    scaled_features = {
        f"{column}_scaled": value for column, value in scaled_columns(scaling).items()
    }
    clipped_features = {
        column: F.expr(
            f"greatest(least(`{column}`, {_FARTHEST_VALUE}), -{_FARTHEST_VALUE})"
        )
        for column in SPEC.feature_columns
    }
    messages_df = inputs.read_finite_messages(spark, data_dir).withColumns(
        scaled_features | clipped_features
    )
    scored_df = pipeline.transform(with_header_names(messages_df, SPEC))
    return scored_df.select(
        *RECORD_KEY,
        *scaled_features,
        F.col("prediction").cast("int"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    ).distinct()


OWN_CLASSIFIER_JOB_SQL = f"""
    WITH {sql.SURVEY_CTES}, {sql.FEED_CTES},
    cells AS MATERIALIZED (SELECT label, feature, value FROM {sql.unpivot("trainable")}),
    moments AS (
        SELECT feature, feature IN {SPEC.continuous_columns} AS is_scaled,
            if(is_scaled, avg(value), 0) AS centre,
            if(is_scaled, if(min(value) < max(value), 1 / stddev(value), 0), 1) AS factor,
            var_pop(value) * factor * factor AS variance
        FROM cells GROUP BY feature),
    normals AS (
        SELECT label, feature, centre, factor, count(*) AS n_rows,
            (avg(value) - centre) * factor AS mean,
            var_pop(value) * factor * factor + 1e-9 * (SELECT max(variance) FROM moments) AS spread
        FROM cells JOIN moments USING (feature) GROUP BY label, feature, centre, factor),
    evidence AS (
        SELECT partition_id, msg_offset, label, {sql.render_per_field(
            "any_value(slot) FILTER (feature = '{column}') AS {column}_scaled", SPEC.continuous
        )},
            ln(max(n_rows)) - sum(ln(spread) + (slot - mean) ** 2 / spread ORDER BY feature) / 2
                AS weight
        FROM (SELECT *, (value - centre) * factor AS slot
              FROM {sql.unpivot("finite_records")} JOIN normals USING (feature) WHERE spread > 0)
        GROUP BY partition_id, msg_offset, label)
    SELECT partition_id, msg_offset, {sql.render_per_field("{column}_scaled", SPEC.continuous)},
        first(label ORDER BY weight DESC, label) AS prediction,
        1 / sum(exp(weight - top)) AS confidence
    FROM (SELECT *, max(weight) OVER (PARTITION BY partition_id, msg_offset) AS top FROM evidence)
    GROUP BY ALL"""
