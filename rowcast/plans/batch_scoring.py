"""Batch scoring of whole tables with the saved models."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.distributed.execution import repartition_if_small
from rowcast.distributed.ordered import top_n_per_group
from rowcast.distributed.workspace import new_work_dir
from rowcast.jobs.score import score_table, score_rows
from rowcast.model import FOREST, LOGISTIC, TREE
from rowcast.operators import cleaning, inspection, scoring
from rowcast.plans import inputs
from rowcast.plans import sql_terms as sql
from rowcast.plans.inputs import SPEC, return_empty_on_error
from rowcast.sources.model_store import ModelNotFoundError, load_models
from rowcast.sources.topics import RECORD_KEY

_OUTCOME = "p0 double, p1 double, p2 double, prediction int"
_SCORABLE_SQL = f"(SELECT * FROM typed WHERE {sql.IS_SCORABLE})"


@return_empty_on_error(
    ModelNotFoundError, f"row_id bigint, model_id bigint, leaf int, {_OUTCOME}"
)
def tree_batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the survey with the latest decision tree, then write and return the scored table."""
    output_dir = new_work_dir(spark, "scored")
    score_table(
        spark,
        inputs.table(spark, data_dir, "survey_rows"),
        data_dir,
        output_dir,
        family=TREE,
    )
    return spark.read.parquet(output_dir)


TREE_BATCH_SCORE_SQL = f"""
    WITH RECURSIVE {sql.SURVEY_CTES}, {sql.scored(_SCORABLE_SQL, sql.latest_models_subquery(TREE))}
    SELECT row_id, model_id, leaf, p0, p1, p2, prediction FROM scored"""


@return_empty_on_error(
    ModelNotFoundError, f"row_id bigint, model_id bigint, {_OUTCOME}"
)
def logistic_batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the survey rows that have finite features with the latest logistic model."""
    model = inputs.get_latest_model(spark, data_dir, LOGISTIC)
    return score_rows(inputs.read_raw_survey(spark, data_dir, "row_id"), model)


LOGISTIC_BATCH_SCORE_SQL = f"""
    WITH RECURSIVE {sql.SURVEY_CTES}, finite AS (SELECT * FROM typed WHERE {sql.IS_FINITE}),
    {sql.scored("finite", sql.latest_models_subquery(LOGISTIC))}
    SELECT row_id, model_id, p0, p1, p2, prediction FROM scored"""


@return_empty_on_error(
    ModelNotFoundError, f"row_id bigint, model_id bigint, {_OUTCOME}"
)
def forest_batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the survey with the latest random forest."""
    model = inputs.get_latest_model(spark, data_dir, FOREST)
    return score_rows(
        repartition_if_small(
            inputs.read_raw_survey(spark, data_dir, "row_id"), "row_id"
        ),
        model,
    )


FOREST_BATCH_SCORE_SQL = f"""
    WITH RECURSIVE {sql.SURVEY_CTES}, {sql.scored(_SCORABLE_SQL, sql.latest_models_subquery(FOREST))}
    SELECT row_id, model_id, p0, p1, p2, prediction FROM scored"""


@return_empty_on_error(
    ModelNotFoundError,
    "model_id bigint, row_id bigint, prediction int, confidence double, base double, "
    + sql.render_per_field("{column} double"),
)
def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions to the predicted class for the latest tree and forest."""
    latest_per_family = (
        load_models(spark, data_dir, SPEC, family=family, newest=1)
        for family in (TREE, FOREST)
    )
    if not (models := list(chain.from_iterable(latest_per_family))):
        raise ModelNotFoundError(f"no saved tree or forest in {data_dir}")
    raw_df = repartition_if_small(
        inputs.read_raw_survey(spark, data_dir, "row_id"), "row_id"
    )
    return inspection.explain(cleaning.get_scorable_rows(raw_df, SPEC), models)


EXPLAIN_PREDICTIONS_SQL = f"""
    WITH RECURSIVE {sql.SURVEY_CTES},
    {sql.scored(_SCORABLE_SQL, f"({sql.latest_models_subquery(TREE)} UNION ALL {sql.latest_models_subquery(FOREST)})")},
    nodes AS (
        SELECT *,
            [n / (count_0 + count_1 + count_2) FOR n IN [count_0, count_1, count_2]] AS shares,
            count(DISTINCT tree_no) OVER (PARTITION BY model_id) AS n_trees
        FROM model_nodes),
    parents AS (
        SELECT model_id, tree_no, unnest([left_node, right_node]) AS node_no,
            {sql.FEATURE_NAMES}[slot + 1] AS tested, shares AS earlier
        FROM nodes WHERE slot >= 0),
    steps AS (
        SELECT profile, model_id, tested,
            (shares[prediction + 1] - coalesce(earlier[prediction + 1], 0)) / n_trees AS credit
        FROM walk JOIN nodes USING (model_id, tree_no, node_no)
        LEFT JOIN parents USING (model_id, tree_no, node_no)
        JOIN (SELECT DISTINCT profile, model_id, prediction FROM scored) USING (profile, model_id)),
    credits AS (
        SELECT profile, model_id, sum(credit) FILTER (tested IS NULL) AS base,
            {sql.render_per_field("sum(credit) FILTER (tested = '{name}') AS credit_{column}")}
        FROM steps GROUP BY profile, model_id)
    SELECT model_id, row_id, prediction, [p0, p1, p2][prediction + 1] AS confidence, base,
        {sql.render_per_field("if(abs(credit_{column}) >= 1e-12, credit_{column}, 0) AS {column}")}
    FROM scored JOIN credits USING (profile, model_id)"""


@return_empty_on_error(
    ModelNotFoundError, "row_id bigint, site_id bigint, place int, p2 double"
)
def top_risk_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 respondents per site by diabetes probability under the latest tree."""
    model = inputs.get_latest_model(spark, data_dir, TREE)
    scorable_df = cleaning.get_scorable_rows(
        inputs.read_raw_survey(spark, data_dir, "row_id", "site_id"), SPEC
    )
    risk_col = F.get("probability", 2).alias("p2")
    risk_df = scoring.score(scorable_df, model).select("row_id", "site_id", risk_col)
    ranked_df = top_n_per_group(risk_df, ["site_id"], [F.desc("p2"), "row_id"], 10)
    return ranked_df.select("row_id", "site_id", "place", "p2")


TOP_RISK_BY_SITE_SQL = f"""
    WITH RECURSIVE {sql.SURVEY_CTES}, {sql.scored(_SCORABLE_SQL, sql.latest_models_subquery(TREE))}
    SELECT row_id, site_id,
        (row_number() OVER (PARTITION BY site_id ORDER BY p2 DESC, row_id))::INT AS place, p2
    FROM scored QUALIFY place <= 10"""


def replay_with_model_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each finite input topic record with the latest model as of its timestamp."""
    models = load_models(spark, data_dir, SPEC)
    finite_df = inputs.read_finite_messages(spark, data_dir)
    return (
        scoring.score_as_of(finite_df, models, "msg_ts")
        .select(
            *RECORD_KEY,
            "model_id",
            "prediction",
            scoring.confidence().alias("confidence"),
        )
        .distinct()
    )


REPLAY_WITH_MODEL_IN_FORCE_SQL = f"""
    WITH RECURSIVE {sql.FEED_CTES}, {sql.scored("finite_records", "saved_models")},
    in_force AS (
        SELECT partition_id, msg_offset, model_id, prediction,
            [p0, p1, p2][prediction + 1] AS confidence
        FROM scored JOIN saved_models USING (model_id) WHERE saved_at <= msg_ts
        QUALIFY row_number() OVER (
            PARTITION BY partition_id, msg_offset ORDER BY saved_at DESC, model_id DESC) = 1)
    SELECT partition_id, msg_offset, model_id, prediction, confidence
    FROM finite_records LEFT JOIN in_force USING (partition_id, msg_offset)"""
