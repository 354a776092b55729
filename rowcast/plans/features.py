"""Feature statistics, quantiles and model input vectors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.distributed.execution import evaluate_once
from rowcast.functions.measures import sum_columns
from rowcast.functions.vectors import (
    feature_vector,
    slot_feature_name,
    vector_to_columns,
)
from rowcast.operators import cleaning, scaling
from rowcast.operators.correlations import correlations
from rowcast.operators.distributions import bin_edges
from rowcast.operators.splits import DEFAULT_FOLDS, modulo_fold
from rowcast.operators.thresholds import find_best_thresholds
from rowcast.plans import inputs
from rowcast.plans import sql_terms as sql
from rowcast.plans.inputs import EMBEDDING_SPEC, SPEC

_STD_SQL = "CASE WHEN min(value) = max(value) AND count(value) > 1 THEN 0 ELSE stddev(value) END"


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means and standard deviations used to standardise the continuous features."""
    return scaling.moments(
        inputs.read_trainable_survey(spark, data_dir), SPEC.continuous_columns
    )


FEATURE_MOMENTS_SQL = f"""
    WITH {sql.SURVEY_CTES}
    SELECT feature, count(value) AS n_rows, avg(value) AS mean, {_STD_SQL} AS std
    FROM {sql.CONTINUOUS} LEFT JOIN {sql.unpivot("trainable", SPEC.continuous)} USING (feature)
    GROUP BY feature"""


def fold_scaler_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scaler statistics for each fold (`row_id` modulo 3) from the other folds only."""
    trainable_df = inputs.read_trainable_survey(spark, data_dir, "row_id")
    folds_df = trainable_df.withColumn("fold", modulo_fold("row_id"))
    return scaling.fold_moments(folds_df, SPEC.continuous_columns, DEFAULT_FOLDS)


FOLD_SCALER_MOMENTS_SQL = f"""
    WITH {sql.SURVEY_CTES},
    sides AS (
        SELECT fold, feature, (row_id % 3 + 3) % 3 = fold AS validates,
            CASE WHEN NOT validates THEN cells.value END AS value
        FROM (SELECT feature, unnest([0, 1, 2]) AS fold FROM {sql.CONTINUOUS})
        LEFT JOIN {sql.unpivot("trainable", SPEC.continuous)} AS cells USING (feature))
    SELECT fold, feature, count(value) AS n_fit, count(*) FILTER (validates) AS n_validation,
        avg(value) AS mean, {_STD_SQL} AS std
    FROM sides GROUP BY fold, feature"""


def class_feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean, standard deviation and standardised mean per class."""
    return scaling.class_moments(
        inputs.read_trainable_survey(spark, data_dir), SPEC.feature_columns
    )


CLASS_FEATURE_MOMENTS_SQL = f"""
    WITH {sql.SURVEY_CTES},
    cells AS (SELECT label, feature, value FROM {sql.unpivot("trainable")}),
    overall AS (SELECT feature, avg(value) AS centre, {_STD_SQL} AS unit FROM cells GROUP BY 1)
    SELECT label, feature, count(*) AS n_rows, avg(value) AS mean, {_STD_SQL} AS std,
        coalesce((mean - centre) / nullif(unit, 0), 0) AS scaled_mean
    FROM cells JOIN overall USING (feature) GROUP BY label, feature, centre, unit"""


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit only the scaler, and build the feature vector of every trainable row."""
    trainable_df = inputs.read_trainable_survey(spark, data_dir, "row_id")
    vector = feature_vector(SPEC, scaling.fit_scaling(trainable_df, SPEC))
    return trainable_df.withColumn("features", vector).select(
        "row_id", "label", *vector_to_columns("features", SPEC)
    )


_STANDARDISED_SQL = sql.render_per_field(
    "CASE WHEN min({column}) OVER () = max({column}) OVER () THEN 0"
    " ELSE ({column} - avg({column}) OVER ()) / stddev({column}) OVER () END AS {column}",
    SPEC.continuous,
)

FEATURE_VECTORS_SQL = f"""
    WITH {sql.SURVEY_CTES}
    SELECT row_id, label, {sql.FEATURES}
    FROM (SELECT * REPLACE ({_STANDARDISED_SQL}) FROM trainable)"""


def vectors_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current model's features per raw row; missing or invalid values are NaN and counted."""
    model = inputs.get_latest_model(spark, data_dir)
    raw_df = inputs.read_raw_survey(spark, data_dir, "row_id").drop(SPEC.label_column)
    features_df = (
        cleaning.cast_to_double_once(raw_df, SPEC)
        .withColumn("features", feature_vector(SPEC, model.scaling))
        .select("row_id", *vector_to_columns("features", SPEC))
    )
    n_missing = sum_columns(
        F.isnan(column).cast("int") for column in SPEC.feature_columns
    )
    return features_df.select(
        "row_id", n_missing.alias("n_gaps"), *SPEC.feature_columns
    )


VECTORS_WITH_GAPS_SQL = f"""
    WITH {sql.SURVEY_CTES}
    SELECT row_id, {sql.render_per_field("coalesce(isnan({column}), true)::INT", joiner=" + ")} AS n_gaps,
        {sql.render_per_field("coalesce({column}, 'NaN'::DOUBLE) AS {column}")}
    FROM (SELECT * REPLACE ({sql.SCALED}) FROM typed, {sql.latest_models_subquery()})"""


def embedding_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the finite embeddings, returning one row per embedding and dimension."""
    spec = EMBEDDING_SPEC
    finite_df = inputs.read_embeddings(spark, data_dir).filter(cleaning.is_finite(spec))
    vector = feature_vector(spec, scaling.fit_scaling(finite_df, spec))
    return evaluate_once(finite_df).select(
        spec.key, F.posexplode(vector).alias("slot", "scaled")
    )


EMBEDDING_FEATURE_VECTORS_SQL = f"""
    WITH cells AS (
        SELECT vec_id, (generate_subscripts(embedding, 1) - 1)::INT AS slot,
            unnest(embedding)::DOUBLE AS value
        FROM embeddings
        WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
    moments AS (SELECT slot, avg(value) AS mean, {_STD_SQL} AS std FROM cells GROUP BY slot)
    SELECT vec_id, slot, coalesce((value - mean) / nullif(std, 0), 0) AS scaled
    FROM cells JOIN moments USING (slot)"""


def feature_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quantiles that split each continuous feature into 32 bins for tree training."""
    return bin_edges(
        inputs.read_trainable_survey(spark, data_dir), SPEC.continuous_columns
    )


FEATURE_BIN_EDGES_SQL = f"""
    WITH {sql.SURVEY_CTES},
    sorted AS (
        SELECT feature, list(value ORDER BY value) AS ascending, count(*) AS n_rows
        FROM {sql.unpivot("trainable", SPEC.continuous)} GROUP BY feature)
    SELECT feature, edge_no, ascending[(edge_no * n_rows + 31) // 32] AS edge, n_rows
    FROM (SELECT *, unnest(range(1, 32))::INT AS edge_no FROM sorted)"""


def best_split_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the split threshold with the highest Gini gain for each feature."""

    def sum_class_counts(counts_col: str) -> Column:
        return sum_columns(
            F.get(counts_col, class_index) for class_index in SPEC.classes
        )

    return find_best_thresholds(
        inputs.read_trainable_survey(spark, data_dir), SPEC
    ).select(
        slot_feature_name(SPEC.feature_columns),
        "threshold",
        "gain",
        sum_class_counts("left_counts").alias("n_left"),
        sum_class_counts("right_counts").alias("n_right"),
    )


BEST_SPLIT_PER_FEATURE_SQL = f"""
    WITH {sql.SURVEY_CTES},
    counts AS (
        SELECT feature, value AS threshold, count_if(label = 0) AS c0, count_if(label = 1) AS c1,
            count_if(label = 2) AS c2
        FROM {sql.unpivot("trainable")} GROUP BY ALL),
    sides AS (
        SELECT feature, threshold, sum(c0) OVER upto AS l0, sum(c1) OVER upto AS l1,
            sum(c2) OVER upto AS l2, sum(c0) OVER whole AS t0, sum(c1) OVER whole AS t1,
            sum(c2) OVER whole AS t2
        FROM counts
        WINDOW whole AS (PARTITION BY feature), upto AS (PARTITION BY feature ORDER BY threshold)),
    gains AS (
        SELECT feature, threshold, t0 + t1 + t2 AS n, l0 + l1 + l2 AS n_left, n - n_left AS n_right,
            (1 - (t0 ^ 2 + t1 ^ 2 + t2 ^ 2) / n ^ 2)
            - n_left / n * (1 - (l0 ^ 2 + l1 ^ 2 + l2 ^ 2) / n_left ^ 2)
            - n_right / n * (1 - ((t0 - l0) ^ 2 + (t1 - l1) ^ 2 + (t2 - l2) ^ 2) / n_right ^ 2)
            AS gain
        FROM sides WHERE n_right > 0),
    best AS (SELECT * FROM gains QUALIFY gain >= max(gain) OVER (PARTITION BY feature) - 1e-12)
    SELECT feature, threshold, gain, n_left::BIGINT AS n_left, n_right::BIGINT AS n_right
    FROM best QUALIFY threshold = min(threshold) OVER (PARTITION BY feature)"""


_CORRELATED = [*SPEC.feature_columns, SPEC.label_column]


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations among the features and the label."""
    return correlations(inputs.read_trainable_survey(spark, data_dir), _CORRELATED)


FEATURE_CORRELATIONS_SQL = f"""
    WITH {sql.SURVEY_CTES},
    names AS (SELECT unnest({_CORRELATED}) AS feature, unnest(range({len(_CORRELATED)})) AS place),
    ranked AS MATERIALIZED (
        SELECT row_id, feature, value, rank() OVER (PARTITION BY feature ORDER BY value)
            + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mean_rank
        FROM {sql.unpivot("trainable", SPEC.known_names)}),
    measures AS (
        SELECT a.feature AS column_a, b.feature AS column_b, count(*) AS n,
            min(a.value) < max(a.value) AND min(b.value) < max(b.value) AS both_vary,
            corr(a.value, b.value) AS of_values, corr(a.mean_rank, b.mean_rank) AS of_ranks
        FROM ranked a JOIN ranked b USING (row_id) GROUP BY 1, 2)
    SELECT column_a, column_b, coalesce(n, 0) AS n_rows, if(both_vary, of_values, NULL) AS pearson,
        if(both_vary, of_ranks, NULL) AS spearman
    FROM (SELECT a.feature AS column_a, b.feature AS column_b
          FROM names a JOIN names b ON a.place < b.place)
    LEFT JOIN measures USING (column_a, column_b)"""
