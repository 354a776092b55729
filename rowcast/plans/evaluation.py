"""Evaluation of the saved models on the labelled survey and on unlabelled messages."""

from pyspark.sql import DataFrame, SparkSession

from rowcast.distributed.execution import repartition_if_small
from rowcast.distributed.workspace import new_work_dir
from rowcast.jobs.rank import rank_saved_models
from rowcast.model import FAMILIES, LOGISTIC, TREE
from rowcast.operators import cleaning, comparison, deliveries, evaluation, inspection
from rowcast.operators.scoring import score
from rowcast.plans import inputs
from rowcast.plans import sql_terms as sql
from rowcast.plans.inputs import SPEC, return_empty_on_error
from rowcast.sources.model_store import ModelNotFoundError, load_models
from rowcast.sources.topics import RECORD_KEY

_DIABETES = 2
_SUBGROUPS = ("sex", "age", "education", "income")

_CURRENT_SCORES_SQL = f"WITH RECURSIVE {sql.SURVEY_CTES}, {sql.scored('trainable')}"
_CLASS_PROBABILITIES_SQL = f"""
    WITH RECURSIVE {sql.SURVEY_CTES}, {sql.scored("trainable", sql.latest_models_subquery(LOGISTIC))},
    chances AS (
        SELECT class_no, [p0, p1, p2][class_no + 1] AS p, label = class_no AS positive
        FROM scored, {sql.CLASSES})"""


def _scored_survey(
    spark: SparkSession, data_dir: str, *columns: str, family: str | None = None
) -> DataFrame:
    model = inputs.get_latest_model(spark, data_dir, family)
    return score(inputs.read_trainable_survey(spark, data_dir, *columns), model)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the current model."""
    return evaluation.confusion_matrix(_scored_survey(spark, data_dir), SPEC.classes)


CONFUSION_MATRIX_SQL = f"""{_CURRENT_SCORES_SQL},
    pairs AS (SELECT class_no AS label, unnest([0, 1, 2]) AS prediction FROM {sql.CLASSES})
    SELECT label, prediction, count(row_id) AS n_rows,
        n_rows / nullif(sum(n_rows) OVER (PARTITION BY label), 0) AS label_share
    FROM pairs LEFT JOIN scored USING (label, prediction) GROUP BY label, prediction"""


def weighted_f1_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's weighted F1 and its per-class precision, recall and F1."""
    return evaluation.class_scores(_scored_survey(spark, data_dir), SPEC.classes)


WEIGHTED_F1_BY_CLASS_SQL = f"""{_CURRENT_SCORES_SQL},
    tallies AS (
        SELECT class_no, count(*) FILTER (label = class_no) AS support,
            count(*) FILTER (prediction = class_no) AS n_predicted,
            count(*) FILTER (label = prediction) AS n_correct
        FROM {sql.CLASSES} LEFT JOIN scored ON class_no IN (label, prediction) GROUP BY class_no)
    SELECT class_no AS label, support, n_predicted, n_correct,
        n_correct / greatest(n_predicted, 1) AS class_precision,
        n_correct / greatest(support, 1) AS class_recall,
        2 * n_correct / greatest(support + n_predicted, 1) AS f1,
        sum(f1 * support) OVER () / nullif(sum(support) OVER (), 0) AS weighted_f1
    FROM tallies"""


def f1_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the current model per site against that site's majority-class baseline."""
    scored_df = _scored_survey(spark, data_dir, "site_id")
    return evaluation.group_scores(scored_df, SPEC.classes, "site_id")


def _group_scores_sql(group_key: str) -> str:
    return f"""
    sized AS (SELECT *, count(*) OVER (PARTITION BY {group_key}, label) AS support FROM scored),
    guessed AS (
        SELECT *, first(label) OVER (PARTITION BY {group_key} ORDER BY support DESC, label) AS guess
        FROM sized)
    SELECT {group_key}, count(*) AS n_rows, avg((label = prediction)::INT) AS accuracy,
        {sql.weighted_f1()} AS weighted_f1, min(guess) AS majority_label,
        {sql.weighted_f1("guess")} AS baseline_f1
    FROM guessed GROUP BY {group_key}"""


F1_BY_SITE_SQL = f"{_CURRENT_SCORES_SQL}, {_group_scores_sql('site_id')}"


def f1_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the current model on each labelled CSV file to detect anomalous files."""
    lines_df = inputs.csv_lines(spark, data_dir)
    raw_df = deliveries.map_columns_by_header(
        lines_df, deliveries.extract_headers(lines_df), SPEC
    )
    scored_df = score(
        cleaning.get_trainable_rows(raw_df, SPEC),
        inputs.get_latest_model(spark, data_dir),
    )
    return evaluation.group_scores(scored_df, SPEC.classes, "file_id")


F1_BY_DELIVERY_SQL = f"""
    WITH RECURSIVE {sql.FILES_CTES},
    trainable AS (
        SELECT *, diabetes_012::INT AS label
        FROM (SELECT file_id, {sql.AS_NUMBERS} FROM bound_lines) WHERE {sql.IS_TRAINABLE}),
    {sql.scored("trainable")}, {_group_scores_sql("file_id")}"""


def subgroup_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's diabetes true and false positive rates by demographic subgroup."""
    scored_df = _scored_survey(spark, data_dir)
    return evaluation.subgroup_rates(
        scored_df, SPEC.classes, _SUBGROUPS, positive=_DIABETES
    )


SUBGROUP_ERROR_RATES_SQL = f"""{_CURRENT_SCORES_SQL}
    SELECT feature, value AS feature_value, count(*) AS n_rows,
        count(*) FILTER (label = 2) AS n_positive,
        avg((prediction = 2)::INT) FILTER (label = 2) AS true_positive_rate,
        avg((prediction = 2)::INT) FILTER (label <> 2) AS false_positive_rate,
        {sql.weighted_f1()} AS weighted_f1
    FROM {sql.unpivot("scored", _SUBGROUPS)} GROUP BY feature, value"""


@return_empty_on_error(
    ModelNotFoundError, "class_no int, n_positive bigint, n_negative bigint, auc double"
)
def class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest logistic model's one-vs-rest AUC per class, including the minority class."""
    return evaluation.class_auc(
        _scored_survey(spark, data_dir, family=LOGISTIC), SPEC.classes
    )


CLASS_AUC_SQL = f"""{_CLASS_PROBABILITIES_SQL},
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY class_no ORDER BY p)
            + (count(*) OVER (PARTITION BY class_no, p) - 1) / 2 AS mid_rank
        FROM chances)
    SELECT class_no, count(*) FILTER (positive) AS n_positive,
        count(*) FILTER (NOT positive) AS n_negative,
        (sum(mid_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * n_negative, 0) AS auc
    FROM {sql.CLASSES} LEFT JOIN ranked USING (class_no)
    WHERE EXISTS {sql.latest_models_subquery(LOGISTIC)} GROUP BY class_no"""


@return_empty_on_error(
    ModelNotFoundError,
    "class_no int, bin int, n_rows bigint, mean_probability double, observed_share double",
)
def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest logistic model's binned probabilities with observed class frequencies."""
    return evaluation.calibration(_scored_survey(spark, data_dir, family=LOGISTIC))


CALIBRATION_BINS_SQL = f"""{_CLASS_PROBABILITIES_SQL}
    SELECT class_no, least(floor(10 * p), 9)::INT AS bin, count(*) AS n_rows,
        avg(p) AS mean_probability, avg(positive::INT) AS observed_share
    FROM chances GROUP BY ALL"""


def screening_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's diabetes precision and recall at each probability threshold."""
    return evaluation.threshold_metrics(_scored_survey(spark, data_dir), _DIABETES)


SCREENING_CUTOFFS_SQL = f"""{_CURRENT_SCORES_SQL},
    trials AS (SELECT label, p2, unnest(range(20)) / 20 AS cutoff FROM scored)
    SELECT cutoff, count(*) FILTER (p2 >= cutoff - 1e-12) AS n_flagged,
        count(*) FILTER (p2 >= cutoff - 1e-12 AND label = 2) AS n_found,
        n_found / nullif(n_flagged, 0) AS flag_precision,
        n_found / nullif(count(*) FILTER (label = 2), 0) AS flag_recall
    FROM trials GROUP BY cutoff"""


def saved_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all saved models by mean fold F1 on the survey, and write the selection report."""
    raw_df = repartition_if_small(
        inputs.read_raw_survey(spark, data_dir, "row_id"), "row_id"
    )
    return rank_saved_models(
        spark, raw_df, data_dir, new_work_dir(spark, "ranking")
    ).drop("params")


SAVED_MODEL_LEADERBOARD_SQL = f"""
    WITH RECURSIVE {sql.SURVEY_CTES}, {sql.scored("trainable", "saved_models")},
    folds AS (
        SELECT model_id, {sql.weighted_f1()} AS f1
        FROM scored GROUP BY model_id, (row_id % 3 + 3) % 3),
    means AS (SELECT model_id, avg(f1 ORDER BY f1) AS mean_fold_f1 FROM folds GROUP BY model_id),
    overall AS (SELECT model_id, {sql.weighted_f1()} AS overall_f1 FROM scored GROUP BY model_id),
    placed AS (
        SELECT model_id, model_family, mean_fold_f1, overall_f1, (row_number() OVER (
            ORDER BY mean_fold_f1 DESC, list_position({list(FAMILIES)}, model_family), model_id
        ))::INT AS place
        FROM means JOIN overall USING (model_id) JOIN saved_models USING (model_id))
    SELECT *, place = min(place) OVER (PARTITION BY model_family) AS best_in_family,
        place = 1 AS is_best
    FROM placed"""


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise prediction agreement between the saved models on the input topic."""
    finite_df = inputs.read_finite_messages(spark, data_dir)
    return comparison.pairwise_agreement(
        finite_df, load_models(spark, data_dir, SPEC), distinct_by=RECORD_KEY
    )


MODEL_AGREEMENT_SQL = f"""
    WITH RECURSIVE {sql.FEED_CTES}, {sql.scored("finite_records", "saved_models")},
    pairs AS (
        SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS n_records,
            count(*) FILTER (a.prediction = b.prediction) AS n_agree,
            avg((a.prediction = 0)::INT) * avg((b.prediction = 0)::INT)
            + avg((a.prediction = 1)::INT) * avg((b.prediction = 1)::INT)
            + avg((a.prediction = 2)::INT) * avg((b.prediction = 2)::INT) AS by_chance
        FROM scored AS a JOIN scored AS b USING (partition_id, msg_offset)
        WHERE a.model_id < b.model_id GROUP BY 1, 2)
    SELECT * EXCLUDE (by_chance),
        (n_agree / n_records - by_chance) / nullif(1 - by_chance, 0) AS kappa
    FROM pairs"""


def f1_gap_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the F1 difference between the current model and every other saved model."""
    current_model, *other_models = load_models(spark, data_dir, SPEC)
    raw_df = repartition_if_small(
        inputs.read_raw_survey(spark, data_dir, "row_id"), "row_id"
    )
    return comparison.bootstrap_f1_differences(
        cleaning.get_trainable_rows(raw_df, SPEC), current_model, other_models
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the permutation importance of each feature for the current model's F1."""
    trainable_df = inputs.read_trainable_survey(spark, data_dir, "row_id")
    model = inputs.get_latest_model(spark, data_dir)
    n_raw_rows = inputs.table(spark, data_dir, "survey_rows").count()
    return inspection.permutation_importance(
        trainable_df, model, at_most_rows=n_raw_rows
    )


@return_empty_on_error(
    ModelNotFoundError,
    "node_no int, depth int, is_leaf boolean, n0 bigint, n1 bigint, n2 bigint, "
    "traffic_share double, training_share double",
)
def tree_node_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count survey rows per node of the latest tree, alongside each node's share of training rows."""
    model = inputs.get_latest_model(spark, data_dir, TREE)
    return inspection.count_rows_per_node(
        inputs.read_trainable_survey(spark, data_dir), model
    )


TREE_NODE_TRAFFIC_SQL = f"""
    WITH RECURSIVE {sql.SURVEY_CTES}, {sql.scored("trainable", sql.latest_models_subquery(TREE))},
    nodes AS (
        SELECT *, count_0 + count_1 + count_2 AS trained
        FROM model_nodes JOIN {sql.latest_models_subquery(TREE)} USING (model_id)),
    depths AS (
        SELECT node_no, 0 AS depth FROM nodes WHERE node_no = 0
        UNION ALL
        SELECT unnest([left_node, right_node]), depth + 1
        FROM depths JOIN nodes USING (node_no) WHERE slot >= 0),
    visits AS (SELECT node_no, label FROM scored JOIN walk USING (profile))
    SELECT node_no, depth, slot < 0 AS is_leaf, count(*) FILTER (label = 0) AS n0,
        count(*) FILTER (label = 1) AS n1, count(*) FILTER (label = 2) AS n2,
        count(label) / (SELECT nullif(count(*), 0) FROM trainable) AS traffic_share,
        trained / (SELECT trained FROM nodes WHERE node_no = 0) AS training_share
    FROM nodes JOIN depths USING (node_no) LEFT JOIN visits USING (node_no)
    GROUP BY node_no, depth, slot, trained"""
