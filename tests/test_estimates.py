"""Compare approximate queries with exact results or brute-force simulations."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from rowcast import HEALTH_SURVEY as SPEC
from rowcast.plans import evaluation, streams
from rowcast.plans import sql_terms as sql
from tests.comparisons import to_pandas, run_sql, read_trainable_survey, weighted_f1


@pytest.mark.parametrize("folder", ["larger_sample_dir", "odd_dir"])
def test_distinct_profile_estimate_is_close_to_exact_count(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = (
        run_sql(data_dir, streams.EXACT_PROFILE_COUNTS_SQL)
        .to_pandas()
        .sort_values("msg_date")
    )
    actual = to_pandas(streams.stream_distinct_profiles(spark, data_dir)).sort_values(
        "msg_date"
    )
    assert actual.values[:, :2].tolist() == exact.values[:, :2].tolist()
    np.testing.assert_allclose(actual["n_profiles"], exact["n_profiles"], rtol=0.03)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_f1_gaps_match_row_level_bootstrap(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    all_model_ctes = sql.scored("trainable", "saved_models")
    statement = f"WITH RECURSIVE {sql.SURVEY_CTES}, {all_model_ctes} FROM scored"
    scored = run_sql(data_dir, statement).to_pandas()
    predictions = scored.pivot(
        index=["row_id", "label"], columns="model_id", values="prediction"
    )
    labels = predictions.index.get_level_values("label").to_numpy()
    current_preds = predictions.pop(
        run_sql(data_dir, sql.latest_models_subquery())["model_id"][0].as_py()
    ).to_numpy()
    bootstrap_indices = np.random.default_rng(0).integers(
        0, len(labels), (800, len(labels))
    )

    def compute_f1_gap(challenger_preds: np.ndarray, indices) -> float:
        return weighted_f1(labels[indices], current_preds[indices]) - weighted_f1(
            labels[indices], challenger_preds[indices]
        )

    actual = evaluation.f1_gap_bootstrap(spark, data_dir).collect()
    assert sorted(row.model_id for row in actual) == sorted(predictions)
    for row in actual:
        challenger_preds = predictions[row.model_id].to_numpy()
        assert row.f1_gap == pytest.approx(
            compute_f1_gap(challenger_preds, slice(None))
        )
        assert row.std_error == pytest.approx(
            np.std(
                [
                    compute_f1_gap(challenger_preds, indices)
                    for indices in bootstrap_indices
                ]
            ),
            rel=0.2,
        )


def load_current_tree_predictor(data_dir: str):
    """Return a class predictor for the current tree or forest, and the slots its nodes use."""
    [model] = run_sql(data_dir, sql.latest_models_subquery()).to_pylist()
    all_nodes = pq.read_table(f"{data_dir}/model_nodes.parquet").to_pandas()
    model_nodes = all_nodes[all_nodes["model_id"] == model["model_id"]]
    nodes_by_key = {
        (node.tree_no, node.node_no): node for node in model_nodes.itertuples()
    }
    means = np.array(
        [model.get(f"{column}_mean", 0) for column in SPEC.feature_columns]
    )
    stds = np.array(
        [model.get(f"{column}_std", 1) or np.inf for column in SPEC.feature_columns]
    )

    def predict(features: np.ndarray) -> np.ndarray:
        scaled_features = (features - means) / stds
        class_scores = np.zeros((len(features), 3))
        queue = [
            (nodes_by_key[tree_no, 0], np.arange(len(features)))
            for tree_no in model_nodes["tree_no"].unique()
        ]
        for node, row_indices in queue:
            if node.slot < 0:
                class_counts = np.array([node.count_0, node.count_1, node.count_2])
                class_scores[row_indices] += class_counts / class_counts.sum()
            else:
                left_mask = scaled_features[row_indices, node.slot] <= node.threshold
                queue.append(
                    (nodes_by_key[node.tree_no, node.left_node], row_indices[left_mask])
                )
                queue.append(
                    (
                        nodes_by_key[node.tree_no, node.right_node],
                        row_indices[~left_mask],
                    )
                )
        return class_scores.round(12).argmax(axis=1)

    return predict, set(model_nodes["slot"])


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_permutation_importance_is_close_to_mean_over_many_permutations(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    survey, (predict, used_slots) = read_trainable_survey(
        data_dir
    ), load_current_tree_predictor(data_dir)
    features = np.tile(survey[SPEC.feature_columns], (20, 1))
    labels = np.tile(survey["label"], 20)
    actual = to_pandas(evaluation.permutation_importance(spark, data_dir)).set_index(
        "feature"
    )
    np.testing.assert_allclose(
        actual["base_f1"], [weighted_f1(labels, predict(features))] * 21
    )
    np.testing.assert_allclose(
        actual["importance"], actual["base_f1"] - actual["shuffled_f1"]
    )
    for slot, feature in enumerate(SPEC.feature_columns):
        permuted = features.copy()
        permuted[:, slot] = np.random.default_rng(slot).permutation(features[:, slot])
        error = actual["shuffled_f1"][feature] - weighted_f1(labels, predict(permuted))
        assert abs(error) <= 1.5 / np.sqrt(len(survey))
        assert slot in used_slots or actual["importance"][feature] == 0
