"""Tests for evaluation metrics using small, hand-computed examples."""

import pytest

from rowcast.distributed.joins import BROADCAST_BYTES_SETTING
from rowcast.operators import cleaning, comparison, deliveries, evaluation, inspection
from rowcast.operators.correlations import correlations
from rowcast.operators.scoring import score
from tests.builders import SMALL_SPEC, TYPED_SCHEMA, make_stump, table
from tests.comparisons import to_sorted_tuples


@pytest.fixture
def scored(spark):
    """Return rows where P(class 2) is 0.9, 0.5 and 0.25 for label 2, and 0.5, 0.250001 and 0 for label 0."""
    samples = [
        (2, 0.9, 1),
        (2, 0.5, 0),
        (2, 0.25, 1),
        (0, 0.5, 1),
        (0, 0.250001, 1),
        (0, 0.0, 0),
    ]
    rows = [
        (label, [1 - p, 0.0, p], 2 * (p >= 0.5), float(a)) for label, p, a in samples
    ]
    return table(
        spark, rows, "label int, probability array<double>, prediction int, a double"
    )


def test_auc_counts_concordant_pairs_and_weights_ties_by_half(scored):
    expected_auc = pytest.approx((3 + 2.5 + 1) / 9)
    actual = to_sorted_tuples(evaluation.class_auc(scored, SMALL_SPEC.classes))
    assert actual == [(0, 3, 3, expected_auc), (1, 0, 6, None), (2, 3, 3, expected_auc)]


def test_probability_of_one_falls_in_last_calibration_bin(scored):
    assert to_sorted_tuples(
        evaluation.calibration(scored, bins=2).filter("class_no = 0")
    ) == [
        (0, 0, 1, pytest.approx(0.1), 0.0),
        (0, 1, 5, pytest.approx(3.499999 / 5), 3 / 5),
    ]


def test_rows_at_or_above_threshold_are_predicted_positive(scored):
    assert to_sorted_tuples(
        evaluation.threshold_metrics(scored, positive=2, steps=4)
    ) == [
        (0.0, 6, 3, 3 / 6, 1.0),
        (0.25, 5, 3, 3 / 5, 1.0),
        (0.5, 3, 2, 2 / 3, 2 / 3),
        (0.75, 1, 1, 1.0, 1 / 3),
    ]


def test_error_rates_are_computed_per_subgroup(scored):
    assert to_sorted_tuples(
        evaluation.subgroup_rates(scored, SMALL_SPEC.classes, ["a"], positive=2)
    ) == [
        ("a", 0.0, 2, 1, 1.0, 0.0, 1.0),
        ("a", 1.0, 4, 2, 0.5, 0.5, 0.5),
    ]


def test_kappa_corrects_for_chance_agreement(spark):
    values = [(0, 1.0), (1, 1.0), (2, 15.0), (3, 30.0), (3, 30.0)]
    df = table(spark, [(key, 0, 0.0, 1.0, c) for key, c in values], TYPED_SCHEMA)
    models = [make_stump(10.0, model_id=1), make_stump(20.0, model_id=2)]
    chance_agreement = 2 / 4 * 3 / 4 + 2 / 4 * 1 / 4
    kappa = (3 / 4 - chance_agreement) / (1 - chance_agreement)
    assert to_sorted_tuples(comparison.pairwise_agreement(df, models, ["row_id"])) == [
        (1, 2, 4, 3, kappa)
    ]


def test_each_file_is_scored_using_its_own_header(spark):
    files = [
        ["Y,A,B,C", "0,0,1,5", "0,0,1,50", "2,0,1,50", "2,0,1,"],
        ["C,B,A,Y", "5,1,0,1"],
    ]
    numbered_lines = [
        (file_id, *line)
        for file_id, lines in enumerate(files)
        for line in enumerate(lines, 1)
    ]
    lines = table(
        spark, numbered_lines, "file_id bigint, line_no bigint, line_text string"
    )
    raw_df = deliveries.map_columns_by_header(
        lines, deliveries.extract_headers(lines), SMALL_SPEC
    )
    scored_df = score(cleaning.get_trainable_rows(raw_df, SMALL_SPEC), make_stump())
    assert to_sorted_tuples(
        evaluation.group_scores(scored_df, SMALL_SPEC.classes, "file_id")
    ) == [
        pytest.approx((0, 3, 2 / 3, 2 / 3, 0, 2 / 3 * 4 / 5)),
        (1, 1, 0.0, 0.0, 1, 1.0),
    ]


def test_explain_attributes_probability_change_to_split_feature(spark):
    df = table(spark, [(7, 0, 0.0, 1.0, float("inf"))], TYPED_SCHEMA)
    assert to_sorted_tuples(inspection.explain(df, [make_stump(model_id=1)])) == [
        (1, 7, 2, 3 / 4, 3 / 8, 0.0, 0.0, 3 / 4 - 3 / 8)
    ]


@pytest.mark.parametrize("few_values", [256, 0])
def test_spearman_averages_tied_ranks_and_is_robust_to_outliers(
    spark, configure, few_values
):
    configure(BROADCAST_BYTES_SETTING, 0)
    values = [(1e12 + a, b, 0.1) for a, b in [(0, 1.0), (0, 2.0), (1, 3.0), (3, 1e300)]]
    df = table(spark, values, "a double, b double, c double")
    assert to_sorted_tuples(correlations(df, ["a", "b", "c"], few_values)) == [
        (
            "a",
            "b",
            4,
            pytest.approx(2 / (6 * 0.75) ** 0.5),
            pytest.approx(4.5 / (4.5 * 5) ** 0.5),
        ),
        ("a", "c", 4, None, None),
        ("b", "c", 4, None, None),
    ]
