import csv
import math
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rowcast import HEALTH_SURVEY
from rowcast.distributed import joins
from rowcast.functions.draws import uniform_draw
from rowcast.jobs.split import split_dataset
from rowcast.operators import splits
from rowcast.plans import splits as queries
from rowcast.plans.preparation import PREPARE_TRAINING_TABLE_SQL
from tests.builders import SMALL_SPEC, table
from tests.comparisons import to_pandas, to_sorted_tuples, run_sql


def get_expected_online_ids(
    df, spec, group_col=None, fraction=Fraction(1, 5)
) -> set[int]:
    """Compute the online row IDs by brute force: sort each stratum by random draw and take its quota."""
    draws_df = splits.with_stratum(df, spec).select(
        group_col or F.lit(0),
        "stratum",
        uniform_draw("row_id", "stratified", 42),
        "row_id",
    )
    groups = defaultdict(lambda: defaultdict(list))
    for group, stratum, *sort_key in draws_df.collect():
        groups[group][stratum is None, stratum or 0].append(sort_key)
    online_ids = set()
    for strata in groups.values():
        n_rows = sum(map(len, strata.values()))
        n_online = math.ceil(n_rows * fraction)
        exact_quotas = {
            label: Fraction(n_online * len(strata[label]), n_rows)
            for label in sorted(strata)
        }
        n_unallocated = n_online - sum(map(math.floor, exact_quotas.values()))
        rounded_up_labels = sorted(
            exact_quotas, key=lambda label: -(exact_quotas[label] % 1)
        )[:n_unallocated]
        for label, sort_keys in strata.items():
            quota = math.floor(exact_quotas[label]) + (label in rounded_up_labels)
            online_ids.update(row_id for _, row_id in sorted(sort_keys)[:quota])
    return online_ids


def get_online_ids(split_df, n_rows: int, split_col: str = "split") -> set[int]:
    split_pdf = to_pandas(split_df.select("row_id", split_col))
    assert len(split_pdf) == split_pdf["row_id"].nunique() == n_rows
    return set(split_pdf["row_id"][split_pdf[split_col] == "online"])


@pytest.fixture
def odd_rows(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/survey_rows.parquet")


def test_quotas_are_allocated_by_largest_remainder(spark):
    df = table(spark, [("0",)] * 15 + [("1",)] * 2 + [("2.0",)] * 4, "y string")
    assert to_sorted_tuples(splits.stratum_quotas(df, SMALL_SPEC)) == [
        (0, 15, 4),
        (1, 2, 0),
        (2, 4, 1),
    ]


def test_remainder_ties_are_broken_by_ascending_label_with_nulls_last(spark):
    df = table(spark, [("junk",), ("2",), ("-1",)], "y string")
    quotas = splits.stratum_quotas(df, SMALL_SPEC, fraction=0.5)
    assert to_sorted_tuples(quotas) == [(None, 1, 0), (-1, 1, 1), (2, 1, 1)]


@pytest.mark.parametrize("fraction", ["0", "0.07", "1"])
def test_stratified_split_is_exact_for_any_fraction(odd_rows, fraction):
    split_df = splits.stratified_split(odd_rows, HEALTH_SURVEY, float(fraction))
    expected = get_expected_online_ids(
        odd_rows, HEALTH_SURVEY, fraction=Fraction(fraction)
    )
    assert get_online_ids(split_df, odd_rows.count()) == expected


@pytest.mark.parametrize("margin", [4.0, 0.02])
def test_large_strata_are_split_exactly_even_if_margin_is_too_narrow(spark, margin):
    df = spark.range(20_000).selectExpr("id AS row_id", "least(id % 9, 2) AS y")
    quotas = splits.stratum_quotas(df, SMALL_SPEC)
    split_df = splits.split_by_quotas(
        df.repartition(5), SMALL_SPEC, quotas, margin=margin
    )
    assert get_online_ids(split_df, 20_000) == get_expected_online_ids(df, SMALL_SPEC)


@pytest.mark.parametrize("broadcast_bytes", [10**7, 0])
def test_each_site_is_split_independently(
    spark, odd_dir, odd_rows, configure, broadcast_bytes
):
    configure(joins.BROADCAST_BYTES_SETTING, broadcast_bytes)
    configure(joins.ROWS_PER_TASK_SETTING, 30)
    online_ids = get_online_ids(
        queries.stratified_split_by_site(spark, odd_dir), odd_rows.count()
    )
    assert online_ids == get_expected_online_ids(odd_rows, HEALTH_SURVEY, "site_id")


def test_split_job_output_matches_expected_split(spark, odd_dir, odd_rows):
    online_ids = get_online_ids(queries.split_job(spark, odd_dir), odd_rows.count())
    assert online_ids == get_expected_online_ids(odd_rows, HEALTH_SURVEY)


def test_splitting_csv_without_key_preserves_raw_values(spark, path):
    header = ["note", "C", "Y", "A", "B"]
    rows = [
        ['same, "answers"', " 1", label, "", "x"] for label in ["0"] * 16 + ["2.0"] * 4
    ]
    with open(path("raw.csv"), "w", newline="") as file:
        csv.writer(file).writerows([header, *rows])
    for _ in range(2):
        report = split_dataset(
            spark, path("raw.csv"), path("off"), path("on"), 0.25, spec=SMALL_SPEC
        )

    def read_output_rows(output_dir: str) -> list[list[str]]:
        contents = [file.read_text() for file in Path(output_dir).glob("*.csv")]
        parsed_files = [list(csv.reader(text.splitlines())) for text in contents]
        assert all(lines[0] == header for lines in parsed_files)
        return sorted(line for lines in parsed_files for line in lines[1:])

    assert (report.n_rows, report.n_offline, report.n_online) == (20, 15, 5)
    assert [(row.label, row.n_online) for row in report.classes.collect()] == [
        (0, 4),
        (2, 1),
    ]
    assert read_output_rows(path("on")) == rows[:4] + rows[-1:]
    assert read_output_rows(path("off")) == rows[4:-1]


@pytest.mark.parametrize("key", ["id % 3", "CAST(NULL AS bigint)"])
def test_duplicate_or_null_keys_fail_before_writing_output(spark, path, key):
    df = spark.range(1000).selectExpr(f"{key} AS row_id", "0 AS y")
    with pytest.raises(ValueError, match="row_id is null or repeats"):
        split_dataset(spark, df, path("off"), path("on"), spec=SMALL_SPEC)
    assert not Path(path("off")).exists() and not Path(path("on")).exists()


def test_holdout_depends_only_on_key_and_seed(spark):
    def get_holdout_ids(df, seed):
        return {
            int(row.id)
            for row in df.where(splits.in_holdout("id", seed=seed)).collect()
        }

    df = spark.range(10_000)
    holdout_ids = get_holdout_ids(df, 42)
    assert (
        get_holdout_ids(df.repartition(3).selectExpr("string(id) AS id"), 42)
        == holdout_ids
    )
    assert abs(len(holdout_ids) - 2_000) <= 200
    assert abs(len(get_holdout_ids(df, 43) & holdout_ids) - 400) <= 100


def test_holdout_contains_about_a_fifth_of_each_class(spark, larger_sample_dir):
    split_pdf = to_pandas(queries.holdout_split(spark, larger_sample_dir))
    complete_rows = run_sql(larger_sample_dir, PREPARE_TRAINING_TABLE_SQL)
    assert sorted(split_pdf["row_id"]) == sorted(complete_rows["row_id"].to_pylist())
    for _, assignments in split_pdf.groupby("label")["split"]:
        assert (
            abs((assignments == "holdout").sum() - len(assignments) / 5)
            <= 2 * math.sqrt(len(assignments)) + 3
        )


def test_each_row_has_one_role_and_random_draws_are_independent(spark, sample_dir):
    df = spark.read.parquet(f"{sample_dir}/survey_rows.parquet")
    roles_df = queries.nested_fold_assignment(spark, sample_dir)
    assert get_online_ids(roles_df, df.count(), "row_role") == get_expected_online_ids(
        df, HEALTH_SURVEY
    )

    roles_pdf = to_pandas(roles_df)
    complete_ids = run_sql(sample_dir, PREPARE_TRAINING_TABLE_SQL)["row_id"].to_pylist()
    assert roles_pdf["complete"].equals(roles_pdf["row_id"].isin(complete_ids))
    offline_pdf = roles_pdf[roles_pdf["row_role"] != "online"]
    assert (offline_pdf["row_role"] == "dropped").equals(~offline_pdf["complete"])
    assert (roles_pdf["row_role"] == "train").equals(roles_pdf["fold"].notna())
    role_counts = Counter(offline_pdf["row_role"])
    n_complete = offline_pdf["complete"].sum()
    assert abs(role_counts["holdout"] - n_complete / 5) <= 2 * math.sqrt(n_complete)
    for fold in range(3):
        assert abs(
            (roles_pdf["fold"] == fold).sum() - role_counts["train"] / 3
        ) <= 2 * math.sqrt(n_complete)


def test_invalid_fraction_and_fold_count_are_rejected(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.in_holdout("id", 1.5)
    with pytest.raises(ValueError, match="at least two folds"):
        splits.random_fold("id", 1)
