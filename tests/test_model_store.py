from dataclasses import replace

import pytest

from rowcast.jobs.rank import rank_saved_models
from rowcast.jobs.score import score_table
from rowcast.model import FOREST
from rowcast.sources import model_store
from rowcast.sources.model_store import (
    ModelNotFoundError,
    load_latest_model,
    save_model,
)
from tests.builders import RAW_SCHEMA, SMALL_SPEC, make_stump, table, make_trees
from tests.comparisons import to_sorted_tuples


def test_save_replaces_served_model(spark, path):
    first, second = (
        save_model(spark, make_stump(threshold), path("model"))
        for threshold in (1.0, 2.0)
    )
    latest = load_latest_model(spark, path("model"), SMALL_SPEC)
    assert (first.model_id, second.model_id, latest.model_id) == (1, 2, 2)
    assert (latest.classifier.threshold[0], latest.scaling) == (2.0, second.scaling)


def test_interrupted_save_preserves_previous_model(spark, path, monkeypatch):
    def raise_interrupt(_):
        raise KeyboardInterrupt

    save_model(spark, make_stump(1.0), path("model"))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(model_store, "_catalogue_columns", raise_interrupt)
        save_model(spark, make_stump(2.0), path("model"))
    assert (
        load_latest_model(spark, path("model"), SMALL_SPEC).classifier.threshold[0]
        == 1.0
    )
    save_model(spark, make_stump(3.0), path("model"))
    assert (
        load_latest_model(spark, path("model"), SMALL_SPEC).classifier.threshold[0]
        == 3.0
    )


def test_missing_model_error_includes_path_or_family(spark, path, stump_dir):
    with pytest.raises(ModelNotFoundError, match="no saved model in .*nowhere"):
        load_latest_model(spark, path("nowhere"), SMALL_SPEC)
    with pytest.raises(ModelNotFoundError, match="no saved RandomForest"):
        load_latest_model(spark, stump_dir, SMALL_SPEC, FOREST)


def test_load_rejects_mismatched_feature_spec(spark, stump_dir):
    with pytest.raises(ValueError, match="another feature specification"):
        load_latest_model(
            spark, stump_dir, replace(SMALL_SPEC, binary=("B",), ordinal=("A",))
        )


def test_oversized_model_raises_instead_of_truncating(spark, stump_dir, monkeypatch):
    monkeypatch.setattr(model_store, "MAX_ROWS", 2)
    with pytest.raises(ValueError, match="more than 2 rows"):
        load_latest_model(spark, stump_dir, SMALL_SPEC)


def test_oversized_history_raises(spark, path, monkeypatch):
    for threshold in (1.0, 2.0):
        save_model(spark, make_stump(threshold), path("model"))
    monkeypatch.setattr(model_store, "MAX_ROWS", 5)
    with pytest.raises(ValueError, match="more than 5 rows in all"):
        model_store.load_history(spark, path("model"), SMALL_SPEC)


def test_trees_with_missing_nodes_or_cycles_are_rejected():
    with pytest.raises(ValueError, match="missing"):
        make_trees((0, 0, 1, 0.5, 1, 2, (1, 1, 1)), (0, 1, -1, 0.0, -1, -1, (1, 1, 1)))
    with pytest.raises(ValueError, match="leads back"):
        make_trees((0, 0, 1, 0.5, 0, 0, (1, 1, 1))).ancestry()


def test_ranking_includes_previous_model_versions(spark, path):
    first_model = save_model(spark, make_stump(10.0), path("model"))
    save_model(spark, first_model, path("model"))
    save_model(spark, make_stump(99.0), path("model"))
    labelled_rows = [("x", 0, 0, 1, 5), ("y", 2, 0, 1, 50), ("7", 2, 0, 1, 50)]
    df = table(spark, labelled_rows, "row_id string, y int, a int, b int, c int")
    leaderboard_df = rank_saved_models(
        spark, df, path("model"), path("report"), spec=SMALL_SPEC
    )
    assert to_sorted_tuples(leaderboard_df.select("place", "model_id", "is_best")) == [
        (1, 1, True),
        (2, 3, False),
    ]
    [report] = spark.read.json(path("report"), multiLine=True).collect()
    assert (report.winner.model_id, report.winner.overall_f1) == (1, 1.0)


@pytest.mark.parametrize("job", [score_table, rank_saved_models])
def test_output_cannot_overwrite_model_directory(spark, path, job):
    with pytest.raises(ValueError, match="must lie outside"):
        job(
            spark,
            table(spark, [], RAW_SCHEMA),
            path("work/model"),
            path("work"),
            spec=SMALL_SPEC,
        )


def test_rescoring_overwrites_output_table(spark, path, stump_dir):
    df = table(
        spark, [(1, "junk", "0", "1", "inf"), (2, "0", "0", "1", "")], RAW_SCHEMA
    )
    for _ in range(2):
        assert score_table(spark, df, stump_dir, path("scored"), SMALL_SPEC) == 1
    assert to_sorted_tuples(spark.read.parquet(path("scored"))) == [
        (1, 1, 2, 0, 0.25, 0.75, 2)
    ]
