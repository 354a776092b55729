import json
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel

from rowcast.cli import main
from rowcast.plans.catalogue import QUERIES
from tests.builders import SMALL_SPEC, make_training_rows


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Yield a CLI runner that uses `SMALL_SPEC` and expands `@name` to a path under `tmp_path`."""
    (tmp_path / "spec.json").write_text(SMALL_SPEC.to_json())

    def run_command(command: str, status: int = 0) -> str:
        args = f"{command} --spec @spec.json".split()
        assert main([arg.replace("@", f"{tmp_path}/") for arg in args]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    yield run_command
    spark.conf.unset("spark.sql.codegen.hugeMethodLimit")


def test_end_to_end_from_raw_csv_to_archived_predictions(spark, run, path):
    lines = [",".join(map(str, row[1:])) for row in make_training_rows(500)]
    Path(path("raw.csv")).write_text("\n".join(["Y,A,B,C", *lines]))
    Path(path("grids.json")).write_text('{"DecisionTree": {"maxDepth": [1, 4]}}')

    run("split @raw.csv @offline @online --report @classes")
    assert (
        spark.read.parquet(path("classes")).groupBy().sum("n_online").first()[0] == 100
    )
    report = json.loads(run("train @offline @model --folds 2 --grids @grids.json"))
    assert (report["n_rows"], report["winner"]["params"]) == (400, {"maxDepth": 4})
    run("score-stream @requests @answers @model @scorer --bounded")
    run("publish-files @online @requests")
    run("score-stream @requests @answers @model @scorer --bounded")
    assert spark.read.parquet(path("answers")).count() == 100

    n_distinct = (
        spark.read.parquet(path("answers")).select("msg_value").distinct().count()
    )
    load_report = json.loads(run("load-archive @answers @archive @unreadable"))
    assert load_report == {"n_predictions": n_distinct, "n_unreadable": 0}
    assert (
        spark.read.parquet(path("archive")).groupBy().sum("n_records").first()[0] == 100
    )
    assert json.loads(run("backfill @answers @model @backfill")) == {
        "n_rescored": n_distinct
    }
    assert json.loads(run("score-table @online @model @scored")) == {"n_scored": 100}
    assert "DecisionTree" in run("rank @online @model @ranking")

    run("land @requests @landed @lander --dead-letters @dead --bounded")
    run("track-predictions @requests @model @tracked @tracker --bounded")
    run("monitor drift @requests @drift @watcher --model @model --bounded")
    assert spark.read.parquet(path("landed")).count() == 100
    assert json.loads(run("snapshot predictions @tracked @copy")) == {"n_rows": 100}
    run("snapshot drift @drift @copy --model @model")
    assert spark.read.parquet(path("copy")).first().n_messages == 100

    run("export-model @model @exported")
    assert PipelineModel.load(path("exported")).stages[-1].depth == 4
    assert "promoted" in json.loads(run("retrain @raw.csv @model --grids @grids.json"))


def test_large_rejected_files_report_is_saved_without_truncation(
    spark, run, tmp_path, path
):
    (tmp_path / "in").mkdir()
    for index in range(150):
        (tmp_path / f"in/{index}.csv").write_text("A\n1\n")
    assert "150 files were refused" in run(
        "publish-files @in @topic --report @refused", status=1
    )
    assert (
        spark.read.parquet(path("refused")).filter("missing_features = 'B,C'").count()
        == 150
    )
    assert "exists already" in run("publish-files @in @topic --report @in", status=1)
    report_path = run("clean-files @in @clean").splitlines()[0].rpartition(" ")[2]
    assert spark.read.parquet(report_path).count() == 150


def test_user_errors_print_message_and_return_nonzero_status(run):
    assert "train one first" in run(
        "score-stream @in @out @nothing @checkpoint", status=1
    )
    assert "needs --model" in run("monitor classes @in @table @checkpoint", status=1)
    assert "does not exist" in run("prepare @absent.csv @table", status=1)


def test_query_prints_or_writes_results(spark, run, path, odd_dir):
    assert "physhlth" in run(f"query feature_moments {odd_dir}")
    assert json.loads(run(f"query feature_moments {odd_dir} --output @out")) == {
        "n_rows": 3
    }


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"{name}: " in help_text for name in QUERIES)
