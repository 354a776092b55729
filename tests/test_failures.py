"""Test that jobs produce the same results after task failures and loss of cached blocks."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import TaskContext

from rowcast.distributed.workspace import checkpoint_rows, get_shared_dir
from rowcast.jobs.publish import publish_table
from rowcast.jobs.split import split_dataset
from rowcast.model import FOREST
from rowcast.sources.csv_files import read_csv
from rowcast.sources.topics import FolderTopic
from rowcast.training.fitting import fit_model, held_for_fitting
from tests.builders import SMALL_SPEC, TYPED_SCHEMA, make_training_rows, table
from tests.comparisons import to_sorted_tuples


@pytest.fixture
def rows(spark):
    return (
        table(spark, make_training_rows(300), TYPED_SCHEMA)
        .selectExpr("*", "label AS y")
        .coalesce(2)
    )


def inject_task_failures(df):
    """Return the same data, with each task failing its first attempt after emitting all rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")

    return df.mapInArrow(fail_once, df.schema)


def test_split_is_deterministic_across_task_retries(spark, rows, path):
    def run_split(source_df):
        report = split_dataset(
            spark, source_df, path("offline"), path("online"), spec=SMALL_SPEC
        )
        return (
            report.n_offline,
            report.n_online,
            to_sorted_tuples(read_csv(spark, path("online"))),
        )

    assert run_split(inject_task_failures(rows)) == run_split(rows)


def test_retries_publish_and_count_each_row_exactly_once(spark, rows, path):
    topic = FolderTopic(path("topic"))
    source_df = inject_task_failures(rows.drop("row_id"))
    report = publish_table(
        spark, source_df, topic, path("rejected"), spec=SMALL_SPEC, keyed=True
    )
    keys = [row.msg_key for row in topic.read(spark).collect()]
    assert report.n_sent == len(keys) == len(set(keys)) == 300


def test_forest_fit_is_deterministic_after_cache_eviction(rows):
    with held_for_fitting(inject_task_failures(rows), SMALL_SPEC) as cached_df:
        model_before = fit_model(cached_df, SMALL_SPEC, FOREST, {"numTrees": 3})
        cached_df.unpersist(blocking=True)
        model_after = fit_model(cached_df, SMALL_SPEC, FOREST, {"numTrees": 3})
    np.testing.assert_equal(
        model_before.classifier.counts, model_after.classifier.counts
    )


def test_checkpoints_use_configured_directory(spark, rows):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert (
        get_shared_dir(spark) == checkpoint_dir
        and checkpoint_dir in spark.sparkContext.getCheckpointDir()
    )
    assert b"ReliableCheckpointRDD" in checkpoint_rows(rows).rdd.toDebugString()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
