from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rowcast.distributed.joins import BROADCAST_BYTES_SETTING
from rowcast.sources import staging, storage
from rowcast.sources.batch_log import BatchLog
from tests.builders import table
from tests.comparisons import to_sorted_tuples, get_physical_plan


@pytest.fixture
def log(spark, path) -> BatchLog:
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return BatchLog(spark, path("log"), sum_by_key, fan_in=2)


@pytest.fixture
def batch(spark):
    return lambda key: table(spark, [(key, 1), (-1, 1)], "key bigint, n bigint")


def test_compaction_limits_active_segments_and_preserves_history(log, batch):
    for index in range(5):
        log.commit(batch(index), 10 * index)
    assert to_sorted_tuples(log.read()) == [
        (-1, 5),
        *((index, 1) for index in range(5)),
    ]
    assert len({Path(file).parent for file in log.read().inputFiles()}) == 2
    assert to_sorted_tuples(log.read(as_of=19)) == [(-1, 2), (0, 1), (1, 1)]
    assert log.read(as_of=-1) is None


def test_crash_before_manifest_write_leaves_log_unchanged(log, batch, monkeypatch):
    def simulate_crash(*_):
        raise KeyboardInterrupt

    log.commit(batch(0), 0)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage, "publish_bytes", simulate_crash)
        log.commit(batch(1), 1)
    assert to_sorted_tuples(log.read()) == [(-1, 1), (0, 1)]
    assert [log.commit(batch(1), 1) for _ in range(2)] == [True, False]
    assert to_sorted_tuples(log.read()) == [(-1, 2), (0, 1), (1, 1)]


def test_commit_from_another_writer_is_rejected_not_treated_as_replay(log, batch):
    log.commit(batch(0), 0, writer="first")
    with pytest.raises(ValueError, match="belongs to writer 'first'"):
        log.commit(batch(1), 0, writer="second")


def test_scratch_tables_are_deleted_on_context_exit(spark, batch):
    with staging.scratch(spark, "test") as staging_area:
        staged_df, total = staging_area.measured(batch(7), F.sum("key"))
        assert (staged_df.count(), total) == (2, 6)
    assert staging_area.folder.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert not storage.exists(spark, staging_area.folder)


@pytest.mark.parametrize(
    ("limit", "join"), [(1000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_join_side_is_broadcast_only_within_size_threshold(
    spark, batch, configure, limit, join
):
    configure(BROADCAST_BYTES_SETTING, limit)
    right_df = staging.create_persistent_staging(spark, "test").join_side(batch(1))
    assert join in get_physical_plan(batch(2).join(right_df, "key"))
