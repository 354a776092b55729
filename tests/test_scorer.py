import os
import time
from functools import partial
from pathlib import Path

import pytest

from rowcast.jobs.score import read_traces, start_scorer
from rowcast.sources.model_store import ModelNotFoundError, save_model
from rowcast.sources.topics import FolderTopic
from rowcast.streaming.lifecycle import await_termination, running
from tests.builders import (
    SMALL_SPEC,
    make_body,
    delete_last_commit,
    make_messages,
    make_record,
    make_stump,
)
from tests.comparisons import to_sorted_tuples


class ScorerHarness:
    """Test harness for a streaming scorer with isolated topics, model directory and checkpoint."""

    def __init__(self, spark, path):
        self.spark = spark
        self.model_dir = path("model")
        self.checkpoint = path("checkpoint")
        self.source = FolderTopic(path("requests"))
        self.sink = FolderTopic(path("answers"))
        scorer_args = (
            spark,
            self.source,
            self.sink,
            self.model_dir,
            self.checkpoint,
            SMALL_SPEC,
        )
        self.start = partial(start_scorer, *scorer_args, trace=True)

    def send(self, *offsets: int) -> None:
        self.source.publish(
            make_messages(
                self.spark, *(make_record(offset, make_body(11)) for offset in offsets)
            )
        )

    def catch_up(self, **scorer_kwargs) -> None:
        await_termination(self.start(bounded=True, **scorer_kwargs))

    def answered(self) -> list[int]:
        return sorted(
            row.msg_offset for row in read_traces(self.spark, self.sink).collect()
        )


@pytest.fixture
def deployment(spark, path) -> ScorerHarness:
    save_model(spark, make_stump(), path("model"))
    return ScorerHarness(spark, path)


def test_scorer_does_not_start_without_model(spark, path):
    with pytest.raises(ModelNotFoundError, match="train one first"):
        ScorerHarness(spark, path).start()
    assert not spark.streams.active


def test_output_has_no_key_and_invalid_messages_are_counted(spark, deployment, caplog):
    caplog.set_level("INFO", "rowcast")
    bodies = [make_body(11), make_body(None), b"junk made up for the test"]
    deployment.source.publish(
        make_messages(spark, *(make_record(*pair) for pair in enumerate(bodies)))
    )
    deployment.catch_up(first_start="earliest", trace=False)
    assert [row.msg_key for row in deployment.sink.read(spark).collect()] == [None]
    assert "{'n_received': 3, 'n_scored': 1}" in caplog.text


def test_output_is_exactly_once_across_restarts_and_crashes(deployment):
    deployment.send(0, 1, 1)
    deployment.catch_up(first_start="earliest")
    delete_last_commit(deployment.checkpoint)
    deployment.send(1, 2)
    for _ in range(2):
        deployment.catch_up()
        assert deployment.answered() == [0, 1, 1, 1, 2]


def test_file_with_old_modification_time_is_scored_once(deployment):
    deployment.send(0)
    deployment.catch_up(first_start="latest")
    existing_files = set(Path(deployment.source.path).iterdir())
    deployment.send(1)
    month_ago = time.time() - 30 * 86_400
    for file in set(Path(deployment.source.path).iterdir()) - existing_files:
        os.utime(file, (month_ago, month_ago))
    for _ in range(2):
        deployment.catch_up()
        assert deployment.answered() == [1]


@pytest.mark.parametrize("backlog", [[], [0, 1]])
def test_backlog_is_skipped_only_on_first_start(deployment, backlog):
    if backlog:
        deployment.send(*backlog)
    deployment.catch_up(first_start="latest")
    deployment.send(2, 3)
    deployment.catch_up(first_start="latest")
    assert deployment.answered() == [2, 3]


@pytest.mark.parametrize(
    ("first_start", "answered"), [("earliest", [0, 1, 2, 3]), ("latest", [3])]
)
def test_multi_batch_backlog_is_fully_processed_or_fully_skipped(
    deployment, first_start, answered
):
    deployment.source.options["maxBytesPerTrigger"] = "1"
    for offset in range(3):
        deployment.send(offset)
    deployment.catch_up(first_start=first_start)
    deployment.send(3)
    deployment.catch_up()
    assert deployment.answered() == answered


def test_new_model_takes_effect_after_restart(spark, deployment):
    with running(deployment.start()):
        save_model(spark, make_stump(threshold=20.0), deployment.model_dir)
        deployment.send(0)
    deployment.send(1)
    deployment.catch_up()
    traces_df = read_traces(spark, deployment.sink).select(
        "msg_offset", "model_id", "prediction"
    )
    assert to_sorted_tuples(traces_df) == [(0, 1, 2), (1, 2, 0)]
