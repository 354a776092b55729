import json
import shutil
import threading
import uuid
from pathlib import Path

import pytest

from rowcast.jobs.publish import TableReport, publish_files, publish_table
from rowcast.jobs.round_trip import run_round_trip, run_smoke_test
from rowcast.sources.topics import FolderTopic
from tests.builders import (
    RAW_SCHEMA,
    SMALL_SPEC,
    make_body,
    make_messages,
    make_record,
    table,
)
from tests.comparisons import to_sorted_tuples

ROWS = [
    (10, "junk", "1", "2", "30"),
    (2, "0", "1", "", "3"),
    (1, "0", "1", "two", "3"),
    (9, "0", "0", "2", "3"),
]
FILES = {
    "whole.csv": "C,Y,B,A\n1,junk,2,3\n1,junk,2,3\n4,0,,6\n",
    "stops.csv": "A,B,C\n7,8,9\n7,eight,9\n7,8,10\n",
    "refused.csv": "a,B\n1,2\n",
}


@pytest.fixture
def topic(path):
    return FolderTopic(path("topic"))


@pytest.fixture
def delivery(tmp_path) -> str:
    (tmp_path / "in").mkdir()
    for name, text in FILES.items():
        (tmp_path / "in" / name).write_text(text)
    return str(tmp_path / "in")


def test_publish_table_quarantines_invalid_rows_and_sends_missing_values_as_null(
    spark, topic, path
):
    df = table(spark, ROWS, RAW_SCHEMA)
    report = publish_table(
        spark, df, topic, path("rejected"), spec=SMALL_SPEC, keyed=True
    )
    assert report == TableReport(n_sent=3, n_rejected=1)
    bodies_by_key = {
        row.msg_key: json.loads(row.msg_value) for row in topic.read(spark).collect()
    }
    assert bodies_by_key[b"2"] == {
        "A": 1,
        "B": None,
        "C": 3,
    } and bodies_by_key.keys() == {b"2", b"9", b"10"}
    assert to_sorted_tuples(spark.read.parquet(path("rejected"))) == [(*ROWS[2], "b")]


@pytest.mark.parametrize("without", ["nothing", "row_id"])
def test_messages_have_no_key_by_default(spark, topic, path, without):
    publish_table(
        spark,
        table(spark, ROWS, RAW_SCHEMA).drop(without),
        topic,
        path("rejected"),
        spec=SMALL_SPEC,
    )
    assert [row.msg_key for row in topic.read(spark).collect()] == [None] * 3


@pytest.mark.parametrize(("limit", "keys"), [(0, []), (2, [b"2", b"9"])])
def test_publish_table_limit_selects_lowest_keys(spark, topic, path, limit, keys):
    df = table(spark, ROWS, RAW_SCHEMA).selectExpr(
        "string(row_id) AS row_id", "a", "b", "c"
    )
    report = publish_table(
        spark, df, topic, path("rejected"), limit, SMALL_SPEC, keyed=True
    )
    assert report.n_sent == limit
    assert sorted(row.msg_key for row in topic.read(spark).collect()) == keys


def test_missing_columns_raise_before_publishing(spark, topic, path):
    df = table(spark, ROWS, RAW_SCHEMA).drop("a", "c")
    with pytest.raises(ValueError, match="lacks these columns: A, C"):
        publish_table(spark, df, topic, path("rejected"), spec=SMALL_SPEC)
    assert not Path(topic.path).exists()


def test_quarantine_cannot_overwrite_topic(spark, topic):
    with pytest.raises(ValueError, match="must lie outside"):
        publish_table(
            spark, table(spark, ROWS, RAW_SCHEMA), topic, topic.path, spec=SMALL_SPEC
        )


def test_publish_files_stops_each_file_at_first_invalid_line(
    spark, delivery, topic, caplog
):
    report = publish_files(spark, delivery, topic, spec=SMALL_SPEC)
    results_by_file = {
        Path(file.file_path).name: (file.missing_features, file.stopped_at)
        for file in report.files.collect()
    }
    assert results_by_file == {
        "whole.csv": ("", None),
        "stops.csv": ("", 3),
        "refused.csv": ("A,C", None),
    }
    assert (
        "stops.csv stopped at line 3" in caplog.text and "it lacks A,C" in caplog.text
    )
    assert (report.n_sent, report.n_refused, report.n_stopped) == (4, 1, 1)
    assert to_sorted_tuples(topic.read(spark).select("msg_key", "msg_value")) == [
        (None, b'{"A":3.0,"B":2.0,"C":1.0}'),
        (None, b'{"A":3.0,"B":2.0,"C":1.0}'),
        (None, b'{"A":6.0,"B":null,"C":4.0}'),
        (None, b'{"A":7.0,"B":8.0,"C":9.0}'),
    ]


@pytest.mark.parametrize("limit", [0, 3])
def test_publish_files_respects_limit(spark, delivery, topic, limit):
    assert publish_files(spark, delivery, topic, limit, SMALL_SPEC).n_sent == limit
    assert topic.read(spark).count() == limit


def test_smoke_test_traces_first_csv_rows(spark, topic, path, stump_dir):
    Path(path("rows.csv")).write_text("A,B,C\n0,1,50\n0,x,50\n0,,50\n0,1,5\n0,1,50\n")
    job_args = (
        path("rows.csv"),
        topic,
        FolderTopic(path("answers")),
        stump_dir,
        path("checkpoint"),
    )
    assert run_smoke_test(spark, *job_args, limit=0, spec=SMALL_SPEC).collect() == []
    for _ in range(2):
        result_df = run_smoke_test(spark, *job_args, limit=3, spec=SMALL_SPEC)
        assert to_sorted_tuples(result_df) == [
            (1, 1, True, 2),
            (3, 2, False, None),
            (4, 3, True, 0),
        ]


def test_smoke_test_terminates_on_busy_topic_and_scores_only_its_own_messages(
    spark, topic, path, stump_dir
):
    topic.publish(make_messages(spark, make_record(0, make_body(11))))
    (message_file,) = Path(topic.path).glob("*.parquet")
    # This backlog file is deliberately corrupted so that reading it would fail the test.
    Path(topic.path, "backlog.parquet").write_text("not Parquet")
    stop_event = threading.Event()

    def produce_messages() -> None:
        while not stop_event.wait(0.03):
            shutil.copy(message_file, path("next"))
            Path(path("next")).rename(message_file.with_stem(uuid.uuid4().hex))

    producer = threading.Thread(target=produce_messages)
    producer.start()
    output_topic = FolderTopic(path("answers"))
    df = table(spark, ROWS[:1], RAW_SCHEMA)
    try:
        result_df = run_smoke_test(
            spark,
            df,
            topic,
            output_topic,
            stump_dir,
            path("checkpoint"),
            spec=SMALL_SPEC,
        )
    finally:
        stop_event.set()
        producer.join()
    assert to_sorted_tuples(result_df) == [(10, 1, True, 2)]
    assert output_topic.read(spark).count() == 1


def test_round_trip_matches_predictions_to_inputs_without_copying_features(
    spark, topic, path, stump_dir
):
    output_topic = FolderTopic(path("answers"))
    df = table(spark, ROWS, RAW_SCHEMA)
    result_df = run_round_trip(
        spark, df, topic, output_topic, stump_dir, path("checkpoint"), spec=SMALL_SPEC
    )
    assert to_sorted_tuples(result_df) == [
        (2, False, None),
        (9, True, 0),
        (10, True, 2),
    ]
    has_features = """contains(string(msg_value), '"C":')"""
    assert output_topic.read(spark).filter(has_features).count() == 2
    assert spark.read.parquet(*result_df.inputFiles()).filter(has_features).isEmpty()
