"""End-to-end deployment checks that trace published rows through a live scorer."""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rowcast.distributed.execution import run_concurrently
from rowcast.distributed.workspace import new_work_dir
from rowcast.jobs.publish import key_order, send_rows
from rowcast.jobs.score import decode_traces, start_scorer
from rowcast.operators.cleaning import require_columns
from rowcast.operators.messages import without_features
from rowcast.sources import tables
from rowcast.sources.topics import FolderTopic, Topic
from rowcast.spec import HEALTH_SURVEY, FeatureSpec
from rowcast.streaming.lifecycle import await_termination, start_on_topic

SMOKE_TEST_ROWS = 20


def run_round_trip(
    spark: SparkSession,
    source: tables.Rows,
    input_topic: Topic,
    output_topic: Topic,
    model_dir: str,
    checkpoint: str,
    limit: int | None = None,
    spec: FeatureSpec = HEALTH_SURVEY,
) -> DataFrame:
    """Start a scorer at the latest input offsets, publish rows, and match them to predictions.

    Returns the key of every row that reached the input topic, whether it was `scored`, and its
    `prediction`.

    The topics may carry other traffic. Both are read from their end offsets as of the start of this
    run, the scorer only processes messages whose key contains this run's prefix, and every wait is
    bounded by a previously recorded end offset.
    """
    input_df = tables.read_keyed_rows(spark, source, spec)
    require_columns(input_df, spec)
    run_id = uuid.uuid4().hex
    key_prefix = f"{run_id}:"
    if not output_topic.folders:
        # Only folder sinks are tied to one checkpoint. A new one starts at the latest offsets.
        checkpoint = f"{checkpoint}/{run_id}"
    is_current_run = F.col("msg_key").cast("string").contains(key_prefix)
    scorer_args = spark, input_topic, output_topic, model_dir, checkpoint, spec
    start_bounded_scorer = partial(start_scorer, *scorer_args, trace=True, bounded=True)

    await_termination(start_bounded_scorer(only=F.expr(input_topic.no_message)))
    pollers = [
        _make_topic_poller(
            spark, input_topic, is_current_run, body=F.lit(None).cast("binary")
        ),
        _make_topic_poller(
            spark, output_topic, is_current_run, body=without_features()
        ),
    ]
    run_concurrently(spark, pollers)
    send_rows(input_df, input_topic, spec, limit, key_prefix=key_prefix)
    await_termination(start_bounded_scorer(only=is_current_run))
    requests_df, outputs_df = run_concurrently(spark, pollers)

    def filter_current_run(messages_df: DataFrame, key: Column) -> DataFrame:
        row_key = F.substr(key, F.lit(len(key_prefix) + 1)).try_cast(
            tables.key_type(input_df, spec)
        )
        return messages_df.filter(key.startswith(key_prefix)).withColumn(
            spec.key, row_key
        )

    sent_df = filter_current_run(requests_df, F.col("msg_key").cast("string")).select(
        spec.key
    )
    predictions_df = filter_current_run(decode_traces(outputs_df), F.col("input_key"))
    # The broker may hold duplicate messages, so union and aggregate by key instead of joining.
    return (
        sent_df.unionByName(
            predictions_df.select(spec.key, "prediction"), allowMissingColumns=True
        )
        .groupBy(spec.key)
        .agg(
            (F.count("prediction") > 0).alias("scored"),
            F.min("prediction").alias("prediction"),
        )
    )


def _make_topic_poller(
    spark: SparkSession, topic: Topic, predicate: Column, body: Column
) -> Callable[[], DataFrame]:
    """Build a poller that returns all messages matching `predicate` received since its first call.

    Messages are copied with their value replaced by `body`, so only the required part is stored.
    """
    work_dir = new_work_dir(spark, "tap")
    mirror_topic = FolderTopic(f"{work_dir}/messages")

    def build_writer(messages_df: DataFrame) -> DataStreamWriter:
        return mirror_topic.stream_writer(
            messages_df.filter(predicate).withColumn("msg_value", body)
        )

    def poll() -> DataFrame:
        query_args = spark, topic, build_writer, f"{work_dir}/checkpoint"
        await_termination(start_on_topic(*query_args, skip_backlog=True, bounded=True))
        return mirror_topic.read(spark)

    return poll


def run_smoke_test(
    spark: SparkSession,
    source: tables.Rows,
    input_topic: Topic,
    output_topic: Topic,
    model_dir: str,
    checkpoint: str,
    limit: int = SMOKE_TEST_ROWS,
    spec: FeatureSpec = HEALTH_SURVEY,
) -> DataFrame:
    """Call `run_round_trip` on the first `limit` publishable rows, numbered from 1 in `send_no`."""
    topics = input_topic, output_topic
    result_df = run_round_trip(
        spark, source, *topics, model_dir, checkpoint, limit, spec
    )
    send_no = F.row_number().over(Window.orderBy(*key_order(spec)))
    return result_df.select(spec.key, send_no.alias("send_no"), "scored", "prediction")
