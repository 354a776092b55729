"""Dry runs of stops, restarts and model rollouts before performing them on a live topic.

Each plan replays the full captured input, unchanged, into an isolated topic while stopping and
starting the production jobs, then returns their output.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowcast.distributed.workspace import new_work_dir
from rowcast.jobs.score import read_traces, start_scorer
from rowcast.operators.topic_audit import with_offset_quarter
from rowcast.plans import inputs
from rowcast.plans import sql_terms as sql
from rowcast.plans.inputs import SPEC
from rowcast.sources.model_store import load_models, save_model
from rowcast.sources.topics import RECORD_KEY, FolderTopic
from rowcast.streaming import records
from rowcast.streaming.lifecycle import await_termination, running

_SCORED_FEED_SQL = f"WITH RECURSIVE {sql.FEED_CTES}, {sql.scored('scorable')}"


@dataclass(frozen=True)
class _RehearsalEnvironment:
    """Isolated topics and checkpoint location for one dry run."""

    spark: SparkSession
    folder: str

    @property
    def requests(self) -> FolderTopic:
        return FolderTopic(f"{self.folder}/requests")

    @property
    def answers(self) -> FolderTopic:
        return FolderTopic(f"{self.folder}/predictions")

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    def scorer(
        self, model_dir: str, first_start: str, *, bounded: bool
    ) -> StreamingQuery:
        scorer_args = (
            self.spark,
            self.requests,
            self.answers,
            model_dir,
            self.checkpoint,
        )
        return start_scorer(
            *scorer_args, first_start=first_start, trace=True, bounded=bounded
        )

    def predictions(self, *columns: str) -> DataFrame:
        return read_traces(self.spark, self.answers).select(
            *RECORD_KEY, *columns, "prediction"
        )


def score_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the scorer halfway, resume it from its checkpoint, then restart it with no new input."""
    env = _RehearsalEnvironment(spark, new_work_dir(spark, "restart"))
    feed = with_offset_quarter(inputs.feed_messages(spark, data_dir))
    for batch_filter in (F.col("quarter") <= 2, F.col("quarter") > 2):
        env.requests.publish(feed.filter(batch_filter))
        await_termination(env.scorer(data_dir, "earliest", bounded=True))
    await_termination(env.scorer(data_dir, "earliest", bounded=True))
    return env.predictions()


SCORE_STREAM_RESTART_SQL = f"""{_SCORED_FEED_SQL}
    SELECT partition_id, msg_offset, prediction FROM scored"""


def score_stream_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the scorer at the latest offsets after publishing the first half of every partition.

    The scorer skips that backlog. It processes both the third quarter, published while it is
    running, and the fourth, published while it is stopped.
    """
    env = _RehearsalEnvironment(spark, new_work_dir(spark, "cold-start"))
    feed = with_offset_quarter(inputs.feed_messages(spark, data_dir))
    env.requests.publish(feed.filter(F.col("quarter") <= 2))
    with running(env.scorer(data_dir, "latest", bounded=False)):
        env.requests.publish(feed.filter(F.col("quarter") == 3))
    env.requests.publish(feed.filter(F.col("quarter") == 4))
    await_termination(env.scorer(data_dir, "latest", bounded=True))
    return env.predictions()


SCORE_STREAM_FROM_LATEST_SQL = f"""{_SCORED_FEED_SQL},
    ends AS (
        SELECT partition_id, min(msg_offset) AS low, max(msg_offset) AS high
        FROM feed_messages GROUP BY partition_id)
    SELECT partition_id, msg_offset, prediction FROM scored JOIN ends USING (partition_id)
    WHERE msg_offset - low >= high - msg_offset"""


def score_stream_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll out the current model while the scorer is running with the previous one.

    The running scorer keeps using the previous model for pre-rollout messages. After a restart, it
    scores the remaining messages with the new model.
    """
    env = _RehearsalEnvironment(spark, new_work_dir(spark, "rollout"))
    model_dir = f"{env.folder}/model"
    latest_models = load_models(spark, data_dir, SPEC, newest=2)
    current_model = latest_models[0]
    previous_model = latest_models[-1]
    feed = inputs.feed_messages(spark, data_dir)
    before_rollout = F.col("msg_ts") < F.timestamp_micros(
        F.lit(current_model.saved_at_micros)
    )

    save_model(spark, previous_model, model_dir)
    with running(env.scorer(model_dir, "earliest", bounded=False)):
        save_model(spark, current_model, model_dir)
        env.requests.publish(feed.filter(before_rollout))
    env.requests.publish(feed.filter(~before_rollout))
    await_termination(env.scorer(model_dir, "earliest", bounded=True))
    return env.predictions("model_id")


SCORE_STREAM_MODEL_SWAP_SQL = f"""
    WITH RECURSIVE {sql.FEED_CTES}, {sql.scored("scorable", sql.latest_models_subquery(count=2))},
    rollout AS (
        SELECT max(saved_at) AS rolled_out, first(model_id ORDER BY saved_at, model_id) AS old_id,
            last(model_id ORDER BY saved_at, model_id) AS new_id
        FROM {sql.latest_models_subquery(count=2)})
    SELECT partition_id, msg_offset, model_id, prediction
    FROM scored JOIN rollout ON model_id = if(msg_ts < rolled_out, old_id, new_id)"""


def stream_score_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deduplicated prediction table, stopping and resuming the query halfway."""
    env = _RehearsalEnvironment(spark, new_work_dir(spark, "prediction-table"))
    table_path = f"{env.folder}/table"
    model = inputs.get_latest_model(spark, data_dir)
    start_query = partial(
        records.start_prediction_table, spark, env.requests, model, table_path
    )
    feed = with_offset_quarter(inputs.feed_messages(spark, data_dir))
    for batch_filter in (F.col("quarter") <= 2, F.col("quarter") > 2):
        env.requests.publish(feed.filter(batch_filter))
        await_termination(start_query(env.checkpoint, bounded=True))
    return records.read_prediction_table(spark, table_path)


STREAM_SCORE_ONCE_SQL = f"""{_SCORED_FEED_SQL}
    SELECT partition_id, msg_offset, prediction, msg_ts AS ingest_timestamp,
        count(*) AS n_deliveries
    FROM scored GROUP BY ALL"""
