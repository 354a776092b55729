"""Streaming and batch scoring jobs."""

import logging
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowcast.functions.json_bodies import write_body
from rowcast.model import LOGISTIC, TREE, Model
from rowcast.operators import cleaning, scoring
from rowcast.operators.messages import encode_output, score_messages
from rowcast.sources import tables
from rowcast.sources.model_store import load_latest_model
from rowcast.sources.topics import RECORD_KEY, Topic
from rowcast.spec import HEALTH_SURVEY, FeatureSpec
from rowcast.streaming.lifecycle import start_on_topic

log = logging.getLogger(__name__)

_TRACE_SCHEMA = (
    "partition_id bigint, msg_offset bigint, input_key string, model_id bigint"
)


def start_scorer(
    spark: SparkSession,
    source: Topic,
    sink: Topic,
    model_dir: str,
    checkpoint: str,
    spec: FeatureSpec = HEALTH_SURVEY,
    *,
    first_start: Literal["latest", "earliest"] = "latest",
    trace: bool = False,
    bounded: bool = False,
    only: Column | None = None,
) -> StreamingQuery:
    """Start a stateless query that publishes a prediction for every scorable message in `source`.

    The model is loaded once at startup; restart the job to pick up a newer one. `first_start`
    controls whether a new checkpoint skips the existing backlog. Later runs always resume from the
    checkpoint. Output keys are null unless `trace` is set, in which case they identify the input
    message and the model (see `read_traces`). Query progress reports `n_scored` alongside the input
    row count, so dropped messages can be detected. `only` is a filter on the message envelope;
    messages that do not match are skipped.
    """
    if first_start not in ("latest", "earliest"):
        raise ValueError(
            f"first_start must be 'latest' or 'earliest', got {first_start!r}"
        )
    model = load_latest_model(spark, model_dir, spec)
    log.info(
        "scoring with model %d, a %s %s", model.model_id, model.family, model.params
    )

    def build_writer(messages_df: DataFrame) -> DataStreamWriter:
        filtered_df = messages_df if only is None else messages_df.filter(only)
        return sink.stream_writer(_build_output_messages(filtered_df, model, trace))

    query_options = {"skip_backlog": first_start == "latest", "bounded": bounded}
    return start_on_topic(spark, source, build_writer, checkpoint, **query_options)


def _build_output_messages(
    messages_df: DataFrame, model: Model, trace: bool
) -> DataFrame:
    key = F.lit(None).cast("binary")
    if trace:
        input_key = F.col("msg_key").cast("string").alias("input_key")
        key = write_body(
            *RECORD_KEY, input_key, F.lit(model.model_id).alias("model_id")
        )
    scored_df = score_messages(messages_df, model).observe(
        "scorer", F.count("*").alias("n_scored")
    )
    return scored_df.select(
        key.alias("msg_key"), encode_output(model.spec).alias("msg_value")
    )


def read_traces(spark: SparkSession, sink: Topic) -> DataFrame:
    return decode_traces(sink.read(spark))


def decode_traces(outputs_df: DataFrame) -> DataFrame:
    """Parse traced output into input partition, offset and key, `model_id` and `prediction`."""
    trace = F.from_json(F.col("msg_key").cast("string"), _TRACE_SCHEMA)
    body = F.from_json(F.col("msg_value").cast("string"), "prediction int")
    return outputs_df.select(
        F.inline(F.array(trace)), body["prediction"].alias("prediction")
    )


def score_rows(df: DataFrame, model: Model) -> DataFrame:
    """Return the key, `model_id`, `p0`, `p1`, ... and `prediction` for every scorable row.

    A single decision tree also outputs `leaf`. Tree models accept infinite feature values; logistic
    models do not, so they only score rows whose features are all finite.
    """
    spec = model.spec
    cleaning.require_columns(df, spec)
    clean_df = cleaning.get_scorable_rows(
        df.select(spec.key, *spec.feature_columns), spec
    )
    if model.family == LOGISTIC:
        clean_df = clean_df.filter(cleaning.is_finite(spec))
    is_tree = model.family == TREE
    scored_df = (
        scoring.score_with_leaf(clean_df, model)
        if is_tree
        else scoring.score(clean_df, model)
    )
    return scored_df.select(
        spec.key,
        F.lit(model.model_id).cast("bigint").alias("model_id"),
        *(["leaf"] if is_tree else []),
        *scoring.probability_columns(spec.classes),
        "prediction",
    )


def score_table(
    spark: SparkSession,
    source: tables.Rows,
    model_dir: str,
    output: str,
    spec: FeatureSpec = HEALTH_SURVEY,
    family: str | None = None,
) -> int:
    """Run `score_rows` with the latest saved model and overwrite `output` with the result."""
    tables.validate_output_paths(spark, source, output)
    tables.validate_output_paths(spark, model_dir, output)
    model = load_latest_model(spark, model_dir, spec, family)
    input_df = tables.read_keyed_rows(spark, source, spec)
    n_scored = tables.write_table(score_rows(input_df, model), output)
    log.info("scored %d rows with model %d", n_scored, model.model_id)
    return n_scored
