"""Readers for the tables in a data directory, each stored as `<name>.parquet`.

* `survey_rows`: the labelled export; `row_id`, `site_id`, `note`, and label and features as strings;
* `csv_lines`: additional input files as unparsed CSV; `file_id`, `line_no`, `line_text`;
* `feed_messages`, `scored_archive`: captures of the scorer's input and output topics;
* `saved_models`, `model_nodes`, `model_weights`: a model store;
* `embeddings`: `vec_id`, a 64-dimensional vector in `embedding`, and a `label` from 0 to 9.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from rowcast.distributed.execution import (
    default_parallelism,
    is_underpartitioned,
    repartition_if_small,
)
from rowcast.model import Model
from rowcast.operators import cleaning
from rowcast.operators.messages import decode_inputs
from rowcast.sources.model_store import load_latest_model
from rowcast.sources.topics import FolderTopic
from rowcast.spec import HEALTH_SURVEY, vector_spec

type Query = Callable[[SparkSession, str], DataFrame]

SPEC = HEALTH_SURVEY
EMBEDDING_SPEC = vector_spec(64, n_classes=10, key="vec_id")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_raw_survey(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the requested survey `columns`, followed by the raw label and feature columns."""
    return table(spark, data_dir, "survey_rows").select(*columns, *SPEC.known_columns)


def read_trainable_survey(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return cleaning.get_trainable_rows(read_raw_survey(spark, data_dir, *columns), SPEC)


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    embeddings_df = table(spark, data_dir, "embeddings")
    return cleaning.unpack_vectors(embeddings_df, "embedding", EMBEDDING_SPEC)


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV lines, repartitioning if needed so that parsing uses all cores."""
    return repartition_if_small(table(spark, data_dir, "csv_lines"), "line_no")


def open_captured_topic(data_dir: str, name: str) -> FolderTopic:
    return FolderTopic(table_path(data_dir, name))


def feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-read the captured input topic, repartitioning if needed so that parsing uses all cores."""
    return repartition_if_small(
        open_captured_topic(data_dir, "feed_messages").read(spark), "msg_offset"
    )


def read_finite_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded input messages whose features are all finite, including redeliveries."""
    return decode_inputs(feed_messages(spark, data_dir), SPEC).filter(
        cleaning.is_finite(SPEC)
    )


def open_feed_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Open the captured input topic for streaming, with enough partitions to parse on all cores."""
    topic = open_captured_topic(data_dir, "feed_messages")
    if is_underpartitioned(topic.read(spark)):
        return FolderTopic(topic.path, min_partitions=default_parallelism(spark))
    return topic


def get_latest_model(
    spark: SparkSession, data_dir: str, family: str | None = None
) -> Model:
    return load_latest_model(spark, data_dir, SPEC, family)


def return_empty_on_error(
    error_types: type[Exception] | tuple[type[Exception], ...], schema: str
) -> Callable[[Query], Query]:
    """Make a query return an empty DataFrame with `schema` if it raises one of `error_types`.

    Used where a job would fail because it has no model or no training rows.
    """

    def decorator(query: Query) -> Query:
        @wraps(query)
        def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except error_types:
                return spark.createDataFrame([], schema)

        return wrapper

    return decorator
