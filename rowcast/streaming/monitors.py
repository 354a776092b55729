"""Incremental event-time aggregations over a topic.

Producer clocks can be off by days or decades and every message must be counted, so a watermark
cannot bound the streaming state. Monitors are therefore stateless: each micro-batch is reduced to
small hourly or daily partial aggregates that can be merged with those of any other batch.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowcast.functions.measures import class_counts
from rowcast.functions.times import utc_date
from rowcast.functions.vectors import scaled_columns
from rowcast.model import Model
from rowcast.operators.cleaning import is_finite, is_scorable
from rowcast.operators.messages import (
    body_size,
    decode_inputs,
    get_scorable_messages,
    score_messages,
)
from rowcast.operators.scaling import partial_moments, with_pooled_moments
from rowcast.sources.batch_log import BatchLog, Merge
from rowcast.sources.storage import require_disjoint_paths
from rowcast.sources.topics import ENVELOPE_SCHEMA, Topic
from rowcast.spec import FeatureSpec
from rowcast.streaming.upserts import start_upserts

# 2 ** 14 HyperLogLog registers give the distinct count a standard error below 1%.
_SKETCH_BITS = 14


@dataclass(frozen=True)
class Monitor:
    """An incremental aggregation over messages.

    `summarise` computes partial aggregates, `merge` combines them and `present` formats the result.
    """

    summarise: Callable[[DataFrame], DataFrame]
    merge: Merge
    present: Callable[[DataFrame], DataFrame] = lambda df: df

    def start(
        self,
        spark: SparkSession,
        source: Topic,
        table: str,
        checkpoint: str,
        *,
        bounded: bool = False,
    ) -> StreamingQuery:
        """Start a query that upserts the topic's aggregates into `table`."""
        require_disjoint_paths(spark, *source.folders, table)
        upsert_args = source.read_stream(spark), self.merge, table, checkpoint
        return start_upserts(*upsert_args, prepare=self.summarise, bounded=bounded)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the aggregates as of the last completed micro-batch. Safe to call at any time."""
        merged_df = BatchLog(spark, table, self.merge).read()
        if merged_df is None:
            merged_df = self.summarise(spark.createDataFrame([], ENVELOPE_SCHEMA))
        return self.present(merged_df)


def intake_counts(spec: FeatureSpec) -> Monitor:
    """Build a monitor of received, scorable and dropped messages and total bytes per UTC hour."""

    def summarise(messages_df: DataFrame) -> DataFrame:
        hour_start = F.window("msg_ts", "1 hour")["start"].alias("hour_start")
        return (
            decode_inputs(messages_df, spec)
            .select(
                hour_start, is_scorable(spec).alias("kept"), body_size().alias("size")
            )
            .groupBy("hour_start")
            .agg(
                F.count("*").alias("n_received"),
                F.count_if("kept").alias("n_kept"),
                F.count_if(~F.col("kept")).alias("n_dropped"),
                F.sum("size").alias("n_bytes"),
            )
        )

    return Monitor(summarise, partial(_sum_by_key, key="hour_start"))


def class_windows(
    model: Model, length: str = "1 hour", slide: str = "15 minutes"
) -> Monitor:
    """Build a monitor that counts scored messages per sliding window and predicted class."""

    def summarise(messages_df: DataFrame) -> DataFrame:
        window_start = F.window("msg_ts", length, slide)["start"].alias("window_start")
        return (
            score_messages(messages_df, model)
            .select("msg_ts", "prediction")
            .select(window_start, "prediction")
            .groupBy("window_start")
            .agg(
                F.count("*").alias("n_scored"),
                *class_counts("prediction", model.spec.classes),
            )
        )

    return Monitor(summarise, partial(_sum_by_key, key="window_start"))


def feature_drift(model: Model) -> Monitor:
    """Build a monitor of the daily mean and standard deviation of each continuous feature.

    Features are standardised with the model's scaling, so mean 0 and std 1 indicate no drift.
    """
    spec = model.spec
    group_keys = ["msg_date", "feature"]

    def summarise(messages_df: DataFrame) -> DataFrame:
        return (
            decode_inputs(messages_df, spec)
            .filter(is_finite(spec))
            .withColumns(
                {"msg_date": utc_date("msg_ts"), **scaled_columns(model.scaling)}
            )
            .unpivot("msg_date", spec.continuous_columns, "feature", "scaled")
            .groupBy(*group_keys)
            .agg(*partial_moments(F.col("scaled")))
        )

    def merge(partials_df: DataFrame) -> DataFrame:
        pooled_df = with_pooled_moments(partials_df, Window.partitionBy(*group_keys))
        return pooled_df.select(*group_keys, "pooled.*").dropDuplicates(group_keys)

    def format_result(merged_df: DataFrame) -> DataFrame:
        column_mapping = {
            "n_rows": "n_messages",
            "mean": "scaled_mean",
            "std": "scaled_std",
        }
        return merged_df.select(*group_keys, *column_mapping).withColumnsRenamed(
            column_mapping
        )

    return Monitor(summarise, merge, format_result)


def distinct_profiles(spec: FeatureSpec) -> Monitor:
    """Build a monitor of daily scorable message counts and approximate distinct feature vectors."""

    def summarise(messages_df: DataFrame) -> DataFrame:
        sketch = F.hll_sketch_agg(F.xxhash64(*spec.feature_columns), _SKETCH_BITS)
        by_date = get_scorable_messages(messages_df, spec).groupBy(
            utc_date("msg_ts").alias("msg_date")
        )
        return by_date.agg(F.count("*").alias("n_messages"), sketch.alias("sketch"))

    def merge(partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("msg_date").agg(
            F.sum("n_messages").alias("n_messages"),
            F.hll_union_agg("sketch").alias("sketch"),
        )

    def format_result(merged_df: DataFrame) -> DataFrame:
        return merged_df.withColumn("n_profiles", F.hll_sketch_estimate("sketch")).drop(
            "sketch"
        )

    return Monitor(summarise, merge, format_result)


def _sum_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in df.drop(key).columns)
    )
