"""Streaming tables that deduplicate records, including late arrivals and redeliveries."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowcast.functions.times import MINUTE_MICROS, SECOND_MICROS, period_number
from rowcast.model import Model
from rowcast.operators.messages import score_messages
from rowcast.sources.batch_log import BatchLog, Merge
from rowcast.sources.topics import RECORD_KEY, Topic
from rowcast.streaming.upserts import start_upserts

# An inactivity gap longer than this ends a publishing run.
RUN_GAP_MICROS = MINUTE_MICROS

_PREDICTIONS_SCHEMA = (
    "partition_id bigint, msg_offset bigint, prediction int, ingest_timestamp timestamp, "
    "n_deliveries bigint"
)
_ACTIVITY_SCHEMA = (
    "partition_id bigint, period bigint, offset_word bigint, offset_bits bigint, "
    "first_ts timestamp, last_ts timestamp"
)


def start_prediction_table(
    spark: SparkSession,
    source: Topic,
    model: Model,
    table: str,
    checkpoint: str,
    *,
    bounded: bool = False,
) -> StreamingQuery:
    """Start a query that upserts the prediction and delivery count of each scorable record.

    If a duplicate arrives after the model has changed, the older model's prediction is retained.
    """
    deliveries = score_messages(source.read_stream(spark), model).select(
        *RECORD_KEY,
        "prediction",
        F.col("msg_ts").alias("ingest_timestamp"),
        F.lit(1).cast("bigint").alias("n_deliveries"),
        F.timestamp_micros(F.lit(model.saved_at_micros or 0)).alias("model_saved_at"),
    )
    return start_upserts(
        deliveries, _merge_deliveries, table, checkpoint, bounded=bounded
    )


def _merge_deliveries(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy(*RECORD_KEY).agg(
        F.min_by("prediction", "model_saved_at").alias("prediction"),
        F.min("ingest_timestamp").alias("ingest_timestamp"),
        F.sum("n_deliveries").alias("n_deliveries"),
        F.min("model_saved_at").alias("model_saved_at"),
    )


def read_prediction_table(spark: SparkSession, table: str) -> DataFrame:
    return _read_or_empty(spark, table, _merge_deliveries, _PREDICTIONS_SCHEMA).drop(
        "model_saved_at"
    )


def start_activity_table(
    spark: SparkSession,
    source: Topic,
    table: str,
    checkpoint: str,
    *,
    bounded: bool = False,
) -> StreamingQuery:
    """Start a query that tracks the offsets received per partition and minute, for `publishing_runs`.

    Each row stores 64 offsets as a bitmap. Setting a bit is idempotent, so redeliveries are
    deduplicated without storing a row per record.
    """
    bitmaps = source.read_stream(spark).select(
        "partition_id",
        period_number("msg_ts", RUN_GAP_MICROS).alias("period"),
        F.shiftright("msg_offset", 6).alias("offset_word"),
        F.expr("shiftleft(1L, int(msg_offset & 63))").alias("offset_bits"),
        F.col("msg_ts").alias("first_ts"),
        F.col("msg_ts").alias("last_ts"),
    )
    return start_upserts(
        bitmaps, _merge_offset_bitmaps, table, checkpoint, bounded=bounded
    )


def _merge_offset_bitmaps(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy("partition_id", "period", "offset_word").agg(
        F.bit_or("offset_bits").alias("offset_bits"), *_time_span()
    )


def publishing_runs(spark: SparkSession, activity_table: str) -> DataFrame:
    """Return each partition's runs so far, with `first_ts`, `last_ts`, `n_records` and `per_second`.

    The period length equals the inactivity gap, so a period never contains more than one run.
    Sessionization therefore needs only one row per partition and period, whereas a session window
    would sort all of a partition's records in one task. A late record that fills a gap merges the
    two runs on the next read.
    """
    activity = _read_or_empty(
        spark, activity_table, _merge_offset_bitmaps, _ACTIVITY_SCHEMA
    )
    periods = activity.groupBy("partition_id", "period").agg(
        F.sum(F.bit_count("offset_bits")).alias("n_records"), *_time_span()
    )
    period_window = Window.partitionBy("partition_id").orderBy("period")
    gap_micros = F.unix_micros("first_ts") - F.unix_micros(
        F.lag("last_ts").over(period_window)
    )
    duration_seconds = (
        F.unix_micros("last_ts") - F.unix_micros("first_ts")
    ) / SECOND_MICROS
    return (
        periods.withColumn("after_gap", gap_micros > RUN_GAP_MICROS)
        .withColumn("run", F.count_if("after_gap").over(period_window))
        .groupBy("partition_id", "run")
        .agg(*_time_span(), F.sum("n_records").alias("n_records"))
        .withColumn("per_second", F.try_divide("n_records", duration_seconds))
        .drop("run")
    )


def _time_span() -> list[Column]:
    return [F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")]


def _read_or_empty(
    spark: SparkSession, table: str, merge: Merge, schema: str
) -> DataFrame:
    df = BatchLog(spark, table, merge).read()
    return spark.createDataFrame([], schema) if df is None else df
