"""Archived scorer output. Restarts rewrite messages, so identical payloads count as one output."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowcast.distributed.execution import evaluate_once
from rowcast.functions.times import utc_date
from rowcast.model import Model
from rowcast.operators.messages import decode_outputs, is_readable_output
from rowcast.operators.scoring import score
from rowcast.sources.topics import RECORD_KEY
from rowcast.spec import FeatureSpec

_LATENCY_QUANTILES = {"p50_micros": 0.5, "p95_micros": 0.95, "p99_micros": 0.99}

# The relative rank error of a reported latency quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def deduplicate_outputs(messages: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Decode and deduplicate by payload, adding `first_written`, `n_records` and `readable`.

    Payloads are parsed before the shuffle. For readable ones, only a digest and the fields needed
    downstream are shuffled; `msg_value` is kept only for unreadable ones. Redeliveries are first
    deduplicated by record key, which spreads a heavily duplicated payload across all tasks.
    """
    fields = [*spec.feature_columns, "prediction", "ingest_timestamp"]
    decoded = decode_outputs(messages, spec).withColumn(
        "readable", is_readable_output(spec)
    )
    return (
        evaluate_once(decoded)
        .groupBy(
            F.unhex(F.sha2("msg_value", 256)).alias("digest"),
            "readable",
            F.when(~F.col("readable"), F.col("msg_value")).alias("msg_value"),
        )
        .agg(
            *(F.min(name).alias(name) for name in fields),
            F.min("msg_ts").alias("first_written"),
            F.count_distinct(*RECORD_KEY).alias("n_records"),
        )
        .drop("digest")
    )


def predictions(outputs: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return the readable rows from `deduplicate_outputs` as a typed table."""
    return outputs.filter("readable").select(
        *spec.feature_columns,
        "prediction",
        "ingest_timestamp",
        "first_written",
        "n_records",
    )


def rescore(history: DataFrame, model: Model) -> DataFrame:
    """Rescore historical rows with `model`, returning `old_prediction` and `new_prediction`."""
    return score(
        history.withColumnRenamed("prediction", "old_prediction"), model
    ).select(
        *model.spec.feature_columns,
        "ingest_timestamp",
        "old_prediction",
        F.col("prediction").alias("new_prediction"),
        F.lit(model.model_id).cast("bigint").alias("model_id"),
    )


def daily_class_transitions(rescored: DataFrame) -> DataFrame:
    """Compute the daily distribution of new predictions for each previously predicted class."""
    old_class_window = Window.partitionBy("ingest_date", "old_prediction")
    ingest_date = utc_date("ingest_timestamp").alias("ingest_date")
    return (
        rescored.groupBy(ingest_date, "old_prediction", "new_prediction")
        .agg(F.count("*").alias("n_messages"))
        .withColumn(
            "old_share",
            F.col("n_messages") / F.sum("n_messages").over(old_class_window),
        )
    )


def daily_latency(history: DataFrame) -> DataFrame:
    """Compute daily approximate quantiles and the exact max of ingest-to-first-output latency."""
    latency = F.unix_micros("first_written") - F.unix_micros("ingest_timestamp")
    quantiles = F.percentile_approx(
        latency, list(_LATENCY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return history.groupBy(utc_date("ingest_timestamp").alias("ingest_date")).agg(
        F.count("*").alias("n_messages"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(_LATENCY_QUANTILES)
        ),
        F.max(latency).alias("max_micros"),
    )
