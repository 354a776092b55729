"""Ingest a topic into typed tables, optionally quarantining invalid messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowcast.operators.cleaning import is_scorable
from rowcast.operators.messages import decode_inputs, get_rejected_messages
from rowcast.sources.staging import StagingArea
from rowcast.sources.storage import require_disjoint_paths, temporary_folder
from rowcast.sources.topics import RECORD_KEY, Topic
from rowcast.spec import FeatureSpec
from rowcast.streaming.lifecycle import start


def start_decoder(
    spark: SparkSession,
    source: Topic,
    spec: FeatureSpec,
    table_path: str,
    checkpoint: str,
    *,
    bounded: bool = False,
) -> StreamingQuery:
    """Append one typed row per message to a Parquet table, exactly once."""
    typed_df = _select_typed_columns(
        decode_inputs(source.read_stream(spark), spec), spec
    )
    writer = typed_df.writeStream.format("parquet").option("path", table_path)
    return start(writer, checkpoint, bounded=bounded)


def start_dead_letter_router(
    spark: SparkSession,
    source: Topic,
    spec: FeatureSpec,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    *,
    bounded: bool = False,
) -> StreamingQuery:
    """Write scorable messages to `table_path` as typed rows, others to `quarantine_path` unchanged.

    Each message is read and parsed once for both outputs, using a compact staging table stored
    under `checkpoint` for the duration of the micro-batch. Each micro-batch overwrites its own
    `batch=N` partition, so retries after a failure are idempotent.
    """
    require_disjoint_paths(spark, table_path, quarantine_path, checkpoint)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_folder(batch_df.sparkSession, checkpoint, "decoded") as temp_dir:
            decoded_df = StagingArea(temp_dir).table(
                _decode_keeping_rejected_bytes(batch_df, spec)
            )
            valid_df = _select_typed_columns(decoded_df.filter(is_scorable(spec)), spec)
            for df, path in (
                (valid_df, table_path),
                (get_rejected_messages(decoded_df, spec), quarantine_path),
            ):
                df.write.parquet(f"{path}/batch={batch_id}", mode="overwrite")

    writer = source.read_stream(spark).writeStream.foreachBatch(route_batch)
    return start(writer, checkpoint, bounded=bounded)


def _decode_keeping_rejected_bytes(
    messages_df: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Decode messages, retaining the raw key and value only for those that cannot be scored."""
    raw_cols = {
        name: F.when(~is_scorable(spec), F.col(name))
        for name in ("msg_key", "msg_value")
    }
    return decode_inputs(messages_df, spec).withColumns(raw_cols)


def _select_typed_columns(decoded_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    ingest_timestamp = F.col("msg_ts").alias("ingest_timestamp")
    return decoded_df.select(*RECORD_KEY, ingest_timestamp, *spec.feature_columns)
