"""Message topics backed by a Kafka cluster or by a folder that emulates one.

Both expose messages with `ENVELOPE_SCHEMA`, so jobs are independent of the backend.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rowcast.distributed.execution import default_parallelism
from rowcast.sources import storage

ENVELOPE_SCHEMA = "partition_id bigint, msg_offset bigint, msg_key binary, msg_value binary, msg_ts timestamp"

KAFKA_FORMAT = "kafka"

# Rows with equal values in these columns are duplicate deliveries of the same record.
RECORD_KEY = ("partition_id", "msg_offset")

# Cap the micro-batch size per core so that retries stay cheap when processing a backlog.
_BATCH_BYTES_PER_CORE = 128 * 1024 * 1024
_BATCH_OFFSETS_PER_CORE = 1_000_000

# By default Spark ignores files over a week older than the newest one, which can skip moved files.
_UNLIMITED_FILE_AGE = "365000d"

# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
_ROW_NUMBER_MASK = (1 << 33) - 1


class Topic(Protocol):
    """Interface for reading and writing a topic. Outgoing messages need `msg_key` and `msg_value`."""

    can_seek_to_end: ClassVar[bool]
    # An always-false predicate, written to minimise the data scanned from this source.
    no_message: ClassVar[str]

    @property
    def folders(self) -> list[str]:
        """The topic's storage paths, which job outputs must not overwrite."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    def read_stream(self, spark: SparkSession, *, from_end: bool = False) -> DataFrame:
        """Read messages as a stream. `from_end` requires `can_seek_to_end`."""

    def publish(self, messages_df: DataFrame) -> None:
        """Append a batch of messages."""

    def stream_writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that appends messages. The caller must set the checkpoint."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files with the envelope schema, such as a dump of a Kafka topic.

    A folder is written either by batch publishers or by a single exactly-once stream.
    `options` are passed to Spark's file source, e.g. `maxBytesPerTrigger`. `min_partitions`
    repartitions each micro-batch to increase parallelism for topics with a few compact files.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    min_partitions: int | None = None

    can_seek_to_end: ClassVar[bool] = False
    no_message: ClassVar[str] = "_metadata.file_size < 0"

    @property
    def folders(self) -> list[str]:
        return [self.path]

    def read(self, spark: SparkSession) -> DataFrame:
        return _with_partition_and_offset(
            spark.read.schema(ENVELOPE_SCHEMA).parquet(self.path)
        )

    def read_stream(self, spark: SparkSession, *, from_end: bool = False) -> DataFrame:
        if from_end:
            raise ValueError("a folder cannot seek to its end")
        path = self.path
        if storage.is_file(spark, path):
            # The file source only accepts folders and globs, so match the single file with a glob.
            folder, separator, file_name = path.rpartition("/")
            path = f"{folder}{separator}{{{file_name}}}"
        elif not storage.exists(spark, path):
            storage.make_folder(spark, path)
        reader = spark.readStream.schema(ENVELOPE_SCHEMA).option(
            "maxFileAge", _UNLIMITED_FILE_AGE
        )
        if "maxFilesPerTrigger" not in self.options:
            reader = reader.option(
                "maxBytesPerTrigger", _BATCH_BYTES_PER_CORE * default_parallelism(spark)
            )
        messages_df = _with_partition_and_offset(
            reader.options(**self.options).parquet(path)
        )
        if self.min_partitions:
            return messages_df.repartition(self.min_partitions, *RECORD_KEY)
        return messages_df

    def publish(self, messages_df: DataFrame) -> None:
        """Append messages, preserving any existing partition, offset and timestamp columns.

        By default each task writes a new partition from offset 0, so publishers need no coordination.
        """
        defaults = {
            "partition_id": F.spark_partition_id().cast("bigint")
            + secrets.randbits(62),
            "msg_offset": F.monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK),
            "msg_ts": F.current_timestamp(),
        }
        missing = {
            name: expr
            for name, expr in defaults.items()
            if name not in messages_df.columns
        }
        columns = *RECORD_KEY, "msg_key", "msg_value", "msg_ts"
        messages_df.withColumns(missing).select(*columns).write.parquet(
            self.path, mode="append"
        )

    def stream_writer(self, messages_df: DataFrame) -> DataStreamWriter:
        output_df = messages_df.select(
            "msg_key", "msg_value", F.current_timestamp().alias("msg_ts")
        )
        return output_df.writeStream.format("parquet").option("path", self.path)


def _with_partition_and_offset(scan_df: DataFrame) -> DataFrame:
    """Fill null partition ids and offsets from file metadata.

    A streaming writer cannot assign offsets, so each of its files is treated as a partition.
    """
    return scan_df.withColumns(
        {
            "partition_id": F.coalesce(
                "partition_id", F.xxhash64("_metadata.file_name")
            ),
            "msg_offset": F.coalesce("msg_offset", "_metadata.row_index"),
        }
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic accessed via the `spark-sql-kafka-0-10` connector, with at-least-once delivery.

    Writes wait for all replicas to acknowledge. Reads continue past expired offsets; the
    lost-offsets audit reports what was skipped. `options` are passed to the connector and override
    these defaults.
    """

    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    can_seek_to_end: ClassVar[bool] = True
    no_message: ClassVar[str] = "false"

    @property
    def folders(self) -> list[str]:
        return []

    def read_options(self, *, from_end: bool = False) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "latest" if from_end else "earliest",
            "failOnDataLoss": "false",
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.linger.ms": "20",
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format(KAFKA_FORMAT)
        return from_kafka_columns(reader.options(**self.read_options()).load())

    def read_stream(self, spark: SparkSession, *, from_end: bool = False) -> DataFrame:
        batch_size = _BATCH_OFFSETS_PER_CORE * default_parallelism(spark)
        reader = spark.readStream.format(KAFKA_FORMAT).option(
            "maxOffsetsPerTrigger", batch_size
        )
        return from_kafka_columns(
            reader.options(**self.read_options(from_end=from_end)).load()
        )

    def publish(self, messages_df: DataFrame) -> None:
        writer = to_kafka_columns(messages_df).write.format(KAFKA_FORMAT)
        writer.options(**self.write_options()).save(mode="append")

    def stream_writer(self, messages_df: DataFrame) -> DataStreamWriter:
        kafka_df = to_kafka_columns(messages_df)
        return kafka_df.writeStream.format(KAFKA_FORMAT).options(**self.write_options())


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    return kafka_df.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("msg_ts"),
    )


def to_kafka_columns(messages_df: DataFrame) -> DataFrame:
    return messages_df.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


def open_topic(uri: str, options: Mapping[str, str] | None = None) -> Topic:
    """Return a `KafkaTopic` for `kafka://host:port[,host:port]/name`, otherwise a `FolderTopic`."""
    if not uri.startswith("kafka://"):
        return FolderTopic(uri, options or {})
    brokers, _, name = uri.removeprefix("kafka://").partition("/")
    if not brokers or not name:
        raise ValueError(f"expected kafka://host:port/topic, got {uri!r}")
    return KafkaTopic(brokers, name, options or {})
