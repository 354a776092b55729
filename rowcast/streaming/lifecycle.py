"""Helpers to start, await and stop streaming queries."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowcast.sources import storage
from rowcast.sources.topics import Topic

log = logging.getLogger(__name__)

_LOG_INTERVAL_SECONDS = 10


def start(
    writer: DataStreamWriter, checkpoint: str, *, bounded: bool
) -> StreamingQuery:
    """Start a checkpointed query. If `bounded`, it stops after processing the available data."""
    if bounded:
        writer = writer.trigger(availableNow=True)
    return writer.option("checkpointLocation", checkpoint).start()


def start_on_topic(
    spark: SparkSession,
    source: Topic,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    checkpoint: str,
    *,
    skip_backlog: bool,
    bounded: bool,
) -> StreamingQuery:
    """Start a query on a topic. With `skip_backlog`, a new checkpoint skips existing messages."""
    if source.can_seek_to_end:
        messages_df = source.read_stream(spark, from_end=skip_backlog)
        return start(build_writer(messages_df), checkpoint, bounded=bounded)

    started_marker = f"{checkpoint}/started"
    if not storage.exists(spark, started_marker):
        if skip_backlog:
            # An always-false filter checkpoints existing files as processed without reading them.
            empty_df = source.read_stream(spark).filter(source.no_message)
            await_termination(start(build_writer(empty_df), checkpoint, bounded=True))
        storage.write_marker(spark, started_marker)
    return start(build_writer(source.read_stream(spark)), checkpoint, bounded=bounded)


def await_termination(query: StreamingQuery) -> None:
    """Log micro-batch progress until the query terminates, and stop it if interrupted."""
    terminated, last_logged_id = False, -1
    try:
        while not terminated:
            terminated = query.awaitTermination(_LOG_INTERVAL_SECONDS)
            if log.isEnabledFor(logging.INFO):
                last_logged_id = _log_batches(query, after=last_logged_id)
    finally:
        query.stop()


def _log_batches(query: StreamingQuery, after: int) -> int:
    """Log each new batch's input row count and observed metrics, and return the last logged id."""
    for batch in query.recentProgress:
        if batch.batchId > after and batch.numInputRows:
            counts = {"n_received": batch.numInputRows}
            for metrics in batch.observedMetrics.values():
                counts |= metrics.asDict()
            log.info(
                "batch %d took %.1f s: %s",
                batch.batchId,
                batch.batchDuration / 1000,
                counts,
            )
            after = batch.batchId
    return after


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Run a block while an unbounded query is active, then drain and stop the query.

    The query is also drained on entry. This resolves its starting offsets, so it cannot skip
    messages published by the block. Draining only finishes when the input is idle, so the topic
    must be private; use bounded runs on a shared topic.
    """
    try:
        query.processAllAvailable()
        yield query
        query.processAllAvailable()
    finally:
        query.stop()
