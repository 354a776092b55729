"""Streaming upserts into a stored table, for results that late or duplicate records may change.

These records can arrive at any time, so streaming state could never be evicted. The table holds the
state instead: each micro-batch appends its own merged rows to a `BatchLog`, at a cost independent
of the table size.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rowcast.sources import storage
from rowcast.sources.batch_log import BatchLog, Merge
from rowcast.streaming.lifecycle import start


def start_upserts(
    stream_df: DataFrame,
    merge: Merge,
    table: str,
    checkpoint: str,
    *,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    bounded: bool = False,
) -> StreamingQuery:
    """Apply `prepare` to each micro-batch of `stream_df` and merge it into `table` exactly once.

    A table is tied to one checkpoint. A query with a new checkpoint fails, since its batches would
    be mistaken for replays.
    """
    spark = stream_df.sparkSession
    storage.require_disjoint_paths(spark, table, checkpoint)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(storage.read_bytes(spark, f"{checkpoint}/metadata"))["id"]
        BatchLog(spark, table, merge).commit(
            prepare(batch_df), batch_id, writer=query_id
        )

    return start(
        stream_df.writeStream.foreachBatch(upsert_batch), checkpoint, bounded=bounded
    )
