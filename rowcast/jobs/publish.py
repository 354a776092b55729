"""Jobs that publish rows as JSON messages without labels.

Publishing does not clean the data. Empty cells are sent as nulls, NaN and infinity pass through,
and validation is left to the scorer. Only non-numeric text cannot be published.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.distributed.execution import run_concurrently
from rowcast.distributed.ordered import ordered_limit
from rowcast.distributed.workspace import checkpoint_rows
from rowcast.operators import cleaning, deliveries
from rowcast.operators.messages import encode_input
from rowcast.sources import storage, tables
from rowcast.sources.csv_files import read_lines
from rowcast.sources.topics import Topic
from rowcast.spec import HEALTH_SURVEY, FeatureSpec

log = logging.getLogger(__name__)

_LOGGED_EXAMPLES = 10


@dataclass(frozen=True)
class TableReport:
    n_sent: int
    n_rejected: int


@dataclass(frozen=True)
class FilesReport:
    """`files` has one row per file: `accepted`, `missing_features` and the `stopped_at` line."""

    n_sent: int
    n_refused: int
    n_stopped: int
    files: DataFrame


def publish_table(
    spark: SparkSession,
    source: tables.Rows,
    topic: Topic,
    quarantine_path: str,
    limit: int | None = None,
    spec: FeatureSpec = HEALTH_SURVEY,
    *,
    keyed: bool = False,
) -> TableReport:
    """Publish each valid row as a message and quarantine the rest.

    Messages use the row key if `keyed` is set and are otherwise unkeyed. The quarantine table is
    overwritten. It contains the raw values and names the invalid feature in `bad_feature`.
    """
    tables.validate_output_paths(spark, source, quarantine_path, *topic.folders)
    storage.require_replaceable(spark, quarantine_path)
    read_fn = tables.read_keyed_rows if keyed or limit is not None else tables.read_rows
    raw_df = read_fn(spark, source, spec)
    checked_df = cleaning.with_bad_feature(raw_df, spec, keep_text=True)
    rejected_df = checked_df.filter(F.col("bad_feature").isNotNull())
    n_sent, n_rejected = run_concurrently(
        spark,
        [
            lambda: send_rows(
                raw_df, topic, spec, limit, key_prefix="" if keyed else None
            ),
            lambda: tables.write_table(
                cleaning.restore_text(rejected_df, spec), quarantine_path
            ),
        ],
    )
    log.info(
        "sent %d messages; %d rejected rows are in %s",
        n_sent,
        n_rejected,
        quarantine_path,
    )
    return TableReport(n_sent, n_rejected)


def send_rows(
    df: DataFrame,
    topic: Topic,
    spec: FeatureSpec,
    limit: int | None = None,
    key_prefix: str | None = None,
) -> int:
    """Publish the valid rows, or the first `limit` of them by key, and return the number sent.

    If `key_prefix` is given, each message key is that prefix followed by the row key.
    """
    cleaning.require_columns(df, spec)
    columns, key = spec.feature_columns, F.lit(None)
    if key_prefix is not None:
        key = F.concat(F.lit(key_prefix), F.col(spec.key).cast("string"))
    if key_prefix is not None or limit is not None:
        columns = [spec.key, *columns]
    checked_df = cleaning.with_bad_feature(df.select(columns), spec)
    valid_df = checked_df.filter(F.col("bad_feature").isNull()).select(columns)
    if limit is not None:
        valid_df = ordered_limit(valid_df, key_order(spec), limit)
    return _send(valid_df.withColumn("msg_key", key.cast("binary")), topic, spec)


def key_order(spec: FeatureSpec) -> list[Column]:
    """Return sort columns that order keys numerically, even when read from CSV as strings."""
    return [F.col(spec.key).try_cast("bigint"), F.col(spec.key)]


def publish_files(
    spark: SparkSession,
    source: tables.Rows,
    topic: Topic,
    limit: int | None = None,
    spec: FeatureSpec = HEALTH_SURVEY,
) -> FilesReport:
    """Publish CSV data lines as unkeyed messages, parsing each file with its own header.

    `source` is a path or a DataFrame of lines. Files with a missing feature column are rejected.
    Other files are published up to, but excluding, the first line with a non-numeric feature.
    `limit` keeps only the first messages, ordered by file and line.
    """
    lines = read_lines(spark, source) if isinstance(source, str) else source
    headers = checkpoint_rows(
        deliveries.validate_headers(deliveries.extract_headers(lines), spec)
    )
    files = checkpoint_rows(deliveries.with_first_bad_line(lines, headers, spec))
    mapped_df = deliveries.map_columns_by_header(lines, files.filter("accepted"), spec)
    sort_cols = ["file_id", "line_no"]
    valid_df = cleaning.cast_to_double_once(
        mapped_df.select(*sort_cols, *spec.feature_columns), spec
    )
    if limit is not None:
        valid_df = ordered_limit(valid_df, sort_cols, limit)
    envelope = {
        "partition_id": F.col("file_id").cast("bigint"),
        "msg_offset": F.col("line_no").cast("bigint"),
        "msg_key": F.lit(None).cast("binary"),
    }
    n_sent = _send(valid_df.withColumns(envelope), topic, spec)
    n_refused, n_stopped = files.agg(
        F.count_if(~F.col("accepted")), F.count("stopped_at")
    ).first()
    if n_refused or n_stopped:
        log.warning(
            "%d files were refused and %d stopped early, among them:",
            n_refused,
            n_stopped,
        )
        _log_problem_files(files)
    log.info("sent %d messages", n_sent)
    return FilesReport(
        n_sent, n_refused, n_stopped, files.drop("header", "header_line_no")
    )


def _send(df: DataFrame, topic: Topic, spec: FeatureSpec) -> int:
    messages = df.withColumn("msg_value", encode_input(spec)).drop(
        *spec.feature_columns
    )
    messages, observation = tables.observe_row_count(messages)
    topic.publish(messages)
    return observation.get["n_rows"]


def _log_problem_files(files: DataFrame) -> None:
    failed_files = files.filter(~F.col("accepted") | F.col("stopped_at").isNotNull())
    for file in failed_files.orderBy("file_id").take(_LOGGED_EXAMPLES):
        name = file.asDict().get("file_path", file.file_id)
        if file.accepted:
            log.warning(
                "file %s stopped at line %d: non-numeric text", name, file.stopped_at
            )
        else:
            log.warning("file %s was refused, it lacks %s", name, file.missing_features)
