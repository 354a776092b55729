"""Audits of the captured input topic."""

import string

from pyspark.sql import DataFrame, SparkSession

from rowcast.functions.times import utc_date
from rowcast.operators import topic_audit
from rowcast.operators.distributions import distribution_shift
from rowcast.plans import inputs
from rowcast.plans import sql_terms as sql
from rowcast.plans.inputs import SPEC
from rowcast.sources.topics import RECORD_KEY

_RECORDS_SQL = (
    "(SELECT DISTINCT partition_id, msg_offset, msg_ts, msg_value FROM feed_messages)"
)


def lost_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing offset ranges, which the scorer silently skips."""
    return topic_audit.lost_offsets(
        inputs.open_captured_topic(data_dir, "feed_messages").read(spark)
    )


LOST_OFFSETS_SQL = f"""
    SELECT partition_id,
        lag(msg_offset) OVER arrival + 1 AS first_lost, msg_offset - 1 AS last_lost,
        last_lost - first_lost + 1 AS n_lost, lag(msg_ts) OVER arrival AS ts_before,
        msg_ts AS ts_after
    FROM {_RECORDS_SQL}
    WINDOW arrival AS (PARTITION BY partition_id ORDER BY msg_offset) QUALIFY n_lost > 0"""


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the lateness of out-of-order records in each partition."""
    return topic_audit.lateness(
        inputs.open_captured_topic(data_dir, "feed_messages").read(spark)
    )


LATE_MESSAGES_SQL = f"""
    WITH records AS (
        SELECT partition_id, max(epoch_us(msg_ts))
            OVER (PARTITION BY partition_id ORDER BY msg_offset) - epoch_us(msg_ts) AS late
        FROM {_RECORDS_SQL})
    SELECT partition_id, count(*) AS n_records, count(*) FILTER (late > 0) AS n_late,
        count(*) FILTER (late > 60000000) AS n_over_minute,
        count(*) FILTER (late > 3600000000) AS n_over_hour, max(late) AS max_late_micros
    FROM records GROUP BY partition_id"""


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit published messages for leaked labels, wrongly cased features and unknown fields."""
    return topic_audit.profile_json_keys(inputs.feed_messages(spark, data_dir), SPEC)


MESSAGE_KEY_AUDIT_SQL = f"""
    WITH {sql.FEED_CTES},
    usage AS (
        SELECT key, count(*) AS n_records,
            translate(key, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS folded
        FROM {_RECORDS_SQL} JOIN fields USING (msg_value) GROUP BY key)
    SELECT key AS json_key,
        CASE WHEN list_contains({sql.FEATURE_NAMES}, key) THEN 'feature'
             WHEN folded = '{SPEC.label_column}' THEN 'label'
             WHEN list_contains({SPEC.feature_columns}, folded) THEN 'wrong_case'
             ELSE 'unknown' END AS kind,
        n_records
    FROM usage"""


def frequent_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's most frequent payloads, a sign of stuck publishers or replayed tests."""
    messages = inputs.open_captured_topic(data_dir, "feed_messages").read(spark)
    payload_counts = topic_audit.find_frequent_payloads(messages)
    return payload_counts.withColumnRenamed("n_rows", "n_estimated")


FREQUENT_PAYLOADS_SQL = """
    SELECT sha256(msg_value) AS body_sha256, count(*) AS n_estimated,
        (sum(n_estimated) OVER ())::BIGINT AS n_total
    FROM feed_messages WHERE octet_length(msg_value) > 0
    GROUP BY msg_value QUALIFY n_estimated * 500 > n_total"""


def feature_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift of each incoming feature against the labelled survey baseline."""
    traffic = (
        inputs.read_finite_messages(spark, data_dir)
        .select(
            *RECORD_KEY, utc_date("msg_ts").alias("msg_date"), *SPEC.feature_columns
        )
        .distinct()
    )
    baseline = inputs.read_trainable_survey(spark, data_dir)
    return distribution_shift(baseline, traffic, SPEC.feature_columns, "msg_date")


FEATURE_DISTRIBUTION_SHIFT_SQL = f"""
    WITH {sql.SURVEY_CTES}, {sql.FEED_CTES},
    baseline AS (
        SELECT feature, floor(value) AS whole, count(*) / (SELECT count(*) FROM trainable) AS share
        FROM {sql.unpivot("trainable")} GROUP BY 1, 2),
    days AS (SELECT {sql.utc_date("msg_ts")} AS msg_date, count(*) AS n_records
             FROM finite_records GROUP BY 1),
    traffic AS (
        SELECT {sql.utc_date("msg_ts")} AS msg_date, feature, floor(value) AS whole, count(*) AS n
        FROM {sql.unpivot("finite_records")} GROUP BY 1, 2, 3),
    paired AS (
        SELECT * FROM (SELECT msg_date, feature, whole, share FROM days, baseline)
        FULL JOIN traffic USING (msg_date, feature, whole))
    SELECT msg_date, feature, n_records,
        sum(abs(coalesce(share, 0) - coalesce(n, 0) / n_records)) / 2 AS distance,
        coalesce(sum(n) FILTER (share IS NULL), 0)::BIGINT AS n_unseen
    FROM paired JOIN days USING (msg_date) GROUP BY 1, 2, 3"""
