"""Audit a captured topic for offset gaps, late records, unexpected keys and frequent payloads."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowcast.distributed.execution import evaluate_once
from rowcast.distributed.joins import join_group_summary
from rowcast.distributed.ordered import with_running_aggregates
from rowcast.functions.json_bodies import top_level_keys
from rowcast.functions.literals import array_literal
from rowcast.functions.times import HOUR_MICROS, MINUTE_MICROS
from rowcast.sources.topics import RECORD_KEY
from rowcast.spec import FeatureSpec

# A task sorts at most 2 ** _BLOCK_BITS records, regardless of the topic partition's size.
_BLOCK_BITS = 16


def with_offset_quarter(messages: DataFrame) -> DataFrame:
    """Add the `quarter` (1 to 4) of the partition's offset range that each message falls in."""
    offset_ranges = messages.groupBy("partition_id").agg(
        F.min("msg_offset").cast("decimal(20, 0)").alias("_low"),
        F.max("msg_offset").alias("_high"),
        F.count("*").alias("_n_messages"),
    )
    quarter = F.expr(
        "least(4 * (msg_offset - _low) div nullif(_high - _low, 0) + 1, 4)"
    )
    return (
        join_group_summary(
            messages,
            offset_ranges,
            ["partition_id"],
            size="_n_messages",
            spread_by="msg_offset",
        )
        .withColumn("quarter", quarter)
        .drop("_low", "_high", "_n_messages")
    )


def lost_offsets(messages: DataFrame, block_bits: int = _BLOCK_BITS) -> DataFrame:
    """Return the offset gaps between consecutive records in each partition."""
    record = F.struct("msg_offset", "msg_ts")
    with_previous = _with_preceding_max(messages, record, block_bits)
    previous_offset = F.col("highest.msg_offset")
    return with_previous.filter(F.col("msg_offset") > previous_offset + 1).select(
        "partition_id",
        (previous_offset + 1).alias("first_lost"),
        (F.col("msg_offset") - 1).alias("last_lost"),
        (F.col("msg_offset") - previous_offset - 1).alias("n_lost"),
        F.col("highest.msg_ts").alias("ts_before"),
        F.col("msg_ts").alias("ts_after"),
    )


def lateness(messages: DataFrame, block_bits: int = _BLOCK_BITS) -> DataFrame:
    """Summarise lateness per partition, relative to the latest timestamp at earlier offsets."""
    ts_micros = F.unix_micros("msg_ts")
    late_micros = F.greatest(F.col("highest") - ts_micros, F.lit(0))
    return (
        _with_preceding_max(messages, ts_micros, block_bits)
        .groupBy("partition_id")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(late_micros > 0).alias("n_late"),
            F.count_if(late_micros > MINUTE_MICROS).alias("n_over_minute"),
            F.count_if(late_micros > HOUR_MICROS).alias("n_over_hour"),
            F.max(late_micros).alias("max_late_micros"),
        )
    )


def _with_preceding_max(
    messages: DataFrame, value: Column, block_bits: int
) -> DataFrame:
    """Deduplicate records and add `highest`, the partition's maximum `value` at earlier offsets."""
    records = messages.select(*RECORD_KEY, "msg_ts").distinct()
    blocks = records.withColumn("block", F.shiftright("msg_offset", block_bits))
    return with_running_aggregates(
        blocks, ["partition_id"], ["msg_offset"], F.max, {"highest": value}
    )


def profile_json_keys(messages: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Count the records containing each top-level JSON key, and classify the key by `kind`.

    The kinds are 'feature', 'label' (case-insensitive), 'wrong_case' and 'unknown'. To keep the
    shuffle small, key lists are reduced to their extra and missing keys, which are normally empty.
    """
    expected_keys = array_literal(spec.feature_names, "string")
    parsed = messages.select(
        *RECORD_KEY, top_level_keys(F.col("msg_value")).alias("keys")
    )
    key_diff_counts = (
        evaluate_once(parsed)
        .filter(F.col("keys").isNotNull())
        .select(
            *RECORD_KEY,
            F.array_except("keys", expected_keys).alias("extra"),
            F.array_except(expected_keys, "keys").alias("absent"),
        )
        .distinct()
        .groupBy("extra", "absent")
        .count()
    )
    key = F.col("json_key")
    lowercase_features = F.transform(expected_keys, _ascii_lower)
    kind = (
        F.when(F.array_contains(expected_keys, key), "feature")
        .when(_ascii_lower(key) == _ascii_lower(F.lit(spec.label)), "label")
        .when(F.array_contains(lowercase_features, _ascii_lower(key)), "wrong_case")
        .otherwise("unknown")
    )
    actual_keys = F.concat(F.array_except(expected_keys, "absent"), "extra")
    return (
        key_diff_counts.select(F.explode(actual_keys).alias("json_key"), "count")
        .groupBy("json_key")
        .agg(F.sum("count").alias("n_records"))
        .select("json_key", kind.alias("kind"), "n_records")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def find_frequent_payloads(messages: DataFrame, one_in: int = 500) -> DataFrame:
    """Return exact counts of payloads that make up more than 1 / `one_in` of non-empty messages.

    The first pass finds at most 2 * `one_in` candidates with a frequent-items sketch, which has no
    false negatives. The second counts only those, so neither pass shuffles a row per message.
    """
    fingerprint = F.xxhash64("msg_value")
    non_empty = messages.filter(F.octet_length("msg_value") > 0)
    hashed = non_empty.select(fingerprint.alias("fingerprint"))
    [candidates] = hashed.freqItems(["fingerprint"], 1 / (2 * one_in)).first()
    digest = F.when(fingerprint.isin(candidates), F.sha2("msg_value", 256))
    return (
        non_empty.groupBy(digest.alias("body_sha256"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("n_total", F.sum("n_rows").over(Window.partitionBy()))
        .filter(
            F.col("body_sha256").isNotNull()
            & (F.col("n_rows") * one_in > F.col("n_total"))
        )
    )
