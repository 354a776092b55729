"""Encode typed rows as JSON messages and decode them. Works on batch and streaming DataFrames.

An *input* message contains the features, keyed by name. An *output* message adds `prediction` and
`ingest_timestamp`, the record timestamp of its input message.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from rowcast.distributed.execution import where_wide
from rowcast.functions import cells
from rowcast.functions.json_bodies import parse_body, top_level_keys, write_body
from rowcast.functions.literals import array_literal
from rowcast.functions.times import parse_zoned_timestamp
from rowcast.model import Model
from rowcast.operators.cleaning import is_scorable
from rowcast.operators.scoring import score
from rowcast.spec import FeatureSpec

_OUTPUT_FIELDS = (
    StructField("prediction", IntegerType()),
    StructField("ingest_timestamp", StringType()),
)


def encode_input(spec: FeatureSpec) -> Column:
    """Encode a typed row as an input message. Includes only features, to prevent label leakage."""
    return write_body(*_named_features(spec))


def encode_output(spec: FeatureSpec) -> Column:
    """Encode an output message with the unscaled features, prediction and record timestamp."""
    ingest_timestamp = F.col("msg_ts").alias("ingest_timestamp")
    return write_body(*_named_features(spec), "prediction", ingest_timestamp)


def without_features() -> Column:
    """Strip the features from a `msg_value` written by `encode_output`, without parsing it."""
    key = '"prediction":'
    suffix = F.substring_index(F.col("msg_value").cast("string"), key, -1)
    return F.concat(F.lit("{" + key), suffix).cast("binary")


def decode_inputs(messages: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Parse `msg_value` into one double column per feature. Never drops or fails on a message."""
    return _decode(messages, spec, ())


def decode_outputs(messages: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add the features, `prediction` and `ingest_timestamp`. Invalid values become null."""
    decoded = _decode(messages, spec, _OUTPUT_FIELDS)
    return decoded.withColumn(
        "ingest_timestamp", parse_zoned_timestamp(F.col("ingest_timestamp"))
    )


def is_readable_output(spec: FeatureSpec) -> Column:
    """Check that a row from `decode_outputs` has all features, a valid class and a timestamp."""
    has_class = F.col("prediction").isNotNull() & F.col("prediction").isin(
        *spec.classes
    )
    return is_scorable(spec) & has_class & F.col("ingest_timestamp").isNotNull()


def get_scorable_messages(messages: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Decode input messages and keep those that pass the same cleaning as training rows."""
    return decode_inputs(messages, spec).filter(is_scorable(spec))


def score_messages(messages: DataFrame, model: Model) -> DataFrame:
    """Decode, clean and score input messages."""
    return score(get_scorable_messages(messages, model.spec), model)


def body_size() -> Column:
    return F.zeroifnull(F.octet_length("msg_value"))


def get_rejected_messages(decoded: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return the unscorable messages in their original form, with `n_bytes` and a `reason`.

    The reason is 'empty', 'not_object' or 'incomplete'. For 'incomplete' messages only,
    `n_missing` counts the null or NaN features and `first_missing` names the first of them.
    """
    features = spec.feature_columns
    reason = (
        F.when(body_size() == 0, "empty")
        .when(top_level_keys(F.col("msg_value")).isNull(), "not_object")
        .otherwise("incomplete")
    )
    missing = F.zip_with(
        F.array(*features),
        array_literal(features, "string"),
        lambda value, name: F.when(cells.is_missing(value), name),
    )
    return (
        where_wide(decoded, ~is_scorable(spec))
        .withColumns({"n_bytes": body_size(), "reason": reason})
        .withColumn(
            "_missing",
            F.when(F.col("reason") == "incomplete", F.array_compact(missing)),
        )
        .withColumns(
            {
                "n_missing": F.array_size("_missing"),
                "first_missing": F.get("_missing", 0),
            }
        )
        .drop("_missing", *features)
    )


def _named_features(spec: FeatureSpec) -> list[Column]:
    name_pairs = zip(spec.feature_columns, spec.feature_names, strict=True)
    return [F.col(column).alias(name) for column, name in name_pairs]


def _decode(
    messages: DataFrame, spec: FeatureSpec, extra: Sequence[StructField]
) -> DataFrame:
    schema = StructType(
        [*(StructField(name, DoubleType()) for name in spec.feature_names), *extra]
    )
    extra_names = [field.name for field in extra]
    # `inline` parses each body once. Selecting fields from the struct would parse it per field.
    fields = F.inline(F.array(parse_body(F.col("msg_value"), schema)))
    decoded = messages.select("*", fields.alias(*spec.feature_columns, *extra_names))
    return decoded.withColumns(
        {name: cells.to_double(name) for name in spec.feature_columns}
    )
