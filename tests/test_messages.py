import json
from math import inf, nan

from pyspark.sql import functions as F

from rowcast.functions.json_bodies import top_level_keys
from rowcast.operators.messages import (
    decode_inputs,
    decode_outputs,
    encode_input,
    encode_output,
    score_messages,
)
from tests.builders import (
    SMALL_SPEC,
    make_body,
    make_messages,
    make_record,
    make_stump,
    table,
)
from tests.comparisons import to_sorted_tuples

# Synthetic message bodies, some deliberately malformed, mapped to the expected value of `C`.
PARSE_CASES = {
    b'{"C": 2, "unknown": 3}': 2.0,
    b'{"C": 1, "C": 5e0}': 5.0,
    b'{"C": "x", "C": 5}': 5.0,
    b'{"C": 1, "C": "x"}': None,
    b'{"C": 1, "\\u0043": [2]}': None,
    b'{"A": {"C": 9}, "B": "1", "C": 4}': 4.0,
    b'{"C": 4, "nested": {"C": true}}': 4.0,
    b'{"C": -Infinity}': -inf,
    b'{"C": "NaN"}': "NaN",
    b'{"C": "1.5"}': None,
    b'{"c": 1}': None,
    b'[{"C": 1}]': None,
    b'{"C": 1, "A": 2': None,
    b"\xff\x00": None,
    b"": None,
    None: None,
}


def test_decode_inputs_handles_valid_and_malformed_bodies(spark):
    messages_df = make_messages(
        spark, *(make_record(*pair) for pair in enumerate(PARSE_CASES))
    )
    decoded_df = decode_inputs(messages_df, SMALL_SPEC).select("msg_offset", "c")
    assert to_sorted_tuples(decoded_df) == list(enumerate(PARSE_CASES.values()))


def test_duplicate_prediction_key_uses_last_value_even_if_not_an_integer(spark):
    duplicate_cases = {
        '"prediction":2': 2,
        '"prediction":1.5': None,
        '"prediction" : NaN': None,
        '"prediction":99999999999': None,
        '"\\u0070rediction":1e0': None,
    }
    bodies = (
        f'{{"prediction":1,{duplicate}}}'.encode() for duplicate in duplicate_cases
    )
    decoded_df = decode_outputs(
        make_messages(spark, *(make_record(*pair) for pair in enumerate(bodies))),
        SMALL_SPEC,
    )
    actual = to_sorted_tuples(decoded_df.select("msg_offset", "prediction"))
    assert actual == list(enumerate(duplicate_cases.values()))


def parse_with_stdlib(body: str) -> tuple | None:
    """Return a JSON body's keys and features, or None if it has trailing text (which Spark tolerates)."""
    try:
        fields = json.loads(body, parse_int=float)
    except ValueError as error:
        return None if "Extra data" in str(error) else (None, None, None, None)
    values = [fields.get(name) for name in SMALL_SPEC.feature_names]
    return sorted(fields), *(
        value if isinstance(value, float) else None for value in values
    )


def test_decoding_corrupted_bodies_matches_stdlib_json(spark):
    # Truncate or mutate a synthetic message body at every position.
    valid_body = r'{"A": 1.5, "B": "x,\"", "B": 2, "n": {"C": [true]}, "C": 30, "A": [null], "s": "{"}'
    corrupted_bodies = [valid_body[:end] for end in range(len(valid_body))] + [
        valid_body[:index] + replacement + valid_body[index + n_dropped :]
        for index in range(len(valid_body))
        for replacement in ["", *'{}[]:,"\\0-e x\n']
        for n_dropped in (0, 1)
    ]
    expected = {
        body: parsed for body in corrupted_bodies if (parsed := parse_with_stdlib(body))
    }
    messages_df = make_messages(
        spark, *(make_record(*pair) for pair in enumerate(map(str.encode, expected)))
    )
    keys = F.sort_array(F.array_distinct(top_level_keys(F.col("msg_value"))))
    decoded_df = decode_inputs(messages_df, SMALL_SPEC).select(
        "msg_value", keys, "a", "b", "c"
    )
    assert {
        value.decode(): tuple(parsed) for value, *parsed in decoded_df.collect()
    } == expected


def test_input_round_trip_preserves_features_and_excludes_label(spark):
    values = [0.1, 1e7, 5e-324, 1.7976931348623157e308, -inf, nan, None]
    schema = "y double, a double, b double, c double"
    df = table(spark, [(2.0, 0.0, 1.0, c) for c in values], schema)
    encoded_df = df.select(encode_input(SMALL_SPEC).alias("msg_value"))
    assert {tuple(json.loads(row.msg_value)) for row in encoded_df.collect()} == {
        ("A", "B", "C")
    }
    assert to_sorted_tuples(
        decode_inputs(encoded_df, SMALL_SPEC).drop("msg_value")
    ) == to_sorted_tuples(df.drop("y"))


def test_encode_output_serializes_fields_in_order(spark):
    scored_df = score_messages(
        make_messages(spark, make_record(0, make_body(11), seconds=7.179999)),
        make_stump(),
    )
    assert scored_df.select(F.decode(encode_output(SMALL_SPEC), "UTF-8")).first()[
        0
    ] == (
        '{"A":0.0,"B":1.0,"C":11.0,"prediction":2,"ingest_timestamp":"2025-03-03T12:00:07.179Z"}'
    )
