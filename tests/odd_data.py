"""A small data folder of awkward rows. All answers, notes and junk are made up for the tests."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from rowcast import HEALTH_SURVEY as SPEC

EDGE_CASE_CELLS = [
    *[None, "", " ", "abc", "27,5", "1.0.0", "1e", ".", "+", "--1"],
    *["\u0663", "\xa01", "1\x01", "\x001.0"],
    *[
        " 1.0 ",
        "\t2\n",
        "+1",
        "2.50e+01",
        ".5",
        "3.",
        "-0",
        "-0.0",
        "007",
        "99",
        "-1",
        "1E3",
    ],
    *["NaN", "nan", " NAN ", "inf", "-Infinity", "+INF", "1e999"],
]
EDGE_CASE_NOTES = [
    *[
        None,
        "",
        " padded ",
        "null",
        "NaN",
        '"',
        '""',
        'say "hi", twice',
        "back\\",
        '\\"',
        "#hash",
    ],
    *["two\nlines", "\n", "dos\r\nline", "lone\rreturn", "end\r"],
    *["ünï 😀", "\ufeffmark", 'nul\x00"', "x" * 30_000],
]

_START_TIME = datetime(2025, 3, 3, 23, 50, tzinfo=UTC)
_ROLLOUT_TIME = _START_TIME + timedelta(minutes=30)
_TOPIC_SCHEMA = pa.schema(
    {
        "partition_id": pa.int64(),
        "msg_offset": pa.int64(),
        "topic": pa.string(),
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
        "msg_ts": pa.timestamp("us", "UTC"),
    }
)


def write_dataset(folder: Path) -> str:
    return _write(folder, _build_tables())


def write_empty_dataset(folder: Path) -> str:
    """Write empty tables, except for the model rows of a single saved random forest."""
    tables = {
        name: table.filter(pc.field("model_id") == 9) if "model" in name else table[:0]
        for name, table in _build_tables().items()
    }
    return _write(folder, tables)


def _write(folder: Path, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _build_tables() -> dict[str, pa.Table]:
    rng = random.Random(7)
    return {
        "survey_rows": _build_survey_rows(rng),
        "csv_lines": _build_csv_lines(rng),
        "feed_messages": _build_topic_table(rng, _generate_input_bodies(rng)),
        "scored_archive": _build_topic_table(rng, _generate_output_bodies(rng)),
        "saved_models": _build_saved_models(),
        "model_nodes": _build_model_nodes(rng),
        "model_weights": _build_model_weights(rng),
        "embeddings": _build_embeddings(rng),
    }


def _generate_answers(rng: random.Random) -> dict[str, float]:
    return {
        **{name: float(rng.randint(0, 1)) for name in SPEC.binary},
        **{name: float(rng.randint(1, 5)) for name in SPEC.ordinal},
        **{name: rng.randint(0, 80) / 2 for name in SPEC.continuous},
    }


def _generate_raw_cells(rng: random.Random) -> dict[str, str]:
    label = rng.choices(["0.0", "1.0", "2.0", "9", "0.5"], [12, 2, 5, 1, 1])[0]
    return {
        SPEC.label: label,
        **{name: str(value) for name, value in _generate_answers(rng).items()},
    }


def _build_survey_rows(rng: random.Random) -> pa.Table:
    rows = [_generate_raw_cells(rng) for _ in range(400)]
    rows += rows[:10]
    for cell in EDGE_CASE_CELLS:
        rows += [
            _generate_raw_cells(rng) | {name: cell}
            for name in (SPEC.label, "Sex", "BMI")
        ]
    rows.append(dict.fromkeys(SPEC.known_names))
    row_ids = [-(2**63), 2**63 - 1, *range(-50, 7 * len(rows), 7)][: len(rows)]
    return pa.table(
        {
            "row_id": row_ids,
            "site_id": [
                rng.choice([1, 1, 1, 2, None, 100 + index])
                for index in range(len(rows))
            ],
            **{name.lower(): [row[name] for row in rows] for name in SPEC.known_names},
            "note": [
                EDGE_CASE_NOTES[index % len(EDGE_CASE_NOTES)]
                for index in range(len(rows))
            ],
        }
    )


def _build_csv_lines(rng: random.Random) -> pa.Table:
    def build_file(
        header: list[str], n_rows: int, quote: str = "", **overrides: str
    ) -> list[str]:
        rows = [
            [(_generate_raw_cells(rng) | overrides).get(name, "12") for name in header]
            for _ in range(n_rows)
        ]
        return [
            ",".join(f"{quote}{cell}{quote}" for cell in row) for row in [header, *rows]
        ]

    def build_line(**overrides: str) -> str:
        return build_file(columns, 1, **overrides)[1]

    columns = list(SPEC.known_names)
    features = list(SPEC.feature_names)
    files = [
        [
            *build_file(columns, 60),
            "",
            "1,0",
            build_line() + ",surplus,cells",
            build_line(Diabetes_012="junk"),
        ],
        [
            *build_file(columns, 3),
            build_line(BMI=""),
            build_line(Age="nan"),
            build_line(BMI="inf"),
            build_line(Sex=" "),
            build_line(),
        ],
        [*build_file(columns, 2), ",".join(columns), build_line()],
        ["", "", *build_file(features[::-1], 5)],
        build_file(["", "id", *columns, "remark"], 4, quote='"', remark='a ""b"", c'),
        build_file(["BMI", *columns], 4),
        build_file(
            [name.replace("BMI", " BMI").replace("Age", "age") for name in columns], 4
        ),
        [text.replace(",", ";") for text in build_file(columns, 3)],
        ["count,padded,huge", "+1, 1,123456789012345678901234567890", "-2,2,", " "],
        build_file(columns, 0),
        ["", ""],
    ]
    return pa.Table.from_pylist(
        [
            {"file_id": 10 * file_no - 20, "line_no": 3 * index + 1, "line_text": text}
            for file_no, lines in enumerate(files)
            for index, text in reversed(list(enumerate(lines)))
        ]
    )


def _encode_json_body(fields: dict, *extra_fields: str) -> bytes:
    return ", ".join([json.dumps(fields)[:-1], *extra_fields]).encode() + b"}"


def _generate_input_bodies(rng: random.Random) -> list[bytes | None]:
    duplicate_key_values = [
        "31",
        "null",
        '"31"',
        "true",
        "[31]",
        '{"BMI": 31}',
        '""',
        "-0.0",
        "3.1e1",
    ]
    duplicate_key_values += ["NaN", '"NaN"', "Infinity", '"-Infinity"']
    other_fields = [
        '"\\u0042MI": 12',
        '"bmi": 1',
        '"DIABETES_012": 2',
        '"": null',
        '"Smo\\u212aer": 1',
        '"meta": {"BMI": "x", "tags": [{"Age": true}]}',
        '"comment": "ends in a comma,", "other": "holds \\"BMI\\": \\"x\\", {too}"',
    ]
    extra_fields = [
        *(f'"BMI": {value}' for value in duplicate_key_values),
        *other_fields,
    ]
    valid_body = _encode_json_body(_generate_answers(rng))
    return [
        *(_encode_json_body(_generate_answers(rng)) for _ in range(120)),
        *(_encode_json_body(_generate_answers(rng), field) for field in extra_fields),
        *[valid_body] * 60,
        *[
            b" \n" + valid_body,
            b"[" + valid_body + b"]",
            valid_body[:-1],
            valid_body[:40],
            b'{"BMI": 3}',
            b"{}",
        ],
        *[None, b"", b" ", b"null", b"7", b'"text"', b"[]", b"\xff\xfe\x00"],
    ]


def _generate_output_bodies(rng: random.Random) -> list[bytes | None]:
    def build_body(prediction: str, timestamp: str, **overrides: float | None) -> bytes:
        result_fields = (
            f'"prediction": {prediction}',
            f'"ingest_timestamp": "{timestamp}"',
        )
        return _encode_json_body(_generate_answers(rng) | overrides, *result_fields)

    timestamps = [
        f"2025-03-03T23:45:10.701{zone}" for zone in ("Z", "+01:00", "-03:30")
    ]
    valid_bodies = [
        build_body(rng.choice("012"), rng.choice(timestamps)) for _ in range(60)
    ]
    return [
        *valid_bodies,
        *valid_bodies[:5] * 4,
        *(
            build_body(prediction, timestamps[0])
            for prediction in ("3", "-1", "1.5", '"1"', "null")
        ),
        *(
            build_body("1", timestamp)
            for timestamp in ("2025-02-30T00:00:00.000Z", "yesterday", "")
        ),
        *(
            build_body("1", timestamps[0], BMI=value)
            for value in (None, float("inf"), float("nan"))
        ),
        *[None, b"", b"junk", valid_bodies[0][:-9]],
    ]


def _build_topic_table(rng: random.Random, bodies: list[bytes | None]) -> pa.Table:
    """Build topic records with partition skew, offset gaps, clock skew and duplicate deliveries."""
    rng.shuffle(bodies)
    offsets, current_time, records = {0: 65_500, 1: 0, 5: 2**40}, _START_TIME, []
    for value in bodies:
        partition = rng.choice([0, 0, 0, 1, 5])
        offsets[partition] += rng.choices([1, 2, 70_000], [40, 3, 1])[0]
        current_time += timedelta(seconds=rng.choice([0, 0, 1.000999, 20, 60]))
        clock_skew = timedelta(
            seconds=rng.choices([0, 60, 3600, 90_000], [30, 1, 1, 1])[0]
        )
        records.append(
            (
                partition,
                offsets[partition],
                "feed",
                None,
                value,
                current_time - clock_skew,
            )
        )
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_500, tzinfo=UTC)
    records.append((8, 3, "feed", b"key", max(bodies, key=bodies.count), before_epoch))
    records += rng.sample(records, 15)
    return pa.Table.from_pylist(
        [dict(zip(_TOPIC_SCHEMA.names, row)) for row in records], _TOPIC_SCHEMA
    )


def _build_saved_models() -> pa.Table:
    """Build model metadata in which the random forest is current after a `saved_at` tie-break.

    `menthlth` has zero standard deviation in every model.
    """
    models = [
        (20, "LogisticRegression", _START_TIME + timedelta(minutes=5)),
        (4, "DecisionTree", _ROLLOUT_TIME),
        (9, "RandomForest", _ROLLOUT_TIME),
    ]
    return pa.Table.from_pylist(
        [
            {
                "model_id": model_id,
                "model_family": family,
                "params": "{}",
                "saved_at": saved_at,
            }
            | {"bmi_mean": float(model_id), "bmi_std": 8.0, "menthlth_mean": 3.0}
            | {"menthlth_std": 0.0, "physhlth_mean": 20.0, "physhlth_std": 10.0}
            for model_id, family, saved_at in models
        ]
    )


def _build_model_nodes(rng: random.Random) -> pa.Table:
    """Build full trees of depth 4 with tied class counts and thresholds equal to feature values."""
    nodes = []
    for model_id, tree_no in [(4, 0), (9, 0), (9, 1), (9, 2)]:
        for node_no in range(31):
            feature_index = rng.choice([0, 13, 15, 18, 18, 19, 20])
            split = (
                (feature_index, 2 * node_no + 1, 2 * node_no + 2)
                if node_no < 15
                else (-1, -1, -1)
            )
            class_counts = rng.sample([1, rng.randint(0, 2), rng.randint(0, 2)], 3)
            nodes.append(
                (
                    model_id,
                    tree_no,
                    node_no,
                    *split,
                    rng.choice([0.0, 0.5, 1.0]),
                    *class_counts,
                )
            )
    rng.shuffle(nodes)
    schema = pa.schema(
        {"model_id": pa.int64()}
        | dict.fromkeys(
            ["tree_no", "node_no", "slot", "left_node", "right_node"], pa.int32()
        )
        | {"threshold": pa.float64()}
        | dict.fromkeys(["count_0", "count_1", "count_2"], pa.int64())
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, node)) for node in nodes], schema
    )


def _build_model_weights(rng: random.Random) -> pa.Table:
    slots = range(-1, 21)
    weights = {
        f"weight_{label}": [rng.gauss(0, 0.3) for _ in slots] for label in SPEC.classes
    }
    return pa.table(
        {"model_id": [20] * len(slots), "slot": pa.array(slots, pa.int32()), **weights}
    )


def _build_embeddings(rng: random.Random) -> pa.Table:
    def build_vector(*trailing_values: float | None) -> list[float | None]:
        return [0.1, *(rng.gauss(0, 1) for _ in range(62)), *trailing_values]

    vectors = [build_vector(rng.random()) for _ in range(40)]
    vectors += [
        vectors[0],
        None,
        [],
        build_vector(),
        build_vector(1.0, 2.0),
        build_vector(None),
    ]
    vectors += [build_vector(float("nan")), build_vector(float("inf"))]
    labels = [None, 10, -1, *(index % 10 for index in range(len(vectors) - 3))]
    return pa.table(
        {
            "vec_id": range(len(vectors)),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
            "label": pa.array(labels, pa.int32()),
        }
    )
