"""Builders for small synthetic test tables, messages and models."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowcast import FeatureSpec
from rowcast.model import TREE, Model, Trees
from rowcast.sources.topics import ENVELOPE_SCHEMA

SMALL_SPEC = FeatureSpec(label="Y", binary=("A",), ordinal=("B",), continuous=("C",))
RAW_SCHEMA = "row_id bigint, y string, a string, b string, c string"
TYPED_SCHEMA = "row_id bigint, label int, a double, b double, c double"

NOON = datetime(2025, 3, 3, 12, tzinfo=UTC)


def table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_training_rows(n_rows: int, seed: int = 0) -> list[tuple]:
    """Generate `TYPED_SCHEMA` rows whose label is a noisy function of the features."""
    rng = np.random.default_rng(seed)
    a = rng.integers(0, 2, n_rows)
    b = rng.integers(1, 6, n_rows)
    c = rng.normal(50, 10, n_rows).round(1)
    risk = 2 * a + 0.6 * b + 0.15 * (c - 50) + rng.normal(0, 0.7, n_rows)
    labels = np.digitize(risk, [3.0, 4.5])
    return [
        (i, int(labels[i]), float(a[i]), float(b[i]), float(c[i]))
        for i in range(n_rows)
    ]


def make_body(c: object, a: object = 0, b: object = 1) -> bytes:
    return json.dumps({"A": a, "B": b, "C": c}).encode()


def make_record(
    offset: int, value: bytes | None, seconds: float = 0, partition: int = 0
) -> tuple:
    return partition, offset, None, value, NOON + timedelta(seconds=seconds)


def make_messages(spark: SparkSession, *records: tuple) -> DataFrame:
    return table(spark, records, ENVELOPE_SCHEMA).coalesce(1)


def make_trees(*nodes: tuple) -> Trees:
    """Build `Trees` from `(tree_no, node_no, slot, threshold, left_node, right_node, counts)` tuples."""
    return Trees.from_nodes(*map(np.array, zip(*nodes, strict=True)))


def make_stump(threshold: float = 10.0, **model_kwargs: int) -> Model:
    """Build a decision stump that predicts class 0 if `c <= threshold`, and class 2 otherwise."""
    nodes = make_trees(
        (0, 0, 2, threshold, 1, 2, (3, 2, 3)),
        (0, 1, -1, 0.0, -1, -1, (3, 1, 0)),
        (0, 2, -1, 0.0, -1, -1, (0, 1, 3)),
    )
    return Model(SMALL_SPEC, TREE, "{}", {"c": (0.0, 1.0)}, nodes, **model_kwargs)


def delete_last_commit(checkpoint: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a batch."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def spy_on_calls(monkeypatch, target: object, name: str) -> list[tuple]:
    """Patch a function or method and return a list that records each call's positional arguments."""
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls
