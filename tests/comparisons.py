"""Reference implementations and assertion helpers for checking Spark results."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from rowcast.plans import sql_terms


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def read_trainable_survey(data_dir: str) -> pd.DataFrame:
    """Read the trainable survey rows with DuckDB, indexed by `row_id`."""
    rows = run_sql(
        data_dir,
        f"WITH {sql_terms.SURVEY_CTES} SELECT * FROM trainable ORDER BY row_id",
    )
    return rows.to_pandas().set_index("row_id")


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def to_sorted_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, replacing NaN with the string 'NaN' so it compares equal."""
    columns = (table if isinstance(table, pa.Table) else table.toArrow()).columns
    values = (
        [_normalise_nan(value) for value in column.to_pylist()] for column in columns
    )
    return sorted(zip(*values, strict=True), key=lambda row: list(map(_sort_key, row)))


def _normalise_nan(value: object) -> object:
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sort_key(value: object) -> tuple:
    return type(value).__name__, round(value, 6) if isinstance(value, float) else value


def assert_tables_equal(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding error."""
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema)) == list(
        map(_normalize_type, expected.schema)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected), strict=True
    ):
        assert actual_row == expected_row or list(actual_row) == list(
            map(_approx_if_float, expected_row)
        )


def _normalize_type(field: pa.Field) -> str:
    return "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def weighted_f1(labels: Sequence[int], predictions: Sequence[int]) -> float:
    labels = np.asarray(labels)
    predictions = np.asarray(predictions)
    total = 0.0
    for class_id in np.unique(labels):
        is_true = labels == class_id
        is_predicted = predictions == class_id
        f1 = 2 * (is_true & is_predicted).sum() / (is_true.sum() + is_predicted.sum())
        total += is_true.mean() * f1
    return total


def baseline_f1(labels: Sequence[int]) -> float:
    """Return the weighted F1 of always predicting the majority class."""
    return weighted_f1(labels, np.full(len(labels), np.bincount(labels).argmax()))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
