"""Read job inputs and write result tables."""

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from rowcast.distributed.execution import repartition_if_small
from rowcast.distributed.workspace import checkpoint_rows
from rowcast.sources.csv_files import read_csv
from rowcast.sources.numbering import with_row_numbers
from rowcast.sources.storage import (
    is_parquet_path,
    require_replaceable,
    require_disjoint_paths,
)
from rowcast.spec import FeatureSpec

type Rows = str | DataFrame


def read_rows(spark: SparkSession, source: Rows, spec: FeatureSpec) -> DataFrame:
    """Read a job's input and normalise the label and feature column names.

    `source` is a DataFrame, a Parquet path, or the path of a CSV with a header.
    """
    if isinstance(source, DataFrame):
        df = source
    else:
        is_parquet = is_parquet_path(spark, source)
        df = spark.read.parquet(source) if is_parquet else read_csv(spark, source)
        df = repartition_if_small(df, spec.key) if _has_key(df, spec) else df
    return _rename_columns(
        df, dict(zip(spec.known_names, spec.known_columns, strict=True))
    )


def read_keyed_rows(spark: SparkSession, source: Rows, spec: FeatureSpec) -> DataFrame:
    """Read the input with `read_rows` and add a row key if it is missing."""
    return with_key(
        read_rows(spark, source, spec), spec, from_files=isinstance(source, str)
    )


def with_key(df: DataFrame, spec: FeatureSpec, *, from_files: bool) -> DataFrame:
    """Add a surrogate key based on row position if `df` has no key column.

    Rows read directly from files (`from_files`) get the same keys in every run. Other rows get
    generated ids and are checkpointed so that task retries cannot change them.
    """
    if _has_key(df, spec):
        return df
    if from_files:
        return with_row_numbers(df, spec.key)
    return checkpoint_rows(df.withColumn(spec.key, F.monotonically_increasing_id()))


def _has_key(df: DataFrame, spec: FeatureSpec) -> bool:
    return spec.key.lower() in map(str.lower, df.columns)


def with_header_names(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Rename the label and feature columns to their CSV header names."""
    return _rename_columns(
        df, dict(zip(spec.known_columns, spec.known_names, strict=True))
    )


def _rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    return df.toDF(*(mapping.get(column, column) for column in df.columns))


def key_type(df: DataFrame, spec: FeatureSpec) -> DataType:
    return df.select(spec.key).schema[0].dataType


def validate_output_paths(
    spark: SparkSession, source: Rows, *output_paths: str
) -> None:
    """Raise if an output path overlaps the input path or another output path."""
    require_disjoint_paths(
        spark, *([source] if isinstance(source, str) else []), *output_paths
    )


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the observed DataFrame and an observation that reports `n_rows` after the write."""
    observation = Observation()
    return df.observe(observation, F.count("*").alias("n_rows")), observation


def write_table(df: DataFrame, path: str) -> int:
    """Write `df` as Parquet, overwriting any previous output, and return the row count."""
    require_replaceable(df.sparkSession, path)
    df, observation = observe_row_count(df)
    df.write.parquet(path, mode="overwrite")
    return observation.get["n_rows"]


def write_report(spark: SparkSession, report: dict, path: str) -> None:
    """Write a small report as a folder with one JSON document, overwriting any previous report."""
    require_replaceable(spark, path)
    report_df = spark.range(0, 1, 1, 1).select(F.lit(json.dumps(report, indent=2)))
    report_df.write.mode("overwrite").text(path)
