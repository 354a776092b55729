"""Tests that per-task input size stays bounded as the table grows."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from rowcast import HEALTH_SURVEY
from rowcast.distributed.execution import BlockCache, default_parallelism
from rowcast.training import fitting
from tests.builders import (
    SMALL_SPEC,
    TYPED_SCHEMA,
    make_training_rows,
    spy_on_calls,
    table,
)


@pytest.fixture
def large_survey(spark, configure, tmp_path):
    """Return a directory of 600 synthetic survey rows, configured to be treated as a large table."""
    configure(fitting.LARGE_FIT_SETTING, 0)
    feature_exprs = (
        f"string(pmod(hash(id, '{c}'), 2)) AS {c}"
        for c in HEALTH_SURVEY.feature_columns
    )
    features_df = spark.range(0, 600, 1, 1).selectExpr("id AS row_id", *feature_exprs)
    labelled_df = features_df.withColumn(
        HEALTH_SURVEY.label_column, F.expr("string(row_id % 3)")
    )
    labelled_df.write.parquet(str(tmp_path / "survey_rows.parquet"))
    return str(tmp_path)


@pytest.fixture
def n_packings(spark, monkeypatch):
    """Return a callable that counts the mapInArrow calls sending survey rows to Python for packing."""
    calls = spy_on_calls(monkeypatch, type(spark.range(0)), "mapInArrow")
    return lambda: sum("bmi" in df.columns for df, *_ in calls)


def reads_survey_rows(df):
    return any("survey_rows" in file for file in df.inputFiles())


def test_rows_are_cached_only_after_repartitioning(spark, monkeypatch):
    original_cached = fitting.cached
    partition_sizes = []

    def record_sizes_and_cache(df):
        partition_sizes.extend(
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_cached(df)

    monkeypatch.setattr(fitting, "cached", record_sizes_and_cache)
    single_partition_df = table(spark, make_training_rows(900), TYPED_SCHEMA).coalesce(
        1
    )
    with fitting.held_for_fitting(
        single_partition_df, SMALL_SPEC, rows_per_partition=100
    ) as train_df:
        assert train_df.count() == 900
    assert max(partition_sizes) < 200


def test_cached_columns_are_downcast_to_narrowest_lossless_type(spark, monkeypatch):
    calls = spy_on_calls(monkeypatch, fitting, "cached")
    df = table(
        spark, [(0, 0, -127.0, 128.0, 0.1), (1, 1, 127.0, 0.5, 1e300)], TYPED_SCHEMA
    )
    with fitting.held_for_fitting(df, SMALL_SPEC) as train_df:
        assert (train_df.dtypes, train_df.collect()) == (df.dtypes, df.collect())
    [(cached_df,)] = calls
    assert cached_df.dtypes[2:] == [("a", "tinyint"), ("b", "float"), ("c", "double")]


def test_each_task_packs_one_partition_regardless_of_partition_count(spark):
    n_partitions = 3 * default_parallelism(spark)
    task_id_udf = F.udf(lambda _: TaskContext.get().taskAttemptId(), "long")
    task_ids_df = spark.range(0, n_partitions, 1, n_partitions).select(
        task_id_udf("id")
    )
    with BlockCache() as cache:
        blocks_df = cache.hold(task_ids_df, n_partitions)
        assert blocks_df.distinct().count() == n_partitions
        assert blocks_df.rdd.getNumPartitions() == default_parallelism(spark)
