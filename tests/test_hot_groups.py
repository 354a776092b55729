"""Tests for the skew-handling helpers that distribute a hot key across multiple tasks."""

import math
import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from rowcast.distributed import joins, ordered
from rowcast.operators import topic_audit
from rowcast.plans import audits, inputs
from tests.builders import table
from tests.comparisons import (
    to_pandas,
    to_sorted_tuples,
    assert_tables_equal,
    get_physical_plan,
    run_sql,
)


@pytest.fixture
def uneven(spark):
    """Return a skewed DataFrame in which half of the rows have a null key."""
    return spark.range(3_000).selectExpr("id", "IF(id % 2 = 0, NULL, id % 50) AS key")


def with_group_size(df):
    return joins.join_group_summary(
        df, df.groupBy("key").count(), ["key"], size="count", spread_by="id"
    )


def test_small_summary_uses_broadcast_join(uneven):
    joined_df = with_group_size(uneven)
    assert "hashpartitioning" not in get_physical_plan(joined_df)
    assert to_sorted_tuples(joined_df.select("id", "count")) == [
        (row_id, 60 if row_id % 2 else 1_500) for row_id in range(3_000)
    ]


def test_large_summary_join_salts_hot_keys(uneven, configure):
    expected = to_sorted_tuples(with_group_size(uneven))
    configure(joins.BROADCAST_BYTES_SETTING, 0)
    configure(joins.ROWS_PER_TASK_SETTING, 30)
    configure("spark.sql.adaptive.enabled", False)
    joined_df = with_group_size(uneven)
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert to_sorted_tuples(joined_df) == expected
    partition_sizes_df = (
        joined_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 1_000


def test_running_sums_carry_across_blocks(spark):
    values = random.Random(1).choices(range(100), k=500)
    records = [(index % 2, index, value) for index, value in enumerate(values)]
    df = table(spark, records, "g int, i int, v int")
    blocks_df = df.withColumn("block", F.floor(F.col("i") / 37))
    result_df = ordered.with_running_aggregates(
        blocks_df, ["g"], ["i"], F.sum, {"before": F.col("v")}
    )
    for group in (0, 1):
        group_values = values[group::2]
        actual = result_df.where(F.col("g") == group).orderBy("i").collect()
        assert [row.before for row in actual] == [None, *accumulate(group_values[:-1])]
        assert {row.before_total for row in actual} == {sum(group_values)}


def test_quantiles_are_exact_across_blocks(uneven, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = uneven.selectExpr("key", "greatest(id, 1000) AS value")
    values_by_key = to_pandas(df).fillna(-1).groupby("key")["value"]
    quantiles = ordered.exact_quantiles(df, ["key"], 7).fillna(-1).collect()
    assert len(quantiles) == 7 * values_by_key.ngroups
    for key, quantile_index, value, n_rows in quantiles:
        sorted_values = sorted(values_by_key.get_group(key))
        assert (value, n_rows) == (
            sorted_values[math.ceil(quantile_index * n_rows / 7) - 1],
            len(sorted_values),
        )


@pytest.mark.parametrize("limit", [0, 7, 1_234, 5_000])
def test_distributed_ordered_limit_is_exact(uneven, configure, limit):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    limited_df = ordered.ordered_limit(
        uneven.repartition(4), ["id"], limit, single_task_rows=5_000
    )
    assert limited_df.columns == uneven.columns
    assert sorted(row.id for row in limited_df.collect()) == list(
        range(min(limit, 3_000))
    )


@pytest.mark.parametrize(
    ("audit", "sql"),
    [
        (topic_audit.lost_offsets, audits.LOST_OFFSETS_SQL),
        (topic_audit.lateness, audits.LATE_MESSAGES_SQL),
    ],
    ids=["lost_offsets", "lateness"],
)
def test_topic_audits_are_independent_of_block_size(spark, odd_dir, audit, sql):
    messages_df = inputs.open_captured_topic(odd_dir, "feed_messages").read(spark)
    assert_tables_equal(audit(messages_df, block_bits=2), run_sql(odd_dir, sql))
