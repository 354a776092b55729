"""Running aggregates, quantiles and ranks over groups that are too large to sort in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowcast.distributed.execution import default_parallelism
from rowcast.distributed.workspace import checkpoint_rows

_SINGLE_TASK_ROWS = 2_000_000
_TASKS_PER_CORE = 8


def with_range_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by `order_by` into roughly equal parts and add the partition id as `block`.

    The boundaries are sampled, so the result is checkpointed to give every reader the same blocks.
    """
    return checkpoint_rows(
        df.repartitionByRange(*order_by).withColumn("block", F.spark_partition_id())
    )


def bucket_index(value: Column, boundaries: Column, n_boundaries: int) -> Column:
    """Count the ascending `boundaries` below `value` using binary search. Return 0 for null."""
    strides = F.array(
        *(F.lit(1 << bit) for bit in range(n_boundaries.bit_length(), -1, -1))
    )

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundaries, index + stride - 1) < value, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[str], Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Aggregate each of `values` over the group's preceding rows, giving null for its first row.

    For every name in `values`, add that column and `<name>_total`, the aggregate over the whole
    group. `agg_func` is `sum`, `min` or `max`. `df` needs a `block` column that is non-decreasing
    in `order_by` order. Each task sorts only one block: the aggregate of all preceding blocks is
    prepended as an offset row, computed from a table with one row per block.
    """
    df = df.withColumns(dict(values))
    group_window = Window.partitionBy(*keys)
    preceding_blocks = group_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        df.groupBy(*keys, "block")
        .agg(*(agg_func(name).alias(name) for name in values))
        .select(
            *keys,
            "block",
            F.lit(True).alias("_leading"),
            *(agg_func(name).over(preceding_blocks).alias(name) for name in values),
            *(
                agg_func(name).over(group_window).alias(f"{name}_total")
                for name in values
            ),
        )
    )
    preceding_rows = (
        Window.partitionBy(*keys, "block")
        .orderBy(F.col("_leading").asc_nulls_last(), *order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    output_cols = [*values, *(f"{name}_total" for name in values)]
    return (
        df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(
            {name: agg_func(name).over(preceding_rows) for name in output_cols}
        )
        .filter(F.col("_leading").isNull())
        .drop("_leading")
    )


def exact_quantiles(df: DataFrame, keys: Sequence[str], n_quantiles: int) -> DataFrame:
    """Compute exact quantiles of `value` for each group.

    For each `part` k, starting at 1, return the lowest `value` whose cumulative count reaches
    k / `n_quantiles` of `n_rows`. This uses running counts over the distinct values, whereas
    `percentile_approx` would merge all of a group's sketches in a single task.
    """
    order_by = [*keys, "value"]
    blocks_df = with_range_blocks(df.groupBy(*order_by).count(), order_by)
    cumulative_df = with_running_aggregates(
        blocks_df, keys, ["value"], F.sum, {"below": F.col("count")}
    )
    first_part = F.expr(f"int(zeroifnull(below) * {n_quantiles} div below_total) + 1")
    last_part = F.expr(
        f"int((zeroifnull(below) + count) * {n_quantiles} div below_total)"
    )
    part = F.explode(F.sequence(first_part, last_part)).alias("part")
    n_rows = F.col("below_total").alias("n_rows")
    return cumulative_df.filter(first_part <= last_part).select(
        *keys, part, "value", n_rows
    )


def ordered_limit(
    df: DataFrame,
    order_by: Sequence[Column | str],
    limit: int,
    single_task_rows: int = _SINGLE_TASK_ROWS,
) -> DataFrame:
    """Return the first `limit` rows according to `order_by`.

    With `limit()`, every task sends up to that many rows to a single final task. If the total could
    exceed `single_task_rows`, the rows are ranked in range-partitioned blocks instead.
    """
    if limit < 0:
        raise ValueError(f"a limit cannot be negative, got {limit}")
    n_tasks = _TASKS_PER_CORE * default_parallelism(df.sparkSession)
    if limit * n_tasks <= single_task_rows:
        return df.coalesce(n_tasks).orderBy(*order_by).limit(limit)
    ranked_df = with_running_aggregates(
        with_range_blocks(df, order_by), [], order_by, F.sum, {"_ahead": F.lit(1)}
    )
    return ranked_df.filter(F.zeroifnull("_ahead") < limit).drop(
        "block", "_ahead", "_ahead_total"
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based row number in `place`.

    Spark applies the limit before the shuffle (for `n` up to its `windowGroupLimitThreshold`),
    so each task shuffles at most `n` rows even for the largest group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
