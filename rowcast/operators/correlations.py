"""Pairwise Pearson and Spearman correlations, computed in two passes over the rows."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcast.distributed.joins import join_group_summary
from rowcast.distributed.ordered import with_running_aggregates, with_range_blocks
from rowcast.functions.literals import array_literal
from rowcast.functions.vectors import unpivot_features

# Columns with at most this many distinct values look up their ranks in an array literal.
LOW_CARDINALITY_THRESHOLD = 256


def correlations(
    rows: DataFrame,
    columns: Sequence[str],
    cardinality_threshold: int = LOW_CARDINALITY_THRESHOLD,
) -> DataFrame:
    """Compute `pearson` and `spearman` for each column pair; null if either column is constant.

    Columns must contain finite doubles. Ranks are exact, and ties get their average rank. They are
    derived from cumulative counts over each column's distinct values, so the input rows are never
    sorted. Rows are shuffled only for columns with too many distinct values to broadcast.
    """
    ranks = _ranks(rows, columns)
    reaches_median = 2 * (F.zeroifnull("below") + F.col("count")) >= F.col(
        "below_total"
    )
    lookup_entry = F.when(
        F.col("lower_values_total") <= cardinality_threshold, F.struct("value", "rank")
    )
    column_stats = ranks.groupBy("slot").agg(
        F.min(F.when(reaches_median, F.col("value"))).alias("median"),
        (F.max("value") / 2 - F.min("value") / 2).alias("half_range"),
        F.collect_list(lookup_entry).alias("ranks"),
    )

    # Center on the median and scale by the range to avoid overflow and catastrophic cancellation.
    scaled_cols = [F.lit(0.0)] * len(columns)
    rank_cols = [F.lit(0.0)] * len(columns)
    for index, median, half_range, rank_lookup in column_stats.where(
        "half_range > 0"
    ).collect():
        value = F.col(columns[index])
        scaled_cols[index] = (value / 2 - median / 2) / half_range
        if rank_lookup:
            values, value_ranks = (
                array_literal(part, "double") for part in zip(*rank_lookup)
            )
            rank_cols[index] = F.element_at(
                value_ranks, F.array_position(values, value).cast("int")
            )
        else:
            rank_table = ranks.where(F.col("slot") == index).select(
                "value", "rank", "count"
            )
            rank_table = rank_table.toDF(columns[index], f"_rank_{index}", "_count")
            salted = rows.withColumn("_spread", F.spark_partition_id())
            rows = join_group_summary(
                salted, rank_table, [columns[index]], size="_count", spread_by="_spread"
            )
            rows, rank_cols[index] = rows.drop("_count"), F.col(f"_rank_{index}")

    n_rows, matrix = _correlation_matrix(rows, [*scaled_cols, *rank_cols])
    a, b = np.triu_indices(len(columns), 1)
    pairs = {
        "column_a": pa.array(columns).take(a),
        "column_b": pa.array(columns).take(b),
        "n_rows": np.full(len(a), n_rows),
        "pearson": pa.array(matrix[a, b], from_pandas=True),
        "spearman": pa.array(
            matrix[a + len(columns), b + len(columns)], from_pandas=True
        ),
    }
    return rows.sparkSession.createDataFrame(pa.table(pairs))


def _ranks(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `count` and average `rank`, scaled to [-0.5, 0.5], per `slot` and `value`."""
    counts = rows.select(unpivot_features(columns)).groupBy("slot", "value").count()
    sums = {"below": F.col("count"), "lower_values": F.lit(1)}
    blocks = with_range_blocks(counts, ["slot", "value"])
    midrank = (F.zeroifnull("below") + F.col("count") / 2) / F.col("below_total")
    return with_running_aggregates(blocks, ["slot"], ["value"], F.sum, sums).withColumn(
        "rank", midrank - 0.5
    )


def _correlation_matrix(
    rows: DataFrame, values: Sequence[Column]
) -> tuple[int, np.ndarray]:
    """Compute the row count and correlations (NaN if undefined) from per-task Gram matrices."""
    width = len(values) + 1

    def compute_gram_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            block = batch["values"].flatten().to_numpy().reshape(-1, width)
            gram += block.T @ block
        yield pa.record_batch({"place": np.arange(gram.size), "sum": gram.ravel()})

    vectors = rows.select(F.array(F.lit(1.0), *values).alias("values"))
    partial_sums = vectors.mapInArrow(compute_gram_matrix, "place bigint, sum double")
    gram = np.zeros((width, width))
    for index, total in partial_sums.groupBy("place").sum("sum").collect():
        gram.flat[index] = total
    n_rows, sums = gram[0, 0], gram[0, 1:]
    with np.errstate(invalid="ignore", divide="ignore"):
        covariance = gram[1:, 1:] - np.outer(sums, sums) / n_rows
        deviations = np.sqrt(covariance.diagonal())
        return int(n_rows), np.clip(
            covariance / np.outer(deviations, deviations), -1, 1
        )
