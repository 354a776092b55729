"""Helpers for tuning query execution. None of them affects query results."""

import math
import uuid
from collections.abc import Callable, Hashable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_ROWS_PER_LARGE_TASK = 750_000


def evaluate_once(rows: DataFrame) -> DataFrame:
    """Add an optimiser barrier so each column is evaluated once per row, without a shuffle.

    Predicate pushdown inlines projected expressions into each filter condition, so cells would
    otherwise be parsed three times. A generator blocks pushdown and starts a new codegen method,
    which keeps wide rows within the JVM's JIT size limit. It also blocks column pruning, so select
    and filter first. Works on streaming DataFrames too.
    """
    return rows.selectExpr("inline(array(struct(*)))")


def where_wide(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter by a condition that references many columns, such as "any column is null".

    Catalyst's constraint propagation derives a variant of the condition for every combination of
    later aliases, which is exponential in the number of columns. Filtering on a flag avoids this.
    """
    return (
        evaluate_once(rows.withColumn("_wanted", condition))
        .filter("_wanted")
        .drop("_wanted")
    )


def default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def is_underpartitioned(scan_df: DataFrame) -> bool:
    """Return whether a plain file scan has at most half as many partitions as there are cores."""
    return 2 * scan_df.rdd.getNumPartitions() <= default_parallelism(
        scan_df.sparkSession
    )


def repartition_if_small(scan_df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    Large scans are returned unchanged. `partition_col` should have high cardinality.
    """
    if is_underpartitioned(scan_df):
        return scan_df.repartition(
            default_parallelism(scan_df.sparkSession), partition_col
        )
    return scan_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class BlockCache(ExitStack):
    """Cache packed row blocks for repeated cheap passes until the context exits.

    Identical plans are computed once.
    """

    def __init__(self) -> None:
        super().__init__()
        # Spark shares one cache entry between identical plans, so without a unique tag one
        # instance would unpersist another's data.
        self._name = uuid.uuid4().hex
        self._made, self._locks = {}, {}

    def once[T](self, key: Hashable, factory: Callable[[], T]) -> T:
        """Memoise the result of `factory` by `key`. Other threads block until it is computed."""
        with self._locks.setdefault(key, Lock()):
            if key not in self._made:
                self._made[key] = factory()
                self.callback(self._made.pop, key)
            return self._made[key]

    def hold(self, blocks_df: DataFrame, n_rows: int) -> DataFrame:
        """Cache blocks totalling `n_rows` rows and coalesce to a multiple of the core count."""
        n_cores = default_parallelism(blocks_df.sparkSession)
        n_tasks = n_cores * max(math.ceil(n_rows / _ROWS_PER_LARGE_TASK / n_cores), 1)
        cached_df = self.enter_context(
            cached(blocks_df.withColumn("_holder", F.lit(self._name)))
        )
        # Materialise before coalescing, so that no task reads several partitions of unpacked rows.
        cached_df.count()
        return cached_df.drop("_holder").coalesce(n_tasks)


def run_concurrently[T](
    spark: SparkSession,
    actions: Sequence[Callable[[], T]],
    parallelism: int | None = None,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(parallelism or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
