"""Staging tables in shared storage that truncate lineage and survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowcast.distributed.joins import fits_broadcast, estimate_size_bytes
from rowcast.distributed.workspace import get_shared_dir, new_work_dir
from rowcast.sources import storage

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A single row can be several megabytes, so the writer checks buffer sizes from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class StagingArea:
    """A folder for the intermediate tables of a single run."""

    folder: str

    def table(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back, cleaning up its upstream shuffle files.

        Spark only exposes shuffle cleanup as a session setting, so it is enabled during the write.
        """
        spark = df.sparkSession
        path = f"{self.folder}/{uuid.uuid4().hex}"
        previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            df.write.options(**_PARQUET_OPTIONS).parquet(path)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
        return spark.read.schema(df.schema).parquet(path)

    def measured(
        self, df: DataFrame, *metrics: Column
    ) -> tuple[DataFrame, *tuple[int, ...]]:
        """Stage `df` and return it, followed by the sums or counts observed during the write."""
        observation = Observation()
        aliased_metrics = (
            metric.alias(f"total_{i}") for i, metric in enumerate(metrics)
        )
        staged_df = self.table(df.observe(observation, *aliased_metrics))
        return staged_df, *(
            observation.get[f"total_{i}"] or 0 for i in range(len(metrics))
        )

    def join_side(self, df: DataFrame) -> DataFrame:
        """Stage `df` and hint a broadcast join if it is small enough, otherwise a sort-merge join.

        In a sort-merge join, adaptive query execution splits skewed partitions.
        """
        staged_df, size_bytes = self.measured(df, estimate_size_bytes())
        if fits_broadcast(df.sparkSession, size_bytes):
            return F.broadcast(staged_df)
        return staged_df.hint("merge")


def create_persistent_staging(spark: SparkSession, prefix: str) -> StagingArea:
    """Create a staging area for tables that a returned DataFrame still depends on."""
    return StagingArea(new_work_dir(spark, prefix))


@contextmanager
def scratch(spark: SparkSession, prefix: str) -> Iterator[StagingArea]:
    """Yield a temporary staging area that is deleted on exit."""
    with storage.temporary_folder(spark, get_shared_dir(spark), prefix) as folder:
        yield StagingArea(folder)
