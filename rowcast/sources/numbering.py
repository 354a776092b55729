"""Assign row numbers by file position, regardless of how Spark splits the input files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowcast.distributed.joins import join_group_summary
from rowcast.distributed.workspace import new_work_dir

_SPLIT = ("_file", "_split_start")


def with_row_numbers(
    scan_df: DataFrame, output_col: str, *, per_file: bool = False
) -> DataFrame:
    """Add a 1-based row number, either per file or across all files in path order.

    Row numbers are derived from the cumulative row counts of the input splits, so the rows are
    neither sorted nor shuffled. They are materialised once because their generated ids must stay
    stable between the aggregation and the join. The window processes only one row per split.
    """
    spark = scan_df.sparkSession
    indexed_df = scan_df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split_start"),
        F.monotonically_increasing_id().alias(output_col),
    )
    staging_dir = new_work_dir(spark, "numbered")
    indexed_df.write.parquet(staging_dir)
    staged_df = spark.read.schema(indexed_df.schema.toDDL()).parquet(staging_dir)

    split_window = Window.partitionBy(*(["_file"] if per_file else [])).orderBy(*_SPLIT)
    offsets_df = (
        staged_df.groupBy(*_SPLIT)
        .agg(F.count("*").alias("_n_rows"), F.max(output_col).alias("_shift"))
        .withColumn("_shift", F.sum("_n_rows").over(split_window) - F.col("_shift"))
    )
    return (
        join_group_summary(
            staged_df, offsets_df, _SPLIT, size="_n_rows", spread_by=output_col
        )
        .withColumn(output_col, F.col(output_col) + F.col("_shift"))
        .drop(*_SPLIT, "_n_rows", "_shift")
    )
