"""Jobs that write cleaned tables and quarantine incomplete rows."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.distributed.workspace import checkpoint_rows
from rowcast.operators import cleaning, deliveries
from rowcast.sources import tables
from rowcast.sources.csv_files import read_lines
from rowcast.spec import HEALTH_SURVEY, FeatureSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningReport:
    n_raw: int
    n_kept: int


def prepare_table(
    spark: SparkSession,
    source: tables.Rows,
    output_path: str,
    spec: FeatureSpec = HEALTH_SURVEY,
) -> CleaningReport:
    """Write the complete rows, typed and labelled, overwriting any existing table."""
    tables.validate_output_paths(spark, source, output_path)
    raw_df, observation = tables.observe_row_count(
        tables.read_rows(spark, source, spec)
    )
    n_kept = tables.write_table(cleaning.get_complete_rows(raw_df, spec), output_path)
    log.info("kept %d of %d rows", n_kept, observation.get["n_rows"])
    return CleaningReport(observation.get["n_rows"], n_kept)


def quarantine_incomplete(
    spark: SparkSession,
    source: tables.Rows,
    quarantine_path: str,
    spec: FeatureSpec = HEALTH_SURVEY,
) -> int:
    """Quarantine the rows `prepare_table` drops, keeping raw values and listing invalid cells."""
    tables.validate_output_paths(spark, source, quarantine_path)
    incomplete_df = cleaning.get_incomplete_rows(
        tables.read_rows(spark, source, spec), spec
    )
    n_dropped = tables.write_table(incomplete_df, quarantine_path)
    log.info("%d incomplete rows are in %s", n_dropped, quarantine_path)
    return n_dropped


def clean_files(
    spark: SparkSession,
    source: tables.Rows,
    output_path: str,
    spec: FeatureSpec = HEALTH_SURVEY,
) -> DataFrame:
    """Write the complete lines of CSV files (a path or a DataFrame of lines) to one typed table.

    Each file is validated only on the label and feature columns it has, so labelled and unlabelled
    files can be mixed. Returns per-file counts: `n_known` columns, `n_kept` and `n_dropped` lines.
    """
    tables.validate_output_paths(spark, source, output_path)
    lines = read_lines(spark, source) if isinstance(source, str) else source
    headers = checkpoint_rows(
        deliveries.validate_headers(deliveries.extract_headers(lines), spec)
    )
    complete_df = (
        deliveries.parse_data_lines(lines, headers, spec)
        .filter("complete")
        .drop("complete")
    )
    log.info("kept %d lines", tables.write_table(complete_df, output_path))

    row_counts = (
        spark.read.schema(complete_df.schema)
        .parquet(output_path)
        .groupBy("file_id")
        .count()
    )
    n_kept = F.zeroifnull("count")
    return headers.join(row_counts, "file_id", "left").select(
        *deliveries.file_id_columns(lines),
        "n_known",
        n_kept.alias("n_kept"),
        (F.col("n_data_lines") - n_kept).alias("n_dropped"),
    )
