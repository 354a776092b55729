"""Cleaning and data quality reports for the survey export."""

from pyspark.sql import DataFrame, SparkSession

from rowcast.distributed.workspace import new_work_dir
from rowcast.jobs.prepare import prepare_table, quarantine_incomplete
from rowcast.operators import cleaning, profiling
from rowcast.plans import inputs
from rowcast.plans import sql_terms as sql
from rowcast.plans.inputs import SPEC
from rowcast.sources import tables
from rowcast.sources.csv_files import read_csv, write_csv


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the label and features of every survey row to double; unparseable values become null."""
    return cleaning.cast_to_double(inputs.table(spark, data_dir, "survey_rows"), SPEC)


COERCE_NUMERIC_SQL = f"WITH {sql.SURVEY_CTES} SELECT * EXCLUDE (bad_feature) FROM typed"


def prepare_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the complete survey rows as a typed, labelled table, and return that table."""
    output_dir = new_work_dir(spark, "prepared")
    prepare_table(spark, inputs.table_path(data_dir, "survey_rows"), output_dir)
    return spark.read.parquet(output_dir)


PREPARE_TRAINING_TABLE_SQL = f"""
    WITH {sql.SURVEY_CTES}
    SELECT * EXCLUDE (bad_feature), diabetes_012 AS label FROM typed WHERE {sql.IS_COMPLETE}"""


def prepare_scoring_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed features of every scorable row, whether or not it has a label."""
    return cleaning.get_scorable_rows(
        inputs.read_raw_survey(spark, data_dir, "row_id"), SPEC
    )


PREPARE_SCORING_INPUT_SQL = f"""
    WITH {sql.SURVEY_CTES} SELECT row_id, {sql.FEATURES} FROM typed WHERE {sql.IS_SCORABLE}"""


def dropped_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows dropped by cleaning, and list the failing columns for each."""
    quarantine_dir = new_work_dir(spark, "dropped")
    quarantine_incomplete(
        spark, inputs.table(spark, data_dir, "survey_rows"), quarantine_dir
    )
    return spark.read.parquet(quarantine_dir).select(
        "row_id",
        "site_id",
        "n_failing",
        "failing_columns",
        "first_reason",
        "first_cell",
    )


_CELLS_SQL = f"""
    cells AS (
        SELECT row_id, site_id, feature, value AS text, {sql.parse_number("value")} AS number,
            list_position([lower(name) FOR name IN {sql.KNOWN_NAMES}], feature) AS position,
            CASE WHEN coalesce(text, '') = '' THEN 'empty' WHEN number IS NULL THEN 'bad'
                 WHEN isnan(number) THEN 'nan' WHEN isinf(number) THEN 'infinite'
                 ELSE 'finite' END AS state
        FROM {sql.unpivot("survey_rows", SPEC.known_names)})"""

DROPPED_ROW_REPORT_SQL = f"""
    WITH {_CELLS_SQL}
    SELECT row_id, site_id, count(*)::INT AS n_failing,
        string_agg(feature, ',' ORDER BY position) AS failing_columns,
        first(state ORDER BY position) AS first_reason, first(text ORDER BY position) AS first_cell
    FROM cells WHERE state IN ('empty', 'bad', 'nan') GROUP BY row_id, site_id"""


def cell_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid and invalid numeric values in each survey column, and report its range."""
    return profiling.profile_columns(
        inputs.read_raw_survey(spark, data_dir), SPEC.known_columns
    )


CELL_QUALITY_PROFILE_SQL = f"""
    WITH {_CELLS_SQL}
    SELECT feature AS column_name, count(*) FILTER (state = 'empty') AS n_empty,
        count(*) FILTER (state = 'bad') AS n_bad, count(*) FILTER (state = 'nan') AS n_nan,
        count(*) FILTER (state = 'infinite') AS n_infinite,
        count(*) FILTER (state = 'finite') AS n_finite,
        count(DISTINCT number) FILTER (state = 'finite') AS n_distinct,
        min(number) FILTER (state = 'finite') AS min_value,
        max(number) FILTER (state = 'finite') AS max_value
    FROM (SELECT lower(unnest({sql.KNOWN_NAMES})) AS feature) LEFT JOIN cells USING (feature)
    GROUP BY feature"""


def row_counts_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows eligible for publishing, scoring and training, per site and in total."""
    return profiling.cleaning_funnel(
        inputs.table(spark, data_dir, "survey_rows"), SPEC, "site_id"
    )


ROW_COUNTS_BY_SITE_SQL = f"""
    WITH {sql.SURVEY_CTES}
    SELECT grouping(site_id) = 1 AS is_total, site_id, count(*) AS n_raw,
        count(*) FILTER (bad_feature IS NULL) AS n_publishable,
        count(*) FILTER ({sql.IS_SCORABLE}) AS n_scorable,
        count(*) FILTER ({sql.IS_COMPLETE}) AS n_complete,
        count(*) FILTER ({sql.IS_TRAINABLE}) AS n_trainable
    FROM typed GROUP BY ROLLUP (site_id)"""


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw survey as CSV with a header, then read it back."""
    raw_df = tables.read_rows(spark, inputs.table_path(data_dir, "survey_rows"), SPEC)
    export_df = tables.with_header_names(raw_df, SPEC)
    export_dir = new_work_dir(spark, "export")
    write_csv(export_df, export_dir)
    return tables.read_rows(
        spark, read_csv(spark, export_dir, schema=export_df.schema), SPEC
    )


_TEXT_COLUMNS = (*SPEC.known_names, "note")

CSV_ROUND_TRIP_SQL = f"""
    SELECT row_id, site_id, {sql.render_per_field("nullif({column}, '') AS {column}", _TEXT_COLUMNS)}
    FROM survey_rows"""
