"""Parsing, validation and cleaning of incoming CSV files."""

from pyspark.sql import DataFrame, SparkSession

from rowcast.distributed.workspace import new_work_dir
from rowcast.jobs.prepare import clean_files
from rowcast.operators import deliveries
from rowcast.plans import inputs
from rowcast.plans import sql_terms as sql
from rowcast.plans.inputs import SPEC


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the data lines of all files into one typed table, matching columns by header name."""
    lines_df = inputs.csv_lines(spark, data_dir)
    return deliveries.parse_data_lines(
        lines_df, deliveries.extract_headers(lines_df), SPEC
    ).drop("complete")


CSV_SCAN_SQL = (
    f"WITH {sql.FILES_CTES} SELECT file_id, line_no, {sql.AS_NUMBERS} FROM bound_lines"
)


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each file's header contains all features, and list any that are missing."""
    headers_df = deliveries.extract_headers(inputs.table(spark, data_dir, "csv_lines"))
    return deliveries.validate_headers(headers_df, SPEC).select(
        "file_id",
        "n_columns",
        "n_data_lines",
        "has_label",
        "missing_features",
        "n_unknown",
        "accepted",
    )


CSV_HEADER_CHECK_SQL = f"""
    WITH {sql.FILES_CTES}
    SELECT file_id, len(header)::INT AS n_columns, n_data_lines,
        list_contains(header, '{SPEC.label}') AS has_label,
        coalesce(array_to_string(
            [name FOR name IN {sql.FEATURE_NAMES} IF NOT list_contains(header, name)], ','), '')
            AS missing_features,
        len([name FOR name IN header IF NOT list_contains({sql.KNOWN_NAMES}, name)])::INT
            AS n_unknown,
        missing_features = '' AS accepted
    FROM headers"""


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each file from all of its values."""
    return deliveries.infer_types(inputs.csv_lines(spark, data_dir))


CSV_INFER_TYPES_SQL = rf"""
    WITH {sql.FILES_CTES},
    positions AS (
        SELECT file_id, unnest(header) AS column_name, generate_subscripts(header, 1) AS column_no
        FROM headers),
    column_cells AS (
        SELECT file_id, column_no, column_name, line_no, nullif(cells[column_no], '') AS cell,
            {sql.parse_number("cell")} AS number
        FROM positions LEFT JOIN data_lines USING (file_id))
    SELECT file_id, column_no::INT AS column_no, column_name,
        CASE WHEN count(number) = 0 OR count(number) < count(cell) THEN 'string'
             WHEN bool_and(regexp_full_match(cell, '[+-]?\d+')) THEN 'integer'
             ELSE 'double' END AS inferred_type,
        count(line_no) - count(cell) AS n_empty, count(cell) - count(number) AS n_bad
    FROM column_cells GROUP BY file_id, column_no, column_name"""


def clean_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the complete lines of all files as a typed table; return the counts per file."""
    return clean_files(
        spark, inputs.csv_lines(spark, data_dir), new_work_dir(spark, "clean-lines")
    )


_HAS_GAP_SQL = sql.render_per_field(
    "list_contains(header, '{name}') AND coalesce(isnan({column}), true)",
    SPEC.known_names,
    " OR ",
)

CLEAN_CSV_FILES_SQL = f"""
    WITH {sql.FILES_CTES},
    judged AS (
        SELECT file_id, {_HAS_GAP_SQL} AS dropped
        FROM (SELECT file_id, header, {sql.AS_NUMBERS} FROM bound_lines))
    SELECT file_id,
        len([name FOR name IN {sql.KNOWN_NAMES} IF list_contains(header, name)])::INT AS n_known,
        count(*) FILTER (NOT dropped) AS n_kept, count(*) FILTER (dropped) AS n_dropped
    FROM headers LEFT JOIN judged USING (file_id) GROUP BY file_id, header"""
