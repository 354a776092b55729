"""Parse and validate batches of delivered CSV files, each with its own header.

The input is a table of lines: `file_id`, `line_no` and `line_text`. Empty lines are skipped. A
file's first non-empty line is its header, and the rest are data lines. Columns are matched by
exact name, and a duplicate name resolves to its last occurrence. Missing trailing fields are
treated as empty, and extra fields are ignored.

Headers are joined to the lines in their input partitions, so large files are processed in parallel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcast.distributed.execution import evaluate_once
from rowcast.distributed.joins import join_group_summary
from rowcast.functions import cells
from rowcast.functions.csv_text import last_header_index, split_cells
from rowcast.functions.literals import array_literal
from rowcast.operators import cleaning
from rowcast.spec import FeatureSpec


def file_id_columns(lines: DataFrame) -> list[str]:
    """Return the columns that identify a file in reports: its id and, if present, its path."""
    return [column for column in ("file_id", "file_path") if column in lines.columns]


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with `header_line_no`, the `header` fields and `n_data_lines`."""
    is_non_empty = F.col("line_text") != ""
    id_cols = file_id_columns(lines)
    files = lines.groupBy(*id_cols).agg(
        F.min(F.when(is_non_empty, F.struct("line_no", "line_text"))).alias("first"),
        F.greatest(F.count_if(is_non_empty) - 1, F.lit(0)).alias("n_data_lines"),
    )
    return files.select(
        *id_cols,
        F.col("first.line_no").alias("header_line_no"),
        F.coalesce(split_cells(F.col("first.line_text")), F.array()).alias("header"),
        "n_data_lines",
    )


def validate_headers(headers: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add header validation results. A file is `accepted` if its header contains every feature."""
    known_names = array_literal(spec.known_names, "string")
    missing = F.array_except(array_literal(spec.feature_names, "string"), "header")
    return headers.withColumns(
        {
            "n_columns": F.size("header"),
            "n_known": F.size(F.array_intersect(known_names, "header")),
            "n_unknown": F.size(
                F.filter("header", lambda name: ~F.array_contains(known_names, name))
            ),
            "has_label": F.array_contains("header", spec.label),
            "missing_features": F.array_join(missing, ","),
            "accepted": F.size(missing) == 0,
        }
    )


def map_columns_by_header(
    lines: DataFrame, headers: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Split the data lines of the files in `headers` into label and feature string columns.

    `positions` holds each column's index in the source file, or null if the column is missing.
    If `headers` has a `stopped_at` column, that line and all later lines of the file are excluded.
    """
    known_names = array_literal(spec.known_names, "string")
    end_line_no = (
        F.col("stopped_at") if "stopped_at" in headers.columns else F.lit(None)
    )
    layouts = headers.select(
        "file_id",
        "header_line_no",
        end_line_no.cast("bigint").alias("end"),
        "n_data_lines",
        F.transform(
            known_names, lambda name: last_header_index(F.col("header"), name)
        ).alias("positions"),
    )
    non_empty = lines.filter(F.col("line_text") != "").select(
        "file_id", "line_no", "line_text"
    )
    data_lines = (
        join_group_summary(
            non_empty, layouts, ["file_id"], size="n_data_lines", spread_by="line_no"
        )
        .filter(F.col("line_no") > F.col("header_line_no"))
        .filter(F.col("end").isNull() | (F.col("line_no") < F.col("end")))
        .select(
            "file_id",
            "line_no",
            "positions",
            split_cells(F.col("line_text")).alias("_cells"),
        )
    )
    column_exprs = (
        f"get(_cells, get(positions, {index})) AS `{column}`"
        for index, column in enumerate(spec.known_columns)
    )
    return evaluate_once(
        data_lines.selectExpr("file_id", "line_no", "positions", *column_exprs)
    )


def with_first_bad_line(
    lines: DataFrame, headers: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Add `stopped_at` to validated headers: each accepted file's first line with a bad feature."""
    features = map_columns_by_header(lines, headers.filter("accepted"), spec).drop(
        spec.label_column
    )
    bad_lines = cleaning.with_bad_feature(features, spec).filter(
        F.col("bad_feature").isNotNull()
    )
    first_bad_lines = bad_lines.groupBy("file_id").agg(
        F.min("line_no").alias("stopped_at")
    )
    return headers.join(first_bad_lines, "file_id", "left")


def parse_data_lines(
    lines: DataFrame, headers: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Parse data lines as doubles. `complete` checks only the known columns present in the file."""
    typed = cleaning.cast_to_double_once(
        map_columns_by_header(lines, headers, spec), spec
    )
    return typed.withColumn("complete", _has_no_missing_values(spec)).drop("positions")


def _has_no_missing_values(spec: FeatureSpec) -> Column:
    checks = (
        f"(`{column}` IS NOT NULL AND NOT isnan(`{column}`) OR get(positions, {index}) IS NULL)"
        for index, column in enumerate(spec.known_columns)
    )
    return F.expr(" AND ".join(checks))


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the type of each column in each file: 'integer', 'double' or 'string'.

    Counts are aggregated over all lines, including headers, and the header's contribution is then
    subtracted. This avoids joining the lines and shuffles only one row per file and column.
    """
    cell = F.col("cell")
    checks = {
        "filled": cell != "",
        "bad": (cell != "") & cells.parse_number("cell").isNull(),
        "integer": ~cell.contains(".") & cell.rlike(r"\A[+-]?[0-9]++\z"),
    }
    counts = (
        lines.filter(F.col("line_text") != "")
        .select(
            "file_id",
            F.posexplode(split_cells(F.col("line_text"))).alias("position", "cell"),
        )
        .groupBy("file_id", "position")
        .agg(*(F.count_if(check).alias(name) for name, check in checks.items()))
    )
    columns = extract_headers(lines).select(
        "file_id", "n_data_lines", F.posexplode("header").alias("position", "cell")
    )
    n_non_empty, n_bad, n_integer = (
        F.col(name) - check.cast("int") for name, check in checks.items()
    )
    inferred_type = (
        F.when((n_bad > 0) | (n_non_empty == 0), "string")
        .when(n_integer == n_non_empty, "integer")
        .otherwise("double")
    )
    return columns.join(counts, ["file_id", "position"]).select(
        "file_id",
        (F.col("position") + 1).alias("column_no"),
        cell.alias("column_name"),
        inferred_type.alias("inferred_type"),
        (F.col("n_data_lines") - n_non_empty).alias("n_empty"),
        n_bad.alias("n_bad"),
    )
