"""Read and write CSV datasets with a header, and read delivered CSV files as raw lines."""

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowcast.functions.csv_text import ends_inside_quotes
from rowcast.sources import storage
from rowcast.sources.numbering import with_row_numbers

MULTILINE_SETTING = "spark.rowcast.csv.multiline"

# Marker file written with each export, keyed by whether any cell contains a line break.
_EXPORT_MARKERS = {True: "_MULTILINE", False: "_SINGLE_LINE"}

# Multiline CSV files cannot be split across tasks, so cap the rows per exported file.
_ROWS_PER_FILE = 200_000

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # Defaults to the NUL character, which the parser would then drop from quoted cells.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite `path` with CSV files. Nulls and empty strings are both written as empty cells."""
    storage.require_replaceable(rows.sparkSession, path)
    renamed = rows.toDF(*(f"cell_{index}" for index in range(len(rows.columns))))
    string_columns = [
        name for name, data_type in renamed.dtypes if data_type == "string"
    ]
    row_text = F.concat_ws("", F.lit("".join(rows.columns)), *string_columns)
    line_breaks = Observation()
    observed = renamed.observe(
        line_breaks,
        F.count_if(row_text.contains("\n") | row_text.contains("\r")).alias("n_rows"),
    )
    session_limit = int(rows.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile"))
    max_rows_per_file = session_limit if session_limit > 0 else _ROWS_PER_FILE
    writer = observed.toDF(*rows.columns).write.option(
        "maxRecordsPerFile", max_rows_per_file
    )
    writer.options(**_DIALECT, emptyValue="").csv(path, mode="overwrite")
    storage.write_marker(
        rows.sparkSession, f"{path}/{_EXPORT_MARKERS[line_breaks.get['n_rows'] > 0]}"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    schema: StructType | None = None,
    infer_types: bool = False,
    multiline: bool | None = None,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header.

    Columns are strings unless `schema` is given or `infer_types` is set, which costs a second pass.
    A header mismatch fails the read instead of mapping columns by position; use `read_lines` for
    such files.

    By default each line is one row, so files can be split across tasks. Line breaks in quoted cells
    require `multiline`, which defaults to the session's `spark.rowcast.csv.multiline` and reads
    each file in a single task. In both modes an unclosed quote raises `ValueError`, where Spark
    would silently merge or truncate rows. For `write_csv` exports, a marker file sets the mode.
    """
    marker_modes = [
        mode for mode, name in _EXPORT_MARKERS.items() if _has_marker(spark, path, name)
    ]
    if marker_modes:
        multiline = marker_modes[0]
    else:
        if multiline is None:
            multiline = spark.conf.get(MULTILINE_SETTING, "false").lower() == "true"
        _require_closed_quotes(spark, path, multiline)
    return spark.read.options(**_DIALECT).csv(
        path,
        schema=schema,
        inferSchema=infer_types,
        enforceSchema=False,
        multiLine=multiline,
        # In multiline mode, this catches an unclosed quote that runs into the next quoted cell.
        unescapedQuoteHandling="RAISE_ERROR" if multiline else None,
    )


def _has_marker(spark: SparkSession, path: str, marker: str) -> bool:
    return not storage.is_file(spark, path) and storage.exists(
        spark, f"{path}/{marker}"
    )


def _require_closed_quotes(spark: SparkSession, path: str, multiline: bool) -> None:
    """Raise `ValueError` on an unclosed quote, scanning lines in parallel without parsing cells."""
    line = F.col("value")
    lines = spark.read.text(path).filter(line.contains('"'))
    lines = lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.left(line, F.lit(200)).alias("excerpt"),
        ends_inside_quotes(line).alias("opens"),
        ends_inside_quotes(F.concat(F.lit('"'), line)).alias("stays_open"),
    )
    if unclosed := (
        _find_unclosed_quotes(lines) if multiline else lines.filter("opens")
    ).first():
        hint = (
            "" if multiline else f"; if cells hold line breaks, set {MULTILINE_SETTING}"
        )
        raise ValueError(
            f"a quote never closes in {unclosed.file}: {unclosed.excerpt!r}{hint}"
        )


def _find_unclosed_quotes(lines: DataFrame) -> DataFrame:
    """Return the lines that leave a quoted cell unclosed at the end of a file.

    A line where `opens` equals `stays_open` determines the quote state regardless of earlier lines.
    Each subsequent line with `opens` set toggles the state.
    """
    file_window = Window.partitionBy("file")
    reverse_window = file_window.orderBy(F.desc("split"), F.desc("position"))
    later_window = reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        lines.withColumn("position", F.monotonically_increasing_id())
        .withColumn(
            "settled_later", F.count_if(F.expr("opens = stays_open")).over(later_window)
        )
        .filter("opens AND settled_later = 0")
        .withColumn("n_turns", F.count("*").over(file_window))
        .filter("n_turns % 2 = 1")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as `file_id`, `file_path`, `line_no` (1-based) and `line_text`.

    A file redelivered under the same name gets a new ID.
    """
    lines = spark.read.text(path).select(
        F.xxhash64("_metadata.file_path", "_metadata.file_modification_time").alias(
            "file_id"
        ),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("value").alias("line_text"),
    )
    return with_row_numbers(lines, "line_no", per_file=True)
