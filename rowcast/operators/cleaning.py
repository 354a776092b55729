"""Cast and validate raw rows for publishing, scoring and training.

Each validation level is stricter than the previous one:

* *publishable*: no feature contains non-numeric text;
* *scorable*: every feature is a number other than NaN (infinity is allowed);
* *complete*: scorable, and the label is also a number other than NaN;
* *trainable*: every feature is finite and the label is a valid class index.

All transformations are projections or filters, so they support both batch and streaming input.
"""

from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcast.distributed.execution import evaluate_once, where_wide
from rowcast.functions import cells
from rowcast.functions.literals import array_literal
from rowcast.spec import FeatureSpec

# Parsing this many string columns still fits in one generated method that the JVM will compile.
# For rows wider than the maxFields setting, Spark splits the generated code automatically.
_COLUMNS_PER_STEP = 11
_WIDE_ROW_SETTING = "spark.sql.codegen.maxFields"


def require_columns(rows: DataFrame, spec: FeatureSpec, *, label: bool = False) -> None:
    """Raise a ValueError listing any missing feature columns (and the label, if required)."""
    present = {column.lower() for column in rows.columns}
    required = list(zip(spec.known_names, spec.known_columns, strict=True))[
        0 if label else 1 :
    ]
    if missing := [name for name, column in required if column not in present]:
        raise ValueError(f"the input lacks these columns: {', '.join(missing)}")


def present_columns(rows: DataFrame, spec: FeatureSpec) -> list[str]:
    """Return the label and feature columns present in `rows`."""
    present = {column.lower() for column in rows.columns}
    return [column for column in spec.known_columns if column in present]


def text_column(column: str) -> str:
    """Return the name of the raw text column added by `cast_to_double_once(keep_text=True)`."""
    return f"_text_{column}"


def cast_to_double(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Cast any label and feature columns to double, leaving other columns unchanged.

    This is a plain projection, so predicate pushdown and column pruning still apply.
    """
    types = {name.lower(): data_type for name, data_type in rows.dtypes}
    known_cols = present_columns(rows, spec)
    return rows.withColumns(
        {column: cells.as_number(column, types[column]) for column in known_cols}
    )


def cast_to_double_once(
    rows: DataFrame, spec: FeatureSpec, *, keep_text: bool = False
) -> DataFrame:
    """Cast like `cast_to_double`, but prevent downstream validation from reparsing each value.

    This blocks predicate pushdown and column pruning, so select and filter first.
    """
    types = {name.lower(): data_type for name, data_type in rows.dtypes}
    known_cols = present_columns(rows, spec)
    if keep_text:
        text_exprs = (
            f"string(`{column}`) AS `{text_column(column)}`" for column in known_cols
        )
        rows = rows.selectExpr("*", *text_exprs)
    if numeric_cols := [column for column in known_cols if types[column] != "string"]:
        rows = rows.withColumns(
            {column: cells.to_double(column) for column in numeric_cols}
        )
    is_wide = len(rows.columns) > int(rows.sparkSession.conf.get(_WIDE_ROW_SETTING))
    string_cols = [column for column in known_cols if column not in numeric_cols]
    for batch in batched(
        string_cols, len(rows.columns) if is_wide else _COLUMNS_PER_STEP
    ):
        parsed = {column: cells.parse_number(column) for column in batch}
        rows = evaluate_once(rows.withColumns(parsed))
    return rows


def restore_text(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Replace parsed values with the raw text saved by `cast_to_double_once(keep_text=True)`."""
    known_cols = present_columns(rows, spec)
    restored = rows.withColumns(
        {column: F.col(text_column(column)) for column in known_cols}
    )
    return restored.drop(*map(text_column, known_cols))


def with_bad_feature(
    rows: DataFrame, spec: FeatureSpec, *, keep_text: bool = False
) -> DataFrame:
    """Cast and add `bad_feature`: the first feature with non-numeric text, null if publishable."""
    require_columns(rows, spec)
    branches = (
        f"WHEN `{column}` IS NULL AND `{text_column(column)}` != '' THEN '{column}'"
        for column in spec.feature_columns
    )
    first_bad = F.expr(f"CASE {' '.join(branches)} END")
    checked = cast_to_double_once(rows, spec, keep_text=True).withColumn(
        "bad_feature", first_bad
    )
    cols_to_drop = [] if keep_text else map(text_column, spec.known_columns)
    return evaluate_once(checked.drop(*cols_to_drop))


def is_scorable(spec: FeatureSpec) -> Column:
    return cells.none_missing(spec.feature_columns)


def is_complete(spec: FeatureSpec) -> Column:
    return cells.none_missing(spec.known_columns)


def is_finite(spec: FeatureSpec) -> Column:
    return cells.all_finite(spec.feature_columns)


def is_trainable(spec: FeatureSpec) -> Column:
    label = F.col(spec.label_column)
    return label.isNotNull() & label.isin(*map(float, spec.classes)) & is_finite(spec)


def drop_incomplete(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Cast to double, then drop rows with a null or NaN in any label or feature column present."""
    return cast_to_double_once(rows, spec).filter(
        cells.none_missing(present_columns(rows, spec))
    )


def get_scorable_rows(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return typed rows that a model can score. The label is dropped without being validated."""
    require_columns(rows, spec)
    return drop_incomplete(rows.drop(spec.label_column), spec)


def get_complete_rows(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return typed rows with no missing values, copying the numeric label to `label`."""
    require_columns(rows, spec, label=True)
    return drop_incomplete(rows, spec).withColumn("label", F.col(spec.label_column))


def get_trainable_rows(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return typed rows valid for training or evaluation, with the class index in `label`."""
    require_columns(rows, spec, label=True)
    trainable = cast_to_double_once(rows, spec).filter(is_trainable(spec))
    return trainable.withColumn("label", F.col(spec.label_column).try_cast("int"))


def get_incomplete_rows(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return the rows rejected by `get_complete_rows`, with their raw values and the reason.

    Adds `n_failing` and `failing_columns` (comma-separated, label first), plus `first_reason`
    ('empty', 'bad' or 'nan') and `first_cell` for the first failing column.
    """
    require_columns(rows, spec, label=True)
    known_cols = spec.known_columns
    all_cells = F.arrays_zip(
        array_literal(known_cols, "string").alias("name"),
        F.array(*map(text_column, known_cols)).alias("text"),
        F.array(*known_cols).alias("number"),
    )
    first_failure = F.get("_failing", 0)
    return (
        cast_to_double_once(rows, spec, keep_text=True)
        .transform(where_wide, ~is_complete(spec))
        .withColumn(
            "_failing",
            F.filter(all_cells, lambda cell: cells.is_missing(cell["number"])),
        )
        .withColumns(
            {
                "n_failing": F.size("_failing"),
                "failing_columns": F.array_join("_failing.name", ","),
                "first_reason": cells.cell_state(
                    first_failure["text"], first_failure["number"]
                ),
                "first_cell": first_failure["text"],
            }
        )
        .drop("_failing")
        .transform(restore_text, spec)
    )


def unpack_vectors(rows: DataFrame, column: str, spec: FeatureSpec) -> DataFrame:
    """Expand an array column into one column per feature, dropping rows of the wrong length."""
    features = spec.feature_columns
    exprs = (
        f"double(get(`{column}`, {index})) AS `{name}`"
        for index, name in enumerate(features)
    )
    valid_rows = rows.filter(F.size(column) == len(features))
    return evaluate_once(valid_rows.selectExpr("*", *exprs).drop(column))
