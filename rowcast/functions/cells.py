"""Parse text cells as numbers and validate them.

A cell is *empty* if it is null or has length zero. It is a *number* if, ignoring surrounding
ASCII whitespace, it is a decimal literal, `nan` or an optionally signed `inf` or `infinity`
(case-insensitive). Anything else is *bad*. Empty and bad cells parse to null and never fail a job.

These helpers run once per column of wide tables, so they are written as SQL strings, which take
one JVM call per expression instead of one per operator.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"(?i)\A\s*+(?:[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?)|nan)\s*+\z"


def parse_number(column: str) -> Column:
    """Parse a string column as a double.

    The regex guards the cast, which is too permissive and incurs an exception for every value it
    rejects. The most common values, such as `27.0`, take a fast path that skips the regex.
    """
    cell = f"`{column}`"
    is_fast_path = f"endswith({cell}, '.0') AND {cell} >= '0'"
    return F.expr(
        f"CASE WHEN {cell} = '0.0' THEN 0D WHEN {cell} = '1.0' THEN 1D "
        f"WHEN {is_fast_path} OR {cell} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast({cell} AS DOUBLE) + 0D END"
    )


def to_double(column: str) -> Column:
    """Cast a numeric column to double. Adding zero normalises -0 to 0."""
    return F.expr(f"try_cast(`{column}` AS DOUBLE) + 0D")


def as_number(column: str, data_type: str) -> Column:
    """Convert a column to double, parsing strings and casting other types."""
    return parse_number(column) if data_type == "string" else to_double(column)


def cell_state(text: Column, number: Column) -> Column:
    """Classify a cell and its parsed number as 'empty', 'bad', 'nan', 'infinite' or 'finite'."""
    return (
        F.when(text.isNull() | (text == ""), "empty")
        .when(number.isNull(), "bad")
        .when(F.isnan(number), "nan")
        .when(F.abs(number) == float("inf"), "infinite")
        .otherwise("finite")
    )


def is_missing(number: Column) -> Column:
    """Check whether a number is null or NaN."""
    return number.isNull() | F.isnan(number)


def none_missing(columns: Sequence[str]) -> Column:
    """Check that no double column is null or NaN. Infinity is allowed. The result is never null."""
    return _all_below(columns, "NaN")


def all_finite(columns: Sequence[str]) -> Column:
    """Check that every double column is finite. The result is never null."""
    return _all_below(columns, "Infinity")


def _all_below(columns: Sequence[str], bound: str) -> Column:
    """Check that absolute values are non-null and below `bound`. Spark sorts NaN above infinity."""
    checks = (
        f"(`{name}` IS NOT NULL AND abs(`{name}`) < double('{bound}'))"
        for name in columns
    )
    return F.expr(" AND ".join(checks) or "true")
