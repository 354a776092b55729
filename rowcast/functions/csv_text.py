"""Parse CSV lines when the number of columns is not known in advance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CELL = r'"(?:[^"]++|"")*+"'


def split_cells(line: Column) -> Column:
    """Split a CSV line into an array of unquoted cells.

    A double-quoted cell may contain commas and quotes escaped as `""`. Any other quote is treated
    literally, so no line is malformed. `from_csv` cannot be used because it needs one schema for
    all rows, and each input file has its own.
    """
    cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_CELL}|[^,]*+),"), 1
    )
    return F.when(line.contains('"'), F.transform(cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a line ends in an unterminated quoted cell."""
    cell_pattern = rf'(?:{_QUOTED_CELL}|(?!"))[^,]*+,'
    return line.contains('"') & line.rlike(rf'\A(?:{cell_pattern})*+"(?:[^"]++|"")*+\z')


def _unquote(cell: Column) -> Column:
    content = F.substring(cell, 2, F.length(cell) - 2)
    unescaped = F.replace(content, F.lit('""'), F.lit('"'))
    return F.when(cell.rlike(rf"\A{_QUOTED_CELL}\z"), unescaped).otherwise(cell)


def last_header_index(header: Column, name: Column) -> Column:
    """Return the zero-based index of the last `name` in the header, or null if it is absent."""
    reverse_position = F.array_position(F.reverse(header), name)
    return F.when(reverse_position > 0, F.size(header) - reverse_position).cast("int")
