"""Parse and serialize JSON message bodies.

Fields are matched by exact name at the top level of a JSON object; duplicate keys resolve to the
last value. A type mismatch, such as a quoted number, makes that field null. NaN and infinities
parse as numbers, quoted or not. If the body is not a JSON object, every field is null.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StringType, StructType

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}

# Match the start of a string, boolean, array or object; an integer that cannot overflow; any key.
_OTHER_VALUE = r'\s*+["tf\[{]'
_SMALL_INTEGER = r"\s*+-?\d{1,9}+\s*+[,}]"
_KEY = r'([{,]\s*+)("(?:[^"\\:,]|\\.)++"\s*+:)'


def parse_body(body: Column, schema: StructType) -> Column:
    """Parse a binary JSON body into a struct.

    `from_json` skips values that do not match the field type, even malformed ones, so it would keep
    the 1 in `{"a": 1, "a": "x"}`. The few bodies that may contain such a value are validated, and
    `"a": null` is inserted before each entry. String fields accept any value and need no repair.
    """
    text = body.cast("string")

    def get_escaped_names(data_type: DataType) -> list[str]:
        return [
            re.escape(field.name) for field in schema if field.dataType == data_type
        ]

    not_string_field = "".join(
        f'(?<!"{name}":)' for name in get_escaped_names(StringType())
    )
    needs_repair = text.rlike(f":(?={_OTHER_VALUE}){not_string_field}")
    for name in get_escaped_names(IntegerType()):
        # The field name may be written with escape sequences.
        needs_repair |= text.contains("\\") | text.rlike(
            rf'"{name}"\s*+:(?!{_SMALL_INTEGER})'
        )
    with_null_resets = F.regexp_replace(text, _KEY, "$1$2null,$2")
    repaired = F.when(top_level_keys(body).isNotNull(), with_null_resets)
    return F.from_json(F.when(needs_repair, repaired).otherwise(text), schema)


def top_level_keys(body: Column) -> Column:
    """Return the top-level keys, including duplicates, or null if the body is not a JSON object.

    `json_object_keys` would reject objects that contain an unquoted NaN.
    """
    return F.map_keys(F.from_json(body.cast("string"), "map<string,string>"))


def write_body(*fields: Column | str) -> Column:
    """Serialize fields in order as UTF-8 JSON, with explicit nulls and millisecond UTC times."""
    return F.to_json(F.struct(*fields), _WRITE_OPTIONS).cast("binary")
