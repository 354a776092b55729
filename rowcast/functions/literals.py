"""Literals for column and SQL expressions."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array that is sent to the JVM in one call and constant-folded by the optimizer."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def double_sql(value: float) -> str:
    """Format a finite number as a SQL double literal that round-trips exactly."""
    return f"{float(value)!r}D"
