"""Profile raw columns and count the rows that pass each cleaning stage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcast.functions import cells
from rowcast.functions.literals import array_literal
from rowcast.operators import cleaning
from rowcast.spec import FeatureSpec

_CELL_STATES = ("empty", "bad", "nan", "infinite", "finite")


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's cell counts by state, and the distinct count and range of finite values.

    Values are grouped before parsing, so each distinct string in a column is parsed only once.
    """
    value_counts = (
        df.selectExpr(*(f"string(`{column}`) AS `{column}`" for column in columns))
        .unpivot([], list(columns), "column_name", "text")
        .groupBy("column_name", "text")
        .count()
    )
    zero_counts = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(array_literal(columns, "string")).alias("column_name"),
        F.lit(0).alias("count"),
    )
    parsed = (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .withColumn("number", cells.parse_number("text"))
        .withColumn("state", cells.cell_state(F.col("text"), F.col("number")))
    )
    state = F.col("state")
    finite_value = F.when(state == "finite", F.col("number"))
    return parsed.groupBy("column_name").agg(
        *(
            F.sum(F.when(state == name, F.col("count")).otherwise(0)).alias(f"n_{name}")
            for name in _CELL_STATES
        ),
        F.count_distinct(finite_value).alias("n_distinct"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
    )


def cleaning_funnel(df: DataFrame, spec: FeatureSpec, group_col: str) -> DataFrame:
    """Count rows at each cleaning stage by `group_col`, plus a total row flagged `is_total`."""
    stages = {
        "n_raw": F.lit(True),
        "n_publishable": F.col("bad_feature").isNull(),
        "n_scorable": cleaning.is_scorable(spec),
        "n_complete": cleaning.is_complete(spec),
        "n_trainable": cleaning.is_trainable(spec),
    }
    group_counts = (
        cleaning.with_bad_feature(df.select(group_col, *spec.known_columns), spec)
        .groupBy(group_col)
        .agg(*(F.count_if(condition).alias(name) for name, condition in stages.items()))
    )
    # The total reuses the shuffled group counts. Unlike a rollup, it yields a row for empty input.
    total = group_counts.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in stages)
    )
    return group_counts.select(F.lit(False).alias("is_total"), "*").unionByName(
        total.withColumn("is_total", F.lit(True)), allowMissingColumns=True
    )
