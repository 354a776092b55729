"""Statistics and classification metrics as column expressions."""

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probabilities or impurity gains that differ by less than this are treated as equal.
TIE_TOLERANCE = 1e-12

# Sums of squares can overflow for magnitudes above the threshold. Such values are divided by the
# scale, a power of two, which loses no precision.
_OVERFLOW_THRESHOLD = 2.0**450
_OVERFLOW_SCALE = 2.0**600


def sum_columns(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, terms)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the result is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def floor_as_double(value: Column) -> Column:
    """Return the floor as a double. `floor` returns a bigint, which clamps very large values."""
    return F.when(
        F.abs(value) < float(2**52), F.floor(value).cast("double")
    ).otherwise(value)


def argmax(values: Sequence[Column]) -> Column:
    """Return the index of the largest value, breaking ties by lowest index."""
    largest = F.greatest(*values)
    return F.coalesce(
        *(F.when(value == largest, index) for index, value in enumerate(values))
    )


def gini(class_counts: Sequence[Column]) -> Column:
    """Compute the Gini impurity of the class counts; null if they sum to zero."""
    counts = [count.cast("double") for count in class_counts]
    total = sum_columns(counts)
    return 1 - F.try_divide(
        sum_columns(count * count for count in counts), total * total
    )


def overflow_safe_scale(low: Column, high: Column) -> Column:
    """Return a divisor that avoids overflow in sums of squares of finite values in [low, high]."""
    return F.when(
        F.greatest(-low, high) > _OVERFLOW_THRESHOLD, _OVERFLOW_SCALE
    ).otherwise(1.0)


def mean(value: Column) -> Column:
    """Aggregate: compute the mean, without overflow for any finite input."""
    return _aggregate_without_overflow(F.avg, value)


def sample_std(value: Column) -> Column:
    """Aggregate: compute the sample standard deviation, exactly 0 for a constant column.

    Merging partial aggregates can give a constant like 0.1 a standard deviation of 1e-17, and
    dividing by that would amplify rounding error to order 1.
    """
    is_constant = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return F.when(is_constant, 0.0).otherwise(
        _aggregate_without_overflow(F.stddev_samp, value)
    )


def _aggregate_without_overflow(
    agg_fn: Callable[[Column], Column], value: Column
) -> Column:
    in_safe_range = overflow_safe_scale(F.min(value), F.max(value)) == 1
    rescaled_result = agg_fn(value / _OVERFLOW_SCALE) * _OVERFLOW_SCALE
    return F.when(in_safe_range, agg_fn(value)).otherwise(rescaled_result)


def class_counts(column: str, classes: range, prefix: str = "n") -> list[Column]:
    """Return aggregates `n0`, `n1`, ... that count the rows of each class in `column`."""
    return [
        F.count_if(F.col(column) == label).alias(f"{prefix}{label}")
        for label in classes
    ]


def weighted_count_if(condition: Column) -> Column:
    """Aggregate: like `count_if`, for pre-aggregated rows with a `count` column."""
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def weighted_f1(
    classes: range, prediction_col: str = "prediction", weight: str = "1"
) -> Column:
    """Aggregate: compute the support-weighted F1 score over the classes in `label`.

    For pre-aggregated input, `weight` names the row count column. Returns null for empty input.
    """

    def count_sql(condition: str) -> str:
        return f"sum(IF({condition}, double({weight}), 0D))"

    terms = []
    for label in classes:
        is_actual = f"label = {label}"
        is_predicted = f"{prediction_col} = {label}"
        support = count_sql(is_actual)
        tp = count_sql(f"{is_actual} AND {is_predicted}")
        terms.append(
            f"{support} * 2 * {tp} / greatest({support} + {count_sql(is_predicted)}, 1D)"
        )
    return F.expr(f"({' + '.join(terms)}) / {count_sql('true')}")
