"""Date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MICROS = 1_000_000
MINUTE_MICROS = 60 * SECOND_MICROS
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS

_ZONED_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}(?:Z|[+-]\d\d:\d\d)\z"
)


def period_number(timestamp: Column | str, period_micros: int) -> Column:
    """Return the number of periods since the Unix epoch, rounded down; negative before it."""
    micros = F.unix_micros(timestamp)
    period = F.lit(period_micros)
    return F.call_function("div", micros - F.pmod(micros, period), period)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY_MICROS).cast("int"))


def parse_zoned_timestamp(text: Column) -> Column:
    """Parse a timestamp like `2025-01-27T08:54:44.701+01:00`; null for any other format.

    The format is validated first because a plain cast also accepts `2025` or a time without a zone.
    """
    return F.when(text.rlike(_ZONED_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
