"""Column expressions for dates and academic terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TERM = ("year", "semester")
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def date_to_string(date_col: str) -> Column:
    """Format a date as ``yyyy-MM-dd``, regardless of the session time zone. Nulls are preserved."""
    return F.col(date_col).cast("date").cast("string")


def term_index() -> Column:
    """Combine year and semester into an index in which consecutive terms differ by one."""
    return F.col("year").cast("long") * 2 + F.col("semester") - 1


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of ``period_seconds`` intervals from the epoch to a timestamp, rounded down."""
    micros = F.unix_micros(timestamp)
    period_micros = F.lit(period_seconds * MICROS_PER_SECOND)
    return F.call_function("div", micros - F.pmod(micros, period_micros), period_micros)


def epoch_day(timestamp: Column | str) -> Column:
    """Convert a timestamp to UTC days since the epoch, regardless of the session time zone."""
    return period_index(timestamp, SECONDS_PER_DAY).cast("int")
