"""Sort keys and hash buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_key(columns: Sequence[str]) -> Column:
    """Build a composite sort key (ascending, nulls last) for use in aggregates."""
    return F.struct(*(part for name in columns for part in (F.isnull(name), name)))


def fraction_sort_key(numerator: str, denominator: str) -> Column:
    """Build an exact sort key for non-negative integer fractions; equivalent fractions compare equal.

    The key is the quotient to 38 decimal places, computed by long division. Distinct fractions with
    64-bit denominators always differ at that precision, whereas they may round to the same double.
    """
    divisor = F.col(denominator).cast("decimal(19,0)")
    remainder = F.col(numerator).cast("decimal(38,0)")
    digits = [F.call_function("div", remainder, divisor)]
    for decimal_places in (13, 13, 12):
        remainder = (remainder % divisor) * F.lit(10**decimal_places)
        digits.append(F.call_function("div", remainder, divisor))
    return F.array(*digits)


def hash_bucket(value: Column | str, num_buckets: int) -> Column:
    """Return a deterministic hash bucket from 0 to ``num_buckets - 1``, based only on the value."""
    return F.pmod(F.xxhash64(value), F.lit(num_buckets)).cast("int")
