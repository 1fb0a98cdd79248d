"""Column expressions for splitting text into words and lines."""

from __future__ import annotations

import operator
import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only ASCII whitespace separates words: space (0x20) and tab through carriage return (0x09-0x0D).
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"


def split_words(text: Column) -> Column:
    """Split text into words, preserving order. Null text yields an empty array."""
    return F.array_remove(
        F.flatten(F.transform(split_lines(F.coalesce(text, F.lit(""))), split_line)), ""
    )


def split_line(line: Column) -> Column:
    """Split a line into words. Leading, trailing or consecutive whitespace yields empty strings.

    Most lines contain no whitespace other than spaces, so they take a fast path that avoids the regex.
    """
    # Spark searches binary values faster than strings.
    line_bytes = line.cast("binary")
    needs_regex = reduce(
        operator.or_,
        [F.contains(line_bytes, F.lit(bytes([byte]))) for byte in b"\t\v\f\r"],
    )
    return F.when(needs_regex, F.split(line, WHITESPACE_PATTERN)).otherwise(
        F.split(line, " ")
    )


def split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def has_word(text: Column) -> Column:
    return F.coalesce(text.rlike(WORD_CHAR_PATTERN), F.lit(False))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression referenced inside a higher-order function's lambda for every
    array element, which is quadratic in the text length.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]
