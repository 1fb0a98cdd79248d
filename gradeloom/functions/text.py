"""Helpers for deriving column names from data and normalizing free text."""

from __future__ import annotations

import json
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_PREFIX = "grades_"


def sanitize_identifier(text: Column | str) -> Column:
    """Convert text to an unquoted wide-column store identifier: lowercase, ``-`` replaced by ``_``."""
    # The first lower() call in each JVM spends seconds building Unicode case tables; codes rarely need them.
    is_ascii = F.length(text) == F.octet_length(text)
    lowercased = F.when(
        is_ascii, F.translate(text, ascii_uppercase, ascii_lowercase)
    ).otherwise(F.lower(text))
    return F.replace(lowercased, F.lit("-"), F.lit("_"))


def course_label(
    course_id_col: str = "course_id", sia_code_col: str = "sia_code"
) -> Column:
    """Build a course's wide-table column name, e.g. ``grades_29_1000048_b``; null if the code is null."""
    return F.concat(
        F.lit(LABEL_PREFIX),
        F.col(course_id_col).cast("string"),
        F.lit("_"),
        sanitize_identifier(sia_code_col),
    )


def normalize_code(text: Column | str) -> Column:
    """Trim and uppercase a status or category for comparison."""
    return F.upper(F.trim(text))


def normalize_name(text: Column | str) -> Column:
    """Normalize a person's name for comparison: lowercase, collapse whitespace and trim."""
    return F.trim(F.regexp_replace(F.lower(text), r"[ \t\r\n]+", " "))


def quoted_name(name: str) -> str:
    """Quote a column or table name so Spark treats it literally, including dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a constant string array from a single JSON literal, since it may have thousands of elements."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")
