"""Struct construction and JSON serialisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEEP_NULL_FIELDS = {"ignoreNullFields": "false"}


def make_record(*fields: Column | str, **named_fields: Column) -> Column:
    """Build a struct from the given fields in order; ``"other.*"`` expands another struct's fields."""
    return F.struct(
        *fields, *(value.alias(name) for name, value in named_fields.items())
    )


def record_to_json(record: Column | str) -> Column:
    """Serialise a struct or array to compact JSON, keeping nulls and leaving non-ASCII text unescaped."""
    return F.to_json(record, KEEP_NULL_FIELDS)
