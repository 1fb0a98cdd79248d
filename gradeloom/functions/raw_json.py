"""Validation and type casting for JSON written by a legacy exporter.

Lines are parsed against the declared schema with numeric and boolean fields read as ``variant``,
which preserves the JSON type. This distinguishes ``3.5`` from ``"3.5"`` at any depth within the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

# Sentinel values the exporter wrote for missing dates.
MISSING_DATES = ("None", "NaT")
# Fields the exporter sometimes wrapped in a single-element array, in nested records only.
BOXED_FIELDS = ("academic_history_id",)

# Thresholds just within the limits of Spark's JSON parser.
MAX_PARSER_DEPTH = 990
MAX_PARSER_DIGITS = 990
MAX_PARSER_NAME_BYTES = 50_000

_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_UP_TO_NEXT_BARE_NAN = rf'\G((?:[^"N]++|{_JSON_STRING})*+)NaN'


def is_blank(text: Column) -> Column:
    return F.isnull(text) | ~text.rlike(r"(?U)\S")


def nan_as_null(text: Column) -> Column:
    """Replace every ``NaN`` outside string literals with ``null`` to produce standard JSON."""
    replaced = F.regexp_replace(text, _UP_TO_NEXT_BARE_NAN, "$1null")
    return F.when(text.contains("NaN"), replaced).otherwise(text)


def is_json_object(text: Column) -> Column:
    """Return whether the entire string is exactly one JSON object.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is parsed as
    the first element of an array, and the next element must be a sentinel derived from the text's hash.
    """
    sentinel = F.xxhash64(text)
    array_json = F.concat(
        F.lit("["),
        text,
        F.lit(',{"end of text":'),
        sentinel.cast("string"),
        F.lit("}]"),
    )
    items = F.from_json(array_json, "array<struct<`end of text`: bigint>>", STRICT_JSON)
    sentinel_matches = F.get(items, 1).getField("end of text").eqNullSafe(sentinel)
    return text.rlike(r"^\s*\{") & sentinel_matches


def may_exceed_parser_limits(text: Column) -> Column:
    """Flag possibly valid objects that may exceed Spark's nesting depth, number or name length limits."""
    is_deep = F.regexp_count(text, F.lit(r"[\[{]")) >= MAX_PARSER_DEPTH
    is_long = text.rlike(rf"(?<![0-9.eE+-])[0-9.eE+-]{{{MAX_PARSER_DIGITS}}}") | (
        F.octet_length(text) >= MAX_PARSER_NAME_BYTES
    )
    return text.rlike(r"^\s*\{") & (is_long | is_deep)


def parse_json_lenient(text: Column, schema: StructType) -> Column:
    """Parse a JSON object against ``schema``, reading numeric and boolean fields as variants."""
    return F.from_json(text, _to_lenient_type(schema), STRICT_JSON)


def is_integer(value: Column) -> Column:
    """Return whether a variant value was written as an integer of at most 64 bits."""
    return F.schema_of_variant(value).eqNullSafe("BIGINT")


def has_text_for_number(
    value: Column, data_type: DataType, nested: bool = False
) -> Column:
    """Return whether a leniently parsed value has a string in a numeric field, at any depth."""
    if isinstance(data_type, StructType):
        checks = (
            has_text_for_number(
                _get_normalized_field(value, field.name, nested), field.dataType, nested
            )
            for field in data_type
        )
        return reduce(lambda left, right: left | right, checks)
    if isinstance(data_type, ArrayType):
        has_mismatch = F.exists(
            value, lambda item: has_text_for_number(item, data_type.elementType, True)
        )
        return F.coalesce(has_mismatch, F.lit(False))
    if isinstance(data_type, NumericType):
        return F.schema_of_variant(value).eqNullSafe("STRING")
    return F.lit(False)


def cast_to_declared_type(
    value: Column, data_type: DataType, nested: bool = False
) -> Column:
    """Cast a leniently parsed value to ``data_type``; values the type cannot represent become null."""
    if isinstance(data_type, StructType):
        fields = (
            cast_to_declared_type(
                _get_normalized_field(value, field.name, nested), field.dataType, nested
            ).alias(field.name)
            for field in data_type
        )
        return F.when(F.isnotnull(value), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda item: cast_to_declared_type(item, data_type.elementType, True)
        )
    if isinstance(data_type, StringType):
        return value
    cast_value = value.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return F.when(cast_value == value.try_cast("double"), cast_value)
    return cast_value


def _get_normalized_field(record: Column, name: str, nested: bool) -> Column:
    """Extract a leniently parsed field, nulling date sentinels and unwrapping nested ``BOXED_FIELDS``."""
    value = record.getField(name)
    if name.endswith("date"):
        return F.when(~value.isin(*MISSING_DATES), value)
    if nested and name in BOXED_FIELDS:
        items = value.try_cast("array<variant>")
        return F.when(F.array_size(items) == 1, F.get(items, 0)).otherwise(value)
    return value


def _to_lenient_type(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _to_lenient_type(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_lenient_type(data_type.elementType))
    return data_type if isinstance(data_type, StringType) else VariantType()
