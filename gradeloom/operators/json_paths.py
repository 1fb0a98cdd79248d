"""Profiling and schema-based trimming of JSON with unknown structure and arbitrary depth.

Spark has no expression that recurses to arbitrary depth, so tasks traverse each line in Python. When
profiling, each Arrow batch is pre-aggregated to one row per path and type before the shuffle.
"""

from __future__ import annotations

import json
import math
import sys
from collections import Counter
from collections.abc import Callable, Iterator
from json.scanner import py_make_scanner

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

# Pickle this module by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VALUE_TYPES = {
    dict: "object",
    list: "list",
    str: "text",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def count_json_paths(df: DataFrame, column: str) -> DataFrame:
    """Count total ``occurrences`` and matching lines (``line_count``) per ``path`` and ``value_type``.

    Only strings that parse as a single JSON object are counted; a bare ``NaN`` is treated as a number.
    A path joins field names with ``.`` and appends ``[]`` for array elements.
    """
    schema = "path string, value_type string, occurrences long, line_count long"
    return (
        df.select(column)
        .mapInArrow(_count_batches, schema)
        .groupBy("path", "value_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("line_count").alias("line_count"),
        )
    )


def trim_json(text: Column, schema: StructType) -> Column:
    """Trim a JSON object string of any size to the fields in ``schema``; return null for other input."""

    def trim(json_strings: pa.Array) -> pa.Array:
        documents = (
            _parse_json_object(text, _parse_bounded_int)
            for text in json_strings.fill_null("").to_pylist()
        )
        trimmed = [
            None if document is None else json.dumps(_trim_value(document, schema))
            for document in documents
        ]
        return pa.array(trimmed, pa.string())

    return F.arrow_udf(trim, "string")(text)


def _trim_value(value: object, data_type: DataType) -> object:
    if isinstance(value, dict):
        fields = data_type if isinstance(data_type, StructType) else ()
        return {
            field.name: _trim_value(value.get(field.name), field.dataType)
            for field in fields
        }
    if isinstance(value, list) and isinstance(data_type, ArrayType):
        return [_trim_value(item, data_type.elementType) for item in value]
    if isinstance(value, list):
        return [
            [] if isinstance(item, list) else _trim_value(item, data_type)
            for item in value
        ]
    return None if isinstance(value, float) and not math.isfinite(value) else value


def _parse_bounded_int(digits: str) -> int | float:
    return int(digits) if len(digits) <= 38 else float(digits)


def _parse_json_object(text: str, parse_int: Callable[[str], object]) -> dict | None:
    """Parse ``text`` as a single JSON object of any depth, or return None if it is not one."""
    decoder = json.JSONDecoder(parse_int=parse_int, parse_constant=_parse_nan_constant)
    recursion_limit = sys.getrecursionlimit()
    try:
        try:
            document = decoder.decode(text)
        except RecursionError:
            # The pure-Python scanner keeps its frames on the heap, so it can recurse as deep as the input needs.
            decoder.scan_once = py_make_scanner(decoder)
            sys.setrecursionlimit(min(recursion_limit + 2 * len(text), 2**31 - 1))
            document = decoder.decode(text)
    except ValueError:
        return None
    finally:
        sys.setrecursionlimit(recursion_limit)
    return document if isinstance(document, dict) else None


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        occurrences, line_counts = Counter(), Counter()
        for text in batch.column(0).drop_null().to_pylist():
            if document := _parse_json_object(text, float):
                paths = _typed_paths(document)
                occurrences.update(paths)
                line_counts.update(set(paths))
        columns = {
            # JSON escapes can produce unpaired surrogates, which UTF-8 cannot encode.
            "path": pa.array(
                [path.encode(errors="replace") for path, _ in line_counts], pa.string()
            ),
            "value_type": pa.array(
                [value_type for _, value_type in line_counts], pa.string()
            ),
            "occurrences": pa.array(
                [occurrences[key] for key in line_counts], pa.int64()
            ),
            "line_count": pa.array(list(line_counts.values()), pa.int64()),
        }
        yield pa.record_batch(columns)


def _typed_paths(document: dict) -> list[tuple[str, str]]:
    paths, stack = [], list(document.items())
    while stack:
        path, value = stack.pop()
        value_type = VALUE_TYPES[type(value)]
        paths.append((path, value_type))
        if value_type == "object":
            stack += [(f"{path}.{name}", child) for name, child in value.items()]
        elif value_type == "list":
            stack += [(f"{path}[]", child) for child in value]
    return paths


def _parse_nan_constant(constant: str) -> float:
    if constant != "NaN":
        raise ValueError(f"{constant} is not JSON")
    return float(constant)
