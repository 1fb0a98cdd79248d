"""Helpers for building small test DataFrames and synthetic text."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id long, text string"


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = TEXT_SCHEMA
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(3)


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns that collide with an operator's temporary columns, plus one with a dot in its name."""
    return df.withColumns(
        {name: F.lit("mine") for name in [*column_names.split(), "odd.name"]}
    )


def assert_conflicting_columns_preserved(rows: Iterable, column_names: str) -> None:
    assert {
        row[name] for row in rows for name in [*column_names.split(), "odd.name"]
    } == {"mine"}


def generate_random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def replace_random_words(
    rng: random.Random, words: Sequence[str], num_replacements: int
) -> str:
    """Replace `num_replacements` randomly chosen words and return the space-joined text."""
    words = list(words)
    for position in rng.sample(range(len(words)), num_replacements):
        [words[position]] = generate_random_words(rng, 1)
    return " ".join(words)


def split_words(text: str | None) -> list[bytes]:
    """Split the text as bytes so that only ASCII whitespace delimits words, matching the operators."""
    return (text or "").encode().split()
