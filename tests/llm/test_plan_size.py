"""Tests that corpus operators keep query plans small, since the driver prints and copies them many times."""

import re

from pyspark.sql import functions as F

from gradeloom.llm import line_dedup
from gradeloom.llm.line_dedup import _sort_tokens_by_frequency
from tests.support import assert_same_rows, get_physical_plan


def test_frequency_levels_appear_once_in_plan_as_literal(spark):
    tokens = _sort_tokens_by_frequency(
        F.col("id").cast("string"), bytearray([3, 1, 4, 1])
    )
    plan = get_physical_plan(spark.range(3).select(tokens.alias("tokens")))
    assert plan.count("3,1,4,1") == 1 and "from_json" not in plan


def test_large_vocabulary_frequency_levels_are_not_embedded_in_plans_or_rows(
    spark, monkeypatch
):
    plans, original_stage = [], line_dedup.stage

    def spy_stage(df):
        plans.append(get_physical_plan(df))
        return original_stage(df)

    monkeypatch.setattr(line_dedup, "stage", spy_stage)
    words_expr = "transform(sequence(1, 50), n -> concat('w', id % 1000, '_', n))"
    docs = spark.range(1010).selectExpr(
        "id AS doc_id", f"concat_ws(' ', {words_expr}, string(id)) AS text"
    )
    removed_df = line_dedup.dedup_lines(docs).select("doc_id", "removed_lines")
    assert_same_rows(
        removed_df, [(doc_id, [0] if doc_id >= 1000 else []) for doc_id in range(1010)]
    )
    assert max(map(len, plans)) < 50_000
    assert not any(
        re.search(r"\blevels#", plan.partition("===== Subqueries")[0]) for plan in plans
    )
