"""Tests for hierarchical token budget allocation and seeded sampling within each leaf."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from gradeloom.llm import queries, recipe
from gradeloom.llm.mixing import Mixture, allocate_budget, mix_corpus
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    table,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
WEIGHTS = {
    ("web",): 3,
    ("books",): 1,
    ("*", "en"): 2,
    ("web", "en", "a"): 4,
    ("*", "*", "a"): 1,
    ("*", "*", "banned"): 0,
}
LEAF_PATHS = ("web/en/a", "web/en/b", "web/de/a", "books/en/a", "books/en/banned")


@pytest.mark.parametrize(
    ("supply", "budgets"),
    [
        pytest.param(
            [999, 999, 999, 999, 999], [400, 100, 250, 250, 0], id="enough everywhere"
        ),
        pytest.param(
            [50, 999, 999, 999, 999],
            [100, 400, 250, 250, 0],
            id="a sibling source makes up",
        ),
        pytest.param(
            [50, 100, 999, 999, 999],
            [100, 200, 450, 250, 0],
            id="then a sibling language",
        ),
        pytest.param(
            [50, 100, 150, 999, 999], [100, 200, 300, 400, 0], id="then another domain"
        ),
        pytest.param(
            [50, 100, 0, 25, 999], [100, 200, 0, 50, 0], id="the budget stays unmet"
        ),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, supply, budgets):
    leaves_df = table(
        spark,
        zip([leaf.split("/") for leaf in LEAF_PATHS], supply),
        "path array<string>, tokens long",
    )
    allocated_df = allocate_budget(
        leaves_df, Mixture(WEIGHTS, tokens=1000, max_epochs=2)
    )
    assert_same_rows(
        allocated_df.select(F.array_join("path", "/"), "budget"),
        zip(LEAF_PATHS, budgets),
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_each_leaf_samples_full_epochs_then_prefix_closest_to_budget(spark):
    rng = random.Random(1)
    sources = ["hot"] * 900 + ["small"] * 40 + [None] * 150
    docs = table(
        spark,
        [
            (doc_id, "word " * rng.randint(1, 30), source)
            for doc_id, source in enumerate(sources)
        ],
        DOCUMENT_SCHEMA,
    )
    budgets = {"hot": 3000, "small": 1500, None: 1500}
    sort_keys = [
        F.xxhash64(F.xxhash64(F.lit(7), "doc_id", "text"), F.lit(epoch))
        for epoch in range(3)
    ]
    rows = docs.withColumn("places", F.array(*sort_keys)).collect()
    expected = []
    for source, budget in budgets.items():
        source_rows = [row for row in rows if row.source == source]
        candidates = [
            (row, epoch)
            for epoch in range(3)
            for row in sorted(source_rows, key=lambda row: row.places[epoch])
        ]
        cumulative_tokens = [
            0,
            *accumulate(len(split_words(row.text)) for row, _ in candidates),
        ]
        prefix_length = min(
            range(len(cumulative_tokens)),
            key=lambda n: (abs(cumulative_tokens[n] - budget), -n),
        )
        expected += [(row.doc_id, epoch) for row, epoch in candidates[:prefix_length]]
    mixture = Mixture({("hot",): 2}, ("source",), tokens=6000, max_epochs=3, seed=7)
    assert_same_rows(
        mix_corpus(docs.repartition(5), mixture).select("doc_id", "epoch"), expected
    )


def test_report_matches_domain_weights(spark, corpus, corpus_sql):
    rows = queries.mixed_documents(spark, corpus).collect()
    tokens_by_domain = Counter()
    for row in rows:
        tokens_by_domain[row.domain] += row.n_tokens
    budget = sum(
        len(split_words(text))
        for text in corpus_sql("SELECT text FROM documents")[0].to_pylist()
    )
    expected = {
        path[0]: weight * budget
        for path, weight in recipe.MIXTURE_WEIGHTS.items()
        if len(path) == 1
    }
    assert tokens_by_domain == pytest.approx(expected, rel=0.06)
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    assert {row.epoch for row in rows} == {0, 1}


def test_handles_edge_case_rows(spark):
    selected_rows = [
        (None, None, "a"),
        (1, "", "a"),
        (2, "x y", "a"),
        (2, "x y", "a"),
        (3, "word " * 200_000, None),
    ]
    docs = add_conflicting_columns(
        table(spark, [*selected_rows, (4, " ", "wordless")], DOCUMENT_SCHEMA),
        "plan path seed size epoch",
    )
    mixed_df = mix_corpus(docs, Mixture(levels=("source",)))
    assert_same_rows(
        mixed_df.select("doc_id", "text", "source", "epoch"),
        [(*row, 0) for row in selected_rows],
    )
    assert_conflicting_columns_preserved(mixed_df.collect(), "plan path seed size")


def test_empty_input_returns_no_rows(spark):
    assert mix_corpus(
        table(spark, [], DOCUMENT_SCHEMA), Mixture(levels=("source",))
    ).isEmpty()


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="not negative"):
        Mixture({("web",): -1})
    with pytest.raises(ValueError, match="per level"):
        Mixture({("web", "en"): 1}, levels=("domain",))
