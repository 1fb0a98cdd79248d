"""Tests for exact quality metrics and outlier fences computed per language and source."""

import random
from collections import Counter

import numpy as np
import pytest

from gradeloom.llm import quality, queries
from gradeloom.llm.quality import Rule, judge_quality
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    generate_random_words,
    table,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
BASE_METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    word_chars, n_symbols = len(b"".join(words).decode()), sum(
        map((text or "").count, "#*$%&|<>")
    )
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_report_has_exact_metrics_keeps_clean_documents_and_drops_low_quality(
    spark, corpus, corpus_sql
):
    report = queries.quality_verdicts(spark, corpus).toArrow()
    texts = collect_sorted_rows(corpus_sql("SELECT doc_id, text FROM documents"))
    assert_same_rows(
        report.select(BASE_METRIC_COLUMNS),
        [compute_expected_metrics(*row) for row in texts],
    )
    labels = dict(collect_sorted_rows(corpus_sql("SELECT doc_id, quality FROM labels")))
    labelled_rows = [row for row in report.to_pylist() if row["doc_id"] in labels]
    assert (
        np.mean(
            [
                row["kept"]
                for row in labelled_rows
                if labels[row["doc_id"]] and not row["base_failed"]
            ]
        )
        >= 0.99
    )
    assert (
        np.mean([row["kept"] for row in labelled_rows if not labels[row["doc_id"]]])
        <= 0.1
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    text_at_repeat_limit = " ".join(
        [*"abcde", *generate_random_words(rng, 40), *"abcde"]
    )
    texts = [
        None,
        "",
        " \n \n",
        "a a a a a",
        "a a a a a a",
        "é𠮷 <#>\nx\n\nx\nx\r\n x",
        "twice",
        "twice",
        text_at_repeat_limit,
    ]
    texts += [
        " ".join(rng.choices("abc", k=60)),
        " ".join(rng.choices(generate_random_words(rng, 25), k=100_000)),
    ]
    docs = add_conflicting_columns(
        table(spark, [(None, text, None, None) for text in texts], DOCUMENT_SCHEMA),
        "counts fences group kept",
    )
    result_df = judge_quality(docs)
    assert_same_rows(
        result_df.select(*BASE_METRIC_COLUMNS),
        [compute_expected_metrics(None, text) for text in texts],
    )
    rows = result_df.collect()
    assert all(row.kept != row.base_failed for row in rows)
    assert_conflicting_columns_preserved(rows, "counts fences group")


@pytest.mark.usefixtures("without_broadcasts")
def test_outlier_fences_depend_on_language_and_source(spark):
    rng = random.Random(2)

    def generate_prose():
        return " ".join(generate_random_words(rng, 50))

    def generate_markup():
        return " ".join(f"<{word}>" for word in generate_random_words(rng, 50))

    baseline_specs = (
        [(generate_prose, "en", "news")] * 400
        + [(generate_markup, "en", "code")] * 40
        + [(generate_markup, None, None)] * 40
    )
    test_groups = [
        ("en", "code"),
        ("en", "news"),
        ("en", "tiny"),
        (None, "tiny"),
        ("tiny", "code"),
    ]
    rows = [
        (-1, generate_text(), lang, source)
        for generate_text, lang, source in baseline_specs
    ]
    rows += [
        (doc_id, generate_markup(), *group) for doc_id, group in enumerate(test_groups)
    ]
    result_df = (
        judge_quality(table(spark, rows, DOCUMENT_SCHEMA), carry=["doc_id"])
        .select("doc_id", "failed_rules")
        .distinct()
    )
    assert_same_rows(
        result_df,
        [
            (-1, []),
            (0, []),
            (1, ["symbols"]),
            (2, ["symbols"]),
            (3, []),
            (4, ["symbols"]),
        ],
    )


def test_merged_sketches_estimate_global_quartiles_within_one_percent(spark):
    lengths = np.random.default_rng(3).integers(100, 100_000, 2000)
    rows = [("en", "news", False, int(length), 100) for length in lengths]
    schema = (
        "lang string, source string, base_failed boolean, word_chars long, n_words long"
    )
    rules = [Rule("length", "word_chars", "n_words", 0, two_sided=True, reach=0)]
    left_sketch, right_sketch = (
        quality.build_quality_sketch(
            table(spark, batch, schema), quality.quality_group(), rules
        )
        for batch in (rows[:300], rows[300:])
    )
    [fence] = quality.compute_fences(left_sketch.union(right_sketch), rules).collect()
    assert [fence.lower, fence.upper] == pytest.approx(
        np.quantile(lengths / 100, [0.25, 0.75]), rel=0.011
    )


def test_empty_input_returns_no_rows(spark):
    assert judge_quality(table(spark, [], DOCUMENT_SCHEMA)).isEmpty()
