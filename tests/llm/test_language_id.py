"""Tests for training the byte-level language classifier on a bounded sample and scoring full texts."""

import random
import zlib
from dataclasses import astuple

import numpy as np
import pytest

from gradeloom.llm import queries
from gradeloom.llm.byte_cnn import ByteNetwork, NetworkSettings
from gradeloom.llm.language_id import (
    WINDOWS_PER_DOCUMENT,
    identify_languages,
    train_language_model,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    generate_random_words,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

LABELLED_TEXT_SCHEMA = "text string, lang string"
# Alphabets for three synthetic languages.
ALPHABETS = {"low": "abcdefgh", "high": "ghstuvwx", "greek": "αβγδεζηθ"}
FAST_TRAINING_SETTINGS = NetworkSettings(steps=80)


def generate_text(language, num_words, seed=0):
    return " ".join(
        generate_random_words(random.Random(seed), num_words, ALPHABETS[language])
    )


@pytest.fixture(scope="module")
def labelled():
    doc_counts = {"low": 200, "high": 30, "greek": 1}
    rows = [
        (generate_text(language, 60, seed), language)
        for language, count in doc_counts.items()
        for seed in range(count)
    ]
    return [
        *rows,
        *rows[:1] * 100,
        (None, "none"),
        ("12345", "digits"),
        (generate_text("low", 9), None),
    ]


@pytest.fixture(scope="module")
def model(spark, labelled):
    return train_language_model(
        table(spark, labelled, LABELLED_TEXT_SCHEMA), 60, FAST_TRAINING_SETTINGS
    )


def test_identifies_languages_of_held_out_documents(spark, corpus, corpus_sql):
    labels = dict(collect_sorted_rows(corpus_sql("SELECT doc_id, lang FROM documents")))
    rows = queries.predicted_languages(spark, corpus).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_handles_edge_case_rows(spark, model):
    cases = [
        (None, "und"),
        ("", "und"),
        ("123 ... \n", "und"),
        ("β", "greek"),
        (generate_text("high", 20, 999).upper(), "high"),
        (generate_text("high", 20, 999).upper(), "high"),
        (f"{generate_text('low', 50_000)} {generate_text('high', 150_000)}", "high"),
    ]
    rows = identify_languages(
        add_conflicting_columns(
            table(spark, cases, LABELLED_TEXT_SCHEMA), "predicted score"
        ),
        model,
    ).collect()
    assert [row.lang_pred for row in rows] == [language for _, language in cases]
    assert [row.score for row in rows[:3]] == [0, 0, 0]
    assert rows[-1].score == pytest.approx(0.75, abs=0.02)
    assert_conflicting_columns_preserved(rows, "predicted")


def test_training_sample_is_bounded_and_independent_of_row_order(
    spark, labelled, model, monkeypatch
):
    original_trained = ByteNetwork.trained
    window_counts = []
    monkeypatch.setattr(
        ByteNetwork,
        "trained",
        lambda windows, *args: window_counts.append(len(windows))
        or original_trained(windows, *args),
    )
    retrained = train_language_model(
        add_conflicting_columns(
            table(spark, labelled[::-1], LABELLED_TEXT_SCHEMA), "lot label"
        ),
        60,
        FAST_TRAINING_SETTINGS,
    )
    assert window_counts[0] <= 60 * WINDOWS_PER_DOCUMENT
    assert retrained.languages == ("greek", "high", "low")
    assert np.array_equal(retrained.network.filters, model.network.filters)


def test_handles_empty_training_set_and_empty_input(spark, model):
    untrained = train_language_model(table(spark, [], LABELLED_TEXT_SCHEMA))
    assert_same_rows(
        identify_languages(table(spark, [(1, "word")]), untrained),
        [(1, "word", "und", 0.0)],
    )
    assert identify_languages(table(spark, []), model).collect() == []


def test_training_preserves_filter_widths(model):
    effective_widths = (
        np.count_nonzero(model.network.filters, axis=0)
        // FAST_TRAINING_SETTINGS.embedding_size
    )
    assert np.array_equal(
        effective_widths,
        np.repeat(
            FAST_TRAINING_SETTINGS.filter_widths,
            FAST_TRAINING_SETTINGS.filters_per_width,
        ),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteNetwork(
        *(rng.standard_normal(shape) / 3 for shape in [(256, 2), (6, 4), 4, (4, 3), 3])
    )
    windows = rng.integers(0, 256, (5, 12), np.uint8)
    classes = rng.integers(0, 3, 5)
    for i, gradient in enumerate(network.gradients(windows, classes)):
        direction = rng.standard_normal(gradient.shape)
        losses = []
        for step in (-1e-6, 1e-6):
            weights = list(astuple(network))
            weights[i] += step * direction
            losses.append(
                -np.log(
                    ByteNetwork(*weights).probabilities(windows)[range(5), classes]
                ).mean()
            )
        assert (losses[1] - losses[0]) / 2e-6 == pytest.approx(
            np.sum(gradient * direction), rel=1e-4
        )
