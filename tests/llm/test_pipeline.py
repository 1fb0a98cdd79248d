"""End-to-end corpus pipeline tests that run each stage on the full output of the previous stage."""

import random

import pytest

import corpus_pipeline
from gradeloom.llm.frames import stage
from tests.llm.support import (
    generate_random_words,
    table,
    add_conflicting_columns,
    split_words,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ALPHABETS = {"en": "abcdefghij", "de": "qrstuvwxyzü"}


@pytest.fixture(scope="module")
def clean():
    rng = random.Random(1)
    languages = rng.choices(list(ALPHABETS), k=150)
    return [
        (doc_id, " ".join(generate_random_words(rng, 60, ALPHABETS[lang])), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def results(spark, clean):
    """Run the pipeline on clean documents plus edge cases and return each stage's rows by doc_id."""
    words_to_rewrap = clean[2][1].split(" ")
    edge_cases = [
        (200, None, None),
        (201, "", "en"),
        (202, "12 34 --", "en"),
        (203, clean[0][1], clean[0][2]),
        (204, f"{clean[1][1]}\nabc def hij", None),
        (
            205,
            f"{' '.join(words_to_rewrap[:30])}\n{' '.join(words_to_rewrap[30:])}",
            clean[2][2],
        ),
        (
            206,
            " ".join(generate_random_words(random.Random(2), 30, ALPHABETS["en"]))
            + " abc" * 300
            + "d" * 200_000,
            "en",
        ),
        (None, "jihg fedc bade", "en"),
        clean[3],
    ]
    rows = [
        (*row, None if row[0] in (None, 5) else f"src{row[0] % 3 * 8}", None)
        for row in clean + edge_cases
    ]
    docs, rows_by_stage = (
        add_conflicting_columns(
            table(spark, rows, DOCUMENT_SCHEMA), "score domain epoch kept decoded"
        ),
        {},
    )
    for name, run_stage in corpus_pipeline.STAGES:
        docs = stage(run_stage(spark, docs, "a folder that is never read"))
        assert (
            name == "byte_bpe"
            or tuple(docs.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        )
        rows_by_stage[name] = {row.doc_id: row for row in docs.collect()}
    return rows_by_stage


def test_language_id_drops_only_documents_with_undetermined_language(results, clean):
    assert set(results["language_id"]) == {*range(150), 203, 204, 205, 206, None}
    assert results["language_id"][204].lang == clean[1][2]


def test_line_dedup_drops_duplicate_lines_and_emptied_documents(results, clean):
    remaining = results["line_dedup"]
    assert set(results["language_id"]) - set(remaining) == {203}
    assert (remaining[204].text, remaining[204].n_chars) == ("abc def hij", 11)
    assert all(remaining[doc_id].text == text for doc_id, text, _ in clean)


def test_near_dedup_drops_duplicate_with_different_line_breaks(results):
    assert set(results["line_dedup"]) - set(results["near_dedup"]) == {205}


def test_mixing_samples_target_fraction_of_words(results):
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in results[name].values())
        for name in ("near_dedup", "mixing")
    )
    assert words_after / words_before == pytest.approx(0.8, abs=0.03)


def test_tokenizes_all_mixed_documents_losslessly(results):
    assert set(results["byte_bpe"]) == set(results["mixing"])
    assert all(
        row.round_trip and len(row.token_ids) == 4 * row.n_tokens > 0
        for row in results["byte_bpe"].values()
    )


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
